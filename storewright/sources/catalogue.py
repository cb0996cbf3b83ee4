"""Bronze tables by name: definitions in the session catalogue, and a profile of their columns.

The seven extract tables are defined once, with declared column types, over the
place where their rows land; what lands later is part of them without a new
definition.  Reviews arrive as whole snapshots, so their table is defined anew
on each run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.specs import EXTRACT_SCHEMAS, REVIEW_SCHEMA

REVIEWS = "customer_reviews"
BRONZE_TABLES = (*EXTRACT_SCHEMAS, REVIEWS)


def bronze_types(table: str) -> dict[str, str]:
    """SQL type of each column of a bronze table: money is double, times stay text."""
    fields = (REVIEW_SCHEMA if table == REVIEWS else EXTRACT_SCHEMAS[table]).fields
    return {f.name: "double" if isinstance(f.dataType, T.DecimalType) else f.dataType.simpleString() for f in fields}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` if the catalogue lacks it; Spark keeps nothing but its folder at ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION {_text(location)}")


def define_extract(spark: SparkSession, database: str, table: str, path: str, kind: str = "json") -> None:
    """Name an extract table; a definition that the catalogue already has stays as it is.

    ``path`` holds the landed batches: a folder of JSON lines at any depth, or
    with ``kind`` ``parquet`` an exported dataset, whose columns are cast to the
    declared types while they are read.
    """
    name = f"{_quoted(database)}.{_quoted(table)}"
    if spark.catalog.tableExists(name):
        return
    types = bronze_types(table)
    if kind == "parquet":
        columns = ", ".join(f"CAST({_quoted(c)} AS {t}) AS {_quoted(c)}" for c, t in types.items())
        spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM parquet.{_quoted(path)}")
        return
    columns = ", ".join(f"{_quoted(c)} {t}" for c, t in types.items())
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {kind} OPTIONS (recursiveFileLookup 'true') LOCATION {_text(path)}")


def define_reviews(spark: SparkSession, database: str, path: str) -> None:
    """Name the Parquet dataset at ``path`` as the review table, in place of what had that name; no file is deleted."""
    name = f"{_quoted(database)}.{_quoted(REVIEWS)}"
    columns = ", ".join(f"{_quoted(c)} {t}" for c, t in bronze_types(REVIEWS).items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {_text(path)}")


def profile(spark: SparkSession, database: str, tables: tuple[str, ...] = BRONZE_TABLES) -> DataFrame:
    """Rows, NULLs and distinct values of each column of the named tables.

    Each table is read once.  Distinct values are reduced on each side of the
    shuffle, which they cross by value, so no task holds all values of a column.
    """

    def of_table(table: str) -> DataFrame:
        df = spark.table(f"{_quoted(database)}.{_quoted(table)}")
        rows = F.count(F.lit(1))
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                rows.alias("row_count"), (rows - F.count(f.name)).alias("null_count"), F.count_distinct(f.name).alias("distinct_count"),
            )
            for i, f in enumerate(df.schema.fields, 1)
        ]
        return df.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.unionByName, map(of_table, tables))
