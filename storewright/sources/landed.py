"""Readers for landed data: extract batches, review responses, load control.

A landing export holds one Parquet dataset per table: ``shop_<table>`` for the
seven extract tables (every landed row with its ``source_file``),
``review_feed`` (one row per HTTP response), ``load_config`` and
``load_audit``.  Each reader declares its schema and adds the batch date, so
nothing is inferred and column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.functions.files import batch_date_of
from storewright.functions.times import at_hour
from storewright.specs import EXTRACT_SCHEMAS

LOAD_HOUR = 5  # daily loads run at 05:00 UTC

EXTRACT_TABLES = tuple(EXTRACT_SCHEMAS)

REVIEW_FEED_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOAD_CONFIG_COLUMNS = ("database", "datasource", "tablename", "loadtype", "watermark", "is_active", "targetpath")

LOAD_AUDIT_SCHEMA = T.StructType([
    T.StructField("tablename", T.StringType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("load_timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("high_watermark", T.TimestampType()),
])


def landed_schema(table: str) -> T.StructType:
    """Extract columns plus the landing file name."""
    return T.StructType(list(EXTRACT_SCHEMAS[table].fields) + [T.StructField("source_file", T.StringType())])


def _path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every landed row of an extract table, with ``batch_date`` from its file name; none if nothing landed."""
    try:
        df = spark.read.schema(landed_schema(table)).parquet(_path(root, f"shop_{table}"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], landed_schema(table))
    return df.withColumn("batch_date", batch_date_of("source_file"))


def with_batch_time(df: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Adds ``at``: the instant a batch is applied (its date at 05:00 UTC)."""
    return df.withColumn("at", at_hour(date_col, LOAD_HOUR))


def read_review_feed(spark: SparkSession, root: str, name: str = "review_feed") -> DataFrame:
    return spark.read.schema(REVIEW_FEED_SCHEMA).parquet(_path(root, name))


def read_load_config(spark: SparkSession, root: str) -> DataFrame:
    """The load config with every column as a string."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LOAD_CONFIG_COLUMNS])
    return spark.read.schema(schema).parquet(_path(root, "load_config"))


def read_config_csv(spark: SparkSession, path: str) -> DataFrame:
    """A hand-kept CSV load config: header names in any case, padding and order, values as they stand.

    Empty text is NULL, and so is a column that the file lacks.
    """
    df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    return df.select(*[
        (F.nullif(F.col(c), F.lit("")) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in LOAD_CONFIG_COLUMNS
    ])


def read_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOAD_AUDIT_SCHEMA).parquet(_path(root, "load_audit"))


def bronze_extract(df: DataFrame, table: str) -> DataFrame:
    """Bronze form of landed extract rows: money as double, times still text."""
    cols = []
    for f in EXTRACT_SCHEMAS[table].fields:
        c = F.col(f.name)
        cols.append(c.cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType) else c)
    extra = [c for c in ("source_file", "batch_date") if c in df.columns]
    return df.select(*cols, *extra)
