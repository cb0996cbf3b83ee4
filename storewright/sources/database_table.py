"""Database tables over any Python DB-API driver, as a Spark data source.

For databases without a JDBC driver at hand.  Filters on a table's columns are
turned into conditions of the query that the database runs, and the table is
read in ranges of its numeric key, one connection for each, so an incremental
extract moves only the rows that changed.

Options: ``driver`` (module of the DB-API driver), ``connection`` (JSON with
the arguments of its ``connect``), ``table``, and for parallel reads ``key`` and
``partitions``.  The schema is declared by the reader of the table.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.plans.control import IDENTIFIER
from storewright.sources.database import MissingTable, changed_after
from storewright.specs import CHANGE_COLUMN, EXTRACT_SCHEMAS

#: SQL comparison of each filter that the database can take over.
COMPARISONS = {
    ds.EqualTo: "=", ds.GreaterThan: ">", ds.GreaterThanOrEqual: ">=", ds.LessThan: "<", ds.LessThanOrEqual: "<=",
}
FETCH_ROWS = 10_000


@dataclass
class KeyRange(ds.InputPartition):
    """Rows with ``low <= key < high``; without bounds all rows, those without a key included."""

    low: int | None = None
    high: int | None = None


def _sent(value):
    """A filter's value as the database compares it; instants are UTC."""
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(" ")
    return value


def _received(value, kind: T.DataType):
    """A value of the database as the declared type."""
    if value is None:
        return None
    if isinstance(kind, T.DecimalType):
        return round(Decimal(str(value)), kind.scale)
    if isinstance(kind, T.TimestampType):
        at = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
        return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    if isinstance(kind, T.StringType):
        return value.isoformat() if isinstance(value, (dt.datetime, dt.date)) else str(value)
    return value


class DatabaseTableReader(ds.DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.options = dict(options)
        self.conditions: list[str] = []
        self.values: list = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Takes comparisons and null tests of single columns; Spark applies the rest."""
        for f in filters:
            column = ".".join(getattr(f, "attribute", ()))
            if column not in self.schema.fieldNames():
                yield f
            elif isinstance(f, ds.IsNotNull):
                self.conditions.append(f"{column} IS NOT NULL")
            elif type(f) in COMPARISONS:
                mark = "?" if self._driver().paramstyle == "qmark" else "%s"
                self.conditions.append(f"{column} {COMPARISONS[type(f)]} {mark}")
                self.values.append(_sent(f.value))
            else:
                yield f

    def _driver(self):
        return importlib.import_module(self.options["driver"])

    def _rows(self, columns: str, *more: str) -> Iterator[tuple]:
        where = " AND ".join([*self.conditions, *more])
        query = f"SELECT {columns} FROM {self.options['table']}" + (f" WHERE {where}" if where else "")
        with closing(self._driver().connect(**json.loads(self.options["connection"]))) as connection:
            cursor = connection.cursor()
            cursor.execute(query, self.values)
            while rows := cursor.fetchmany(FETCH_ROWS):
                yield from rows

    def partitions(self) -> list[KeyRange]:
        """Equal ranges between the smallest and largest key of the rows to read."""
        key, count = self.options.get("key"), int(self.options.get("partitions", 8))
        if not key:
            return [KeyRange()]
        low, high = next(self._rows(f"MIN({key}), MAX({key})"))
        if low is None:
            return [KeyRange()]
        step = -(-(high - low + 1) // count)
        ranges = [KeyRange(start, start + step) for start in range(low, high + 1, step)]
        return [KeyRange(None, ranges[0].high), *ranges[1:]]

    def read(self, partition: KeyRange) -> Iterator[tuple]:
        key, inside = self.options.get("key"), []
        if partition.low is not None:
            inside = [f"{key} >= {partition.low}", f"{key} < {partition.high}"]
        elif partition.high is not None:  # the first range has the rows without a key too
            inside = [f"({key} < {partition.high} OR {key} IS NULL)"]
        kinds = [f.dataType for f in self.schema.fields]
        for row in self._rows(", ".join(self.schema.fieldNames()), *inside):
            yield tuple(map(_received, row, kinds))


class DatabaseTable(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "database_table"

    def reader(self, schema: T.StructType) -> DatabaseTableReader:
        return DatabaseTableReader(schema, {k: self.options[k] for k in ("driver", "connection", "table", "key", "partitions") if k in self.options})


class DriverTables:
    """Tables of a database reached through a DB-API driver, for full and incremental extracts.

    ``keys`` maps a table to its numeric key for reads in ``partitions`` ranges.
    """

    def __init__(self, spark: SparkSession, driver: str, connection: dict, keys: dict[str, str] | None = None, partitions: int = 8):
        self.spark = spark
        self.options = {"driver": driver, "connection": json.dumps(connection), "partitions": str(partitions)}
        self.keys = keys or {}
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(DatabaseTable)

    def change_time(self, column: str) -> Column:
        return F.col(column).cast("timestamp")

    def scan(self, table: str, change_column: str | None = None, since=None) -> DataFrame:
        """All rows, or those that the database has as changed strictly after ``since``."""
        declared = EXTRACT_SCHEMAS.get(table)
        if declared is None or not IDENTIFIER.match(table):
            raise MissingTable(table)
        if change_column is not None and change_column not in declared.fieldNames():
            raise MissingTable(f"{table}.{change_column}")
        instants = {CHANGE_COLUMN[table], change_column}
        schema = T.StructType([T.StructField(f.name, T.TimestampType() if f.name in instants else f.dataType) for f in declared.fields])
        key = {"key": self.keys[table]} if table in self.keys else {}
        df = self.spark.read.format("database_table").schema(schema).options(table=table, **key, **self.options).load()
        return df if change_column is None else df.filter(changed_after(F.col(change_column), since))
