"""Store a table so that a lookup by either of two keys opens few files.

The rows are cut into stripes of about equal size by the first key, and each
stripe into files by the second one.  A value of the first key then lies in
the files of one stripe, a value of the second in about one file of each.
A hot value is cut by the other key, so no file grows with it.

An index keeps the range of both keys in each file.  Committing the index
switches readers to the new files, so they see all old ones or all new ones.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.sinks.store import TableStore

#: Fewest files of a table, rows a file should hold at most, and the steps in which the first key's distribution is measured.
LEAST_FILES, FILE_ROWS, STEPS = 64, 5_000_000, 256


def _index(table: str) -> str:
    return f"{table}_files"


def _stripe(rows: DataFrame, first: str, files: int, quantiles: list) -> Column:
    """The number of the stripe a row belongs to; rows without the key are in the first one."""
    stripes = min(isqrt(files), STEPS)
    cuts = sorted({quantiles[i * STEPS // stripes - 1] for i in range(1, stripes)}) if quantiles else []
    kind = rows.schema[first].dataType
    passed = [F.coalesce(F.col(first) > F.lit(c).cast(kind), F.lit(False)).cast("int") for c in cuts]
    return sum(passed, F.lit(0))


def write_clustered(store: TableStore, table: str, rows: DataFrame, first: str, second: str, least_files: int = LEAST_FILES) -> DataFrame:
    """Replace ``table`` by ``rows``, clustered by both keys; returns the index of its files.

    The index has ``file_name``, ``row_count`` and the smallest and greatest
    value of each key (``min_<key>``, ``max_<key>``; NULLs are left out).
    ``rows`` is read twice, so it should be a stored table.
    """
    steps = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS)])
    count, quantiles = rows.agg(F.count(F.lit(1)), F.percentile_approx(first, steps, F.lit(10_000))).first()
    files = max(least_files, -(-count // FILE_ROWS))
    order = ["stripe", second, first, F.xxhash64(*rows.columns)]
    folder = store.new_folder(table)
    striped = rows.withColumn("stripe", _stripe(rows, first, files, quantiles))
    striped.repartitionByRange(files, *order).sortWithinPartitions(*order).write.partitionBy("stripe").parquet(folder)

    stored = store.spark.read.schema(rows.schema).parquet(folder)
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[f(k).alias(f"{f.__name__}_{k}") for k in (first, second) for f in (F.min, F.max)],
    )
    # Names are cut from the few paths that are left, not for each row.
    name = F.substring_index("path", "/", -2).alias("file_name")
    index = ranges.select(name, *ranges.columns[1:], F.lit(folder).alias("folder"))
    store.replace(_index(table), index)
    return store.read(_index(table)).drop("folder")


def files_with(store: TableStore, table: str, key: str, value) -> list[str]:
    """The files of a clustered table that can hold ``value`` of ``key``."""
    found = store.read(_index(table)).filter(F.lit(value).between(F.col(f"min_{key}"), F.col(f"max_{key}")))
    return sorted(f"{r.folder}/{r.file_name}" for r in found.select("folder", "file_name").collect())


def look_up(store: TableStore, table: str, schema, key: str, value) -> DataFrame:
    """The rows of a clustered table with ``value`` of ``key``, from the files that can hold it."""
    files = files_with(store, table, key, value)
    if not files:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*files).filter(F.col(key) == F.lit(value))
