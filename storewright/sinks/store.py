"""A versioned Parquet table store on any Hadoop-compatible file system.

Plain Parquet has no ``MERGE`` and no atomic replace, so every write goes to
a fresh folder and becomes visible only when a one-row commit record is
written after it:

``<root>/<table>/data/attempt=<id>/``  the rows of one write attempt
``<root>/<table>/_commits/<attempt>/``  its commit record (sequence number,
                                        data folder, the batches it applied)

Readers take the committed record with the highest sequence number, so they
see the old or the new version, never a partial one.  A crashed attempt
leaves a data folder without a record, which no reader looks at; nothing is
ever deleted or overwritten.  One writer per table is assumed.

History tables keep closed versions apart from the active slice: each apply
run writes the versions it closed under ``slice=closed`` and the whole new
active slice under ``slice=active``.  The full history is the union of the
closed slices of all committed runs and the active slice of the last one,
so closed versions are written once and never rewritten.  Only a commit that
``restarts`` the history, after a batch arrived late, holds all of it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("applied", T.ArrayType(T.StringType())),
    T.StructField("restarts", T.BooleanType()),
])


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


@dataclass(frozen=True)
class Commit:
    seq: int
    data: str
    applied: tuple
    restarts: bool = False


class TableStore:
    """Versioned tables below ``root`` (a shared folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # ------------------------------------------------------------ commits
    def _commits_path(self, table: str) -> str:
        return _join(self.root, table, "_commits")

    def commits(self, table: str) -> list[Commit]:
        """All committed versions of a table, oldest first (one small row each)."""
        try:
            rows = (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(self._commits_path(table))
                .collect()
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(
            (Commit(r["seq"], r["data"], tuple(r["applied"] or ()), bool(r["restarts"])) for r in rows), key=lambda c: c.seq
        )

    def applied(self, table: str) -> set[str]:
        """The batches that commits of a table have applied so far."""
        return {a for c in self.commits(table) for a in c.applied}

    def last_commit(self, table: str) -> Commit | None:
        cs = self.commits(table)
        return cs[-1] if cs else None

    def _new_attempt(self, table: str) -> tuple[str, str]:
        attempt = uuid.uuid4().hex
        return attempt, _join(self.root, table, "data", f"attempt={attempt}")

    def new_folder(self, table: str) -> str:
        """A fresh data folder of ``table``, for files that another table's commit makes known."""
        return self._new_attempt(table)[1]

    def _commit(self, table: str, attempt: str, data: str, applied, restarts: bool = False) -> Commit:
        last = self.last_commit(table)
        seq = 0 if last is None else last.seq + 1
        record = self.spark.createDataFrame([(seq, data, list(applied), restarts)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(_join(self._commits_path(table), attempt))
        return Commit(seq, data, tuple(applied), restarts)

    # ------------------------------------------------------------ plain tables
    def exists(self, table: str) -> bool:
        return self.last_commit(table) is not None

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        cluster_by: tuple[str, ...] = (),
        applied=(),
        kept: DataFrame | None = None,
    ) -> Commit:
        """Write ``df`` as the new version of ``table``; readers switch when it is committed.

        ``kept`` are further rows that are laid out already, such as partitions
        that stay as they were; they are copied without a shuffle.
        """
        attempt, data = self._new_attempt(table)
        rows = _layout(df, partition_by, cluster_by)
        rows = rows if kept is None else rows.unionByName(kept)
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(data)
        return self._commit(table, attempt, data, applied)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed version of ``table``; an empty frame of ``schema`` when there is none."""
        last = self.last_commit(table)
        if last is None:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(last.data)

    def create_if_absent(self, table: str, schema: T.StructType, **layout) -> None:
        """Commit an empty typed version on the first run only."""
        if not self.exists(table):
            self.replace(table, self.spark.createDataFrame([], schema), **layout)

    # ------------------------------------------------------------ history tables
    def history_slices(self, table: str, schema: T.StructType) -> tuple[DataFrame, DataFrame, Commit | None]:
        """(active slice, closed versions, last commit) of a history table."""
        commits = self.commits(table)
        empty = self.spark.createDataFrame([], schema)
        if not commits:
            return empty, empty, None
        last = commits[-1]
        cols = [f.name for f in schema.fields]
        active = self.spark.read.schema(schema).parquet(_join(last.data, "slice=active")).select(*cols)
        start = max((i for i, c in enumerate(commits) if c.restarts), default=0)
        closed_paths = [_join(c.data, "slice=closed") for c in commits[start:]]
        # One scan over the closed slices of all commits: attempt folders are
        # named ``attempt=<id>``, so with the data folder as base path every
        # slice has the same partition layout.
        closed = (
            self.spark.read.schema(schema)
            .option("basePath", _join(self.root, table, "data"))
            .option("ignoreMissingFiles", "true")
            .parquet(*closed_paths)
            .select(*cols)
            if closed_paths
            else empty
        )
        return active, closed, last

    def read_history(self, table: str, schema: T.StructType) -> DataFrame:
        active, closed, _ = self.history_slices(table, schema)
        return closed.unionByName(active)

    def commit_history_run(
        self,
        table: str,
        versions: DataFrame,
        applied,
        partition_by: tuple[str, ...] = (),
        cluster_by: tuple[str, ...] = (),
        restarts: bool = False,
    ) -> Commit:
        """Write one apply run: ``versions`` has those it closed and all active ones.

        With ``restarts`` it has all closed versions, which replace those written before.
        """
        attempt, data = self._new_attempt(table)
        rows = versions.withColumn("slice", F.when(F.col("is_active"), "active").otherwise("closed"))
        # Both slices are always present so readers never miss a folder.  An
        # empty slice gets an empty file in the same folder layout (a NULL
        # partition), so slices of many commits can be read together.
        _layout(rows, ("slice",) + tuple(partition_by), cluster_by).write.mode("errorifexists").partitionBy(
            "slice", *partition_by
        ).parquet(data)
        for s in ("closed", "active"):
            marker = _join(data, f"slice={s}")
            try:
                self.spark.read.parquet(marker).schema
            except AnalysisException:
                target = _join(marker, *[f"{p}=__HIVE_DEFAULT_PARTITION__" for p in partition_by])
                self.spark.createDataFrame([], versions.drop(*partition_by).schema).write.mode("errorifexists").parquet(
                    target
                )
        return self._commit(table, attempt, data, applied, restarts)


def _layout(df: DataFrame, partition_by, cluster_by) -> DataFrame:
    """Rows with nearby keys together: range-partitioned and sorted by partition columns, then cluster keys.

    A partition value with many rows is cut between cluster keys, so several tasks write it.
    """
    order = [*partition_by, *cluster_by]
    return df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
