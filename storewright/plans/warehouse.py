"""The persisted warehouse: silver tables and gold marts in a table store.

``refresh_silver`` applies every pending landed batch to the five history
tables and replaces the three lookups; ``refresh_gold`` rebuilds the five
marts from the stored silver tables.  Both write through
:class:`~storewright.sinks.store.TableStore`, so each table switches to its
new version atomically and a stopped run leaves the previous version intact.

Each history commit records the batches it has applied, by apply time.  A run
applies every batch not recorded yet, so a rerun after a stop resumes at the
first unapplied one and none is applied twice.  If a batch is older than one
applied before, the versions of its keys are built anew from all batches, so
the order of arrival doesn't matter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewright.operators.history import HistorySpec, history_schema, key_present, merge_batches
from storewright.plans import gold
from storewright.plans.silver import history_source, lookup_from_bronze
from storewright.sinks.store import Commit, TableStore
from storewright.sources.landed import with_batch_time
from storewright.specs import HISTORIES

# The order the daily refresh applies the silver tables in: lookups first,
# then the histories that reference them.
SILVER_ORDER = (
    "products",
    "categories",
    "customers",
    "orders",
    "order_items",
    "suppliers",
    "product_suppliers",
    "customer_reviews",
)
HISTORY_TABLES = ("customers", "orders", "order_items", "product_suppliers", "customer_reviews")
LOOKUP_TABLES = ("categories", "products", "suppliers")
MARTS = ("sales_summary", "customer_engagement", "product_performance", "supplier_analysis", "customer_reviews_summary")


@dataclass(frozen=True)
class MergeResult:
    """What one apply run of a history table did."""

    table: str
    applied: tuple[str, ...]  # apply times (UTC) of the batches of this run, in order
    rebuilt: bool = False  # a late batch changed versions that were closed before


# Pending rows up to which their keys are sent to every task, and all others are left out of the merge.
FEW_ROWS = 2_000_000

# Apply times are kept as text in UTC, so they don't depend on the driver's time zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _time(column: str = "at") -> F.Column:
    return F.date_format(column, TIME_FORMAT)


def _batches(source: DataFrame) -> tuple[list[str], int]:
    """Apply times of a source's batches, oldest first (one small row each), and the number of rows in all of them."""
    found = source.groupBy("at").count().select(_time().alias("at"), "count").collect()
    return sorted({r["at"] for r in found if r["at"] is not None}), sum(r["count"] for r in found)


def _only_new_files(bronze: DataFrame, applied: set[str]) -> DataFrame:
    """``bronze`` without the landing files of applied batches, by a filter that reaches the scan."""
    if not applied or not {"source_file", "batch_date"} <= set(bronze.columns) or "at" in bronze.columns:
        return bronze
    files = with_batch_time(bronze.select("source_file", "batch_date").distinct()).select("source_file", _time().alias("at"))
    return bronze.filter(F.col("source_file").isin([r["source_file"] for r in files.collect() if r["at"] not in applied]))


def _touched_split(active: DataFrame, source: DataFrame, spec: HistorySpec, few: bool) -> tuple[DataFrame, DataFrame]:
    """(active versions of keys the pending batches touch, all other active versions).

    The pending keys are sent to every task if they are ``few``, so the active
    versions stay where they are.  Active rows with a NULL key never match and
    stay untouched.
    """
    keys = list(spec.keys)
    pending = source.select(*keys).dropna().distinct()
    pending = F.broadcast(pending) if few else pending
    touched = active.join(pending, keys, "left_semi")
    untouched = active.join(pending, keys, "left_anti")
    return touched, untouched


def apply_pending(
    store: TableStore,
    table: str,
    bronze: DataFrame,
    until: dt.date | None = None,
    null_safe: bool = False,
) -> MergeResult:
    """Apply the landed batches not applied yet (dated up to ``until``) to a history table.

    ``bronze`` holds all landed rows with ``batch_date`` or ``at`` (reviews:
    decoded rows with ``snapshot_date``).  Only the active slice is rewritten:
    the run writes the versions it closed and the new active slice, and leaves
    earlier closed versions where they are, unless a batch arrived late.
    """
    spec = HISTORIES[table]
    applied = store.applied(table)
    source = history_source(_only_new_files(bronze, applied), table)
    pending = source.filter(~_time().isin([*applied])) if applied else source
    if until is not None:
        pending = pending.filter(F.to_date("at") <= F.lit(until))
    times, count = _batches(pending)
    if not times:
        return MergeResult(table, ())
    layout = dict(partition_by=spec.partition_by, cluster_by=spec.cluster_by)
    active, closed_before, last = store.history_slices(table, history_schema(spec, source.schema))
    if last is None:
        merged = merge_batches(pending, spec, None, null_safe).drop("_seed")
        store.commit_history_run(table, merged, times, **layout)
        return MergeResult(table, tuple(times))

    late, few = times[0] < max(applied), count <= FEW_ROWS
    if late:
        known = history_source(bronze, table).filter(_time().isin([*applied, *times]))
        again, _ = _touched_split(known, pending, spec, few)
        keyless = pending.filter(~key_present(spec))  # these rows open versions of their own
        merged = merge_batches(again.unionByName(keyless), spec, None, null_safe).drop("_seed")
        for kept in (closed_before, active):
            merged = merged.unionByName(_touched_split(kept, pending, spec, few)[1])
    elif few:
        touched, untouched = _touched_split(active, pending, spec, few)
        merged = merge_batches(pending, spec, touched, null_safe).drop("_seed").unionByName(untouched)
    else:  # versions of other keys pass the merge unchanged, so the active ones are shuffled once
        merged = merge_batches(pending, spec, active, null_safe).drop("_seed")
    store.commit_history_run(table, merged, times, restarts=late, **layout)
    return MergeResult(table, tuple(times), late)


def read_history(store: TableStore, table: str, version_schema) -> DataFrame:
    spec = HISTORIES[table]
    return store.read_history(table, history_schema(spec, version_schema))


def touched_versions(store: TableStore, table: str, result: MergeResult) -> DataFrame:
    """Versions the last apply run closed or opened, with ``action``.

    A version in that run's closed slice that started before the run's first
    batch was active before it and is ``closed``; every version that started
    at or after it was opened by the run.  Not for runs that rebuilt versions.
    """
    return touched_by(store, store.last_commit(table))


def touched_by(store: TableStore, commit: Commit) -> DataFrame:
    """:func:`touched_versions` of any one commit of a history."""
    data = store.spark.read.parquet(commit.data)
    start = F.lit(commit.applied[0]).cast("timestamp")
    closed = data.filter((F.col("slice") == "closed") & (F.col("effective_start_date") < start))
    opened = data.filter(F.col("effective_start_date") >= start)
    return closed.withColumn("action", F.lit("closed")).unionByName(opened.withColumn("action", F.lit("opened")))


def replace_lookup(store: TableStore, table: str, bronze: DataFrame) -> None:
    """Replace a lookup with the rows of its newest full extract, recording that batch."""
    rows = lookup_from_bronze(bronze, table)
    newest = bronze.select(F.max("batch_date")).first()[0]
    store.replace(table, rows, applied=(str(newest),) if newest is not None else ())


def refresh_silver(store: TableStore, bronze: dict[str, DataFrame]) -> list[MergeResult]:
    """Apply all pending batches to the histories and replace the lookups, in :data:`SILVER_ORDER`."""
    results = []
    for table in SILVER_ORDER:
        if table in LOOKUP_TABLES:
            replace_lookup(store, table, bronze[table])
        else:
            results.append(apply_pending(store, table, bronze[table]))
    return results


def silver_tables(store: TableStore, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored silver tables, read back from their committed versions."""
    out = {}
    for table in SILVER_ORDER:
        if table in LOOKUP_TABLES:
            out[table] = store.read(table)
        else:
            out[table] = read_history(store, table, history_source(bronze[table], table).schema)
    return out


def silver_counts(spark: SparkSession, silver: dict[str, DataFrame]) -> DataFrame:
    """Rows, active rows and quarantined rows per silver table (one aggregate pass each)."""
    frames = []
    for table in SILVER_ORDER:
        df = silver[table]
        active = F.count_if(F.col("is_active")) if "is_active" in df.columns else F.lit(None)
        quarantined = F.count_if(F.col("is_quarantined")) if "is_quarantined" in df.columns else F.lit(None)
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("total_rows"),
                active.cast("bigint").alias("active_rows"),
                quarantined.cast("bigint").alias("quarantined_rows"),
            ).select(F.lit(table).alias("table_name"), "total_rows", "active_rows", "quarantined_rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_marts(silver: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """The five gold marts in their default form (expired versions counted)."""
    s = silver
    return {
        "sales_summary": gold.sales_summary(s["orders"], s["order_items"], s["products"], s["categories"]),
        "customer_engagement": gold.customer_engagement(s["customers"], s["orders"], s["order_items"], as_of),
        "product_performance": gold.product_performance(
            s["products"], s["categories"], s["product_suppliers"], s["suppliers"], s["order_items"],
            s["customer_reviews"],
        ),
        "supplier_analysis": gold.supplier_analysis(s["suppliers"], s["product_suppliers"], s["order_items"]),
        "customer_reviews_summary": gold.customer_reviews_summary(s["products"], s["customer_reviews"]),
    }


def refresh_gold(store: TableStore, silver: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """Replace each mart in full; the sales mart is partitioned by ``order_date``."""
    out = {}
    for name, df in build_marts(silver, as_of).items():
        partition_by = ("order_date",) if name == "sales_summary" else ()
        store.replace(name, df, partition_by=partition_by)
        out[name] = store.read(name)
    return out
