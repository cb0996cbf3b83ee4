"""Find where a history no longer matches the database that it follows, and correct it.

Rows can get lost on the way, be deleted at the source, or change without a new
change time.  Both sides are compared by checksums of key ranges; where few
ranges differ, these are cut into smaller ones.  Only rows in ranges that differ
are then read and compared one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewright.operators.history import HistorySpec, history_schema, key_present, quarantine_flag
from storewright.sinks.store import TableStore
from storewright.specs import HISTORIES

#: Parts that a range is cut into, and how many differing ones are cut further.
PARTS, FEW = 1024, 32
#: Ranges that one filter names; beyond that, neighbours are joined.
FILTERED = 64

Range = tuple[int, int]


def _within(key: str, ranges: list[Range]) -> Column:
    found = F.lit(False)
    for low, high in ranges:
        found = found | F.col(key).between(low, high)
    return found


def joined_ranges(ranges: list[Range], most: int = FILTERED) -> list[Range]:
    """At most ``most`` ranges that cover ``ranges``, with the widest gaps between them left out."""
    ranges = sorted(ranges)
    gaps = sorted(((b[0] - a[1], i) for i, (a, b) in enumerate(zip(ranges, ranges[1:]), 1)), reverse=True)
    starts = [0, *sorted(i for gap, i in gaps[: most - 1] if gap > 1), len(ranges)]
    return [(ranges[a][0], ranges[b - 1][1]) for a, b in zip(starts, starts[1:])] if ranges else []


def _checksums(rows: DataFrame, spec: HistorySpec, key: str, low: int, width: int, name: str) -> DataFrame:
    """Number of rows and a checksum for each range of ``width`` keys."""
    part = F.expr(f"(cast({key} as decimal(20, 0)) - {low}BD) div {width}BD").alias("part")
    # A hash skips NULLs, so it also takes in which columns are NULL.
    columns = [*spec.keys, *spec.tracked, *[F.col(c).isNull() for c in spec.tracked]]
    return rows.groupBy(part).agg(F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("sum")).alias(name))


def differing_ranges(active: DataFrame, source: DataFrame, spec: HistorySpec, parts: int = PARTS) -> list[Range]:
    """Ranges of the last key column outside which both sides hold the same keys and tracked values."""
    key = spec.keys[-1]
    sides = [df.filter(key_present(spec)) for df in (active, source)]
    low, high = sides[0].select(key).union(sides[1].select(key)).agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    ranges, width = [(low, high)], high - low + 1
    while width > 1:
        width = -(-width // parts)
        had, has = (_checksums(df.filter(_within(key, ranges)), spec, key, low, width, n) for df, n in zip(sides, ("had", "has")))
        differ = had.join(has, "part", "full").filter(~F.col("had").eqNullSafe(F.col("has"))).select("part").collect()
        ranges = joined_ranges([(low + r.part * width, low + (r.part + 1) * width - 1) for r in differ])
        if not differ or len(differ) > FEW:
            break
    return [(max(a, low), min(b, high)) for a, b in ranges]


def find_drift(active: DataFrame, source: DataFrame, spec: HistorySpec, parts: int = PARTS) -> DataFrame:
    """The keys at which active versions and database differ, with ``drift``.

    It is ``missing`` if the key has no active version, ``extra`` if the
    database lacks it, and ``changed`` if a tracked column differs, NULL being
    a value like others.  Both sides have each key once; rows whose key is NULL
    take no part.
    """
    keys, ranges = list(spec.keys), differing_ranges(active, source, spec, parts)
    here = key_present(spec) & _within(keys[-1], ranges)
    had, has = (df.filter(here).select(*keys, F.struct(*spec.tracked).alias(n)) for df, n in ((active, "had"), (source, "has")))
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col("had")[c].eqNullSafe(F.col("has")[c])
    drift = F.when(F.col("had").isNull(), "missing").when(F.col("has").isNull(), "extra").when(~same, "changed")
    return had.join(has, keys, "full").select(*keys, drift.alias("drift")).filter("drift is not null")


def repair(store: TableStore, table: str, source: DataFrame, at: dt.datetime) -> DataFrame:
    """Make the active versions of a stored history equal to ``source``; returns the drift there was.

    ``source`` has the version columns of the history, one row for each key.
    Missing keys get a version that starts ``at`` that time, changed ones a new
    version, and the versions of deleted keys end.  The repair counts as a batch
    applied ``at`` its time, which must be later than all earlier ones.  If an
    older batch turns up later, the keys in it are built anew from landed
    batches, and the next repair finds what they lack.
    """
    spec = HISTORIES[table]
    time = f"{at:%Y-%m-%d %H:%M:%S}"
    if time <= max(store.applied(table), default=""):
        raise ValueError(f"{table}: a batch of {time} or later was applied already")
    schema = history_schema(spec, source.schema)
    active, _, _ = store.history_slices(table, schema)
    store.replace(f"{table}_drift", find_drift(active, source, spec))
    drift = store.read(f"{table}_drift")
    if drift.isEmpty():
        return drift

    keys, start = list(spec.keys), F.lit(time).cast("timestamp")
    ended = active.join(drift.filter("drift != 'missing'"), keys, "left_semi")
    ended = ended.withColumns({"effective_end_date": start, "is_active": F.lit(False)})
    opened = source.join(drift.filter("drift != 'extra'"), keys, "left_semi").withColumns(
        {"effective_start_date": start, "effective_end_date": F.lit(None).cast("timestamp"), "is_active": F.lit(True)}
    )
    if spec.required:
        opened = opened.withColumn("is_quarantined", quarantine_flag(spec.required))
    kept = active.join(drift, keys, "left_anti").select(schema.names).unionByName(opened.select(schema.names))
    store.commit_history_run(table, ended.select(schema.names).unionByName(kept), (time,), spec.partition_by, spec.cluster_by)
    left = differing_ranges(store.history_slices(table, schema)[0], source, spec)
    if left:
        raise RuntimeError(f"{table} still differs from its source in key ranges {left[:3]}")
    return drift


def side_by_side(steps: dict[str, Callable[[], DataFrame]]) -> tuple[dict[str, DataFrame], dict[str, Exception]]:
    """Run independent steps at the same time; returns the results and the failures by name."""
    done, failed = {}, {}
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        for name, future in {name: pool.submit(step) for name, step in steps.items()}.items():
            try:
                done[name] = future.result()
            except Exception as e:  # noted and returned, so that the other steps go on
                failed[name] = e
    return done, failed


def repair_tables(store: TableStore, sources: dict[str, DataFrame], at: dt.datetime) -> DataFrame:
    """Repair several histories at the same time; ``table_name``, ``row_key`` and ``drift`` of each key that differed.

    A table that fails stops no other; the failures are raised together at the end.
    """
    done, failed = side_by_side({t: lambda t=t: repair(store, t, sources[t], at) for t in sources})
    if failed:
        raise ExceptionGroup("histories that could not be repaired", [*failed.values()])
    out = store.spark.createDataFrame([], "table_name string, row_key string, drift string")
    for table, drift in done.items():
        key = F.concat_ws(":", *[F.col(k).cast("string") for k in HISTORIES[table].keys])
        out = out.unionByName(drift.select(F.lit(table).alias("table_name"), key.alias("row_key"), "drift"))
    return out
