"""Type-2 history (slowly changing dimension) merge over many batches at once.

The rule, per key and in batch order: a source row whose tracked columns
differ from the key's active version closes that version at the batch time
and opens a new one; a row for a key with no active version opens one; any
other row changes nothing.  By default a NULL on either side is "no
difference" (three-valued ``!=``); ``null_safe=True`` compares with ``<=>``.
Rows whose key is NULL (or partly NULL) never match and each opens a version
that stays active.

Applying N batches one by one would need N joins.  Instead, the merge groups
each key's rows of all pending batches into one short array, ordered by
batch, and runs the rule as a fold (``aggregate``) inside the JVM:

1. The rows are shuffled by key, once for all steps.  ``groupBy(key, batch)``
   keeps one row per key and batch (the in-batch preference order).
2. ``groupBy(key)`` collects at most one element per pending batch, plus the
   currently active version as a seed.  The array length is bounded by the
   number of batches applied in the run, not by the data.
3. The fold keeps the open version and appends it, with its end time, to the
   finished ones when the next version opens.  It runs once for each key.

The result has every version touched by the run: the seed (closed or still
active) and the opened ones.  Closed versions are final and never change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALIDITY = ("effective_start_date", "effective_end_date", "is_active")


@dataclass(frozen=True)
class HistorySpec:
    """How one table keeps its history.

    ``columns`` are the business columns of a version, in output order.
    ``prefer`` orders rows of one key within one batch; the greatest wins
    (NULL lowest).  Remaining columns break any leftover tie.
    ``required`` lists the columns whose NULL flags a version as quarantined;
    empty means the table has no quarantine flag.
    """

    name: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    prefer: tuple[str, ...]
    required: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def output_columns(self) -> tuple[str, ...]:
        flag = ("is_quarantined",) if self.required else ()
        return self.columns + flag + VALIDITY


def key_present(spec: HistorySpec) -> Column:
    """True when every key part is non-NULL."""
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def quarantine_flag(required) -> Column:
    """True when any required column is NULL; an empty string passes."""
    flag = F.lit(False)
    for c in required:
        flag = flag | F.col(c).isNull()
    return flag


def history_schema(spec: HistorySpec, version_schema: T.StructType) -> T.StructType:
    fields = [version_schema[c] for c in spec.columns]
    if spec.required:
        fields.append(T.StructField("is_quarantined", T.BooleanType()))
    fields += [
        T.StructField("effective_start_date", T.TimestampType()),
        T.StructField("effective_end_date", T.TimestampType()),
        T.StructField("is_active", T.BooleanType()),
    ]
    return T.StructType(fields)


def _differs(acc_cur: Column, new: Column, tracked, null_safe: bool) -> Column:
    if null_safe:
        out = F.lit(False)
        for c in tracked:
            out = out | ~acc_cur[c].eqNullSafe(new[c])
        return out
    out = None
    for c in tracked:
        term = acc_cur[c] != new[c]
        out = term if out is None else (out | term)
    return F.coalesce(out, F.lit(False))


def merge_batches(
    source: DataFrame,
    spec: HistorySpec,
    active: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Apply all batches of ``source`` in batch order to the active versions.

    ``source`` holds version columns (typed as in the history) and ``at`` (the
    batch's apply time, which tells batches apart), plus ``_raw``, a struct of
    the row as landed, used to drop exact repeats of NULL-key rows.
    ``active`` holds active versions of keys in history form (NULL keys allowed
    and passed through).  Returns the history columns plus ``_seed`` (the row
    was active before this run) for every version this run produced or kept
    active: seeds that stayed active, seeds now closed, and opened versions.
    """
    cols = list(spec.columns)
    keys = list(spec.keys)
    present = key_present(spec)

    # NULL-key rows: exact repeats within one batch count once; each opens a
    # version that never closes.
    null_keyed = (
        source.filter(~present)
        .dropDuplicates(["at", "_raw"])
        .select(
            *cols,
            F.col("at").alias("effective_start_date"),
            F.lit(None).cast("timestamp").alias("effective_end_date"),
            F.lit(True).alias("is_active"),
            F.lit(False).alias("_seed"),
        )
    )

    # All rows of a key are brought together once, as plain narrow rows; picking,
    # collecting and folding them needs no further shuffle.
    rows = source.filter(present).select(
        *cols, F.col("at").alias("b"), F.lit(False).alias("seed"), F.col("at").alias("start")
    )
    passthrough = None
    if active is not None:
        seeds = active.filter(present).select(
            *cols, F.lit(None).cast("timestamp").alias("b"), F.lit(True).alias("seed"), F.col("effective_start_date").alias("start")
        )
        rows = seeds.unionByName(rows)
        passthrough = active.filter(~present).select(
            *cols, *VALIDITY, F.lit(True).alias("_seed")
        )

    # One row per key and batch: greatest by the preference order, then by
    # the remaining columns so the pick is deterministic.
    rest = [c for c in cols if c not in (*spec.prefer, *keys)]
    elements = (
        rows.repartition(*keys)
        .groupBy(*keys, "b", "seed", "start")
        .agg(F.max(F.struct(*spec.prefer, *rest)).alias("m"))
        .select(*keys, F.struct(
            "b", "seed", "start", F.struct(*[(F.col(c) if c in keys else F.col("m")[c]).alias(c) for c in cols]).alias("v")
        ).alias("e"))
    )

    element = elements.schema["e"].dataType
    version = T.StructType([*element.fields, T.StructField("end", T.TimestampType())])
    init = F.struct(F.lit(None).cast(element).alias("open"), F.array().cast(T.ArrayType(version)).alias("done"))

    def ended(x: Column, end: Column) -> Column:
        return F.array(F.struct(*[x[f.name].alias(f.name) for f in element.fields], end.cast("timestamp").alias("end")))

    def step(acc: Column, x: Column) -> Column:
        first = acc["open"].isNull()
        opens = first | _differs(acc["open"]["v"], x["v"], spec.tracked, null_safe)
        return F.struct(
            F.when(opens, x).otherwise(acc["open"]).alias("open"),
            F.when(opens & ~first, F.concat(acc["done"], ended(acc["open"], x["start"]))).otherwise(acc["done"]).alias("done"),
        )

    grouped = elements.groupBy(*keys).agg(F.collect_list("e").alias("xs"))
    folded = F.aggregate(F.array_sort("xs"), init, step, lambda acc: F.concat(acc["done"], ended(acc["open"], F.lit(None))))
    versions = grouped.select(F.inline(folded)).select(
        "v", F.col("seed").alias("_seed"), F.col("start").alias("effective_start_date"), F.col("end").alias("effective_end_date")
    ).select(
        *[F.col("v")[c].alias(c) for c in cols],
        "effective_start_date",
        "effective_end_date",
        F.col("effective_end_date").isNull().alias("is_active"),
        "_seed",
    )

    out = versions.unionByName(null_keyed)
    if passthrough is not None:
        out = out.unionByName(passthrough)
    if spec.required:
        out = out.withColumn("is_quarantined", quarantine_flag(spec.required))
    return out.select(*spec.output_columns, "_seed")


def build_history(source: DataFrame, spec: HistorySpec, null_safe: bool = False) -> DataFrame:
    """History after applying every batch of ``source`` in order to an empty table."""
    return merge_batches(source, spec, None, null_safe).drop("_seed")


def valid_at(history: DataFrame, instant) -> DataFrame:
    """Versions valid at ``instant``: started at or before it, not ended by it."""
    t = instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp")
    return history.filter(
        (F.col("effective_start_date") <= t)
        & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > t))
    )


def current(history: DataFrame) -> DataFrame:
    """Active versions only."""
    return history.filter(F.col("is_active"))
