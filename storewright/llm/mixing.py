"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.llm.storage import free_name, stored


@F.pandas_udf(T.StructType().add("first", T.LongType()).add("cumulative", T.ArrayType(T.DoubleType())))
def poisson_table(rate: pd.Series) -> pd.DataFrame:
    """Cumulative Poisson probabilities for each rate, from the count ``first`` on.

    Counts outside twelve standard deviations have no double-precision weight.
    """
    firsts, tables = [], []
    for r in rate:
        spread = 12 * math.sqrt(r) + 24
        first = max(0, int(r - spread))
        counts = np.arange(first, int(r + spread) + 1)
        logs = counts * math.log(r) - r - np.array([math.lgamma(k + 1) for k in counts]) if r > 0 else np.where(counts, -np.inf, 0.0)
        weights = np.exp(logs)
        firsts.append(first)
        tables.append(np.cumsum(weights) / weights.sum())
    return pd.DataFrame({"first": firsts, "cumulative": tables})


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """How often each source is repeated on average so that the mix has the target weights.

    Sizes are characters plus one for each document.  ``weights`` gives shares by source (others
    get none); without it, shares follow the sources' sizes to the power of
    ``exponent``, which raises small sources.  The mix is as large as ``docs``.
    Returns ``source``, ``size``, ``weight``, ``rate``; null is a source too.
    """
    size = F.length(F.coalesce(F.col("text"), F.lit(""))) + 1
    sizes = stored(docs.groupBy("source").agg(F.sum(size).cast("double").alias("size")), "source-sizes")
    if weights is None:
        share = F.pow("size", F.lit(exponent))
    else:
        given = docs.sparkSession.createDataFrame([*weights.items()], "name string, share double")
        sizes = sizes.join(given, sizes.source.eqNullSafe(given.name), "left").drop("name")
        share = F.coalesce("share", F.lit(0.0))
    sizes = sizes.withColumn("weight", share)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    target = F.col("weight") / F.lit(total["weight"])
    return sizes.select(
        "source", "size", target.alias("weight"), (target * F.lit(total["size"]) / F.col("size")).alias("rate")
    )


def mix(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, seed: int = 17) -> DataFrame:
    """Repeat each document a Poisson number of times and shuffle all copies globally.

    The number of copies inverts the Poisson distribution with the source's
    mean repetition rate at a uniform number hashed from ``seed`` and
    ``doc_id``, so it depends on nothing but the document and the rates, and a
    task that runs again gives the same copies.  Returns the columns of
    ``docs`` with ``copy`` (from 1) and ``shuffle_key``, the random order of
    the copies, by which each output partition is sorted; underscores are added
    to these names if ``docs`` has them.  Rows with the same id get the same
    number of copies, and so do rows without an id that have the same text.  Null sources are one source, and null texts count as
    empty.
    """
    rates = repetition_rates(docs, weights, exponent).select(
        F.col("source").alias("rate_source"), poisson_table("rate").alias("poisson")
    )
    rates = stored(rates, "repetition-rates")
    copy, key = free_name(docs.columns, "copy"), free_name(docs.columns, "shuffle_key")
    rows = docs.select(F.struct("*").alias("row"))
    known_by = ["row.doc_id", F.when(F.col("row.doc_id").isNull(), F.col("row.text"))]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *known_by), 11) * F.lit(2.0**-53)
    drawn = rows.join(rates, F.col("row.source").eqNullSafe(F.col("rate_source"))).withColumn("uniform", uniform)
    times = F.col("poisson.first") + F.size(F.filter("poisson.cumulative", lambda p: p <= F.col("uniform")))
    copies = (
        drawn.select("row", times.alias("times"))
        .filter("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy_number"))
        .withColumn("order_key", F.xxhash64(F.lit(seed + 1), *known_by, "copy_number"))
    )
    shuffled = copies.repartition("order_key").sortWithinPartitions("order_key")
    return shuffled.select("row.*", F.col("copy_number").alias(copy), F.col("order_key").alias(key))
