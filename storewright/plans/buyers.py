"""Exact distinct buyers per category for any range of days, from stored daily bitmaps.

Distinct counts of single days can't be added up, but bitmaps of their buyers
can be merged.  A day's buyers in a category are kept as one bitmap for each
block of 32,768 customer ids, so a range of days is answered by merging a few
small rows; no order or order line is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOWS = (1, 7, 28)
DAILY_BUYERS = "day date, category_id long, block long, buyers binary"
#: Bitmaps that a task sorts: 4 KB each, however little of the disk they take.
TASK_BITMAPS = 1 << 14


def daily_buyers(lines: DataFrame) -> DataFrame:
    """The bitmaps of each day and category; ``lines`` are joined sale lines.

    Lines without a day are left out.  A line without a customer makes its day
    and category known, but adds no buyer.  Customers are sent to their bitmap,
    so it is made in one place, and no parts of it are held or sent.
    """
    block = F.coalesce(F.bitmap_bucket_number("customer_id"), F.lit(0).cast("long"))
    key = ["day", "category_id", "block"]
    sold = lines.filter("order_date is not null").select(F.col("order_date").alias("day"), "category_id", block.alias("block"), "customer_id")
    return sold.repartition(*key).groupBy(*key).agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("buyers"))


def buyers_between(daily: DataFrame, first, last) -> DataFrame:
    """Each category's distinct buyers from ``first`` to ``last``, both included."""
    inside = daily.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = inside.groupBy("category_id", "block").agg(F.bitmap_or_agg("buyers").alias("buyers"))
    return merged.groupBy("category_id").agg(F.sum(F.bitmap_count("buyers")).alias("buyers"))


def rolling_buyers(daily: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Each category's distinct buyers over the last days, for every day up to the latest one in ``daily``.

    ``windows`` are lengths in days, their last day included.  A day is listed
    for a category that sold something in the longest window.
    """
    key = ["category_id", "block"]
    latest = daily.agg(F.max("day").alias("latest"))  # one row
    days = F.sequence("day", F.least("latest", F.date_add("day", max(windows) - 1)))
    listed = daily.join(F.broadcast(latest)).select(F.explode(days).alias("day"), *key).distinct()
    in_order = Window.partitionBy(*key).orderBy(F.unix_date("day"))
    counts = [
        F.bitmap_count(F.bitmap_or_agg("buyers").over(in_order.rangeBetween(1 - n, 0))).alias(f"buyers_{n}d") for n in windows
    ]
    tasks = max(daily.sparkSession.sparkContext.defaultParallelism, -(-daily.count() // TASK_BITMAPS))
    rows = daily.select("day", *key, "buyers").unionByName(listed, allowMissingColumns=True).repartition(tasks, *key)
    found = rows.select("day", *key, *counts)  # a day with buyers is there twice, with the same counts
    found = found.groupBy("day", *key).agg(*[F.max(f"buyers_{n}d").alias(f"buyers_{n}d") for n in windows])
    return found.groupBy("day", "category_id").agg(*[F.sum(f"buyers_{n}d").alias(f"buyers_{n}d") for n in windows])
