"""Forecast each product's daily units from its own level of sales and the pattern of the week.

A product's level is its units over what the shop sold on the same days, so a
sale on which everything went up doesn't raise it.  Recent days count more; how
much more is tried out on the last weeks that may be learnt from.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.operators.history import current
from storewright.sinks.store import TableStore

#: After so many days a sale counts half; with the last one nearly all days count alike.
HALF_LIVES = (14, 28, 56, 112, 10_000)
#: Days that are learnt from, and those of them on which half-lives are tried out.
LEARNT, TRIED = 364, 28
LEVELS, WEEK = "sales_levels", "sales_week"


def daily_units(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold of each product on each order date, by active versions; lines without a quantity are skipped."""
    placed = current(orders).filter("order_id is not null and order_date is not null").select("order_id", "order_date").distinct()
    lines = current(items).filter("product_id is not null and quantity is not null").select("order_id", "product_id", "quantity")
    return lines.join(placed, "order_id").groupBy("product_id", "order_date").agg(F.sum("quantity").cast("long").alias("units"))


@dataclass(frozen=True)
class _Shop:
    """What the whole shop sold: by half-life the sum of its weighted days, and each weekday (0 is Monday) against a mean day."""

    days: tuple[float, ...]
    week: tuple[float, ...]


def _weight(age: int, half_life: int) -> float:
    return 0.5 ** (age / half_life)


def _shop(totals: dict[dt.date, int], until: dt.date) -> _Shop:
    learnt = [d for d in totals if d <= until]
    dates = [until - dt.timedelta(n) for n in range((until - min(learnt)).days + 1)] if learnt else []
    mean = sum(totals[d] for d in learnt) / max(1, len(dates))
    if mean <= 0:
        return _Shop((0.0,) * len(HALF_LIVES), (1.0,) * 7)
    share = {d: totals.get(d, 0) / mean for d in dates}
    week = tuple(median([s for d, s in share.items() if d.weekday() == w] or [1.0]) for w in range(7))
    return _Shop(tuple(sum(s * _weight((until - d).days, h) for d, s in share.items()) for h in HALF_LIVES), week)


def _levels(units: DataFrame, shop: _Shop, until: dt.date) -> DataFrame:
    """The level of each product for each half-life, never below 0."""
    age = F.date_diff(F.lit(until), "order_date")
    sums = [F.sum(F.col("units") * F.pow(F.lit(0.5), age / F.lit(h))) for h in HALF_LIVES]
    levels = [F.greatest(s / F.lit(n), F.lit(0.0)) if n > 0 else F.lit(0.0) for s, n in zip(sums, shop.days)]
    return units.filter(F.col("order_date") <= F.lit(until)).groupBy("product_id").agg(F.array(*levels).alias("levels"))


def _best_half_life(units: DataFrame, totals: dict[dt.date, int], until: dt.date) -> int:
    """The place of the half-life whose forecasts of the last learnt days have the smallest squared error."""
    before = until - dt.timedelta(TRIED)
    shop = _shop(totals, before)
    week = F.element_at(F.array(*map(F.lit, shop.week)), F.weekday("order_date") + 1)
    sold = units.filter((F.col("order_date") > F.lit(before)) & (F.col("order_date") <= F.lit(until)))
    sold = sold.groupBy("product_id").agg(F.sum(F.col("units") * week).alias("sold"))
    # (level * week - units)^2 over all days, without the part that is the same for all half-lives; so days without sales need no rows.
    squares = sum(shop.week[(before + dt.timedelta(n)).weekday()] ** 2 for n in range(1, TRIED + 1))
    level, known = (lambda i: F.col("levels")[i]), F.coalesce("sold", F.lit(0.0))
    errors = [F.sum(level(i) * level(i) * squares - 2 * level(i) * known).alias(f"e{i}") for i in range(len(HALF_LIVES))]
    found = _levels(units, shop, before).join(sold, "product_id", "left").agg(*errors).first()
    return min(range(len(HALF_LIVES)), key=lambda i: (found[i] or 0.0, -i))


def train(store: TableStore, units: DataFrame, until: dt.date) -> None:
    """Learn from the units of the days up to ``until`` and store the model, one row for each product and weekday."""
    units = units.filter((F.col("order_date") <= F.lit(until)) & (F.col("order_date") > F.date_sub(F.lit(until), LEARNT)))
    totals = {r.order_date: r.units for r in units.groupBy("order_date").agg(F.sum("units").alias("units")).collect()}  # at most LEARNT days
    best, shop = _best_half_life(units, totals, until), _shop(totals, until)
    week = store.spark.createDataFrame(list(enumerate(shop.week)), "weekday int, share double")
    store.replace(WEEK, week, applied=(str(until),))
    levels = _levels(units, shop, until).select("product_id", F.col("levels")[best].alias("level"))
    store.replace(LEVELS, levels, applied=(str(until),))


def is_trained(store: TableStore, until: dt.date) -> bool:
    """Whether the stored model is the one that has learnt up to ``until``."""
    last = [store.last_commit(t) for t in (WEEK, LEVELS)]
    return all(commit is not None and commit.applied == (str(until),) for commit in last)


def forecast(store: TableStore, products: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``forecast_units`` of every row of ``products`` for each day, by the stored model; 0 for products never sold."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date")
    rows = products.select("product_id").join(store.read(LEVELS), "product_id", "left").select("product_id", "level", days)
    rows = rows.withColumn("weekday", F.weekday("forecast_date")).join(F.broadcast(store.read(WEEK)), "weekday")  # seven rows
    return rows.select("product_id", "forecast_date", F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias("forecast_units"))


def with_sold(forecasts: DataFrame, units: DataFrame) -> DataFrame:
    """``forecasts`` beside the units that were sold on the same day."""
    sold = units.select("product_id", F.col("order_date").alias("forecast_date"), F.col("units").alias("units_sold"))
    return forecasts.join(sold, ["product_id", "forecast_date"], "left").fillna(0, ["units_sold"])
