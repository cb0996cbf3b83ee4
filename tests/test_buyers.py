"""Distinct buyers from stored daily bitmaps, against sets of the same sale lines."""

from __future__ import annotations

import datetime as dt
import random

import oracle
from storewright import jobs
from storewright.plans import buyers

DAY = dt.date(2025, 3, 1)


def sets_of(lines, category, first, last):
    return {c for d, g, c in lines if g == category and c is not None and first <= d <= last}


def made_up_lines():
    """Ids on both sides of each bitmap's ends, lines without a customer, and a gap of 40 days."""
    rng = random.Random(6)
    ids = [None, 0, -1, 1, 32768, 32769, 2**40, *range(100, 130)]
    return [(DAY + dt.timedelta(days=rng.choice([*range(12), *range(52, 60)])), rng.randrange(3), rng.choice(ids)) for _ in range(400)]


def test_any_range_of_days(spark):
    lines = made_up_lines()
    daily = buyers.daily_buyers(spark.createDataFrame([*lines, (None, 7, 1)], "order_date date, category_id long, customer_id long"))
    for first, last in [(0, 0), (3, 9), (0, 70), (11, 51)]:
        first, last = DAY + dt.timedelta(days=first), DAY + dt.timedelta(days=last)
        found = {r["category_id"]: r["buyers"] for r in buyers.buyers_between(daily, first, last).collect()}
        listed = {g for d, g, _ in lines if first <= d <= last}
        assert found == {g: len(sets_of(lines, g, first, last)) for g in listed}


def expected(lines):
    latest, back = max(d for d, _, _ in lines), dt.timedelta(days=1)
    days = {(d + i * back, g) for d, g, _ in lines for i in range(28) if d + i * back <= latest}
    return {(d, g, *[len(sets_of(lines, g, d - (n - 1) * back, d)) for n in buyers.WINDOWS]) for d, g in days}


def test_rolling_buyers(spark):
    lines = made_up_lines()
    daily = buyers.daily_buyers(spark.createDataFrame(lines, "order_date date, category_id long, customer_id long"))
    found = [tuple(r) for r in buyers.rolling_buyers(daily).collect()]
    assert len(found) == len({*found}) and {*found} == expected(lines)
    assert buyers.rolling_buyers(daily.limit(0)).count() == 0


def test_rolling_buyers_of_an_export(spark):
    folder = oracle.export_dir("odd")
    lines = jobs._sale_lines(jobs._silver(spark, folder), current_only=True).filter("order_date is not null")
    lines = [tuple(r) for r in lines.select("order_date", "category_id", "customer_id").distinct().collect()]
    days = sorted({d for d, _, _ in lines})[-40:]
    recent = {r for r in expected([r for r in lines if r[0] >= days[0]]) if r[0] >= days[0] + dt.timedelta(days=27)}
    found = {tuple(r) for r in jobs.rolling_category_buyers(spark, folder).collect() if r["day"] >= days[0] + dt.timedelta(days=27)}
    assert recent and found == recent


def test_no_parts_of_bitmaps_are_sent(spark):
    lines = spark.createDataFrame([(dt.date(2025, 1, 1), 1, 7)], "order_date date, category_id long, customer_id long")
    plan = buyers.daily_buyers(lines)._jdf.queryExecution().executedPlan().toString()
    assert "partial_bitmap_construct_agg" in plan.split("Exchange")[0]
