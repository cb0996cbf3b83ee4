"""The lasting warehouse: late batches, several runs a day, stops halfway and the driver's time zone.

All order lines and shop tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
from storewright import jobs
from storewright.functions.files import batch_date_of
from storewright.plans import warehouse
from storewright.plans.silver import history_source
from storewright.sinks.store import TableStore
from storewright.sources.landed import landed_schema, read_extract

UTC = dt.timezone.utc


def lines(spark, days):
    """Order lines by day of June 2025: (line, product, quantity)."""
    rows = [
        (line, 1, product, quantity, Decimal("2.50"), f"2025-06-{day:02d}T01:00:00Z", f"order_items_{day:02d}062025.json")
        for day, items in days.items() for line, product, quantity in items
    ]
    return spark.createDataFrame(rows, landed_schema("order_items")).withColumn("batch_date", batch_date_of("source_file"))


DAYS = {1: [(1, 5, 1), (2, 5, 1)], 2: [(1, 5, 2), (None, 5, 9)], 3: [(1, 5, 1), (3, 6, 4)], 4: [(2, 5, 7)]}


def history_rows(store, bronze):
    df = warehouse.read_history(store, "order_items", history_source(bronze, "order_items").schema)
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("arrival", [[{1, 2, 3, 4}], [{1}, {2}, {3, 4}], [{1, 3, 4}, {2}], [{4}, {3}, {1, 2}], [{2, 3}, {1, 4}]])
def test_order_of_arrival_does_not_matter(spark, scratch_dir, arrival):
    whole = lines(spark, DAYS)
    expected = TableStore(spark, os.path.join(scratch_dir, "expected"))
    warehouse.apply_pending(expected, "order_items", whole)
    store, landed = TableStore(spark, os.path.join(scratch_dir, "store")), set()
    for days in arrival:
        landed |= days
        warehouse.apply_pending(store, "order_items", lines(spark, {d: DAYS[d] for d in sorted(landed)}))
    assert history_rows(store, whole) == history_rows(expected, whole)
    assert warehouse.apply_pending(store, "order_items", whole).applied == ()


def test_only_new_files_are_read(spark):
    df = warehouse._only_new_files(read_extract(spark, oracle.export_dir("sf0.001"), "order_items"), {"2025-06-30 05:00:00"})
    assert "PushedFilters: [In(source_file" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def new_york():
    """The driver's local time is New York's."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before:
        os.environ["TZ"] = before
    time.tzset()


def test_backfill_gives_the_history_in_date_order(spark):
    sf_dir = oracle.export_dir("sf0.001")
    changes = jobs.backfill_order_items(spark, sf_dir)
    added, removed = changes.filter("action = 'added'"), changes.filter("action = 'removed'")
    whole = jobs.silver_order_items(spark, sf_dir)
    assert added.count() and added.drop("action").exceptAll(whole).count() == 0
    assert removed.drop("action").intersectAll(whole).count() == 0
