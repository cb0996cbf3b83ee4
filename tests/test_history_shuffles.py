"""A history merge shuffles its rows once, and small batches leave the stored versions where they are."""

from __future__ import annotations

import re

import pytest

from storewright.operators.history import build_history
from storewright.plans import warehouse
from storewright.plans.silver import history_source
from storewright.session import use_utc
from storewright.sinks.store import TableStore
from storewright.sources.landed import landed_schema
from storewright.specs import HISTORIES


def landed(spark, days):
    rows = [(line, 1, 5, day * (line or 1), None, None, f"order_items_{day:02d}062025.json") for day in days for line in (1, 2, day + 2, None)]
    df = spark.createDataFrame(rows, landed_schema("order_items"))
    return df.withColumn("batch_date", warehouse.F.to_date(warehouse.F.substring("source_file", 13, 8), "ddMMyyyy"))


def test_rows_with_a_key_are_shuffled_once(spark):
    history = build_history(history_source(landed(spark, (1, 2)), "order_items"), HISTORIES["order_items"])
    plan = history.filter("order_item_id is not null")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_item_id") == 1
    assert sorted(r.quantity for r in history.filter("is_active").collect() if r.order_item_id) == [2, 3, 4, 8]


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_large_and_small_batches_give_the_same_history(spark, scratch_dir, monkeypatch, few):
    monkeypatch.setattr(warehouse, "FEW_ROWS", few)
    store, whole = TableStore(spark, scratch_dir), landed(spark, (1, 2, 3))
    for days in ((1,), (1, 3), (1, 2, 3)):  # the last one is late
        warehouse.apply_pending(store, "order_items", landed(spark, days))
    source = history_source(whole, "order_items")
    found, expected = warehouse.read_history(store, "order_items", source.schema), build_history(source, HISTORIES["order_items"])
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_shuffles_have_more_parts_than_the_session_has_partitions(spark):
    use_utc(spark)
    history = build_history(history_source(landed(spark, (1, 2)), "order_items"), HISTORIES["order_items"])
    plan = history.groupBy("order_id").count()._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(order\w*#\d+L?, (\d+)\)", plan)]
    assert len(parts) == 2 and min(parts) > 8 == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_of_a_key_are_sorted_once(spark):
    use_utc(spark)
    history = build_history(history_source(landed(spark, (1, 2)), "order_items"), HISTORIES["order_items"])
    keyed = history.filter("order_item_id is not null")
    keyed.collect()
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "ObjectHashAggregate" not in plan.split("Initial Plan")[0]
