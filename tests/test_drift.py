"""Histories compared with their source database, and corrected."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storewright.operators.history import current
from storewright.plans import drift, warehouse
from storewright.sinks.store import TableStore
from storewright.specs import EXTRACT_SCHEMAS, HISTORIES

VERSION = "order_id long, customer_id long, order_date date, total_amount double, updated_at timestamp"
AT = dt.datetime(2025, 3, 1, 5)


def _landed(spark, rows):
    typed = spark.createDataFrame(rows, "order_id long, customer_id long, total_amount double")
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in typed.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in EXTRACT_SCHEMAS["orders"].fields]
    return typed.select(*columns, F.lit("2025-01-05").cast("date").alias("batch_date"))


def _database(spark, rows):
    return spark.createDataFrame([(o, c, None, a, None) for o, c, a in rows], VERSION)


def test_planted_drift_is_found_and_repaired(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = [(i, i % 7, float(i)) for i in range(5000)]
    warehouse.apply_pending(store, "orders", _landed(spark, [*rows, (None, 1, 1.0), (9_000_000, None, 5.0)]))
    there = {o: (c, a) for o, c, a in rows}
    del there[17]
    there |= {40: (5, None), 41: (None, 41.0), 8_000_000: (1, 1.0), 9_000_000: (None, 5.0)}
    source = _database(spark, [(o, c, a) for o, (c, a) in there.items()])
    found = drift.repair_tables(store, {"orders": source}, AT)
    assert sorted(map(tuple, found.collect())) == [
        ("orders", "17", "extra"), ("orders", "40", "changed"), ("orders", "41", "changed"), ("orders", "8000000", "missing"),
    ]
    history = warehouse.read_history(store, "orders", source.schema)
    active = current(history).filter("order_id is not null")
    assert {r.order_id: (r.customer_id, r.total_amount) for r in active.collect()} == there
    assert history.filter("order_id = 17 and not is_active").first().effective_end_date == AT
    assert history.filter("order_id = 40").count() == 2 and history.filter("order_id is null").count() == 1
    assert drift.repair(store, "orders", source, AT + dt.timedelta(1)).isEmpty()


def test_only_differing_ranges_are_read(spark):
    spec = HISTORIES["orders"]
    rows = _database(spark, [(i, 1, 1.0) for i in range(20_000)])
    other = rows.withColumn("total_amount", F.when(F.col("order_id") == 12_345, 2.0).otherwise(F.col("total_amount")))
    assert drift.differing_ranges(rows, rows, spec) == []
    assert drift.differing_ranges(rows, other, spec, parts=16) == [(12_345, 12_345)]
    assert drift.differing_ranges(rows.limit(0), rows.limit(0), spec) == []


def test_ranges_are_joined_across_the_smallest_gaps():
    assert drift.joined_ranges([(1, 2), (3, 4), (10, 11), (100, 101)], 2) == [(1, 11), (100, 101)]
    assert drift.joined_ranges([(1, 2), (3, 4)]) == [(1, 4)]
    assert drift.joined_ranges([]) == []


def test_a_failing_table_stops_no_other(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    warehouse.apply_pending(store, "orders", _landed(spark, [(1, 1, 1.0)]))
    broken = spark.createDataFrame([(1,)], "customer_id long")
    with pytest.raises(ExceptionGroup):
        drift.repair_tables(store, {"customers": broken, "orders": _database(spark, [(1, 1, 2.0)])}, AT)
    assert current(warehouse.read_history(store, "orders", _database(spark, []).schema)).first().total_amount == 2.0
