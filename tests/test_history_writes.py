"""Each write of a history evaluates the merge once, and a backfill's changes count repeated versions."""

from __future__ import annotations

import datetime as dt

from storewright import jobs
from storewright.plans import warehouse
from storewright.sinks.store import TableStore
from storewright.sources.landed import landed_schema


def test_one_evaluation_has_closed_and_active_versions(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(TableStore, "commit_history_run", lambda self, table, versions, *args, **layout: written.append(versions))
    rows = [(1, 1, 5, n, None, None, f"order_items_0{n}062025.json") for n in (1, 2)]
    landed = spark.createDataFrame(rows, landed_schema("order_items")).withColumn("at", warehouse.F.to_timestamp(warehouse.F.concat(
        warehouse.F.lit("2025-06-0"), warehouse.F.col("quantity").cast("string"))))
    warehouse.apply_pending(TableStore(spark, scratch_dir), "order_items", landed)
    assert sorted((r.quantity, r.is_active) for r in written[0].collect()) == [(1, False), (2, True)]
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1


def test_changed_rows_keep_the_number_of_repeats(spark):
    day = dt.date(2025, 6, 1)
    frame = lambda rows: spark.createDataFrame(rows, "id long, day date")
    before = frame([(1, day), (1, day), (1, day), (2, None), (3, day), (4, None)])
    after = frame([(1, day), (2, None), (2, None), (4, None), (5, None)])
    found = sorted((r.action, r.id, r.day) for r in jobs._changed_rows(before, after).collect())
    assert found == [("added", 2, None), ("added", 5, None), ("removed", 1, day), ("removed", 1, day), ("removed", 3, day)]
