"""Runs that are stopped halfway and started again in the same folder."""

from __future__ import annotations

import pytest

import oracle
from storewright import jobs
from storewright.plans import warehouse
from storewright.sinks.store import TableStore

RUNS = jobs.CONTINUED_RUNS[:2]


class Stopped(Exception):
    pass


def _stop(*args, **options):
    raise Stopped


def test_continued_runs_are_the_same_after_a_stop(spark, scratch_dir, monkeypatch):
    root = oracle.export_dir("sf0.001")
    work = f"{scratch_dir}/stopped"
    with monkeypatch.context() as m:  # all batches of the first run are applied by then, but its marts are missing
        m.setattr(warehouse, "refresh_gold", _stop)
        with pytest.raises(Stopped):
            jobs.continued_daily_runs(spark, root, RUNS, work)
    resumed = jobs.continued_daily_runs(spark, root, RUNS, work).collect()
    assert sorted(resumed) == sorted(jobs.continued_daily_runs(spark, root, RUNS).collect())
    with monkeypatch.context() as m:  # finished runs aren't repeated
        m.setattr(warehouse, "apply_pending", _stop)
        assert sorted(jobs.continued_daily_runs(spark, root, RUNS, work).collect()) == sorted(resumed)


def test_silver_refresh_goes_on_after_a_stop(spark, scratch_dir, monkeypatch):
    root, apply = oracle.export_dir("sf0.001"), warehouse.apply_pending
    with monkeypatch.context() as m:
        m.setattr(warehouse, "apply_pending", lambda store, table, bronze: _stop() if table == "order_items" else apply(store, table, bronze))
        with pytest.raises(Stopped):
            jobs.refresh_silver(spark, root, scratch_dir)
    store = TableStore(spark, scratch_dir)
    before = store.last_commit("orders")
    resumed = jobs.refresh_silver(spark, root, scratch_dir).collect()
    assert store.last_commit("orders") == before
    assert sorted(resumed, key=str) == sorted(jobs.refresh_silver(spark, root).collect(), key=str)
