"""File names are cut from paths cheaply: a pattern search on each row's path took longer than reading the row."""

from __future__ import annotations

import datetime as dt

from storewright.sinks.clustered import write_clustered
from storewright.sinks.store import TableStore


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_index_of_a_clustered_table_searches_no_paths(spark, scratch_dir, monkeypatch):
    written, replace = [], TableStore.replace
    monkeypatch.setattr(TableStore, "replace", lambda self, table, df, **layout: written.append(df) or replace(self, table, df, **layout))
    rows = spark.range(100).selectExpr("id as a", "id % 7 as b")
    rows.write.parquet(f"{scratch_dir}/rows")
    found = write_clustered(TableStore(spark, scratch_dir), "t", spark.read.parquet(f"{scratch_dir}/rows"), "a", "b", 4).collect()
    assert "regexp" not in plan(written[0])
    assert sum(r.row_count for r in found) == 100 and all(r.file_name.startswith("stripe=") for r in found)
