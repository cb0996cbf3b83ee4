"""Tables clustered by two keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from storewright.sinks.clustered import files_with, look_up, write_clustered
from storewright.sinks.store import TableStore

SCHEMA = "line long, order_id long, product_id long"


def _lines(spark):
    """Lines of which a third has one product, a few lack a key, and some are there twice."""
    rows = spark.range(12_000).selectExpr(
        "id div 2 as line",
        "if(id % 401 = 0, null, id div 6) as order_id",
        "case when id % 3 = 0 then 17 when id % 307 = 0 then null else (id * 7919) % 500 end as product_id",
    )
    return rows.select("line", "order_id", "product_id")


def test_lookups_by_either_key_open_few_files(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    _lines(spark).write.parquet(f"{scratch_dir}/lines")
    lines = spark.read.parquet(f"{scratch_dir}/lines")
    index = write_clustered(store, "lines", lines, "order_id", "product_id").collect()
    assert len(index) >= 64 and sum(r.row_count for r in index) == 12_000
    assert max(r.row_count for r in index) <= 12_000 / 20
    for key in ("order_id", "product_id"):
        values = [r[0] for r in lines.select(key).dropna().distinct().collect()]
        hits = sum(r[f"min_{key}"] is not None and r[f"min_{key}"] <= v <= r[f"max_{key}"] for v in values for r in index)
        assert hits / len(values) <= 0.35 * len(index)
    for key, value in (("order_id", 700), ("product_id", 17), ("product_id", 250), ("order_id", -1)):
        found = look_up(store, "lines", lines.schema, key, value)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lines.filter(F.col(key) == value).collect()))


def test_a_new_version_replaces_all_files(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    first = spark.createDataFrame([(1, 1, 1), (2, 1, None), (3, None, None)], SCHEMA)
    write_clustered(store, "lines", first, "order_id", "product_id")
    old = files_with(store, "lines", "order_id", 1)
    write_clustered(store, "lines", spark.createDataFrame([(9, 1, 5)], SCHEMA), "order_id", "product_id")
    assert look_up(store, "lines", first.schema, "order_id", 1).collect() == [(9, 1, 5)]
    assert not set(old) & set(files_with(store, "lines", "order_id", 1))


def test_an_empty_table(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    empty = spark.createDataFrame([], SCHEMA)
    assert write_clustered(store, "lines", empty, "order_id", "product_id").collect() == []
    assert look_up(store, "lines", empty.schema, "product_id", 1).collect() == []
