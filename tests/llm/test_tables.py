"""Vector, archive and graph operators against brute force and exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from storewright.llm import embedding_dedup, nearest, warc
from storewright.llm.graph import connected_components

VECTORS = "vec_id long, embedding array<float>, label int, score string, tile string"


def made_up_vectors(n, size=16, seed=1):
    """Random vectors with groups of near and exact copies, and some that have no direction."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, size))
    x[10:90] = x[10] + 0.08 * rng.standard_normal((80, size))
    x[100:104] = x[100]
    rows = [(i, v.astype("f4").tolist(), None if i % 97 == 5 else i % 3 if i >= 104 else 0, "s", "t") for i, v in enumerate(x)]
    odd = [None, [0.0] * size, [float("nan")] * size, [None] * size, [float("inf")] + [1.0] * (size - 1)]
    return rows + [(n + i, v, 0, "s", "t") for i, v in enumerate(odd)]


def units(rows):
    ids = [r[0] for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    by_id = {r[0]: r for r in rows}
    x = np.array([by_id[i][1] for i in ids], "f4").astype("f8")
    return ids, x / np.linalg.norm(x, axis=1, keepdims=True), by_id


def test_nearest_vectors_match_brute_force(spark):
    rows = made_up_vectors(1500)
    found = nearest.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0).toPandas()
    ids, x, _ = units(rows)
    hits = asked = 0
    for i, own in enumerate(ids):
        if own % 20 == 0:
            cosines = x @ x[i]
            cosines[i] = -2
            best = np.lexsort((ids, -cosines))[:5]
            mine = found[found["query_id"] == own].sort_values("rank")
            assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
            assert np.allclose(mine["score"], [cosines[ids.index(v)] for v in mine["vec_id"]], atol=1e-12)
            hits += len({*mine["vec_id"]} & {ids[b] for b in best})
            asked += 5
    assert found["query_id"].nunique() == asked / 5 and hits / asked > 0.97
    few = nearest.nearest(spark.createDataFrame(rows[:3], VECTORS), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert nearest.nearest(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_nearest_vectors_are_found_when_lists_are_left_out(spark):
    """Made-up vectors in 40 groups, so a few lists hold the neighbours of each."""
    rng = np.random.default_rng(8)
    x = rng.standard_normal((40, 16))[np.arange(1600) % 40] + 0.3 * rng.standard_normal((1600, 16))
    rows = [(i, v.astype("f4").tolist(), 0, "s", "t") for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, VECTORS)
    lists = nearest.fit(table.select(F.col("vec_id").alias("id"), "embedding"), 5, 0.97, 20_000, 29)
    assert lists.probes < len(lists.centroids)
    found = nearest.nearest(table, F.col("vec_id") % 4 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    _, x, _ = units(rows)
    cosines = x @ x.T
    np.fill_diagonal(cosines, -2)
    hits = sum(len({*r["ids"]} & {*np.argsort(-cosines[r["query_id"]])[:5].tolist()}) for r in found)
    assert len(found) == 400 and hits / 2000 > 0.95


def test_lone_vectors_get_neighbours(spark):
    """Made-up vectors: a large group, and a few far from it and each other, which have lists of their own."""
    rng = np.random.default_rng(3)
    x = np.r_[np.eye(16)[1:7] * -1, np.eye(16)[0] + 0.05 * rng.standard_normal((1200, 16))]
    table = spark.createDataFrame([(i, v.astype("f4").tolist(), 0, "s", "t") for i, v in enumerate(x)], VECTORS)
    found = nearest.nearest(table, F.col("vec_id") < 10).groupBy("query_id").count().collect()
    assert {tuple(r) for r in found} == {(i, 5) for i in range(10)}


def test_linked_vectors_match_brute_force(spark):
    rows = made_up_vectors(900)
    found = embedding_dedup.link_embeddings(spark.createDataFrame(rows, VECTORS), leaf_size=40).toPandas().set_index("vec_id")
    ids, x, by_id = units(rows)
    labels = np.array([by_id[i][2] if by_id[i][2] is not None else -1 - i for i in ids])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    component = {r[0]: r[0] for r in rows}
    for _ in range(20):
        for i, j in zip(*np.nonzero(linked)):
            component[ids[i]] = min(component[ids[i]], component[ids[j]])
    links = {i: 0 for i in component} | dict(zip(ids, linked.sum(1).tolist()))
    assert found["n_links"].to_dict() == links and sum(links.values()) > 3000
    assert found["component_id"].to_dict() == component
    assert (found["kept"] == (found.index == found["component_id"])).all()
    assert embedding_dedup.link_embeddings(spark.createDataFrame([], VECTORS)).count() == 0


def test_no_link_is_lost_in_a_dense_group(spark):
    """Several thousand made-up vectors around one direction, with a mean cosine of 0.9, among scattered ones."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((5000, 64))
    x[:4000] = x[0] / np.linalg.norm(x[0]) + x[:4000] / 24
    rows = [(i, v.astype("f4").tolist(), 0, "s", "t") for i, v in enumerate(x)]
    found = embedding_dedup.link_embeddings(spark.createDataFrame(rows, VECTORS)).toPandas().set_index("vec_id")["n_links"]
    _, x, _ = units(rows)
    links = (x @ x.T >= 0.93).sum(1) - 1
    assert links.sum() > 100_000 and found.sort_index().tolist() == links.tolist()


def test_components_of_a_long_path(spark):
    ids = [*range(200)]
    random.Random(3).shuffle(ids)
    edges = [*zip(ids[:150], ids[1:150])] + [(300, 301), (302, 301), (5, 5), (None, 1), (301, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: min(ids[:150]) for i in ids[:150]} | {300: 300, 301: 300, 302: 300}


def test_archives_round_trip(spark, scratch_dir):
    """Pages are made up for the test: equal ones, empty ones, and one with the separators of the format in it."""
    long = "é" * 5000
    html = ["a" * 99, "a" * 99, "b" * 100, "b" * 100, None, "", long, "x\r\n\r\nWARC/1.1\r\n\r\n" * 20, "b" * 100, long]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://e.org/a b\r\n{i}", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, scratch_dir, chunk_bytes=700)
    chunks = warc.read_archives(index, scratch_dir, chunk_bytes=600).toPandas().sort_values(["page_id", "chunk_no"])
    assert chunks["chunk"].map(len).max() <= 600
    first = {}
    for page, rows in chunks.groupby("page_id"):
        payload, last = (html[page] or "").encode(), rows.iloc[-1]
        original = first.setdefault(payload, page) if len(payload) >= 100 else page
        assert rows["is_last"].tolist() == [False] * (len(rows) - 1) + [True]
        assert (last["payload_bytes"], last["digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert last["record_type"] == ("response" if original == page else "revisit")
        assert b"".join(rows["chunk"]) == (payload if original == page else b"")
        assert original == page or last["refers_to"] == original
    assert chunks["page_id"].nunique() == len(html)
    archive = b"".join(gzip.open(os.path.join(scratch_dir, f)).read() for f in os.listdir(scratch_dir) if f.endswith(".gz"))
    assert archive.count(b"WARC-Record-ID: ") == len(html)
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch_dir), scratch_dir).count() == 0


def test_archives_are_read_in_tasks_of_bounded_size(spark, scratch_dir):
    """Made-up pages of random text, which hardly shrinks when compressed."""
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat_ws("", *[F.sha2(F.concat("id", F.lit(f".{i}")), 256) for i in range(64)]).alias("html"))
    index = warc.write_archives(pages, scratch_dir)
    size = index.agg(F.sum("size")).first()[0]
    chunks = warc.read_archives(index, scratch_dir, part_bytes=100_000)
    assert chunks.rdd.getNumPartitions() == 1 + size // 100_000 > 5
    assert chunks.filter("is_last").count() == 400


def test_archives_keep_every_payload(spark, scratch_dir):
    """Made-up pages: one id with a repeated and a new payload, and pages without an id."""
    a, b, c = "a" * 200, "b" * 200, "c" * 200
    pages = spark.createDataFrame([(1, "u", a), (2, "u", a), (2, "u", b), (None, "u", c), (None, "u", c), (None, "u", a)], "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, scratch_dir), scratch_dir).collect()
    records = [(r["page_id"], bytes(r["chunk"]).decode(), r["record_type"], r["refers_to"]) for r in found]
    assert sorted(records, key=str) == sorted([
        (1, a, "response", None), (2, "", "revisit", 1), (2, b, "response", None),
        (None, c, "response", None), (None, c, "response", None), (None, a, "response", None),
    ], key=str)
