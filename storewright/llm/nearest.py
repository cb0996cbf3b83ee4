"""Approximate nearest neighbours by adaptive dimension scans within inverted lists.

Vectors are kept in lists by their nearest centroid.  A query scans the lists
whose centroids are nearest to it.  All vectors are rotated at random, so the
distance over the first columns estimates the whole one; after each block of
columns a test drops candidates that are too far with high confidence.  Cosines
of the few that remain are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.embedding_dedup import usable
from storewright.llm.storage import stored
from storewright.llm.tiles import by_tile, each_tile, vectors

#: Columns added to the partial distances between two tests.
BLOCK = 16
#: Vectors of a list, and queries, that are scanned together.
TILE_VECTORS, TILE_QUERIES = 8192, 1024


@dataclass
class Lists:
    """Centroids of the lists, the number of lists to probe, and the rotation."""

    centroids: np.ndarray
    probes: int
    rotation: np.ndarray


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype("f8")
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _closest(x: np.ndarray, centroids: np.ndarray, rows: int = 4096) -> np.ndarray:
    """The list of each row of ``x``, found in blocks to bound memory."""
    return np.concatenate([(x[i : i + rows] @ centroids.T).argmax(1) for i in range(0, len(x), rows)])


def fit(distinct: DataFrame, k: int, recall: float, max_vectors: int, seed: int) -> Lists | None:
    """Learn centroids from about ``max_vectors`` vectors, chosen by hash.

    The number of lists is a quarter of the square root of the number of
    vectors.  How many to probe is measured on the same sample: enough that
    the lists hold ``recall`` of the true neighbours.
    """
    n = distinct.count()
    if not n:
        return None
    chosen = distinct.filter(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) < max_vectors / n * 1_000_000)
    sample = chosen.orderBy("id").select("embedding").toArrow()["embedding"]
    rng = np.random.default_rng(seed)
    x = _unit(vectors(sample)) if len(sample) else np.eye(distinct.select(F.size("embedding")).first()[0])
    count = min(len(x), max(1, math.ceil(math.sqrt(n) / 4)))
    centroids = x[rng.choice(len(x), count, replace=False)]
    for _ in range(12):
        nearest = _closest(x, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-12), centroids)
    nearest = _closest(x, centroids)
    tried = rng.choice(len(x), min(len(x), 500), replace=False)
    cosines = x[tried] @ x.T
    cosines[np.arange(len(tried)), tried] = -2
    best = np.argsort(-cosines, axis=1)[:, :k]
    ranks = np.argsort(np.argsort(-(x[tried] @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(ranks, nearest[best], 1) + 1
    probes = int(np.quantile(needed, recall, method="higher")) if needed.size else count
    rotation = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
    return Lists(centroids.astype("f4"), min(count, probes), rotation)


def scan(queries: np.ndarray, x: np.ndarray, k: int, confidence: float = 3.0) -> list[np.ndarray]:
    """For each query the rows of ``x`` that may be among its ``k`` nearest.

    Both are rotated unit vectors.  The whole distance to some first rows bounds
    the k-th best.  With ``d`` of ``D`` columns seen, a row is dropped if its
    distance over them is over ``d / D`` of the bound by more than
    ``confidence`` standard errors.  The best of the first rows always stay, so
    each query gets ``k`` rows, or all if there are fewer.
    """
    size = x.shape[1]
    if len(x) <= k:
        return [np.arange(len(x))] * len(queries)
    first = x[: max(4 * k, len(x) // 8)]
    near = 2 - 2 * queries @ first.T
    stay = np.argpartition(near, k - 1, axis=1)[:, :k]
    bound = np.take_along_axis(near, stay, 1).max(1)
    partial = np.zeros((len(queries), len(x)), "f4")
    row = column = None
    for start in range(0, size, BLOCK):
        q, c = queries[:, start : start + BLOCK], x[:, start : start + BLOCK]
        seen = min(size, start + BLOCK)
        limit = bound * seen / size * (1 + confidence / math.sqrt(seen) * math.sqrt(1 - seen / size)) ** 2 + 1e-5
        if row is None:  # most rows are left: whole blocks
            partial += (q * q).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2 * q @ c.T
            left = partial <= limit[:, None]
            if seen == size or left.mean() < 0.1:
                row, column = np.nonzero(left)
                partial = partial[row, column]
        else:
            partial = partial + ((q[row] - c[column]) ** 2).sum(1)
            left = partial <= limit[row]
            row, column, partial = row[left], column[left], partial[left]
    left = np.split(column, np.searchsorted(row, np.arange(1, len(queries))))
    return [np.union1d(a, b) for a, b in zip(left, stay)]


def nearest(
    embeddings: DataFrame, is_query: F.Column, k: int = 5, recall: float = 0.97, max_vectors: int = 20_000, seed: int = 29
) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``embeddings`` for which ``is_query`` holds.

    ``embeddings`` has ``vec_id``, ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score`` (cosine in double precision), ties
    to the smaller ``vec_id``.  Vectors that are null, zero or hold a null or
    non-finite component take no part.  Equal vectors are scanned once; as only
    ``k`` of them can be an answer, those with the smallest ids stand for all.
    A query whose nearest lists hold few vectors is looked up in further ones,
    so it gets ``k`` neighbours, or all other vectors if there are fewer.  All vectors must have the same length.
    """
    rows = embeddings.withColumn("is_query", F.coalesce(is_query, F.lit(False))).filter(F.col("vec_id").isNotNull() & usable())
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), "is_query"
    ).withColumns({"a": F.xxhash64(F.lit(1), "embedding"), "b": F.xxhash64(F.lit(2), "embedding")})
    distinct = stored(
        rows.groupBy("a", "b").agg(F.min("vec_id").alias("id"), F.max("is_query").alias("asks"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    lists = fit(distinct, k, recall, max_vectors, seed)
    names = "query_id long, rank int, vec_id long, score double"
    if lists is None:
        return embeddings.sparkSession.createDataFrame([], names)
    shared = embeddings.sparkSession.sparkContext.broadcast(lists)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            if len(batch):
                near = _closest(_unit(vectors(pa.chunked_array([batch.column("embedding")]))).astype("f4"), found.centroids)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], names=[*batch.schema.names, "list"])

    placed = distinct.select("id", "asks", "embedding").mapInArrow(place, "id long, asks boolean, embedding array<float>, list int")
    placed = stored(placed, "vector-lists")
    held = np.zeros(len(lists.centroids), "i8")
    for row in placed.groupBy("list").count().collect():  # one row for each list
        held[row["list"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            if len(batch):
                order = np.argsort(-(_unit(vectors(pa.chunked_array([batch.column("embedding")]))).astype("f4") @ found.centroids.T), axis=1)
                enough = (np.cumsum(held[order], axis=1) <= k).sum(1) + 1
                probed = [o[:n] for o, n in zip(order, np.maximum(found.probes, enough))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("embedding"), pa.array(probed, pa.list_(pa.int32()))], names=["id", "embedding", "probed"]
                )

    # Both sides of a list are dealt into parts, and each part of one side meets each part of the other.
    asked = placed.filter("asks").select("id", "embedding").mapInArrow(probe, "id long, embedding array<float>, probed array<int>")
    asked = stored(asked, "vector-queries").select("id", "embedding", F.explode("probed").alias("list"))
    parts = placed.groupBy("list").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("parts"))
    asked_parts = asked.groupBy("list").agg(F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("asked_parts"))
    parts = stored(parts.join(asked_parts, "list"), "list-parts")
    part = lambda n: F.pmod(F.xxhash64("id", F.lit("part")), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    candidates = placed.select("id", "embedding", "list").join(parts, "list").select(
        "*", part("parts").alias("i"), every("asked_parts").alias("j"), F.lit(False).alias("asks"))
    queries = asked.join(parts, "list").select("*", every("parts").alias("i"), part("asked_parts").alias("j"), F.lit(True).alias("asks"))
    columns = ["id", "embedding", "asks", F.xxhash64("list", "i", "j").alias("tile")]
    tiles = by_tile(candidates.select(*columns).union(queries.select(*columns)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = shared.value.rotation
        for tile in each_tile(batches):
            ids, asks = tile["id"].to_numpy(), tile["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            x = _unit(vectors(tile["embedding"]))
            turned = (x @ rotation).astype("f4")
            own, other = np.flatnonzero(asks), np.flatnonzero(~asks)
            other = other[np.argsort(ids[other])]
            found: list[tuple] = []
            for q, near in zip(own, scan(turned[own], turned[other], k + 1)):
                near = other[near]
                cosines = (x[near] * x[q]).sum(1)
                best = np.lexsort((ids[near], -cosines))[: k + 1]
                found += zip([int(ids[q])] * len(best), ids[near[best]].tolist(), cosines[best].tolist())
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(("query", "id", "score"), f)) for f in found])

    found = tiles.mapInArrow(search, "query long, id long, score double")
    of_query = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("n", F.row_number().over(of_query)).filter(F.col("n") <= k + 1).drop("n")
    keys = distinct.select("a", "b", "id")
    same = Window.partitionBy("id").orderBy("vec_id")
    members = rows.select("a", "b", "vec_id", "is_query").join(keys, ["a", "b"]).select("id", "vec_id", "is_query")
    few = members.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1).select("id", "vec_id")
    answers = found.join(few, "id").select("query", "vec_id", "score")
    answers = answers.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).filter(F.col("n") <= k + 1)
    asked_by = members.filter("is_query").select(F.col("id").alias("query"), F.col("vec_id").alias("query_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked_by.join(answers, "query").filter("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
