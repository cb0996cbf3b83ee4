"""Find near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of
random projections.  Vectors near a split go to both sides, and several trees
make up for what one of them separates.  Groups too dense to split are left
whole.  Only vectors that share a leaf are compared, exactly; links are joined
to components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.graph import connected_components
from storewright.llm.storage import stored
from storewright.llm.tiles import by_tile, each_tile, in_tiles, roots, vectors

#: Splits made in one pass over the vectors.
SPLITS = 3
#: Two halves that share more of a node than this take more comparisons than the node.
MOST_SPILT = math.sqrt(2) - 1


def usable(embedding: str = "embedding") -> F.Column:
    """Vectors that have a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(embedding).isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def _needed(n: int, trees: int, leaf_size: int, recall: float, apart: float, spill: float) -> int:
    """Trees that find a pair at the threshold with probability ``recall`` once ``n`` scattered vectors are in leaves.

    ``apart`` and ``spill`` are as for ``_forest``.
    """
    spilt = min(0.9, math.erf(spill * apart / math.sqrt(2)))
    splits = SPLITS * math.ceil(max(0.0, math.log(max(n, 1) / leaf_size)) / -math.log((1 + spilt) / 2) / SPLITS)
    lost = 1 - (1 - min(0.9, apart * _overshoot(spill) / math.sqrt(2 * math.pi))) ** splits
    return max(trees, math.ceil(math.log(1 - recall) / math.log(lost))) if lost else trees


def _overshoot(spill: float) -> float:
    """Mean length by which a pair's distance along a projection exceeds both margins, in its standard deviations."""
    return 2 * math.exp(-2 * spill * spill) / math.sqrt(2 * math.pi) - 2 * spill * math.erfc(spill * math.sqrt(2))


def _forest(distinct: DataFrame, trees: int, leaf_size: int, recall: float, apart: float, spill: float, dimensions: int, seed: int) -> DataFrame:
    """``id``, ``leaf`` for each leaf of each tree that a vector is in.

    ``apart`` is the distance of two vectors at the threshold.  The closer the
    vectors of a node lie, the more pairs a split separates and the more
    vectors go to both sides.  A node is therefore left whole, however large,
    once another split would separate too many pairs for ``recall`` or save no
    comparisons.  Leaves of equal members have equal names in all trees.
    """
    n = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    trees = _needed(n, trees, leaf_size, recall, apart, spill)
    least = 1 - (1 - recall) ** (1 / trees)
    deviation = apart / math.sqrt(dimensions)
    margin = spill * deviation
    nodes = distinct.select("id", "label", "embedding", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    nodes = nodes.select("id", "embedding", "tree", F.xxhash64("label", "tree").alias("node"), F.lit(1.0).alias("together"), F.lit(False).alias("whole"))
    done = None
    for step in count():
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
        nodes = stored(nodes.join(sizes, "node"), "tree-nodes")
        is_leaf = F.col("whole") | (F.col("size") <= leaf_size)
        leaves = nodes.filter(is_leaf).select("id", F.xxhash64("size", "members").alias("leaf"))
        done = leaves if done is None else done.union(leaves)
        large = nodes.filter(~is_leaf).select("id", "embedding", "tree", "node", "together")
        if large.isEmpty():
            return done
        rng = np.random.default_rng([seed, step])
        directions = rng.standard_normal((trees, SPLITS, dimensions)) / math.sqrt(dimensions)
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        shared = distinct.sparkSession.sparkContext.broadcast(directions)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = vectors(pa.chunked_array([batch.column("embedding")])).astype("f8")
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    at = np.einsum("nd,nsd->ns", x, shared.value[batch.column("tree").to_numpy()])
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, *(pa.array(at[:, i]) for i in range(SPLITS))], names=[*batch.schema.names, *names]
                    )

        names = [f"at{i}" for i in range(SPLITS)]
        fields = "id long, embedding array<float>, tree int, node long, together double, " + ", ".join(f"{c} double" for c in names)
        placed = stored(large.mapInArrow(project, fields), "projections")
        middles = placed.groupBy("node").agg(*[F.percentile_approx(c, [0.4, 0.5, 0.6], 1000).alias(f"middle{i}") for i, c in enumerate(names)])
        placed = placed.join(middles, "node").withColumn("whole", F.lit(False))
        child = F.col("node")
        for i, c in enumerate(names):
            low, middle, high = (F.col(f"middle{i}")[k] for k in range(3))
            density = F.when(high > low, 0.2 / (high - low)).otherwise(float("inf"))  # share of the node by distance, at the split
            together = F.col("together") * (1 - deviation * _overshoot(spill) * density)
            placed = placed.withColumn("whole", F.col("whole") | high.eqNullSafe(low) | (together < least) | (2 * margin * density > MOST_SPILT))
            placed = placed.withColumn("together", F.when(F.col("whole"), F.col("together")).otherwise(together))
            off = F.col(c) - middle
            sides = F.when(F.col("whole") | (off < -margin), F.array(F.lit(0))).when(off > margin, F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1)))
            placed = placed.withColumn(f"side{i}", F.explode(sides))
            child = F.xxhash64(child, F.lit(step), F.lit(i), f"side{i}")
        nodes = placed.select("id", "embedding", "tree", child.alias("node"), "together", "whole")


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, trees: int = 6, leaf_size: int = 1000, spill: float = 0.55,
    recall: float = 0.999999, seed: int = 11,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``embeddings`` has ``vec_id``, ``embedding``, ``label``.  Returns
    ``vec_id``, ``n_links``, ``component_id`` (smallest id that links lead to)
    and ``kept`` (it is the vector's own).  ``spill`` is how far from a split a
    vector goes to both sides, in standard deviations of the distance that two
    vectors at the threshold have along a projection.  ``recall`` is the least
    probability that a pair at the threshold is compared; there are at least
    ``trees`` trees, and more if many vectors need more splits.

    Vectors with null labels, and vectors that are null, zero or hold a null or
    non-finite component, have no links.  Equal vectors of a label are compared
    as one and all linked.  All vectors must have the same length.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<float>").alias("embedding"),
    )
    rows = rows.withColumns({"a": F.xxhash64(F.lit(1), "embedding"), "b": F.xxhash64(F.lit(2), "embedding")})
    valid = rows.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable())
    distinct = stored(
        valid.groupBy("label", "a", "b").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    first = distinct.select(F.size("embedding")).first()
    dimensions = first[0] if first else 1
    apart = math.sqrt(max(0.0, 2 - 2 * threshold))
    forest = _forest(distinct.select("id", "label", "embedding"), trees, leaf_size, recall, apart, spill, dimensions, seed)
    leaves = stored(forest.distinct(), "leaves")
    memberships = leaves.groupBy("id").agg(F.collect_set("leaf").alias("leaves"))  # bound by the trees and their spill
    dealt = in_tiles(leaves, F.col("leaf"), F.col("id"), F.lit(1), float(leaf_size))
    tiles = by_tile(dealt.join(distinct.select("id", "copies", "embedding"), "id").join(memberships, "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in each_tile(batches):
            x = vectors(tile["embedding"]).astype("f8")
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if tile["across"][0].as_py():
                block = tile["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            some = np.flatnonzero(linked.any(1))
            if not len(some):
                continue
            tile, linked = tile.take(some), linked[np.ix_(some, some)]
            ids = tile["id"].to_numpy()
            counted = linked & ~_met_before(tile["leaves"].to_pylist(), tile["leaf"][0].as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[roots(linked)]), pa.array(counted @ tile["copies"].to_numpy())], names=["id", "root", "n"]
            )

    links = stored(tiles.mapInArrow(compare, "id long, root long, n long"), "embedding-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = (
        distinct.select("id", "label", "a", "b", "copies").join(counts, "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("label", "a", "b", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    result = rows.withColumn("valid", usable()).select("vec_id", F.when(F.col("valid"), F.col("label")).alias("label"), "a", "b")
    return result.join(found, ["label", "a", "b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _met_before(leaves: list[list[int]], leaf: int) -> np.ndarray:
    """Whether each two rows also share a leaf with a smaller id, in which their link is counted."""
    met = np.zeros((len(leaves), len(leaves)), bool)
    earlier = [(x, i) for i, own in enumerate(leaves) for x in own if x < leaf]
    if not earlier:
        return met
    values, column = np.unique([x for x, _ in earlier], return_inverse=True)
    row = np.array([i for _, i in earlier])
    for start in range(0, len(values), 4096):
        inside = (column >= start) & (column < start + 4096)
        held = np.zeros((len(leaves), min(4096, len(values) - start)), "f4")
        held[row[inside], column[inside] - start] = 1
        met |= held @ held.T > 0
    return met
