"""Join texts whose word n-grams overlap, along chosen paths.

Sets of shingles are split by a token sampled from each, so that similar sets
mostly go the same way.  Groups that stay large are split again by the next
sampled token; small ones are compared all with all.  The whole is repeated
until a pair at the threshold is found with the wanted probability.  Sampled
tokens and comparisons come from a min-wise sketch of each text; the pairs
found this way only say which texts to compare exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.graph import connected_components
from storewright.llm.shingles import plain_words, shingle_hashes, sketches
from storewright.llm.storage import stored
from storewright.llm.tiles import by_tile, each_tile, in_tiles, roots

#: Tokens sampled along one path at most, before a group that stays large is taken as alike.
DEPTH = 6
#: Groups up to this size are compared all with all.
SMALL_GROUP = 256
#: Texts compared in one tile, and their characters.
TILE_TEXTS, TILE_CHARS = 2000, 8_000_000


def _sketched(docs: DataFrame, words: int, length: int, seed: int) -> DataFrame:
    """``doc_id``, ``text_key`` (equal for equal words), ``size`` and ``sketch``, null for texts without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = shingle_hashes(batch.column("words").to_pylist(), words)
            some = np.flatnonzero(sizes)
            found = np.full(len(sizes), None, object)
            if len(some):
                found[some] = [row.tobytes() for row in sketches(values, sizes[some], length, seed)]
            columns = [batch.column(c) for c in ("doc_id", "text_key", "size")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], names=["doc_id", "text_key", "size", "sketch"])

    plain = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    plain = plain.select("doc_id", "words", F.unhex(F.md5("words")).alias("text_key"), F.length("words").cast("long").alias("size"))
    return plain.mapInArrow(sketch, "doc_id long, text_key binary, size long, sketch binary")


def _candidates(texts: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Edges ``a``, ``b`` between texts to compare: links of groups found alike by their sketches."""
    token = lambda run, level: F.substring("sketch", (run * DEPTH + level) * 4 + 1, 4)
    runs_of = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    paths = texts.select("doc_id", "sketch", runs_of).select("doc_id", F.xxhash64("run", token(F.col("run"), F.lit(0))).alias("path"), "run")
    found = None
    for level in range(1, DEPTH + 1):
        sizes = paths.groupBy("path").agg(F.count("*").alias("n"))
        shared = stored(paths.join(sizes.filter("n > 1"), "path"), "paths")
        small = shared.filter(F.col("n") <= SMALL_GROUP).select("path", "doc_id")
        found = small if found is None else found.union(small)
        large = shared.filter(F.col("n") > SMALL_GROUP)
        if level == DEPTH or large.isEmpty():
            break
        large = large.select("doc_id", "path", "run").join(texts.select("doc_id", "sketch"), "doc_id")
        paths = large.select("doc_id", F.xxhash64("path", token(F.col("run"), F.lit(level))).alias("path"), "run")
    alike = large.groupBy("path").agg(F.min("doc_id").alias("b"))
    alike = large.join(alike, "path").select(F.col("doc_id").alias("a"), "b")
    length = DEPTH * runs
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in each_tile(batches):
            ids = tile["doc_id"].to_numpy()
            x = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint32).reshape(len(ids), -1)
            if len(ids) == 2:
                root = np.array([0, 0 if (x[0] == x[1]).mean() >= least else 1])
            else:
                root = roots(np.stack([(x == row).mean(1) >= least for row in x]))
            moved = np.flatnonzero(root != np.arange(len(ids)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    groups = found.withColumnRenamed("path", "tile").join(texts.select("doc_id", "sketch"), "doc_id")
    return alike.union(by_tile(groups).mapInArrow(compare, "a long, b long"))


def _intersections(values: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Number of common values of each two rows; each row's values are distinct."""
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    new = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1  # a value of one row is common to none
    keep = often[column]
    column, row = (np.cumsum(often) - 1)[column[keep]], row[keep]
    total, step = np.zeros((n, n), "f4"), 2048
    edges = np.searchsorted(column, np.arange(0, often.sum() + step, step))
    for k, (start, end) in enumerate(zip(edges, edges[1:])):
        inside, members = np.unique(row[start:end], return_inverse=True)
        held = np.zeros((len(inside), step), "f4")
        held[members, column[start:end] - k * step] = 1
        total[np.ix_(inside, inside)] += held @ held.T
    return total


def join_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.99999, seed: int = 23) -> DataFrame:
    """Link texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``docs`` has ``doc_id``, ``text``.  Returns ``doc_id``, ``class_id`` (the
    smallest id that links lead to), ``n_links`` (the documents linked
    directly, copies included) and ``text_id`` (the smallest id with the same
    words).  Case and punctuation don't count.  A text of fewer words is one
    shingle; null texts and texts without words have no links.  ``recall`` is
    the least probability that a pair at the threshold is compared in a group
    split once.  Ids must tell texts apart; rows may be
    repeated, and each gets its result.  A null id has no links.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_texts = stored(_sketched(docs, words, runs * DEPTH, seed), "sketches")
    texts = stored(
        all_texts.filter("doc_id is not null and sketch is not null").groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch")),
        "distinct-texts",
    )
    groups = stored(connected_components(_candidates(texts, threshold, runs)), "text-groups")
    members = groups.join(texts.drop("sketch"), groups["node"] == texts["doc_id"]).drop("node")
    weight = F.greatest(F.lit(1 / TILE_TEXTS), F.col("size") / TILE_CHARS)
    dealt = stored(in_tiles(members, F.col("component"), F.col("doc_id"), weight, 0.5), "text-tiles")
    # Copies are spread over the whole corpus, so the texts are shuffled whatever the size of this table.
    tiles = by_tile(dealt.drop("text_key").hint("merge").join(docs, "doc_id").withColumn("words", plain_words(F.col("text"))).drop("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in each_tile(batches):
            ids, once = np.unique(tile["doc_id"].to_numpy(), return_index=True)  # rows may be repeated
            tile = tile.take(once)
            values, sizes = shingle_hashes(tile["words"].to_pylist(), words)
            sets = [np.unique(s) for s in np.split(values, np.cumsum(sizes)[:-1])]
            size = np.array([len(s) for s in sets])
            if len(ids) == 2:
                common = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)))
            else:
                common = _intersections(np.concatenate(sets), np.repeat(np.arange(len(ids)), size), len(ids))
            linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6
            np.fill_diagonal(linked, False)
            if tile["across"][0].as_py():
                block = tile["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            if linked.any():
                n = linked @ tile["copies"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots(linked)]), pa.array(n)], names=["id", "root", "n"])

    links = stored(tiles.mapInArrow(compare, "id long, root long, n long"), "text-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    classes = (
        texts.select("text_key", "doc_id", "copies").join(counts, F.col("id") == F.col("doc_id"), "left")
        .join(components, F.col("node") == F.col("doc_id"), "left")
        .select("text_key", F.coalesce("component", "doc_id").alias("class_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("doc_id").alias("text_id"))
    )
    return all_texts.select("doc_id", "text_key").join(classes, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("text_id", "doc_id").alias("text_id"),
    )


def without_copies(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` with one document of each class of ``join_similar``, the one with the smallest id.

    Keyword arguments are those of ``join_similar``.  Rows that repeat both id
    and text count once.  Different texts under one id go only if all of them
    are copies, and rows without an id stay.
    """
    classes = join_similar(docs, **rules).filter("doc_id is not null")
    by_id = classes.groupBy("doc_id").agg(F.count("*").alias("n"), F.expr("bool_and(doc_id <> class_id)").alias("is_copy"))
    by_id = stored(by_id.filter("is_copy or n > 1"), "near-copies")
    repeated = stored(by_id.filter("not is_copy").select("doc_id"), "repeated-documents")
    once = docs.join(by_id.select("doc_id"), "doc_id", "left_anti")
    return once.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)
