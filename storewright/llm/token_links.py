"""Align the tokens of two tokenizers, and count in how many documents two tokens stand for each other.

External spill counting: the pairs that documents hold are dealt by token id
into buckets and written as sorted, compressed runs.  A heap merges the runs of
a bucket and counts each pair.  As a run is sorted by the first side's token,
all of a token's pairs lie together, so its most frequent partner is known in
the same pass that streams the counts back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.packing import _encoder as byte_encoder
from storewright.llm.packing import _parts as parts_of
from storewright.llm.storage import stored

#: Buckets that the first side's tokens are dealt into.  They bound the pairs that a task counts.
BUCKETS = 64
#: Tokens whose pairs make one run, and links that are sorted at once.
RUN_TOKENS, LINKS = 1 << 20, 1 << 22
#: Compressed runs that one task merges.
MERGE_BYTES = 16 << 20

DOCUMENT = "doc_key long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
RUN = "run long, bucket int, pairs binary, docs_of_pair binary, docs binary, times binary"


class Tokenizers:
    """A byte-level BPE (side A) and a piece model (side B), with the bytes of each of their ids."""

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = byte_encoder(byte_bpe), SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.bytes_a[self.a.encode_single_token(token)] = token
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        ]
        self.size_a, self.size_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        # How a group is written: ids of a side are parted by commas, and its last id ends the side.
        self.written = [f"{i}{end}" for side, last in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(side)) for end in (",", last)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for a blank and ``text``; none if one side can't give the text back."""
        a: list[int] = []
        b: list[int] = []
        for part in parts_of(" " + text):
            a += self.a.encode_ordinary(part)
            b += self.b.encode(part[1:])  # this side adds the blank itself
        whole = b" " + text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            a, b = [], []
        return np.array(a, "i8"), np.array(b, "i8")


@lru_cache(maxsize=2)
def _tokenizers(byte_bpe: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_bpe, pieces)


def _pack(values: np.ndarray, kind: str = "i4") -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 3)


def _unpack(data: pa.Scalar, kind: str = "i4") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_py()), kind).astype("i8")


def _groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group of each token, and whether it is the group's last one, for both sides.  A group ends where tokens of both sides end."""
    ends = np.zeros((2, ends_a[-1] + 1), bool)
    ends[0, ends_a] = ends[1, ends_b] = True
    last_a, last_b = ends[1, ends_a], ends[0, ends_b]
    return np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b, last_a, last_b


def _pairs(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, doc_a: np.ndarray, docs: int, width: int):
    """Sorted keys (pair, document) of all links, and how often each occurs."""
    of_group = np.bincount(group_b)
    first_b = np.cumsum(of_group) - of_group
    links = of_group[group_a]
    slices = np.flatnonzero(np.diff(np.cumsum(links) // LINKS)) + 1
    keys, times = [], []
    for start, end in zip([0, *slices], [*slices, len(a)]):
        n = links[start:end]
        i = np.repeat(np.arange(start, end), n)
        j = first_b[group_a[i]] + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        key, count = np.unique((a[i] * width + b[j]) * docs + doc_a[i], return_counts=True)
        keys.append(key)
        times.append(count)
    if len(keys) == 1:
        return keys[0], times[0]
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(key), "i8")
    np.add.at(total, place, np.concatenate(times))
    return key, total


def encode(docs: DataFrame, byte_bpe_file: str, piece_file: str, with_groups: bool = False) -> DataFrame:
    """Rows for documents (``bucket`` is null) and for runs of the pairs that they hold (``doc_key`` is null).

    Each row of ``docs`` is a document of its own, also if ids repeat.
    """
    specs = []
    for file in (byte_bpe_file, piece_file):
        with open(file, "rb") as f:
            specs.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(specs))

    def rows_of(held: list[tuple], tokenizers: Tokenizers) -> Iterator[pa.RecordBatch]:
        """Document rows and runs for ``held``, documents with consecutive keys."""
        width, shift = len(tokenizers.bytes_b), 2 * len(tokenizers.bytes_a)
        counts = np.array([[len(a), len(b)] for _, _, a, b in held])
        summary = [(key, doc, 0, 0, 0, 0, "", "" if with_groups else None) for key, doc, _, _ in held]
        runs: list[tuple] = []
        if counts.sum():
            a, b = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
            group_a, group_b, last_a, last_b = _groups(np.cumsum(tokenizers.size_a[a]), np.cumsum(tokenizers.size_b[b]))
            n_a, n_b = np.bincount(group_a), np.bincount(group_b)
            # Both sides of a group follow each other in its text.
            text = np.empty(len(a) + len(b), "i8")
            text[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = 2 * a + last_a
            text[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = shift + 2 * b + last_b
            ends = np.cumsum(counts, axis=0)
            groups_before = np.append(group_a, group_a[-1] + 1)[np.append(0, ends[:, 0])]
            links = np.append(0, np.cumsum(n_a * n_b))
            for i in np.flatnonzero(counts[:, 0]):
                written = text[ends[i].sum() - counts[i].sum() : ends[i].sum()].tolist()
                groups = "".join(map(tokenizers.written.__getitem__, written))[:-1]
                first, after = groups_before[i : i + 2]
                summary[i] = (
                    *held[i][:2], *counts[i].tolist(), int(after - first), int(links[after] - links[first]),
                    hashlib.sha256(groups.encode()).hexdigest(), groups if with_groups else None,
                )
            doc_a = np.repeat(np.arange(len(held)), counts[:, 0])
            key, times = _pairs(a, b, group_a, group_b, doc_a, len(held), width)
            bucket = key // len(held) // width % BUCKETS
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
            for n, (start, end) in enumerate(zip(cuts, cuts[1:])):
                if start < end:
                    chosen = order[start:end]
                    pairs, of_pair = np.unique(key[chosen] // len(held), return_counts=True)
                    packed = _pack(np.diff(pairs, prepend=0), "i8"), _pack(of_pair), _pack(key[chosen] % len(held)), _pack(times[chosen])
                    runs.append((held[0][0], n, *packed))
        nothing = [None] * 8, [None] * 6
        rows = [(*s, *nothing[1]) for s in summary] + [(*nothing[0], *r) for r in runs]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        key, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((key, doc, *tokenizers.encode(text.as_py() or "")))
                key, size = key + 1, size + len(held[-1][2])
                if size >= RUN_TOKENS:
                    yield from rows_of(held, tokenizers)
                    held, size = [], 0
        if held:
            yield from rows_of(held, tokenizers)

    schema = f"{DOCUMENT}, {RUN}"
    NAMES = [field.split()[0] for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    TYPES = [kinds[field.split()[1]] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def count_pairs(runs: DataFrame) -> DataFrame:
    """In how many documents each pair is linked: ``bucket``, ``pair``, ``n``.  ``runs`` has ``part``, which bounds what a task merges."""

    def entries(pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
        for start in range(0, len(pairs), 4096):
            yield from zip(pairs[start : start + 4096].tolist(), counts[start : start + 4096].tolist())

    def count(table: pa.Table) -> pa.Table:
        sorted_runs = [
            entries(np.cumsum(_unpack(p, "i8")), _unpack(n)) for p, n in zip(table["pairs"], table["docs_of_pair"])
        ]
        found = [(pair, sum(n for _, n in same)) for pair, same in groupby(merge(*sorted_runs), itemgetter(0))]
        pairs, n = zip(*found)
        return pa.table({"bucket": pa.repeat(table["bucket"][0], len(found)), "pair": pa.array(pairs, pa.int64()), "n": pa.array(n, pa.int64())})

    runs = runs.select("bucket", "part", "pairs", "docs_of_pair")
    counted = runs.groupBy("bucket", "part").applyInArrow(count, "bucket int, pair long, n long")
    return counted.groupBy("bucket", "pair").agg(F.sum("n").alias("n"))


def _contributions(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the counts of one bucket add to each document of ``runs``."""
    found = counts.sort_by("pair")
    pairs, n, width = found["pair"].to_numpy(), found["n"].to_numpy(), found["width"].to_numpy()
    starts = np.flatnonzero(np.diff(pairs // width, prepend=-1)) if len(pairs) else []
    best = np.repeat(np.maximum.reduceat(n, starts), np.diff(np.append(starts, len(n)))) == n if len(pairs) else n
    keys, sums, bests = [], [], []
    for run, p, of_pair, docs, times in zip(*(runs[c] for c in ("run", "pairs", "docs_of_pair", "docs", "times"))):
        at = np.repeat(np.searchsorted(pairs, np.cumsum(_unpack(p, "i8"))), _unpack(of_pair))
        docs, place = np.unique(_unpack(docs), return_inverse=True)
        times = _unpack(times)
        total = np.zeros((2, len(docs)), "i8")
        np.add.at(total[0], place, n[at] * times)
        np.add.at(total[1], place, best[at] * times)
        keys.append(docs + run.as_py())
        sums.append(total[0])
        bests.append(total[1])
    columns = (np.concatenate(c) if c else np.array([], "i8") for c in (keys, sums, bests))
    return pa.table(dict(zip(("doc_key", "count_sum", "n_best"), columns)))


def link_tokens(docs: DataFrame, byte_bpe_file: str, piece_file: str, with_groups: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers' tokens in all ``docs``; returns the documents and the pairs.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A blank
    and the text are cut into groups where tokens of both sides end, and all
    tokens of a group are linked across.  Documents: ``doc_id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the partner that a
    token of side A has in most documents, ties included), ``count_sum`` (the
    documents of each link's pair, summed), ``groups_sha256`` and, with
    ``with_groups``, ``groups`` as text.  Pairs: ``a``, ``b``, ``n`` documents.

    A null or empty text has no tokens, nor has one that a tokenizer can't give
    back; its numbers are 0 and its groups are empty.  Rows with equal or null
    ids are documents of their own.  No documents give two empty tables.
    """
    rows = stored(encode(docs, byte_bpe_file, piece_file, with_groups), "token-pairs")
    runs = rows.filter("bucket is not null").select(*(f.split()[0] for f in RUN.split(", ")))
    largest = runs.groupBy("bucket").agg(F.sum(F.length("pairs") + F.length("docs") + F.length("times")).alias("size")).agg(F.max("size")).first()[0]
    parts = 1 + (largest or 0) // MERGE_BYTES
    runs = runs.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(parts)))
    counts = stored(count_pairs(runs), "pair-counts")
    with open(piece_file, "rb") as f:
        from sentencepiece import SentencePieceProcessor

        width = F.lit(SentencePieceProcessor(model_proto=f.read()).get_piece_size()).cast("long")
    everywhere = counts.withColumns({"part": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))), "width": width})
    added = (
        runs.groupBy("bucket", "part").cogroup(everywhere.groupBy("bucket", "part"))
        .applyInArrow(_contributions, "doc_key long, count_sum long, n_best long")
        .groupBy("doc_key").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    )
    none = F.lit(0).cast("long")
    documents = rows.filter("bucket is null").join(added, "doc_key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256", *["groups"] * with_groups,
    )
    pairs = counts.select(F.floor(F.col("pair") / width).alias("a"), (F.col("pair") % width).alias("b"), "n")
    return documents, pairs
