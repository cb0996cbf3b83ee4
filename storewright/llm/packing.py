"""Pack tokenised documents into sequences of fixed length with little padding.

Shortest-pack-first over the length histogram: documents are cut into pieces
of at most one sequence, the number of pieces of each length is counted, and
the lengths are placed from the longest to the shortest, always into the packs
that hold least so far.  This works on counts alone, so its cost depends on the
sequence length and not on the number of documents.  Each piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.storage import stored

#: How the vocabulary's tokenizer cuts a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts longer than this many characters are encoded part by part.
PART_CHARS = 1 << 20
#: One blank between letters always ends a token, so a text may be cut there.
SAFE_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

_encoders: dict[int, object] = {}


def _encoder(spec: bytes):
    """Byte-pair encoder for a ``tokenizers`` JSON file, kept for the worker's next tasks."""
    key = zlib.crc32(spec)
    if key not in _encoders:
        import tiktoken

        model = json.loads(spec)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in w): i for w, i in model["model"]["vocab"].items() if w not in special}
        _encoders[key] = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[key]


def _parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART_CHARS and (cut := SAFE_CUT.search(text, at + PART_CHARS)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Tokenise ``doc_id``, ``text`` and cut each document into pieces of at most ``length`` ids.

    Each document ends with ``end_id``, so a null or empty text is one piece
    with that id.  Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``
    (over little-endian unsigned 32-bit ids), ``doc_tokens``, and ``ids`` if
    ``with_ids``.  ``tokenizer_file`` is a byte-level BPE file of the
    ``tokenizers`` library that the driver can read; executors get its content.
    """
    with open(tokenizer_file, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids: list[int] = []
                for part in _parts(text.as_py() or ""):
                    ids += encoder.encode(part, allowed_special="all")
                whole = np.array([*ids, end_id], dtype="<u4")
                for start in range(0, len(whole), length):
                    piece = whole[start : start + length]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(whole), piece.astype("i4") if with_ids else None))
            columns = [*zip(*rows)] or [()] * 6
            data = [pa.array(c, pa.int64()) for c in columns[:5]] + ([pa.array(columns[5], pa.list_(pa.int32()))] if with_ids else [])
            yield pa.RecordBatch.from_arrays(data, names=NAMES[: len(data)])

    NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def shortest_pack_first(counts: dict[int, int], length: int) -> list[tuple[int, tuple]]:
    """Packing patterns for ``counts`` pieces by piece length, as (number of packs, pattern).

    A pattern is a chain ``(pattern before, piece length)``, from the last
    piece placed back to ``None``.
    """
    packs: list[tuple[int, int, int, tuple | None]] = []  # heap of (ids held, tie-breaker, number of packs, pattern)
    ties = count()
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            if not packs or packs[0][0] + size > length:  # not even the shortest has room
                heappush(packs, (0, next(ties), -(-left // (length // size)), None))
            held, _, n, pattern = heappop(packs)
            used = min(n, left)
            if n > used:
                heappush(packs, (held, next(ties), n - used, pattern))
            heappush(packs, (held + size, next(ties), used, (pattern, size)))
            left -= used
    return [(n, pattern) for _, _, n, pattern in sorted(packs, key=lambda p: p[:2]) if pattern]


def places(patterns: list[tuple[int, tuple]]) -> list[tuple[int, int, int, int, int]]:
    """For ranks ``first`` to ``last`` of a length: the first one's sequence, and the offset in it."""
    found, ranks, sequence = [], defaultdict(int), 0
    for n, pattern in patterns:
        sizes = []
        while pattern:
            pattern, size = pattern
            sizes.append(size)
        offset = 0
        for size in reversed(sizes):
            found.append((size, ranks[size], ranks[size] + n - 1, sequence, offset))
            ranks[size] += n
            offset += size
        sequence += n
    return found


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Place every token of ``docs`` in exactly one sequence of at most ``length`` ids.

    Returns the pieces of ``cut_documents`` with ``sequence_id`` and
    ``offset`` (gapless from 0 in each sequence).  Documents with the same id
    are packed as documents of their own, other columns are ignored, and no
    documents give no rows.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer_file, length, end_id, with_ids), "pieces")
    # A length that most pieces share is ranked in as many parts as the cluster shuffles into.
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = stored(by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-ranks")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        places(shortest_pack_first(counts, length)), "length long, first long, last long, sequence long, offset long"
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(within) - 1)
        .join(by_part.select("length", "part", "before"), ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    # There are at most a few slots for each length, so their number is bound by the sequence length.
    placed = ranked.join(
        F.broadcast(slots), [ranked["length"] == slots["length"], ranked["rank"].between(slots["first"], slots["last"])]
    )
    columns = [ranked[c] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids)]
    return placed.select(*columns, (slots["sequence"] + ranked["rank"] - slots["first"]).alias("sequence_id"), slots["offset"])
