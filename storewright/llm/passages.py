"""Find and cut passages that an earlier document has too, with suffix arrays.

Every string of the wanted length holds a smallest hashed gram, its anchor, so
equal strings have equal anchors wherever they stand.  Only strings whose
anchor occurs in several documents can repeat.  They are dealt by anchor into
shards.  Each shard is sorted into a suffix array, neighbours with a long common
prefix are equal, and shards that share an anchor are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.storage import stored

#: Bytes of an anchor; shorter ones are fewer, but more of them repeat by chance.
GRAM = 16
#: Bytes whose anchors are searched at once, and bytes of one suffix array.
SECTION_BYTES, SHARD_BYTES = 1 << 20, 1 << 21
#: Strings around an anchor that make one task's work on average, and those of one anchor that a task takes at most.
TASK_STRETCHES, HOT = 50_000, 200_000
#: Largest filter of repeated anchors in bits.  A fuller filter lets more through, which costs time but changes no result.
FILTER_BITS = 1 << 30
#: Bits in one row of Spark's bitmap aggregates.
BITMAP = 32768

STRETCH = "anchor long, doc_id long, row_key long, start long, stretch binary"
REPEAT = "doc_id long, row_key long, start long, end long"


# ---------------------------------------------------------------- anchors

def _grams(text: np.ndarray) -> np.ndarray:
    """A mixed hash of each ``GRAM`` bytes of ``text``."""
    factor = np.full(1, 0x9E3779B97F4A7C15, "u8")
    found, size = (text.astype("u8") + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1
    while size < GRAM:
        found = (found[:-size] * factor) + found[size:]
        factor, size = factor * factor, 2 * size
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def stretches(sections: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings of ``length`` bytes with the same anchor: anchor, section, and first start and last end there."""
    sizes = np.array([len(s) for s in sections])
    begins = np.cumsum(sizes) - sizes
    anchors = _smallest(_grams(np.frombuffer(b"".join(sections), "u1")), length - GRAM + 1)
    stops = begins + sizes - length + 1
    cuts = np.unique(np.concatenate([np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, begins, stops]))
    section = np.searchsorted(begins, cuts[:-1], side="right") - 1
    inside = cuts[:-1] < stops[section]
    start, end, section = cuts[:-1][inside], cuts[1:][inside], section[inside]
    return anchors[start].view("i8"), section, start - begins[section], end - begins[section] + length - 1


def _anchored(docs: DataFrame, length: int, known: object = None) -> DataFrame:
    """All anchors with their ``doc_id``; with ``known``, a broadcast filter, the text around those that it holds."""

    def rows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        anchor, section, start, end = stretches([h[3] for h in held], length)
        docs = np.array([h[0] for h in held])
        if known is None:
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(docs[section])], names=["anchor", "doc_id"])
            return
        bits = np.frombuffer(known.value, "u1")
        at = anchor & (8 * len(bits) - 1)
        chosen = np.flatnonzero(bits[at >> 3] >> (at & 7) & 1)
        section, start, end = section[chosen], start[chosen], end[chosen]
        keys, before = np.array([h[1] for h in held]), np.array([h[2] for h in held])
        texts = [held[s][3][a:b] for s, a, b in zip(section.tolist(), start.tolist(), end.tolist())]
        columns = anchor[chosen], docs[section], keys[section], before[section] + start
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(texts, pa.binary())], names=[f.split()[0] for f in STRETCH.split(", ")])

    section_bytes = SECTION_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for doc, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                for start in range(0, len(text) - length + 1, section_bytes):
                    held.append((doc, key, start, text[start : start + section_bytes + length - 1]))
                    size += len(held[-1][3])
                    if size >= section_bytes:
                        yield from rows(held)
                        held, size = [], 0
        if held:
            yield from rows(held)

    long = docs.filter(F.col("doc_id").isNotNull() & (F.length("bytes") >= length))
    return long.select("doc_id", "row_key", "bytes").mapInArrow(run, "anchor long, doc_id long" if known is None else STRETCH)


def _filter(anchors: DataFrame, count: int) -> bytes:
    """A bitmap of about 16 bits for each of ``count`` anchors, of at most ``FILTER_BITS``."""
    bits = min(FILTER_BITS, max(BITMAP, 1 << (16 * count).bit_length()))
    at = F.col("anchor").bitwiseAND(F.lit(bits - 1)) + 1
    rows = anchors.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    whole = bytearray(bits // 8)
    for bucket, data in zip(rows["bucket"].to_pylist(), rows["bits"]):
        start = (bucket - 1) * BITMAP // 8
        whole[start : start + BITMAP // 8] = data.as_py()
    return bytes(whole)


# ---------------------------------------------------------------- suffix arrays

def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order.

    Suffixes are sorted by eight bytes, then those still equal by the rank of
    what follows, which doubles the sorted depth each time.
    """
    key = np.append(text, np.zeros(8, "u1")).astype("u8")
    for size in (1, 2, 4):
        key = key[:-size] << np.uint64(8 * size) | key[size:]
    key = key[: len(text)]
    order = np.argsort(key)
    key = key[order]
    first = np.append(True, key[1:] != key[:-1])
    group = np.maximum.accumulate(np.where(first, np.arange(len(text)), 0))
    # Zeros stood for what lies beyond the end, so suffixes that reach it are told apart by their length.
    rank = np.append(np.zeros(len(text), "i8"), np.arange(-1, -9, -1))
    rank[order] = group
    depth = 8
    while len(unsorted := np.flatnonzero(~(first & np.append(first[1:], True)))):
        suffix = order[unsorted]
        key = group[unsorted] * (len(text) + 8) + rank[suffix + depth] + 8
        by_key = np.argsort(key)
        order[unsorted], key = suffix[by_key], key[by_key]
        first[unsorted] = np.append(True, key[1:] != key[:-1])
        group[unsorted] = unsorted[np.maximum.accumulate(np.where(first[unsorted], np.arange(len(unsorted)), 0))]
        rank[order[unsorted]] = group[unsorted]
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, lane: int = 64) -> np.ndarray:
    """Bytes, up to ``depth``, that each suffix in ``order`` shares with the one before it.

    A suffix shares at most one byte less than the suffix that starts a byte
    earlier.  Parts of the text are walked side by side to use this.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    padded = np.append(text, np.zeros(depth, "u1"))
    found = np.zeros(len(text), "i8")
    starts = np.arange(0, len(text), lane)
    shared = np.zeros(len(starts), "i8")
    for step in range(min(lane, len(text))):
        at = starts[starts + step < len(text)] + step
        shared = np.maximum(shared[: len(at)] - 1, 0)
        other = before[at]
        shared[other < 0] = 0
        left = np.flatnonzero(other >= 0)
        while len(left):
            left = left[padded[at[left] + shared[left]] == padded[other[left] + shared[left]]]
            shared[left] += 1
            left = left[shared[left] < depth]
        found[at] = shared
    return found[order]


def earliest(texts: pa.BinaryArray, docs: np.ndarray, length: int, shard_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes in ``texts``: its text, its start there, and the smallest of ``docs`` that has it."""
    sizes = np.diff(np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1]).astype("i8")
    shard = (np.cumsum(sizes) - sizes) // shard_bytes
    bounds = np.searchsorted(shard, np.arange(shard[-1] + 2))
    whole = np.frombuffer(b"".join(texts.to_pylist()), "u1")
    ends = np.append(0, np.cumsum(sizes))
    shards = []
    for first, last in zip(bounds, bounds[1:]):
        if first == last:
            continue
        text = whole[ends[first] : ends[last]]
        of_text = np.repeat(np.arange(first, last), sizes[first:last])
        start = np.arange(len(text)) - (ends[of_text] - ends[first])
        order = suffix_array(text)
        new = common_prefixes(text, order, length) < length
        whole_string = (start + length <= sizes[of_text])[order]
        group, order = np.cumsum(new)[whole_string], order[whole_string]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        smallest = np.minimum.reduceat(docs[of_text[order]], heads)
        strings = np.lib.stride_tricks.sliding_window_view(text, length)[order[heads]]
        strings = np.ascontiguousarray(strings).view(f"S{length}").ravel()
        shards.append((of_text[order], start[order], np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order)))), strings, smallest))
    found = []
    for i, (of_text, start, group, strings, smallest) in enumerate(shards):
        least = smallest.copy()
        for j, (_, _, _, others, theirs) in enumerate(shards):
            if i != j:
                at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                same = others[at] == strings
                least[same] = np.minimum(least[same], theirs[at[same]])
        found.append((of_text, start, least[group]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _repeats(table: pa.Table, length: int, shard_bytes: int) -> pa.Table:
    """Where rows of ``table``, stretches with whole groups of equal anchors, hold strings of a smaller document."""
    table = table.sort_by("anchor").combine_chunks()
    docs = table["doc_id"].to_numpy()
    coded = table["stretch"].chunk(0).dictionary_encode()
    code = coded.indices.to_numpy()
    first = np.full(len(coded.dictionary), np.iinfo("i8").max)
    np.minimum.at(first, code, docs)
    of_text, start, least = earliest(coded.dictionary, first, length, shard_bytes)
    # A stretch that a smaller document holds too repeats as a whole.
    again = docs > first[code]
    size = np.array([len(t) for t in coded.dictionary.to_pylist()])
    rows = [np.flatnonzero(again)]
    begin, end = [np.zeros(len(rows[0]), "i8")], [size[code[rows[0]]]]
    # In its first document, only those strings do that also stand in another stretch.
    chosen = least < first[of_text]
    order = np.lexsort((start[chosen], of_text[chosen]))
    of_text, start = of_text[chosen][order], start[chosen][order]
    if len(start):
        heads = np.flatnonzero(np.append(True, (of_text[1:] != of_text[:-1]) | (start[1:] != start[:-1] + 1)))
        tails = np.append(heads[1:], len(start)) - 1
        own = np.flatnonzero(~again)
        own = own[np.argsort(code[own], kind="stable")]
        low, high = (np.searchsorted(code[own], of_text[heads], side=side) for side in ("left", "right"))
        n = high - low
        rows.append(own[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())])
        begin.append(np.repeat(start[heads], n))
        end.append(np.repeat(start[tails] + length, n))
    row, begin, end = map(np.concatenate, (rows, begin, end))
    places = table["start"].to_numpy()[row]
    return pa.table({"doc_id": docs[row], "row_key": table["row_key"].to_numpy()[row], "start": places + begin, "end": places + end})


# ---------------------------------------------------------------- documents

def _hot_repeats(rows: DataFrame, length: int) -> DataFrame:
    """As ``_repeats``, for anchors in too many places for one task.

    Equal stretches are reduced to their smallest document, then equal strings
    of different stretches, before either meets its copies.
    """
    same = ["anchor", "stretch"]
    distinct = stored(rows.groupBy(*same).agg(F.min("doc_id").alias("first")), "hot-stretches")
    starts = F.explode(F.sequence(F.lit(0), F.length("stretch") - length)).alias("at")
    strings = distinct.select("*", starts).withColumn("string", F.substring("stretch", F.col("at") + 1, F.lit(length)))
    least = strings.groupBy("string").agg(F.min("first").alias("least"))
    earlier = strings.join(least, "string").filter("least < first").groupBy(*same).agg(F.collect_list("at").alias("ats"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.length("stretch").alias("end")))
    parts = F.transform(F.coalesce("ats", F.array().cast("array<int>")), lambda at: F.struct(at.alias("start"), (at + length).alias("end")))
    found = rows.join(distinct.join(earlier, same, "left"), same)
    found = found.select("doc_id", "row_key", F.col("start").alias("base"), F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(parts)).alias("part"))
    return found.select("doc_id", "row_key", (F.col("base") + F.col("part.start")).alias("start"), (F.col("base") + F.col("part.end")).alias("end"))


def _joined(places: DataFrame) -> DataFrame:
    """Overlapping and touching ``places`` of each document as one, listed in ``spans``."""
    document = ["doc_id", "row_key"]
    in_order = Window.partitionBy(*document).orderBy("start", "end")
    new = F.coalesce(F.col("start") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spans = places.withColumn("new", new.cast("long")).withColumn("span", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy(*document, "span").agg(F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("place"))
    return spans.groupBy(*document).agg(F.sort_array(F.collect_list("place")).alias("spans"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``row_key`` and ``spans`` of documents with strings of ``length`` bytes that a smaller ``doc_id`` has too."""
    anchors = _anchored(docs, length)
    anchors = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    anchors = stored(anchors.filter("a < b").select("anchor", "n"), "repeated-anchors")
    size = anchors.agg(F.count("*").alias("anchors"), F.coalesce(F.sum("n"), F.lit(0)).alias("places")).first()
    known = docs.sparkSession.sparkContext.broadcast(_filter(anchors, size["anchors"]))
    hot = stored(anchors.filter(F.col("n") > HOT).select("anchor"), "hot-anchors")
    rows = _anchored(docs, length, known)
    shard_bytes = SHARD_BYTES
    tasks = F.lit(1 + size["places"] // TASK_STRETCHES)
    usual = rows.join(hot, "anchor", "left_anti").withColumn("task", F.pmod(F.xxhash64("anchor"), tasks))
    usual = usual.groupBy("task").applyInArrow(lambda table: _repeats(table, length, shard_bytes), REPEAT)
    if hot.isEmpty():
        return _joined(usual)
    return _joined(usual.union(_hot_repeats(stored(rows.join(hot, "anchor", "left_semi"), "hot-places"), length)))


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("bytes")


def cut_repeats(docs: DataFrame, length: int = 50, with_kept: bool = False) -> DataFrame:
    """Remove every byte that is covered by ``length`` bytes which also start in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, read as UTF-8; other columns are
    ignored.  Strings are judged on the input, and matches never cross
    documents.  Returns a row for each row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``,
    ``spans`` (``start`` and ``end`` of each run) and, with ``with_kept``, the
    remaining bytes as ``kept``.

    A null text is empty.  A row without an id stays whole and removes nothing
    elsewhere; rows with equal ids remove nothing from each other.  ``length``
    must be at least ``GRAM``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_bytes()).withColumn("row_key", F.xxhash64("bytes"))
    spans = stored(repeated_spans(docs, length), "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("bytes"), batch.column("spans").to_pylist()):
                text, spans = text.as_py(), spans or []
                kept = b"".join(text[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(text)]))
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc, len(text), len(text) - len(kept), len(spans), digest, spans, *[kept] * with_kept))
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "spans": place}
    kinds |= {"kept": pa.binary()} if with_kept else {}
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>"
    return docs.join(spans, ["doc_id", "row_key"], "left").select("doc_id", "bytes", "spans").mapInArrow(cut, schema + ", kept binary" * with_kept)
