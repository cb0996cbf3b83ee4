"""Find phrases whose words stand together far more often than chance would have it.

Dynamic itemset counting: the texts are dealt into shards that are scanned in a
cycle, and phrases of all lengths are counted in the same scans.  A longer
phrase is counted from the scan after both phrases within it that are one word
shorter have become frequent, until it has seen each shard once.  The scans
count in slots that phrases share by their hashes, so rare phrases are never
shuffled.  Phrases whose slots became frequent are counted in other slots once
more, and a last scan counts exactly those that are frequent there too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewright.llm.storage import stored
from storewright.session import new_work_dir

#: What parts a text into pieces; no phrase crosses it.
BREAKS = re.compile(rb"[.,;:!?\x0a-\x0d]")
#: Shards of the texts, and bytes of a word's id in a phrase.
SHARDS, ID = 2, 8
#: Slots that count phrases, a power of two.  Where phrases share one, more of them reach the exact count, but none is lost or miscounted.
SLOTS = 1 << 24
#: Slots that are sent together, and tasks that add them up.
PART, ADDERS = 1 << 14, 16
NEVER = 255
#: Words that are counted together, bytes of a text that are read at once, and words that a task remembers.
WORDS, PART_BYTES, KNOWN = 1 << 20, 1 << 22, 1 << 20
#: Phrases whose counts a task holds before it passes them on.
HELD = 1 << 21


class _Words(dict):
    """Ids of words; ``fresh`` has those met for the first time."""

    def __init__(self):
        super().__init__({b".": 0})
        self.fresh: list[tuple[bytes, bytes]] = []

    def __missing__(self, word: bytes) -> int:
        digest = blake2b(word, digest_size=ID).digest()
        self.fresh.append((digest, word))
        self[word] = found = int.from_bytes(digest, "little")
        return found


def word_ids(text: bytes, known: _Words) -> np.ndarray:
    """Ids of the words of ``text`` in lower case, with 0 between pieces."""
    found, at = [np.zeros(0, "u8")], 0
    while at < len(text):
        cut = BREAKS.search(text, at + PART_BYTES)
        end = cut.end() if cut else len(text)
        words = BREAKS.sub(b" . ", text[at:end]).lower().split()
        found.append(np.fromiter(map(known.__getitem__, words), "u8", len(words)))
        at = end
    return np.concatenate(found)


def _in_shards(docs: DataFrame) -> str:
    """Write the word ids of each text, and new words beside them; returns the folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = _Words(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = word_ids(text.as_py(), known)
                rows.append((number % SHARDS, lang, ids.tobytes(), [i for i, _ in known.fresh], [w.decode() for _, w in known.fresh]))
                number += 1
                known.fresh.clear()
                if len(known) > KNOWN:
                    known = _Words()
            columns = zip(*rows) if rows else [()] * 5
            kinds = pa.int32(), pa.string(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["shard", "lang", "words", "ids", "texts"])

    folder = new_work_dir(docs.sparkSession, "word-shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    rows = texts.mapInArrow(run, "shard int, lang string, words binary, ids array<binary>, texts array<string>")
    rows.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return folder


# ---------------------------------------------------------------- counting

def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _lang_key(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _following(hashes: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of phrases of ``size + 1`` words from those of ``size`` words."""
    return _mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size:])


def phrases_by_size(words: np.ndarray, lang: str, since: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size the phrases of ``words``: their hashes, their slots, and the scan from which each is counted.

    ``since`` has for each slot the scan from which longer phrases may use it.
    Phrases of the longest size have the upper half of the slots to themselves.
    """
    words, half = np.append(words, np.uint64(0)), len(since) // 2
    hashes, start = _mixed(words ^ _lang_key(lang)), np.where(words > 0, 0, NEVER).astype("u1")
    for size in range(1, longest + 1):
        slots = (hashes & np.uint64(half - 1)).astype("i4") + (half if size == longest else 0)
        yield size, hashes, slots, start
        frequent = np.maximum(start, since[slots])
        start = np.maximum(frequent[:-1], frequent[1:])
        if not len(start) or start.min() == NEVER:
            return
        hashes = _following(hashes, words, size)


def _second_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Slots that phrases sharing one by :func:`phrases_by_size` don't share again."""
    return ((hashes >> np.uint64(32)) & np.uint64(slots - 1)).astype("i4")


def _in_few_tasks(texts: DataFrame) -> DataFrame:
    """As many tasks as run at a time: each sends its counts once, so what is sent doesn't grow with the number of files."""
    return texts.select("lang", "words").coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def _texts(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[tuple[str, np.ndarray]]:
    """The words of many texts of a language at a time, with 0 between texts."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(lang, []).append(words)
            size += len(words)
        if size > together:
            yield from ((lang, np.frombuffer(bytes(ID).join(texts), "u8")) for lang, texts in held.items())
            held, size = {}, 0
    yield from ((lang, np.frombuffer(bytes(ID).join(texts), "u8")) for lang, texts in held.items())


def _scan(texts: DataFrame, before: DataFrame | None, since: np.ndarray, step: int | None, least: int, longest: int) -> DataFrame:
    """Occurrences in each slot after one more scan, written by parts of the slots; ``before`` has those of earlier scans.

    Without ``step``, phrases whose slots are frequent are counted in their second slots.  Counts stop at ``least``.  ``frequent`` has the slots of a part that have reached it.
    """
    # Most slots are unused, so this is small; each scan has its own, which goes with it.
    shared = texts.sparkSession.sparkContext.broadcast(zstandard.compress(since.tobytes(), 1))
    together, slots = WORDS * ID, len(since)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since, total = np.frombuffer(zstandard.decompress(shared.value), "u1"), np.zeros(slots, "u4")
        for lang, words in _texts(batches, together):
            for _, hashes, at, start in phrases_by_size(words, lang, since, longest):
                if step is None:
                    at = _second_slots(hashes[np.maximum(start, since[at]) < NEVER], slots)
                else:
                    at = at[(start <= step) & (step < start.astype("i4") + SHARDS)]
                np.add.at(total, at, np.uint32(1))
        for part in range(0, slots, PART):
            counts = np.minimum(total[part : part + PART], least)
            if counts.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zstandard.compress(counts.astype("u4").tobytes(), 1)]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(zstandard.decompress(packed), "u4")
                totals[part] = np.minimum(totals[part] + counts, least).astype("u4") if part in totals else counts
        for part, counts in totals.items():
            frequent = (np.flatnonzero(counts >= least) + part).astype("i4").tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [zstandard.compress(counts.tobytes(), 1)], "frequent": [frequent]})

    counts = _in_few_tasks(texts).mapInArrow(count, "part int, counts binary")
    if before is not None:
        counts = counts.union(before.select("part", "counts"))
    found = stored(counts.repartition(ADDERS, "part").mapInArrow(add_up, "part int, counts binary, frequent binary"), "phrase-slots")
    shared.destroy()
    return found


def _frequent(counts: DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(r.frequent for r in counts.select("frequent").collect()), "i4")


class _Counts:
    """Occurrences of phrases, by language and number of words."""

    def __init__(self):
        self.found: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        self.size = 0

    def add(self, lang: str, hashes: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> None:
        self.found.setdefault((lang, phrases.shape[1]), []).append((hashes, phrases, counts))
        self.size += len(hashes)

    def merge(self) -> None:
        """Hold each phrase once."""
        for key, parts in self.found.items():
            if len(parts) > 1:
                hashes, phrases, counts = (np.concatenate(p) for p in zip(*parts))
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
                self.found[key] = [(hashes[first], phrases[order[first]], np.add.reduceat(counts[order], first))]
        self.size = sum(len(p[0]) for parts in self.found.values() for p in parts)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """All phrases with their counts, which are then held no longer."""
        self.merge()
        for (lang, size), [(_, phrases, counts)] in self.found.items():
            for at in range(0, len(counts), WORDS):
                part, n = phrases[at : at + WORDS], counts[at : at + WORDS]
                ends = np.arange(len(n) + 1, dtype="i4") * (ID * size)
                packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(part.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), packed, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])
        self.found, self.size = {}, 0


def _exact(texts: DataFrame, since: np.ndarray, second: np.ndarray, longest: int) -> DataFrame:
    """Occurrences of all phrases both of whose slots are frequent, and of all words together as the empty phrase."""
    shared = texts.sparkSession.sparkContext.broadcast([zstandard.compress(a.tobytes(), 1) for a in (since, second)])
    together, held = WORDS * ID, HELD

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since, second = (np.frombuffer(zstandard.decompress(a), "u1") for a in shared.value)
        totals, counts = Counter(), _Counts()
        for lang, words in _texts(batches, together):
            totals[lang] += np.count_nonzero(words)
            for size, hashes, slots, start in phrases_by_size(words, lang, since, longest):
                at = np.flatnonzero(np.maximum(start, since[slots]) < NEVER)
                at = at[second[_second_slots(hashes[at], len(second))] > 0]
                if len(at):
                    found, first, count = np.unique(hashes[at], return_index=True, return_counts=True)
                    phrases = np.lib.stride_tricks.sliding_window_view(np.append(words, np.uint64(0)), size)[at[first]]
                    counts.add(lang, found, phrases, count)
            if counts.size > held:
                counts.merge()
                if counts.size > held // 2:
                    yield from counts.batches()
        yield from counts.batches()
        yield pa.RecordBatch.from_pydict({"lang": pa.array(totals.keys(), pa.string()), "phrase": pa.array([b""] * len(totals), pa.binary()), "n": pa.array(totals.values(), pa.int64())})

    counts = _in_few_tasks(texts).mapInArrow(run, "lang string, phrase binary, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _count_all(spark, folder: str, least: int, longest: int) -> DataFrame:
    """Occurrences of all phrases that have ``least``, and of all words together as the empty phrase."""
    since, step, last, counts = np.full(SLOTS, NEVER, "u1"), 0, 0, None
    texts = spark.read.schema("lang string, words binary, shard int").parquet(folder)
    while step < last + SHARDS:
        counts = _scan(texts.filter(F.col("shard") == step % SHARDS), counts, since, step, least, longest)
        frequent = _frequent(counts)
        new = frequent[since[frequent] == NEVER]
        step += 1
        since[new] = step
        if (new < SLOTS // 2).any():  # there may be longer phrases to count
            last = step
    second = np.zeros(SLOTS, "u1")
    second[_frequent(_scan(texts, None, since, None, least, longest))] = 1
    return _exact(texts, since, second, longest).filter((F.col("n") >= least) | (F.length("phrase") == 0))


# ---------------------------------------------------------------- scores

def _within(phrase: Column, start: Column, words: Column) -> Column:
    return F.substring(phrase, (start * ID + 1).cast("int"), (words * ID).cast("int"))


def _worded(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``phrases`` with their words as ``text``; they are few, so the vocabulary stays where it is."""
    places = F.posexplode(F.transform(F.sequence(F.lit(0), F.col("words") - 1), lambda i: _within(F.col("phrase"), i, F.lit(1)))).alias("at", "id")
    parts = phrases.select("lang", "phrase", places)
    needed = F.broadcast(parts.select("id").distinct())
    texts = vocabulary.join(needed, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    words = parts.join(texts, "id").groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("found"))
    return phrases.join(words, ["lang", "phrase"]).withColumn("text", F.array_join("found.text", " "))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A-Z are
    lower-cased, texts are parted at punctuation and line ends, and words at
    blanks and tabs.  Phrases have 2 to ``longest`` words and ``least``
    occurrences ``a``.  With ``n`` words in the language and ``l`` and ``r``
    occurrences of the two parts at a cut, ``score`` is ``1000 a n / (l r)``,
    rounded down, at the cut where it is lowest, the first of equal ones.  A
    phrase that a longer one contains as often as it occurs is left out.

    Returns ``lang``, ``rank`` (by ``score``, then ``a``, then the phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.  A null text is empty,
    the language of a null ``lang`` is ``und``, and each row counts, repeated
    ones too.  No documents give no rows.
    """
    spark = docs.sparkSession
    folder = _in_shards(docs)
    counts = stored(_count_all(spark, folder, least, longest), "phrases")
    totals = counts.filter(F.length("phrase") == 0).select("lang", F.col("n").alias("total"))
    frequent = counts.filter(F.length("phrase") > 0).withColumn("words", (F.length("phrase") / ID).cast("int"))
    candidates = frequent.filter("words > 1").withColumnRenamed("n", "a")

    inner = candidates.filter("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(0), F.col("words") - F.col("size"))).alias("start"))
    inner = inner.select("lang", _within(F.col("phrase"), F.col("start"), F.col("size")).alias("phrase"), "a").distinct()
    candidates = candidates.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _within(F.col("phrase"), F.lit(0), F.col("cut")), "right": _within(F.col("phrase"), F.col("cut"), F.col("words") - F.col("cut"))})
    part = lambda name, n: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    whole = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000BD * {whole('a')} * {whole('total')}) div ({whole('l')} * {whole('r')})")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    vocabulary = spark.read.schema("ids array<binary>, texts array<string>, shard int").parquet(folder)
    vocabulary = vocabulary.select(F.explode(F.arrays_zip("ids", "texts")).alias("word")).select(F.col("word.ids").alias("id"), F.col("word.texts").alias("text"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"))
    leading = best.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top)  # with all that tie for the last place
    found = _worded(stored(leading, "scored-phrases"), vocabulary)
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "text")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"
    )
