"""Infer the languages mixed in each text and their shares.

Every word has a likelihood in each language, the product of its letter
n-grams' probabilities.  Expectation-maximisation finds the shares of the
languages that make a text likeliest.  A further language is accepted only if
it raises the likelihood by more than a penalty for its share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Letter trigrams are counted in this many buckets.
BUCKETS = 1 << 15
#: Characters handled at once.
PART_CHARS = 1 << 20
#: Beyond this many words of a text, equal ones are counted instead of kept, to bound memory.
MAX_UNITS = 1 << 18
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter, and the positions at which words start among them."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 0)
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA6B) + codes[at + 1] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(17)).astype(np.int32), np.flatnonzero(~letter[at - 1])


@dataclass
class LanguageModel:
    languages: list[str]
    logs: np.ndarray  # by trigram bucket and language


def fit(docs: DataFrame, max_texts: int = 4_000, seed: int = 3) -> LanguageModel:
    """Learn trigram probabilities from ``text`` and ``lang`` of ``docs``.

    About ``max_texts`` texts of each language, chosen by a hash of ``doc_id``,
    are read.  Rows with null ``text`` or ``lang`` teach nothing.
    """
    docs = docs.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), "f4"))
    shares = docs.sparkSession.createDataFrame([(k, max_texts / n) for k, n in sizes.items()], "lang string, share double")
    chosen = (
        docs.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang")  # one row for each language
        .filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
        .select("lang", "text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                mine = totals.setdefault(lang, np.zeros(BUCKETS))
                for start in range(0, len(text), PART_CHARS):
                    mine += np.bincount(trigrams(text[start : start + PART_CHARS])[0], minlength=BUCKETS)
        for lang, mine in totals.items():
            seen = np.flatnonzero(mine)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": mine[seen]})

    counts = chosen.mapInPandas(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((BUCKETS, len(languages)), 0.1)
    found = counts.toPandas()  # at most BUCKETS rows for each language
    table[found["bucket"], found["lang"].map({k: i for i, k in enumerate(languages)})] += found["n"]
    return LanguageModel(languages, np.log(table / table.sum(0)).astype("f4"))


def _counted(units: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal rows of ``units`` once, with their ``times`` added up."""
    rows = np.ascontiguousarray(units).view(f"V{units.itemsize * units.shape[1]}").ravel()
    _, first, place = np.unique(rows, return_index=True, return_inverse=True)
    return units[first], np.bincount(place, times).astype("f4")


def _units(text: str, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of the words in each language, and how often each occurs."""
    units, times = np.zeros((0, logs.shape[1]), "f4"), np.zeros(0, "f4")
    for start in range(0, len(text), PART_CHARS):
        grams, words = trigrams(text[start : start + PART_CHARS])
        if len(grams):
            found = np.add.reduceat(logs[grams], words if words[0] == 0 else np.r_[0, words], axis=0)
            units, times = np.concatenate([units, found]), np.append(times, np.ones(len(found), "f4"))
            if len(units) > MAX_UNITS:
                units, times = _counted(units, times)
    return units, times


def _expect(
    likelihood: np.ndarray, times: np.ndarray, starts: np.ndarray, of: np.ndarray, shares: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each text after ``steps``, and the texts' log-likelihood."""
    sizes = np.add.reduceat(times, starts, dtype="f8")[:, None]
    for _ in range(steps):
        weighted = likelihood * shares[of]
        weighted *= (times / weighted.sum(1))[:, None]
        shares = np.add.reduceat(weighted, starts, axis=0) / sizes
    total = np.einsum("ij,ij->i", likelihood, shares[of])
    return shares, np.add.reduceat(times * np.log(np.maximum(total, 1e-30)), starts)


def mixtures(counted: list[tuple[np.ndarray, np.ndarray]], penalty: float = 3.0, steps: int = 6) -> np.ndarray:
    """Shares of the languages in texts, given their words' log-likelihoods and how often each occurs (at least one word each).

    Language sets grow by the next largest share; of these, the set with the
    largest likelihood less ``penalty`` times the logarithm of the number of
    words for each further language is taken.
    """
    logs, times = (np.concatenate(side) for side in zip(*counted))
    rows = np.array([len(u) for u, _ in counted])
    starts, of = np.r_[0, np.cumsum(rows)[:-1]], np.repeat(np.arange(len(rows)), rows)
    sizes = np.add.reduceat(times, starts, dtype="f8")
    best = logs.max(1, keepdims=True)
    likelihood = np.maximum(np.exp(logs - best), np.float32(1e-20))
    singles = np.add.reduceat((logs - best).astype("f8") * times[:, None], starts, axis=0)
    n, k = singles.shape
    chosen = np.eye(k)[singles.argmax(1)]
    value = singles.max(1)
    full, reached = _expect(likelihood, times, starts, of, np.full((n, k), 1 / k, "f4"), steps)
    open_ = np.flatnonzero(reached - penalty * np.log(sizes + 1) > value)  # no other set can win elsewhere
    order = np.argsort(-full, axis=1, kind="stable")
    for size in range(2, k + 1):
        if not len(open_):
            break
        inside = np.isin(of, open_)
        part = np.zeros((n, k), "f4")
        np.put_along_axis(part, order[:, :size], np.take_along_axis(full, order[:, :size], 1) + np.float32(1e-3), 1)
        part = (part / part.sum(1, keepdims=True))[open_]
        of_part = np.repeat(np.arange(len(open_)), rows[open_])
        starts_part = np.r_[0, np.cumsum(rows[open_])[:-1]]
        shares, reached = _expect(likelihood[inside], times[inside], starts_part, of_part, part, 2 * steps)
        reached = reached - penalty * (size - 1) * np.log(sizes[open_] + 1)
        better = reached > value[open_]
        chosen[open_[better]], value[open_[better]] = shares[better], reached[better]
        open_ = open_[better]  # a set that adds nothing isn't extended
    return chosen


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``langs`` and ``shares`` for every whole text.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``langs`` and ``shares`` list all languages of the text, largest
    share first.  Texts that are null or have no letter, and all texts if the
    model knows no language, are ``und`` with score 0 and empty lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    columns = {"lang_pred": pa.string(), "score": pa.float64(), "langs": pa.list_(pa.string()), "shares": pa.list_(pa.float64())}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, logs = shared.value.languages, shared.value.logs
        for batch in batches:
            result = [(UNKNOWN, 0.0, [], [])] * batch.num_rows
            held: list[tuple[np.ndarray, np.ndarray]] = []
            rows: list[int] = []

            def close() -> None:
                for row, shares in zip(rows, mixtures(held) if rows else ()):
                    order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                    result[row] = languages[order[0]], min(1.0, float(shares[order[0]])), [languages[i] for i in order], [float(shares[i]) for i in order]
                held.clear()
                rows.clear()

            waiting = 0
            for row, text in enumerate(batch.column("text").to_pylist()):
                units, times = _units(text, logs) if text and languages else ((), ())
                if len(units):
                    held.append((units, times))
                    rows.append(row)
                    waiting += len(units)
                if waiting > MAX_UNITS:
                    close()
                    waiting = 0
            close()
            found = [pa.array([r[i] for r in result], kind) for i, kind in enumerate(columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names=["doc_id", *columns])

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").mapInArrow(apply, "doc_id long, lang_pred string, score double, langs array<string>, shares array<double>")
