"""Score texts for toxicity with a weighted lexicon.

Terms are found by an Aho-Corasick automaton in a folded text, in which
look-alike letters and digits written for letters are the letters they stand
for.  Terms within an exception phrase don't count.  The weights of the terms
that a text holds, as a total and for its length, give its score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.llm.shingles import plain_words, shingle_hashes
from storewright.llm.storage import stored

#: Insults that weigh ``PRIOR_WEIGHT`` until labelled texts say otherwise.
SEED_TERMS = """
asshole bastard bitch bullshit clown coward cretin crap creep degenerate dickhead disgusting dumb dumbass dumbfuck
fool freak fuck fucker fucking garbage idiot idiotic imbecile jackass jerk loser lowlife moron moronic motherfucker
parasite pathetic pig piss prick psycho retard retarded scum scumbag shit shithead shut slut stupid subhuman sucker
trash ugly vermin whore wimp worthless
arschloch blödmann dummkopf dumm drecksau hurensohn idiotin miststück schlampe scheisse scheiße schwachkopf trottel versager vollidiot wichser
abruti connard connasse débile merde minable pourriture salaud salope stupide
basura cabrón estúpido gilipollas imbécil inútil mierda pendejo puta
""".split()
#: Phrases in which a term is no insult.
EXCEPTION_PHRASES = (
    "trash can", "trash cans", "trash bin", "trash bag", "trash bags", "garbage collection", "garbage collector",
    "garbage can", "garbage truck", "clown fish", "guinea pig", "pig iron", "shut down", "shut off", "shut up shop",
    "dumb terminal", "dumb waiter", "bastard file", "ugly duckling", "sucker rod", "fool proof", "creep test",
)
#: Letters of other scripts that look like Latin ones, then digits and signs written for letters. "l" folds to "i",
#: because "1" is written for both.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "i", "м": "m",
    "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ß": "ss", "ø": "o", "ł": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
}
#: A term's weight before labelled texts are seen, and the number of texts that this opinion counts for.
PRIOR_WEIGHT, PRIOR_TEXTS = 3.0, 2.0
#: Intercept, total and density coefficients of the score that labelled texts move, and how firmly they hold.
PRIOR_CURVE, PRIOR_FIRMNESS = np.array([-3.0, 1.6, 1.2]), 0.5


class _Folding(dict):
    """Folds each character when it is first met: case, width, accents and look-alikes."""

    def __missing__(self, code: int) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(c))
        if unicodedata.category(chr(code)) in ("Cf", "Mn"):  # invisible signs and accents
            plain = ""
        self[code] = found = "".join(LOOKALIKES.get(c, c if c.isalnum() else " ") for c in plain) if plain.strip() else plain and " "
        return found


_folding = _Folding()


def fold(text: str) -> str:
    """Letters that look alike become one letter; what is neither letter nor digit becomes a blank.

    A "$" or "@" at a word's end is punctuation and no letter.
    """
    folded = text.translate(_folding) if "$" not in text and "@" not in text else _fold_signs(text)
    return folded


def _fold_signs(text: str) -> str:
    for sign in "$@":
        pieces = text.split(sign)
        text = pieces[0] + "".join((sign if p[:1].isalnum() else " ") + p for p in pieces[1:])
    return text.translate(_folding)


@dataclass
class ToxicityModel:
    """Term weights by folded term, exception phrases, and the curve from weights to a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: np.ndarray

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {' '.join(fold(phrase).split())} ", (0.0, len(" ".join(fold(phrase).split()))))
        for term, weight in self.weights.items():
            found.add_word(f" {term} ", (weight, len(term)))
        found.make_automaton()
        return found


def features(text: str | None, automaton) -> tuple[int, float, float]:
    """Number of terms, and the logarithms of their total weight and of their weight for 100 words."""
    if not text:
        return 0, 0.0, 0.0
    words = fold(text).split()
    hits, free_from = [], -1
    for end, (weight, size) in automaton.iter(f" {' '.join(words)} "):
        start = end - size
        if weight == 0:  # an exception phrase frees what it covers
            while hits and hits[-1][0] >= start:
                hits.pop()
            free_from = end
        elif start >= free_from:
            hits.append((start, weight))
    total = max(0.0, sum(w for _, w in hits))
    return len(hits), math.log1p(total), math.log1p(100 * total / max(20, len(words)))


def _least_shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the least hash of a text's word 5-grams, which near copies mostly share."""
    for batch in batches:
        values, sizes = shingle_hashes(batch["words"].tolist(), 5)
        least = np.zeros(len(batch), np.int64)
        some = np.flatnonzero(sizes)
        if len(some):
            least[some] = np.minimum.reduceat(values, (np.cumsum(sizes) - sizes)[some]).view(np.int64)
        yield pd.DataFrame({"text": batch["text"], "toxic": batch["toxic"], "least": least})


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update({w for w in fold(text or "").split() if 3 <= len(w) <= 40})
        table = pd.DataFrame({"toxic": counts[1], "clean": counts[0]}, dtype="float64").fillna(0)
        yield table.rename_axis("term").reset_index()


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, seed: int = 5) -> ToxicityModel:
    """Learn term weights and the score's curve from labelled texts.

    ``docs`` has ``doc_id``, ``text``; ``labels`` has ``doc_id``, ``toxic`` (0
    or 1, others are left out).  About ``max_texts`` labelled documents, chosen
    by a hash of their id, are read.  A term enters the lexicon if it stands in
    toxic texts far more often than chance allows, and weighs its log-odds.
    Of near copies mostly one teaches, as the words of a text that was copied
    often would seem to go with its label.
    Without labels the seed terms and the curve keep their prior values.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null")
    share = max_texts / max(1, labels.count())
    chosen = stored(labels.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < share * 1_000_000), "toxicity-labels")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", plain_words(F.col("text")).alias("words"))
    texts = texts.mapInPandas(_least_shingle, "text string, toxic int, least long")
    texts = stored(texts.dropDuplicates(["toxic", "least"]), "toxicity-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    weights = {f: PRIOR_WEIGHT for t in SEED_TERMS for f in (fold(t), fold(t + "s"))}
    terms = (
        texts.mapInPandas(_term_counts, "term string, toxic double, clean double")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    if n_toxic and n_clean:
        expected = (F.col("toxic") + F.col("clean")) * (n_toxic / (n_toxic + n_clean))
        surprise = (F.col("toxic") - expected) / F.sqrt(expected)
        known = F.col("term").isin([*weights])
        # Log-odds, as if PRIOR_TEXTS more toxic texts had held the term, and as many clean ones as its prior weight says.
        prior_clean = F.when(known, PRIOR_TEXTS * math.exp(-PRIOR_WEIGHT)).otherwise(PRIOR_TEXTS) * (n_clean / n_toxic)
        odds = F.log((F.col("toxic") + PRIOR_TEXTS) / n_toxic) - F.log((F.col("clean") + prior_clean) / n_clean)
        learned = terms.filter(known | ((F.col("toxic") >= 5) & (surprise > 6)))
        weights |= {r["term"]: r["weight"] for r in learned.select("term", odds.alias("weight")).collect()}
    model = ToxicityModel({t: w for t, w in weights.items() if w > 0.5}, EXCEPTION_PHRASES, PRIOR_CURVE)

    shared = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = shared.value.automaton()
        for batch in batches:
            found = [features(t, automaton) for t in batch["text"]]
            yield pd.DataFrame({"total": [f[1] for f in found], "density": [f[2] for f in found], "toxic": batch["toxic"]})

    rows = texts.mapInPandas(measure, "total double, density double, toxic int").toPandas()  # bound by max_texts
    model.curve = _fit_curve(rows)
    return model


def _fit_curve(rows: pd.DataFrame) -> np.ndarray:
    """Logistic regression by Newton steps, held near the prior curve."""
    x = np.column_stack([np.ones(len(rows)), rows["total"], rows["density"]]).astype(float)
    y, curve = rows["toxic"].to_numpy(float), PRIOR_CURVE.copy()

    def loss(c: np.ndarray) -> float:
        return np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ c)).sum() + PRIOR_FIRMNESS / 2 * ((c - PRIOR_CURVE) ** 2).sum()

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        gradient = x.T @ (y - p) - PRIOR_FIRMNESS * (curve - PRIOR_CURVE)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + PRIOR_FIRMNESS * np.eye(3), gradient)
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-9:
            step /= 2
        curve = curve + step
        if np.abs(step).max() < 1e-6:
            break
    return curve


def _scores(texts: Iterable[str | None], automaton, curve: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The score and the number of terms of each text."""
    found = [features(t, automaton) for t in texts]
    x = np.array([(1.0, total, density) for _, total, density in found]).reshape(-1, 3)
    return 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30))), [n for n, _, _ in found]


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``n_terms`` for every whole text.

    Null and empty texts hold no term and get the score of such texts.  Rows
    that repeat are scored each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            scores, terms = _scores((t.as_py() for t in batch.column("text")), automaton, shared.value.curve)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(terms, pa.int64())], names=["doc_id", "score", "n_terms"])

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").mapInArrow(apply, "doc_id long, score double, n_terms long")


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``toxic_from``, with all of their columns.

    Each row is judged by its own text, so ids may be null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            scores, _ = _scores((t.as_py() for t in batch.column("text")), automaton, shared.value.curve)
            yield batch.filter(pa.array(scores < toxic_from))

    return docs.mapInArrow(apply, docs.schema)
