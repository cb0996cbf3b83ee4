"""Collocations against a count by brute force, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storewright.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, n string, shard string"


def by_brute_force(rows, least, longest, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in candidates.items():
            if (p, a) not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(11)
    fixed = ["new york city hall", "per se", "Straße und Haus", "a b c d e f g", "x x x x x x"]
    word = lambda: rng.choice(["the", "of", "and", "Ünd", "Zeit", "city", "per", "x", "日本", "a", "b c", "é"])
    rows = []
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else word() + rng.choice([" ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(0, 40))]
        rows.append((" ".join(parts), rng.choice(["en", "en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), ("...", "de"), (" \t ", "fr"), ("once", "fr")]


@pytest.mark.parametrize("least, longest, top, slots", [(20, 5, 2000, 1 << 24), (60, 5, 7, 64), (3, 3, 50, 1 << 24)])
def test_collocations_match_brute_force(spark, monkeypatch, least, longest, top, slots):
    monkeypatch.setattr(phrases, "SLOTS", slots)  # with few slots many phrases share one
    monkeypatch.setattr(phrases, "WORDS", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *r, "x", "y", "z") for i, r in enumerate(rows)], DOCS).repartition(3)
    found = phrases.collocations(docs, least, longest, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, least, longest, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "one two, three. four\nfive six".encode() * 50
    whole = phrases.word_ids(text, phrases._Words())
    monkeypatch.setattr(phrases, "PART_BYTES", 10)
    assert phrases.word_ids(text, phrases._Words()).tolist() == whole.tolist()


def test_a_task_sends_each_phrase_once():
    counts = phrases._Counts()
    for _ in range(3):
        counts.add("en", np.array([7, 9], "u8"), np.array([[1, 2], [3, 4]], "u8"), np.array([2, 1]))
    counts.add("de", np.array([7], "u8"), np.array([[1, 2]], "u8"), np.array([5]))
    sent = [row for batch in counts.batches() for row in batch.to_pylist()]
    pair = lambda *ids: np.array(ids, "u8").tobytes()
    assert [(r["lang"], r["phrase"], r["n"]) for r in sent] == [("en", pair(1, 2), 6), ("en", pair(3, 4), 3), ("de", pair(1, 2), 5)]
    assert counts.size == 0 and not list(counts.batches())


def test_counts_that_a_task_cannot_hold_are_passed_on(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 4)
    monkeypatch.setattr(phrases, "WORDS", 50)
    rows = made_up_rows()[:150]
    docs = spark.createDataFrame([(i, *r, "x", "y", "z") for i, r in enumerate(rows)], DOCS)
    assert sorted(map(tuple, phrases.collocations(docs, 10, 4, 100).collect())) == by_brute_force(rows, 10, 4, 100)
