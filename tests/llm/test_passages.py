"""Repeated passages against a search by brute force, over small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from storewright.llm import passages

DOCS = "doc_id long, text string, start string, row_key string, spans string"


def by_brute_force(rows, length=50):
    """(n_bytes, n_removed, n_spans, digest of the rest) of each row."""
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    first = {}
    for doc, text in texts:
        if doc is not None:
            for i in range(len(text) - length + 1):
                first[text[i : i + length]] = min(doc, first.get(text[i : i + length], doc))
    found = []
    for doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1) if doc is not None else ():
            if first[text[i : i + length]] < doc:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        found.append((doc, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def made_up_rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé日", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(6)]
    rows = [(i, " ".join([prose(rng.randint(0, 40)), rng.choice(shared), prose(rng.randint(0, 40)), rng.choice(shared)[: rng.randint(30, 90)]])) for i in range(120)]
    text = rows[7][1]
    rows += [(200 + i, text[:i] + "#" + text[i:]) for i in range(0, 60, 7)]  # near copies
    rows += [(-5, text), (300, text), (300, text), (300, prose(20) + text), (None, text), (None, None)]
    return rows + [(301, None), (302, ""), (303, "short"), (304, "a" * 500), (305, "a" * 49), (306, "b" + "a" * 50), (307, "\x00" * 120), (308, "\x00" * 60 + "c")]


@pytest.mark.parametrize("settings", [{}, {"SHARD_BYTES": 700, "SECTION_BYTES": 400}, {"HOT": 3, "TASK_STRETCHES": 50}])
def test_cut_text_matches_brute_force(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(passages, name, value)
    rows = made_up_rows()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS).repartition(4)
    found = passages.cut_repeats(docs, with_kept=True).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == by_brute_force(rows)
    for r in found:
        assert hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"]
        assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_removed"]


def test_no_documents(spark):
    assert passages.cut_repeats(spark.createDataFrame([], DOCS)).collect() == []


def test_suffixes_and_common_prefixes():
    rng = np.random.default_rng(2)
    for letters, size in ((2, 700), (5, 999), (1, 130)):
        text = rng.integers(0, letters, size).astype("u1")
        text[-20:] = 0
        raw = text.tobytes()
        order = passages.suffix_array(text)
        assert order.tolist() == sorted(range(size), key=lambda i: raw[i:])
        shared = passages.common_prefixes(text, order, 40)
        for k in range(1, size):
            a, b = raw[order[k] :].ljust(60, b"\0"), raw[order[k - 1] :].ljust(60, b"\0")
            assert shared[k] == next((i for i in range(40) if a[i] != b[i]), 40)
