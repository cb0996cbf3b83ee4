"""Links between the tokens of two tokenizers, against a plain reading of both over small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from storewright.llm import packing, token_links

DOCS = "doc_id long, text string, bucket string, n_a string"


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, and the documents of each pair."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_file, b_file = files()
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}

    def cut(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        whole = (" " + text).encode()
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            return []
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        rest_b = iter(zip(ids_b, bytes_b))
        for i, token in zip(ids_a, bytes_a):
            left.append(i)
            at_a += len(token)
            while at_b < at_a:
                j, piece = next(rest_b)
                right.append(j)
                at_b += len(piece)
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        return groups

    groups = [cut(t) if t else [] for t in texts]
    links = [Counter((i, j) for left, right in g for i in left for j in right) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    rows = []
    for g, found in zip(groups, links):
        rows.append((
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(found.values()),
            sum(n for p, n in found.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in found.items()),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g),
        ))
    return rows, docs


def odd_texts():
    rng = random.Random(5)
    words = ["the", "and", "streets", "Überraschung", "привет", "日本語", "naïve", "é", "x" * 40, "12345", "\U0001f600", "don't"]
    made_up = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    odd = [None, "", " ", "  two  blanks ", "\n\n\t", "a", "<|endoftext|> and </s>", "▁", "\x00\x01", "a" * 3000, "  ", "same", "same"]
    return made_up + odd


def test_links_match_a_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(token_links, "MERGE_BYTES", 2000)  # several tasks merge the runs of a bucket
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(5)
    documents, pairs = token_links.link_tokens(docs, *files(), with_groups=True)
    rows, counts = expected(texts)
    found = {r["doc_id"]: r for r in documents.collect()}
    assert len(found) == len(texts)
    for i, row in enumerate(rows):
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) == row, texts[i]
        assert r["groups_sha256"] == (hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "")
    assert {(r["a"], r["b"]): r["n"] for r in pairs.collect()} == dict(counts)


def test_links_are_counted_alike_in_slices(monkeypatch):
    rng = np.random.default_rng(4)
    group_a, group_b = np.sort(rng.integers(0, 40, 200)), np.sort(rng.integers(0, 40, 150))
    tokens = rng.integers(0, 9, 200), rng.integers(0, 9, 150), group_a, group_b, group_a // 10, 4, 9
    whole = token_links._pairs(*tokens)
    monkeypatch.setattr(token_links, "LINKS", 50)
    assert all((a == b).all() for a, b in zip(whole, token_links._pairs(*tokens)))


def test_long_texts_are_encoded_in_parts(monkeypatch):
    text = " ".join(odd_texts()[i] for i in range(60))
    a, b = token_links.Tokenizers(*(open(f, "rb").read() for f in files())).encode(text)
    monkeypatch.setattr(packing, "PART_CHARS", 500)
    tokenizers = token_links.Tokenizers(*(open(f, "rb").read() for f in files()))
    in_parts = tokenizers.encode(text)
    assert a.tolist() == in_parts[0].tolist() and b.tolist() == in_parts[1].tolist()


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)], [(None, "same", "", ""), (None, "same", "", ""), (3, "same", "", "")]])
def test_empty_tables_and_rows_without_ids(spark, rows):
    documents, pairs = token_links.link_tokens(spark.createDataFrame(rows, DOCS), *files())
    assert documents.count() == len(rows)
    assert {r["n"] for r in pairs.collect()} <= {3}
