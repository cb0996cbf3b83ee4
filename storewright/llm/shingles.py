"""Hashes of word n-grams and min-wise sketches, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters handled at once.
PART_CHARS = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def plain_words(text: Column) -> Column:
    """Words in lower case with one blank between them; a word is a run of letters, marks and digits."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts (or parts of a long one, cut between words) of about ``PART_CHARS`` characters, with their numbers."""
    at, held, size = [], [], 0
    for i, text in enumerate(texts):
        while text:
            cut = text.find(" ", PART_CHARS) if len(text) > PART_CHARS else -1
            part, text = (text, "") if cut < 0 else (text[:cut], text[cut + 1 :])
            at.append(i)
            held.append(part)
            size += len(part)
            if size >= PART_CHARS:
                yield at, held
                at, held, size = [], [], 0
    if held:
        yield at, held


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of ``plain_words`` texts, and the number of words in each text."""
    found, sizes = [], np.zeros(len(texts), np.int64)
    for at, held in _parts(texts):
        data = np.frombuffer(("\n".join(held) + "\n").encode("utf-8", "replace"), np.uint8)
        ends = np.flatnonzero(data <= 32)
        starts = np.r_[0, ends[:-1] + 1]
        powers = np.full(len(data), BASE)
        powers[0] = 1
        powers = np.cumprod(powers)
        sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)]
        back = np.full(len(data), INVERSE)
        back[0] = 1
        found.append(_mix((sums[ends] - sums[starts]) * np.cumprod(back)[starts]))
        np.add.at(sizes, at, np.diff(np.r_[0, np.searchsorted(ends, np.flatnonzero(data == 10)) + 1]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64), sizes


def shingle_hashes(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``words`` words, and their number in each text.

    A text with fewer words is one shingle, and a text without any has none.
    """
    hashes, sizes = word_hashes(texts)
    starts = np.cumsum(sizes) - sizes
    n = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    first = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
    padded = np.r_[hashes, np.zeros(words, np.uint64)]
    left = np.repeat(sizes, n) - (first - np.repeat(starts, n))  # words from here to the text's end
    mixed = np.zeros(len(first), np.uint64)
    for i in range(words):
        mixed = mixed * BASE + np.where(i < left, padded[first + i], np.uint64(0))
    return _mix(mixed), n


def sketches(values: np.ndarray, sizes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """For each text with shingles, the least of ``length`` different 32-bit hashes over its shingles."""
    factors = np.random.default_rng(seed).integers(1 << 62, size=length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    found = np.empty((len(sizes), length), np.uint32)
    for i, factor in enumerate(factors):
        found[:, i] = np.minimum.reduceat(((values * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return found
