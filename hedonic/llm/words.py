"""Hashes of the words and word sequences of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from hedonic.llm.arrow import mix

# Bytes that end a word: space, tab, line feed, vertical tab, form feed, return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x9E3779B97F4A7C15
# Bytes hashed at once, however long a text is.
PIECE = 1 << 16


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A scrambled value for each byte; A-Z get those of a-z."""
    value = np.arange(1, 257, dtype=np.uint64)
    value[65:91] = value[97:123]
    return mix(value * np.uint64(BASE)) | np.uint64(1)


@lru_cache(maxsize=4)
def powers(n: int, base: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts in a byte buffer, A-Z in lower case.

    Returns a 64-bit hash for each word, its first and end byte, and for each
    text the position of its first word (one more entry than texts). A word is
    a longest run of bytes other than ``SPACES`` within one text.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    inside = ~space[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    found = np.zeros(len(first), np.uint64)
    total = np.zeros(PIECE + 1, np.uint64)
    for at in range(0, n, PIECE):
        piece = data[at:at + PIECE]
        np.cumsum(byte_values()[piece] * powers(PIECE, BASE)[:len(piece)], out=total[1:len(piece) + 1])
        a, b = np.searchsorted(after, at, side="right"), np.searchsorted(first, at + len(piece))
        if a == b:
            continue
        begin = np.maximum(first[a:b] - at, 0)
        part = (total[np.minimum(after[a:b] - at, len(piece))] - total[begin]) * powers(PIECE, pow(BASE, -1, 1 << 64))[begin]
        if first[a] < at:
            # A word that began in an earlier piece goes on.
            part[:1] *= np.uint64(pow(BASE, at - int(first[a]), 1 << 64))
        found[a:b] += part
    return mix(found), first, after, np.searchsorted(first, offsets)


def hashed_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct hashes of ``size`` consecutive words, sorted, for each text.

    A text with fewer words has one, of all its words; one without words none.
    """
    joined = np.zeros(len(words), np.uint64)
    if len(words) >= size:
        span = len(words) - size + 1
        for k in range(size):
            joined[:span] = joined[:span] * np.uint64(BASE) + words[k:k + span]
        joined = mix(joined)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(joined[a:b - size + 1])
            keep = np.ones(len(own), bool)
            keep[1:] = own[1:] != own[:-1]
            sets.append(own[keep])
        elif b > a:
            short = np.uint64(b - a)
            for word in words[a:b]:
                short = np.uint64((int(short) * BASE + int(word)) % (1 << 64))
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
