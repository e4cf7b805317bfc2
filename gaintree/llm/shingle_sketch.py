"""Word shingles of texts and their HyperMinHash sketches, in NumPy.

A sketch has a register per bucket of shingle hashes.  It holds the number of leading
zeros of the bucket's smallest hash and the bits after them: two bytes, however large
the set.  Where a set has no shingle in a bucket, the smallest value of another hash over
the whole set takes its place, so registers of small sets agree as often as those of large.
"""

from __future__ import annotations

import numpy as np

from .text_bytes import LOWER, hashes, mixed, sums_by_text, word_bounds

WORDS = 5
BUCKETS = 64
MANTISSA = 10
_REST = 58


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's start.

    A text with fewer than five words has its whole word sequence as one shingle.
    """
    data = LOWER[data]
    start, end = word_bounds(data, offsets)
    words = hashes(data, start, end)
    at = np.searchsorted(start, offsets)
    number = np.diff(at)
    text = np.repeat(np.arange(len(number)), number)
    last = np.repeat(at[1:], number)
    place = np.arange(len(words))
    joined = np.zeros(len(words), np.uint64)
    padded = np.r_[words, np.zeros(WORDS, np.uint64)]
    for i in range(WORDS):
        joined = mixed(joined * np.uint64(3) + np.where(place + i < last, padded[i:i + len(words)], np.uint64(i + 1)))
    first = place == np.repeat(at[:-1], number)
    used = (place + WORDS <= last) | (first & (np.repeat(number, number) < WORDS))
    joined, text = joined[used], text[used]
    order = np.lexsort((joined, text))
    joined, text = joined[order], text[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (text[1:] != text[:-1])
    return joined[new], np.searchsorted(text[new], np.arange(len(number) + 1))


def _register(smallest: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits that follow the first one, of values below 2**58."""
    length = np.frexp(smallest.astype(np.float64))[1]
    length -= smallest < (np.uint64(1) << np.maximum(length - 1, 0).astype(np.uint64))
    length = np.maximum(length, MANTISSA + 1)
    rest = (smallest >> (length - MANTISSA - 1).astype(np.uint64)) & np.uint64(2**MANTISSA - 1)
    return ((_REST - length).astype(np.uint64) << np.uint64(MANTISSA) | rest).astype(np.uint16)


def sketches(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of every set, one row per text; rows of empty sets are meaningless."""
    number = np.diff(starts)
    text = np.repeat(np.arange(len(number)), number)
    bucket = (found >> np.uint64(_REST)).astype(np.int64)
    cell = text * BUCKETS + bucket
    # hashes are sorted within a text, so the first of a bucket is its smallest
    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, np.int64)
    values = np.full(len(number) * BUCKETS, 2**64 - 1, np.uint64)
    values[cell[first]] = found[first] & np.uint64(2**_REST - 1)
    values = values.reshape(-1, BUCKETS)
    empty = values == 2**64 - 1
    some = np.flatnonzero(empty.any(1) & (number > 0))
    if len(some):
        own = found[np.isin(text, some)]
        at = np.cumsum(number[some]) - number[some]
        for i in range(BUCKETS):
            other = np.minimum.reduceat(mixed(own ^ np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64)), at)
            values[some, i] = np.where(empty[some, i], other >> np.uint64(64 - _REST), values[some, i])
    return _register(values)


def fingerprints(found: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set, equal for equal sets."""
    return tuple(sums_by_text(mixed(found ^ np.uint64(salt)), starts).view(np.int64) for salt in (1, 2))


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of sets of ``a`` and ``b`` shingles agree though their smallest
    hashes differ: both fall into the same cell of the compressed range."""
    a, b = (np.maximum(x / BUCKETS, 1.0)[:, None] for x in (a, b))
    both, edge = a + b, 2.0**-np.arange(_REST - MANTISSA)
    return (a * b / both * edge / 2 ** (MANTISSA + 1) * (np.exp(-both * edge / 2) - np.exp(-both * edge))).sum(1)


def estimate(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from registers, corrected for chance agreement."""
    same, chance = (left == right).mean(1), chance_agreement(a, b)
    return (same - chance) / (1 - chance)
