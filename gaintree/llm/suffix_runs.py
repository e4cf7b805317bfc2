"""Sorted runs of suffixes: choose them, code them by common prefixes, merge them.

A repeated string of ``WINDOW`` bytes always holds the same smallest piece of ``PIECE``
bytes, by hash, at the same place.  Only suffixes that start at such pieces are sorted.
A suffix is taken as far as a window at its piece can reach, to the right and then,
backwards, to the left, so that equal suffixes stand in equal surroundings.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np

from .text_bytes import mixed

WINDOW = 50
PIECE = 16
#: Places before a piece at which a window around it can start.
BEFORE = WINDOW - PIECE
REACH = BEFORE + WINDOW
#: Suffixes are compared in words of eight bytes.
WORDS = -(-REACH // 8)
#: Stands for what lies outside a text; no UTF-8 text holds this byte.
OUTSIDE = 0xFF

#: Bytes of text, and rows of suffixes, that are worked on at once to save memory.
STRETCH = 1 << 17
ROWS = 1 << 12

_CODES = np.random.default_rng(23).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0xD6E8FEB86659FD93
_POWERS = np.array([pow(_STEP, i, 2**64) for i in range(WINDOW)], np.uint64)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the smallest pieces of all windows that lie within a text."""
    windows = max(0, len(data) - WINDOW + 1)
    inside = np.ones(windows, bool)
    for step in range(1, WINDOW):
        crossing = offsets[1:] - step
        inside[crossing[(crossing >= 0) & (crossing < windows)]] = False
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, windows, STRETCH):
        place, piece = _smallest_pieces(data[start:start + STRETCH + WINDOW - 1], inside[start:start + STRETCH])
        places.append(place + start)
        hashes.append(piece)
    place, piece = np.concatenate(places), np.concatenate(hashes)
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    return place[new], piece[new]


def _smallest_pieces(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the smallest piece of each wanted window; neighbours may share it."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    pieces = mixed(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    # the place in the low bits makes the first of equal pieces the smallest
    bits = np.uint64(24)
    low, size = pieces >> bits << bits | np.arange(len(pieces), dtype=np.uint64), 1
    while 2 * size <= BEFORE + 1:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    rest = BEFORE + 1 - size
    low = np.minimum(low[:len(low) - rest], low[rest:])
    place = (low[inside] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    return place[new], pieces[place[new]]


def suffixes(data: np.ndarray, offsets: np.ndarray, place: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Suffixes at the given places as rows of bytes, padded to whole words."""
    rows = np.zeros((len(place), 8 * WORDS), np.uint8)
    for start in range(0, len(place), ROWS):
        some = slice(start, start + ROWS)
        at = place[some, None] + np.r_[0:WINDOW, -1:-BEFORE - 1:-1]
        inside = (at >= offsets[text[some]][:, None]) & (at < offsets[text[some] + 1][:, None])
        rows[some, :REACH] = np.where(inside, data[np.clip(at, 0, len(data) - 1)], np.uint8(OUTSIDE))
    return rows


def as_words(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as big-endian words, which sort as the bytes do."""
    return rows.view(">u8").astype(np.uint64)


def front_code(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the prefix that each sorted row shares with the one before, and the rest."""
    shared = np.zeros(len(rows), np.uint8)
    shared[1:] = (rows[1:] != rows[:-1]).argmax(1)
    return shared, rows[:, :REACH][np.arange(REACH) >= shared[:, None]]


def front_decode(shared: np.ndarray, rest: np.ndarray, rows: np.ndarray) -> None:
    """Write the rows that ``front_code`` coded into ``rows``, which holds zeros."""
    rows[:, :REACH][np.arange(REACH) >= shared[:, None]] = rest
    for start in range(0, len(shared), ROWS):
        some = rows[start:start + ROWS, :REACH]
        own = np.arange(REACH) >= shared[start:start + ROWS, None]
        if start:
            some[0, :shared[start]] = rows[start - 1, :shared[start]]
        own[0] = True
        source = np.maximum.accumulate(np.where(own, np.arange(len(some))[:, None], 0), axis=0)
        some[:] = some[source, np.arange(REACH)]


def merge_runs(runs: list[np.ndarray], shared: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs with a tree of losers: run of each row in order, and the number of
    words that the row shares with the one before it.

    Every waiting row knows how many words it shares with the last winner.  Of two rows the
    one that shares more is smaller, without a look at either; only if both share as many
    are they compared, from the first word that is not known to be equal.  Only the first
    row of each run that still waits is held as Python numbers.
    """
    leaves = 1 << max(1, (len(runs) - 1).bit_length())
    heads: list[list[int] | None] = [run[0].tolist() if len(run) else None for run in runs] + [None] * (leaves - len(runs))
    known, at = [0] * leaves, [0] * leaves
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        h = known[a]
        if h != known[b]:
            return (a, b) if h > known[b] else (b, a)
        while h < WORDS and x[h] == y[h]:
            h += 1
        if h == WORDS or x[h] < y[h]:
            known[b] = h
            return a, b
        known[a] = h
        return b, a

    winners = list(range(leaves))
    level = leaves
    while level > 1:
        half = level // 2
        played = [play(winners[2 * i], winners[2 * i + 1]) for i in range(half)]
        for i, (_, loser) in enumerate(played):
            losers[half + i] = loser
        winners, level = [w for w, _ in played], half
    best, order, common = winners[0], array("i"), bytearray()
    while heads[best] is not None:
        order.append(best)
        common.append(known[best])
        at[best] += 1
        run = runs[best]
        if at[best] < len(run):
            heads[best], known[best] = run[at[best]].tolist(), shared[best][at[best]]
        else:
            heads[best] = None
        node = (leaves + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return np.frombuffer(order, np.int32), np.frombuffer(common, np.uint8)


def window_firsts(rows: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """Smallest text that holds each window around the pieces of the given distinct suffixes.

    ``first`` is the smallest text of each suffix.  The arrays stand for the windows that
    start 0, 1, 2 and more bytes before the piece.  Equal windows have their smallest piece
    at the same place, so each of these places is judged alone.
    """
    sums = np.zeros(len(rows), np.uint64)
    for i in range(WINDOW):
        sums += _CODES[rows[:, i]] * _POWERS[i]
    for before in range(BEFORE + 1):
        windows = mixed(sums)
        order = np.argsort(windows)
        windows = windows[order]
        new = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]])
        result = np.empty(len(rows), np.int64)
        result[order] = np.repeat(np.minimum.reduceat(first[order], new), np.diff(np.r_[new, len(order)]))
        yield result
        if before < BEFORE:
            # one byte further to the left: the last byte goes, the one before the window comes
            sums -= _CODES[rows[:, WINDOW - 1 - before]] * _POWERS[-1]
            sums = sums * np.uint64(_STEP) + _CODES[rows[:, WINDOW + before]]
