"""A dictionary of words as a minimal acyclic transducer that tasks map into memory.

Words with equal endings share their last states, and every edge adds a number, so that the
sum along a word's path is the word's rank among all words.  Values are looked up by rank.
All edges stand in one sorted array; many words walk through it side by side.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

#: Closes every word; UTF-8 never has this byte, so no word is the beginning of another.
END = b"\xff"


def compile_words(words: dict[bytes, list[int]]) -> bytes:
    """The automaton of all words with their lists of numbers, as one block of 64-bit integers.

    Words are added in order.  The states that a new word no longer shares with the one before
    are final then: each becomes an existing state with the same edges, or a new one.
    """
    edges: list[tuple[int, int, int]] = []
    known: dict[tuple, tuple[int, int]] = {}

    def settle(state: list) -> tuple[int, int]:
        """Number and word count of a finished state, shared with an equal one if there is any."""
        found = known.get(key := tuple(state))
        if found is None:
            number, total = len(known) + 1, 0
            for byte, target, below in state:
                edges.append((number << 8 | byte, target, total))
                total += below
            found = known[key] = (number, total if state else 1)
        return found

    ordered = sorted(word + END for word in words)
    path, last = [[]], b""
    for word in [*ordered, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        for i in range(len(last), shared, -1):
            path[i - 1].append((last[i - 1], *settle(path.pop())))
        path += [[] for _ in range(len(word) - shared)]
        last = word
    root = settle(path[0])[0]
    values = [words[word[:-1]] for word in ordered]
    table = np.array(sorted(edges), np.int64).reshape(-1, 3)
    ends = np.cumsum([0, *map(len, values)])
    head = [len(table), len(ordered), root, max(map(len, ordered), default=1) - 1]
    flat = [x for value in values for x in value]
    return np.concatenate([head, table.T.ravel(), ends, flat]).astype("<i8").tobytes()


class WordAutomaton:
    """Looks words up in a file written by :func:`compile_words`, without reading it whole."""

    def __init__(self, path: str):
        block = np.memmap(path, "<i8", "r")
        edges, words, self.root, self.longest = (int(x) for x in block[:4])
        bounds = np.cumsum([4, edges, edges, edges, words + 1])
        self.keys, self.targets, self.added, self.ends = (block[a:b] for a, b in pairwise(bounds))
        self.values = block[bounds[-1]:]

    def ranks(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rank of each word, a stretch of bytes, or -1 for words that are not known."""
        rank = np.full(len(start), -1)
        at = np.flatnonzero(end - start <= self.longest) if len(self.keys) else np.zeros(0, np.int64)
        state, total, step = np.full(len(at), self.root), np.zeros(len(at), np.int64), 0
        while len(at):
            place = start[at] + step
            closing = place == end[at]
            byte = np.where(closing, END[0], data[np.minimum(place, len(data) - 1)])
            key = state << 8 | byte
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            total = total + self.added[edge]
            rank[at[found & closing]] = total[found & closing]
            on = found & ~closing
            at, state, total, step = at[on], self.targets[edge[on]], total[on], step + 1
        return rank
