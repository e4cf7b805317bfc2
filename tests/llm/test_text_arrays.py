"""Hashes of stretches of bytes, and chances of texts of different lengths side by side."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gaintree.llm.language_crf import Crf, forward_backward, text_chances, word_scores
from gaintree.llm.text_bytes import hashes


@pytest.mark.parametrize("before", [0, 1, 65_530, 65_536, 200_001])
def test_equal_bytes_have_equal_hashes_anywhere(before):
    rng = np.random.default_rng(before)
    part = rng.integers(0, 256, 70_000, dtype=np.uint8)
    data = np.r_[rng.integers(0, 256, before, dtype=np.uint8), part]
    start = np.array([0, 5, 5, 65_000, 69_999, 70_000])
    end = np.array([70_000, 5, 25, 66_000, 70_000, 70_000])
    alone, inside = hashes(part, start, end), hashes(data, start + before, end + before)
    assert (alone == inside).all()
    assert len({*alone.tolist()}) == 5, "only the two empty stretches are equal"


def _every_path(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Mean chance of each language over a short chain, by trying all label sequences."""
    n, k = scores.shape
    total = np.zeros((n, k))
    for path in np.ndindex(*[k] * n):
        weight = np.exp(sum(scores[i, a] for i, a in enumerate(path))
                        + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        total[np.arange(n), path] += weight
    return (total / total.sum(1, keepdims=True)).mean(0)


def test_short_texts_beside_long_ones_keep_their_chances():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(50, 3)), rng.normal(size=(3, 3))
    lengths = np.array([4, 0, 3000, 1, 6, 5])
    offsets = np.r_[0, np.cumsum(lengths)]
    word = rng.integers(0, 50, offsets[-1])
    # freed memory that holds no numbers must not leak into the result
    for _ in range(20):
        np.full((3000, 5, 3), np.nan)
        found = text_chances(word, offsets, scores, transitions)
        assert np.isfinite(found).all()
        assert np.allclose(found.sum(1), lengths > 0)
    for i in (0, 3, 4, 5):
        assert np.allclose(found[i], _every_path(scores[word[offsets[i]:offsets[i + 1]]], transitions))
    assert np.allclose(found, text_chances(word, offsets, scores, transitions, cells=1))
    chance, _ = forward_backward(scores[rng.integers(0, 50, (9, 2))], np.array([9, 2]), transitions)
    assert (chance[2:, 1] == 0).all()


def test_words_scored_in_parts_score_the_same():
    rng = np.random.default_rng(2)
    crf = Crf(["a", "b"], rng.normal(size=(1 << 14, 2)).astype(np.float32), np.zeros(0, np.uint64), np.zeros((2, 2)))
    words = pa.array(["x", "word", "Ωmega", "a" * 500, "word", "last"])
    assert np.array_equal(word_scores(words, crf), word_scores(words, crf, cells=4))
    assert word_scores(words[:0], crf).shape == (0, 2)
