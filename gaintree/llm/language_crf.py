"""A linear-chain conditional random field over words, in NumPy.

Words of a text form a chain and every word carries a language.  A word's score for a
language sums learned weights of its affixes, letter n-grams and lexicon entry; learned
transitions say how likely the language changes from word to word.  Forward and backward
sums then give each word's language, so mixed texts are told apart inside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text_bytes import hashes, mixed, sums_by_text, utf8

#: Rows of the weight table, fewer where many languages share its memory, and words of a chain.
TABLE = 1 << 17
LEAST_TABLE = 1 << 14
WEIGHTS = 1 << 22
CHAIN = 48


@dataclass
class Crf:
    """Languages, weights of hashed features, hashes of lexicon words, log transitions."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of letters and their marks in lower case, and where each text's words start, with the end last."""
    parts = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+")
    words = parts.flatten()
    filled = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
    offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return words.filter(pa.array(filled)), np.r_[0, np.cumsum(filled)][offsets]


def word_features(words: pa.Array, lexicon: np.ndarray | None, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows of all words, where each word's start, and the words' hashes.

    With word marks around it, ``^word$`` yields its two-, three- and four-byte
    pieces, those at a mark being its affixes, and the whole word if the lexicon has it.
    """
    marked = pc.binary_join_element_wise(pa.scalar("^"), words, pa.scalar("$"), "")
    data, offsets = utf8(marked)
    whole = hashes(data, offsets[:-1], offsets[1:])
    x = np.r_[data, np.zeros(3, np.uint8)].astype(np.uint64)
    two = x[:-3] | x[1:-2] << np.uint64(8)
    three = two | x[2:-1] << np.uint64(16)
    pieces = np.stack([two, three | np.uint64(1 << 40), three | x[3:] << np.uint64(24) | np.uint64(1 << 41)], 1)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    rows = (mixed(pieces) % np.uint64(table - 1) + np.uint64(1)).astype(np.int32)
    rows[left[:, None] < np.array([2, 3, 4])] = 0
    known = np.ones(len(whole), bool) if lexicon is None else np.isin(whole, lexicon)
    rows = np.concatenate([rows.ravel(), np.where(known, whole % np.uint64(table - 1) + np.uint64(1), 0)])
    word = np.concatenate([np.repeat(np.repeat(np.arange(len(words)), np.diff(offsets)), 3), np.arange(len(words))])
    keep = rows > 0
    order = np.argsort(word[keep], kind="stable")
    counts = np.bincount(word[keep], minlength=len(words))
    return rows[keep][order].astype(np.int32), np.r_[0, np.cumsum(counts)], whole


def word_scores(words: pa.Array, crf: Crf, cells: int = 50_000) -> np.ndarray:
    """Score of every word for every language, worked out for about ``cells`` scores at once."""
    step = max(1, cells // len(crf.languages))
    scores = np.empty((len(words), len(crf.languages)), np.float32)
    for first in range(0, len(words), step):
        rows, starts, _ = word_features(words.slice(first, step), crf.lexicon, len(crf.weights))
        scores[first:first + step] = sums_by_text(crf.weights[rows], starts)
    return scores


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Chance of every language at every word, and the expected language pairs if asked for.

    ``scores`` is laid out word place first, ``lengths`` falls, so the chains that
    still run at a place are the first ones.  Past a chain's end all chances are 0.
    """
    step = np.exp(transitions)
    emit = np.exp(scores - scores.max(-1, keepdims=True))
    forward, backward = np.zeros_like(emit), np.ones_like(emit)
    running = np.searchsorted(-lengths, -np.arange(len(emit)), "left")
    forward[0] = emit[0] / emit[0].sum(-1, keepdims=True)
    for t in range(1, len(emit)):
        n = running[t]
        a = forward[t - 1, :n] @ step * emit[t, :n]
        forward[t, :n] = a / a.sum(-1, keepdims=True)
    expected = np.zeros_like(step) if pairs else None
    for t in range(len(emit) - 2, -1, -1):
        n = running[t + 1]
        b = emit[t + 1, :n] * backward[t + 1, :n]
        back = b @ step.T
        if pairs:
            joint = forward[t, :n, :, None] * step * b[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        backward[t, :n] = back / back.sum(-1, keepdims=True)
    chance = forward * backward
    return chance / np.maximum(chance.sum(-1, keepdims=True), 1e-30), expected


def text_chances(word: np.ndarray, offsets: np.ndarray, scores: np.ndarray, transitions: np.ndarray,
                 cells: int = 500_000) -> np.ndarray:
    """Mean chance of every language over each text's words; 0 without words.

    Texts run side by side, those of similar length together, so that long ones do
    not leave the others' places empty.  At most ``cells`` chances are worked out at once,
    unless a single text has more.
    """
    lengths = np.diff(offsets)
    result = np.zeros((len(lengths), scores.shape[1]))
    order = np.argsort(-lengths, kind="stable")
    order = order[:np.count_nonzero(lengths)]
    while len(order):
        some = order[:max(1, cells // (lengths[order[0]] * scores.shape[1]))]
        order = order[len(some):]
        n = lengths[some]
        place = np.arange(n[0])[:, None]
        inside = place < n
        at = np.where(inside, offsets[some] + place, 0)
        chance, _ = forward_backward(scores[word[at]], n, transitions)
        result[some] = (chance * inside[:, :, None]).sum(0) / n[:, None]
    return result


def fit(texts: pa.Array, labels: list[str], epochs: int = 6, rate: float = 0.3, seed: int = 3) -> Crf:
    """Learn weights and transitions from texts of one language each.

    Chains are put together from stretches of random texts, so that they change
    language as mixed texts do; the step size of each weight adapts to its past slopes.
    """
    languages = sorted(set(labels))
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    word, lengths = encoded.indices.to_numpy(), np.diff(offsets)
    label = np.repeat(np.searchsorted(languages, labels), lengths)
    k, rng = len(languages), np.random.default_rng(seed)
    table = min(TABLE, max(LEAST_TABLE, WEIGHTS // max(k, 1)))
    rows, starts, whole = word_features(encoded.dictionary, None, table)
    common = np.bincount(word, minlength=len(whole)) >= 5
    rows, starts, _ = word_features(encoded.dictionary, whole[common], table)
    weights, past = np.zeros((table, k), np.float32), np.full((table, k), 1e-3, np.float32)
    transitions, past_t = np.zeros((k, k)), np.full((k, k), 1e-3)
    # stretches of 8 to 48 words of one text, shuffled and joined to chains
    cuts = np.unique(np.r_[offsets, np.cumsum(rng.integers(8, CHAIN, len(word) // 8 + 1))])
    cuts = cuts[cuts <= len(word)]
    for _ in range(epochs if len(word) >= CHAIN and k > 1 else 0):
        stretches = rng.permutation(len(cuts) - 1)
        size = np.diff(cuts)[stretches]
        at = np.repeat(cuts[:-1][stretches] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
        chains = at[:len(at) // CHAIN * CHAIN].reshape(-1, CHAIN)
        for first in range(0, len(chains), 256):
            chain = chains[first:first + 256].T
            used, inverse = np.unique(word[chain], return_inverse=True)
            counts = np.diff(starts)[used]
            feature = rows[np.repeat(starts[used] - np.r_[0, np.cumsum(counts)[:-1]], counts)
                           + np.arange(counts.sum())]
            scores = sums_by_text(weights[feature], np.r_[0, np.cumsum(counts)])[inverse.reshape(chain.shape)]
            truth = label[chain]
            chance, expected = forward_backward(
                scores.astype(float), np.full(chain.shape[1], CHAIN), transitions, pairs=True)
            chance[np.arange(CHAIN)[:, None], np.arange(chain.shape[1]), truth] -= 1
            by_word = np.stack([np.bincount(inverse.ravel(), chance[..., i].ravel(), len(used)) for i in range(k)], 1)
            slope = np.stack([np.bincount(feature, np.repeat(by_word[:, i], counts), table) for i in range(k)], 1)
            slope /= chain.shape[1]
            past += slope**2
            weights -= (rate * slope / np.sqrt(past)).astype(np.float32)
            seen = np.bincount((truth[:-1] * k + truth[1:]).ravel(), minlength=k * k).reshape(k, k)
            slope_t = (expected - seen) / chain.shape[1]
            past_t += slope_t**2
            transitions -= rate * slope_t / np.sqrt(past_t)
    return Crf(languages, weights, whole[common], transitions)
