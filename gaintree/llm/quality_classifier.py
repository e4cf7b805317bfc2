"""Score texts for quality with a classifier learned from positives and unlabelled text.

The model is linear in the shares of character-class triples (letters, capitals,
digits, each punctuation mark, ...) and of repeated words.  It minimises the
non-negative unbiased risk of positive-unlabelled learning: trusted positives,
unlabelled web text and the share of positives in it, which is estimated first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .sampling import bounded_sample
from .text_bytes import blocks, hashes, sums_by_text, utf8, word_bounds

#: Bound of the sample that the model is fitted on: rows of either kind, with whole
#: texts, since poor text may start late in a document.
SAMPLE_ROWS = 4000
#: Scores from here on predict good quality.
THRESHOLD = 0.7

#: Classes of bytes: controls, space, line break, digits, capitals, small letters,
#: bytes of other letters, and a class for each of these marks.
MARKS = b".,!?|#*$%&<>-'\"():;/=@_"
CLASSES = 8 + len(MARKS)
_CLASS = np.zeros(256, np.int32)
for _i, _chars in enumerate([b" ", b"\n", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)),
                             bytes(range(128, 256)), b"[]{}\\^`+~"] + [bytes([m]) for m in MARKS], 1):
    _CLASS[list(_chars)] = _i
TRIPLES = CLASSES**3
FEATURES = TRIPLES + 2


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class triple at each byte, and per text the shares of repeated and recent words."""
    # what follows a text's last byte is class 0, never the next text
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    classes = [_CLASS[data]]
    for _ in range(2):
        classes.append(np.r_[classes[-1][1:], 0][:len(data)])
        classes[-1][last] = 0
    codes = (classes[0] * CLASSES + classes[1]) * CLASSES + classes[2]
    start, end = word_bounds(data, offsets)
    words = hashes(data, start, end)
    at = np.searchsorted(start, offsets)
    near = np.zeros((len(words), 2), np.float32)
    near[1:, 0] = words[1:] == words[:-1]
    for back in range(1, 9):
        near[back:, 1] += words[back:] == words[:-back]
    near[:, 1] = near[:, 1] > 0
    return codes, sums_by_text(near, at) / np.maximum(np.diff(at), 1)[:, None]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of every feature that is not zero."""
    found = []
    for first in range(0, len(texts), 200):
        data, offsets = utf8(texts[first:first + 200])
        codes, near = _codes(data, offsets)
        text = np.repeat(np.arange(len(near)), np.diff(offsets))
        pairs, counts = np.unique(text * TRIPLES + codes, return_counts=True)
        row, shares = pairs // TRIPLES, counts / np.diff(offsets)[pairs // TRIPLES]
        other, which = np.nonzero(near)
        found.append((first + np.r_[row, other], np.r_[pairs % TRIPLES, TRIPLES + which],
                      np.r_[shares, near[other, which]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _dense(features: tuple[np.ndarray, np.ndarray, np.ndarray], rows: int, used: np.ndarray) -> np.ndarray:
    row, feature, value = features
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    keep = place[feature] >= 0
    out = np.zeros((rows, len(used)), np.float32)
    out[row[keep], place[feature[keep]]] = value[keep]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_nonnegative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200,
                    rate: float = 0.05, decay: float = 0.02) -> np.ndarray:
    """Weights, bias last, that minimise the non-negative risk with the logistic loss.

    Where the part of the risk that stands for negatives falls below zero, the step
    goes against it, which keeps the model from fitting the positives by heart.
    """
    p, u = (np.c_[x, np.ones(len(x), np.float32)] for x in (positive, unlabelled))
    w = np.zeros(p.shape[1], np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        gp, gu = p @ w, u @ w
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        rest = u.T @ _sigmoid(gu) / len(u) - prior * (p.T @ _sigmoid(gp)) / len(p)
        slope = -rest if negative < 0 else rest - prior * (p.T @ _sigmoid(-gp)) / len(p)
        slope = slope + decay * np.r_[w[:-1], 0]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled scores: the least ratio of the two upper tails.

    Above a cutoff that only positives pass, the unlabelled tail is the prior times
    the positive one; a margin for small tails keeps chance from lowering the ratio.
    """
    cutoffs = np.quantile(positive, np.linspace(0, 0.9, 91))
    tail = lambda x: 1 - np.searchsorted(np.sort(x), cutoffs, "left") / len(x)
    margin = np.sqrt(np.log(20) / 2 / len(positive)) + np.sqrt(np.log(20) / 2 / len(unlabelled))
    p, u = tail(positive), tail(unlabelled)
    best = np.argmin((u + margin) / np.maximum(p, 1e-9))
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def fit_quality(positive: pa.Array, unlabelled: pa.Array) -> np.ndarray:
    """Weight of every feature, bias last; all zero if either sample is empty."""
    if not len(positive) or not len(unlabelled):
        return np.zeros(FEATURES + 1, np.float32)
    features = text_features(unlabelled)
    used = np.flatnonzero(np.bincount(features[1], minlength=FEATURES) >= 5)
    p, u = _dense(text_features(positive), len(positive), used), _dense(features, len(unlabelled), used)
    scale = u.std(0) + np.float32(0.002)
    p, u = p / scale, u / scale
    # the prior is read off rows that the first model has not seen
    rng = np.random.default_rng(0)
    p, u = rng.permutation(p), rng.permutation(u)
    first = fit_nonnegative(p[::2], u[::2], 0.5)
    prior = estimate_prior(p[1::2] @ first[:-1], u[1::2] @ first[:-1])
    w = fit_nonnegative(p, u, prior)
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[used], weights[-1] = w[:-1] / scale, w[-1]
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every whole text; null and empty texts get the model's bias."""
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            codes, near = _codes(data, offsets)
            sums = sums_by_text(w[codes].astype(np.float64), offsets) / np.maximum(np.diff(offsets), 1)
            scores = _sigmoid(sums + near @ w[TRIPLES:-1] + w[-1])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def learn_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the model on samples of good documents and of all documents' texts."""
    good = bounded_sample(labels.where("quality = 1").select(F.col("doc_id").alias("_id")).distinct(),
                          "_id", SAMPLE_ROWS)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    positive = texts.join(good, F.col("doc_id") == F.col("_id"), "left_semi").select("text").toArrow()
    unlabelled = bounded_sample(texts, "doc_id", SAMPLE_ROWS).select("text").toArrow()
    return fit_quality(positive["text"].combine_chunks(), unlabelled["text"].combine_chunks())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a quarter of them, chosen by checksum, is held out of learning."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = learn_quality(documents.where(~held_out), labels.where(~held_out))
    return score_quality(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
