"""Tell the language of every text with a conditional random field over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .language_crf import Crf, fit, split_words, text_chances, word_scores
from .sampling import hash_share
from .text_bytes import blocks

#: Texts of each language that the model is fitted on, at most about so many.
SAMPLE_ROWS = 500
#: Prediction for texts without a letter.
UNKNOWN = "und"
#: Below this share of words in its language, a text is not kept in a corpus.
LEAST_SCORE = 0.35
#: Bytes of text that a task handles at once.
BLOCK = 1_000_000


def learn_languages(documents: DataFrame) -> Crf | None:
    """Fit the model on whole texts, a bounded number of every ``lang``; None without any.

    The driver gets a count per language, which the model has a column for anyway.
    """
    known = documents.where("lang is not null")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], SAMPLE_ROWS / row["count"])])
    sample = (known.where(hash_share(F.col("doc_id")) < shares[F.col("lang")])
              .select("doc_id", "text", "lang").toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending")]))
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def text_languages(texts: pa.Array, crf: Crf | None) -> tuple[np.ndarray, np.ndarray]:
    """Number of each text's language, -1 without any, and the mean chance of it at its words."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if crf:
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        chances = text_chances(encoded.indices.to_numpy(), offsets,
                               word_scores(encoded.dictionary, crf), crf.transitions)
        filled = offsets[1:] > offsets[:-1]
        best[filled], score = chances.argmax(1)[filled], np.minimum(chances.max(1), 1)
    return best, score


def predict_languages(documents: DataFrame, crf: Crf | None) -> DataFrame:
    """``doc_id, lang_pred, score``: the language of most words and their mean chance of it.

    Null texts, texts without a letter and all texts without a model are ``und``
    with score 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(crf)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(sent.value.languages if sent.value else []), UNKNOWN], object)
        for block in blocks(batches, size=BLOCK):
            best, score = text_languages(block.column("text"), sent.value)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Rows whose words are mostly of one known language, unchanged; they never leave their partition."""
    sent = documents.sparkSession.sparkContext.broadcast(learn_languages(documents))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK):
            best, score = text_languages(block.column("text"), sent.value)
            yield block.filter(pa.array((best >= 0) & (score >= LEAST_SCORE)))

    return documents.mapInArrow(keep, documents.schema)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all documents; a fifth of them, chosen by checksum, is held out of learning."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    crf = learn_languages(documents.where(~held_out))
    return predict_languages(documents, crf).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
