"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept.  All but the last return the
columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaintree.llm.language_id import keep_known_languages
from gaintree.llm.near_duplicates import drop_near_duplicates
from gaintree.llm.repeated_passages import drop_repeated_passages
from gaintree.llm.sequence_packing import VOCABULARY, pack_documents
from gaintree.llm.source_mix import mixed_documents
from gaintree.session import cut_lineage, table_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or without a language that most of their words share."""
    return keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of documents that an earlier document also has."""
    return drop_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents until every source has its share of words."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them, token ids included, in training sequences.

    Earlier stages cut and repeat texts, so the ids cannot be found again from the input.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_ids=True)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("sequence_packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
