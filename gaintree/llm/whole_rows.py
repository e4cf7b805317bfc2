"""Carry whole rows through joins, whatever their other columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_columns(documents: DataFrame) -> list[Column]:
    """All columns in their order, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in documents.columns]


def folded(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` and the whole row as one column, so that no other name can clash."""
    return documents.select("doc_id", "text", F.struct(*row_columns(documents)).alias("row"))


def unfolded(df: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The rows' own columns again, with another text."""
    return df.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in columns])


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """Documents with one row for each ``doc_id``; without repeated ids they stay as they are.

    Rows that share an id count as copies of one document, whichever of their texts stays.
    Only the ids are shuffled to find repeats, and only repeated rows are grouped.
    """
    repeated = documents.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return documents
    row = F.struct(*row_columns(documents))
    chosen = (documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.min_by(row, F.xxhash64("text")).alias("_row")).select("_row.*"))
    return documents.join(repeated, "doc_id", "left_anti").select(*row_columns(documents)).union(chosen)
