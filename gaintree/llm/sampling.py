"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(key: Column, seed: int = 5) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.xxhash64(F.lit(seed), key).cast("double") / F.lit(2.0**64) + 0.5


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``key``."""
    return df.where(hash_share(F.col(key)) < rows / max(df.count(), 1))
