"""Strict integer parsing of text fields.

An integer is an optional sign followed by ASCII digits only, within the
signed 64-bit range.  Spaces, decimals, hexadecimal, exponents, ``NaN`` and
suffixes such as ``12k`` are rejected; leading zeros and ``-0`` are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def as_int64(value: Column | str) -> Column:
    """The value as a bigint, or null when it is not a strict 64-bit integer."""
    v = col_of(value)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint"))


def is_int64(value: Column | str) -> Column:
    """True when the value is a strict 64-bit integer (false for null)."""
    return F.coalesce(as_int64(value).isNotNull(), F.lit(False))


def is_digits(value: Column | str) -> Column:
    """True for a non-empty string of ASCII digits."""
    return F.coalesce(col_of(value).rlike(DIGITS_PATTERN), F.lit(False))


def as_index(value: Column | str) -> Column:
    """A digits-only token as an int index, null when it is not one or overflows."""
    v = col_of(value)
    return F.when(v.rlike(DIGITS_PATTERN), v.try_cast("int"))
