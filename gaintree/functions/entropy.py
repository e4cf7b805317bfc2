"""Entropy arithmetic in bits.

For counts c_i with total t, H = sum(c_i log2(t / c_i)) / t.  Every term is positive, so
the sum stays exact to the last digits even where one count holds nearly all of t.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def surprise(n: Column | str, total: Column | str) -> Column:
    """n * log2(total / n) for a positive count (0 for 0)."""
    c = col_of(n).cast("double")
    rest = (col_of(total) - col_of(n)).cast("double")
    return F.when(c > 0, c * F.log1p(rest / c) / F.lit(math.log(2))).otherwise(F.lit(0.0))


def rounded_ratio(value: Column | str, digits: int = 9) -> Column:
    """The value rounded for comparisons, so that noise in the last bits never decides a tie."""
    return F.round(col_of(value), digits)
