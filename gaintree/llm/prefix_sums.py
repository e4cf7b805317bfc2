"""Running totals within groups of any size.

A window over a whole group would gather a hot group in one task.  Here each
group is cut into ranges of a hash key: every range is summed by itself, the
range totals are accumulated, and each row adds its range's offset to its own
running total inside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges a group is cut into at least, and rows a range holds on average at most.
MIN_RANGES = 64
ROWS_PER_RANGE = 200_000


def running_totals(df: DataFrame, group: list[str], key: Column, ties: list[str],
                   value: str, rows: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's rows that come earlier.

    Rows are ordered by ``key``, a 64-bit hash, and then by ``ties``; null group
    values form a group like any other.  ``rows`` is the size of ``df`` and sets
    the number of ranges, never which rows take part.
    """
    ranges = max(MIN_RANGES, -(-rows // ROWS_PER_RANGE))
    keyed = df.withColumn("_key", key).withColumn(
        "_range", F.floor(F.col("_key").cast("double") / F.lit(2.0**64 / ranges)).cast("int"))
    totals = keyed.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
                            F.col("_range").alias("_r"),
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(*group, "_range").orderBy("_key", *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = keyed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (local.join(offsets, same, "left")
            .withColumn("before", F.col("_offset") + F.col("_inside"))
            .drop("_key", "_range", "_r", "_offset", "_inside", "_sum", *[f"_g{i}" for i in range(len(group))]))
