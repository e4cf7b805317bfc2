"""Numbering the rows of groups of any size in order.

A window would gather each group in one task.  Here all rows are sorted across tasks; each
task numbers its own stretch, and small counts per task and group say where it goes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str,
                start: int = 1) -> DataFrame:
    """Add ``name``: the row's number within its group, from ``start``, ordered by columns.

    Equal rows get different numbers; null group values form a group like any other.
    """
    by = [*groups, *order]
    group = F.struct(F.lit(0), *groups)
    placed = cut_lineage(
        df.repartitionByRange(*by).sortWithinPartitions(*by)
          .select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_at")), "sorted")
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("_task", group.alias("_group"))
                  .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
                  .select("_task", "_group", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                                              - F.col("_first") + start).alias("_shift")))
    return (placed.withColumn("_group", group).join(runs, ["_task", "_group"])
                  .withColumn(name, (F.col("_at") + F.col("_shift")).cast("long"))
                  .drop("_task", "_at", "_group", "_shift"))


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Add, for each column of ``values``, its sum over the group's rows up to and with the row.

    ``values`` maps columns to the names of their sums; ``groups`` and ``order`` together
    are unique and not null.
    """
    by = [*groups, *order]
    placed = cut_lineage(df.repartitionByRange(*by).select("*", F.spark_partition_id().alias("_task")), "sorted")
    stretch = ["_task", *groups]
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*stretch).agg(*[F.sum(v).alias(f"_{v}") for v in values])
                     .select(*stretch, *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}")
                                         for v in values]))
    inside = Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[F.sum(v).over(inside).alias(name) for v, name in values.items()])
    return (summed.join(offsets, stretch)
                  .select(*df.columns, *[(F.col(name) + F.col(f"_{v}")).alias(name) for v, name in values.items()]))
