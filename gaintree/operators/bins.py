"""Learning bins of numeric fields from class labels.

Each field starts as one interval of all its values.  An interval is cut where the cut
tells most about the class, if that outweighs the bits needed to describe it (the minimum
description length criterion of Fayyad and Irani), and its parts are cut likewise.

Rows are first counted by field and value, and running sums over each field's values are
taken once.  The counts on both sides of any cut in any interval are differences of these
sums, so a round over all open intervals is a single aggregation that combines map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.entropy import rounded_ratio, surprise
from ..session import cut_lineage
from .ranks import number_rows, running_sums


def _spread(hits: Column, rows: Column) -> Column:
    """Rows times their class entropy."""
    return surprise(hits, rows) + surprise(rows - hits, rows)


def _classes(hits: Column, rows: Column) -> Column:
    return (hits > 0).cast("int") + (hits < rows).cast("int")


def cut_cost(rows: Column, hits: Column, left_rows: Column, left_hits: Column) -> Column:
    """The information gain that a cut must exceed."""
    right_rows, right_hits = rows - left_rows, hits - left_hits
    k = _classes(hits, rows)
    parts = [_classes(h, n) * _spread(h, n) / n for h, n in ((left_hits, left_rows), (right_hits, right_rows))]
    return (F.log2(rows - 1) + F.log(F.pow(F.lit(3.0), k) - 2) / math.log(2)
            - k * _spread(hits, rows) / rows + parts[0] + parts[1]) / rows


def learn_bins(values: DataFrame) -> DataFrame:
    """``field, bin, low, high, rows, hits`` from rows of ``field, value, hit``.

    ``value`` is a double and ``hit`` says whether the row has the class in question.
    Bins are numbered from 1 by value; ``low`` and ``high`` are their smallest and largest
    values.  Rows with a null field, value or class do not count; a field without rows has no bins.
    """
    counts = (values.dropna(subset=["field", "value", "hit"]).groupBy("field", "value")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("hit").cast("long")).alias("h")))
    below = running_sums(counts, ["field"], ["value"], {"n": "upto", "h": "hits_upto"})
    totals = below.groupBy("field").agg(F.sum("n").alias("rows"), F.sum("h").alias("hits"))
    # an interval is known by its field and the number of the field's rows before it
    opened = cut_lineage(below.drop("n", "h").join(totals, "field")
                              .withColumns({"start": F.lit(0).cast("long"), "hits_start": F.lit(0).cast("long")}), "bins")
    rows, hits = F.col("rows"), F.col("hits")
    left, left_hits = F.col("upto") - F.col("start"), F.col("hits_upto") - F.col("hits_start")
    gain = rounded_ratio((_spread(hits, rows) - _spread(left_hits, left)
                          - _spread(hits - left_hits, rows - left)) / rows)
    finished = []
    while True:
        candidate = F.when(left < rows, F.struct(gain.alias("gain"), (-F.col("value")).alias("order"),
                                                 left.alias("left"), left_hits.alias("left_hits")))
        found = cut_lineage(
            opened.groupBy("field", "start", "hits_start", "rows", "hits")
                  .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.max(candidate).alias("best"))
                  .withColumn("cut", F.coalesce(F.col("best.gain") > cut_cost(
                      rows, hits, F.col("best.left"), F.col("best.left_hits")), F.lit(False))), "cuts")
        finished.append(found.where("NOT cut").select("field", "low", "high", "rows", "hits"))
        cuts = found.where("cut").select("field", "start", "best.left", "best.left_hits")
        if cuts.isEmpty():
            break
        lower = left <= F.col("left")
        opened = cut_lineage(opened.join(cuts, ["field", "start"]).select(
            "field", "value", "upto", "hits_upto",
            F.when(lower, F.col("left")).otherwise(rows - F.col("left")).alias("rows"),
            F.when(lower, F.col("left_hits")).otherwise(hits - F.col("left_hits")).alias("hits"),
            F.when(lower, F.col("start")).otherwise(F.col("start") + F.col("left")).alias("start"),
            F.when(lower, F.col("hits_start")).otherwise(F.col("hits_start") + F.col("left_hits"))
             .alias("hits_start")), "bins")
    bins = finished[0]
    for more in finished[1:]:
        bins = bins.union(more)
    return number_rows(bins, ["field"], ["low"], "bin").select("field", "bin", "low", "high", "rows", "hits")
