"""Split statistics of tree nodes: counts, entropy, gain, split information, gain ratio.

Everything is computed from a *counts* table, one row per node, attribute,
value and class with the number ``n`` of rows in that cell.  A node is named
by any list of key columns (``node_cols``): a data set at the root, a
``(set_name, path)`` pair while training, or ``(run, node_id)`` for exported
count files.  Statistics are
sums over this small table, which is best saved before use, since class totals
and branches each read it.  Windows hold the classes of one node or branch;
totals over many values are aggregated and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.entropy import rounded_ratio, surprise
from .ranks import number_rows

#: Value written for the class-total line of a node whose attributes are all used.
SENTINEL_VALUE = "null"
#: Decimal places at which gain ratios are compared, so rounding noise cannot decide a tie.
RATIO_DIGITS = 9

PATH_TYPE = "array<struct<attr:int,value:string>>"


# ----------------------------------------------------------- row operators ---

def empty_path() -> Column:
    return F.array().cast(PATH_TYPE)


def path_filter(path: Sequence[tuple[int, str]], features: str = "features") -> Column:
    """Condition that a row meets every equality of a node's path (true for the root)."""
    cond = F.lit(True)
    for attr, value in path:
        cond = cond & F.coalesce(F.get(F.col(features), int(attr)) == F.lit(value), F.lit(False))
    return cond


def path_holds(path_col: str = "path", features: str = "features") -> Column:
    """Condition that a row meets every equality of the path stored in a column."""
    return F.forall(F.col(path_col),
                    lambda c: F.coalesce(F.get(F.col(features), c["attr"]) == c["value"],
                                         F.lit(False)))


def filter_by_path(rows: DataFrame, path: Sequence[tuple[int, str]],
                   features: str = "features") -> DataFrame:
    """Rows that meet every equality of a node's path; the empty path keeps all rows."""
    return rows.filter(path_filter(path, features))


def unpivot_features(rows: DataFrame, keys: Sequence[str], path_col: str | None = None,
                     features: str = "features", label: str = "label",
                     weight: str | None = None, candidates: Sequence[int] | None = None,
                     sentinel: bool = True) -> DataFrame:
    """One row per attribute not yet used on the row's path: keys, attr, value, label, w.

    When every attribute is used and ``sentinel`` is set, the row yields one
    line ``(feature count, "null", label)`` so that its class still counts.
    """
    feats = F.col(features)
    width = F.size(feats)
    pos = F.col("_pos")
    keep = pos < width
    positions = F.sequence(F.lit(0), width - 1)
    if path_col is not None:
        keep = keep & ~F.array_contains(F.col(path_col)["attr"], pos)
        positions = F.array_except(positions, F.col(path_col)["attr"])
    if candidates is not None:
        cand = F.array(*[F.lit(int(a)) for a in candidates])
        keep = keep & F.array_contains(cand, pos)
        positions = F.array_intersect(positions, cand)
    tail = F.array()
    if sentinel:
        # the marker cell, at position ``width``, stands in for a row with no attribute left
        unused = F.when(width == 0, F.lit(0)).otherwise(F.size(positions))
        keep = keep | ((pos == width) & (unused == 0))
        tail = F.array(F.lit(SENTINEL_VALUE))
    w = F.col(weight) if weight else F.lit(1).cast("long")
    own = [*keys, *([path_col] if path_col else [])]
    # a positional explode and plain filters (no lambda functions) keep the pass in generated code
    return (rows.select(*own, F.col(label).alias("label"), w.alias("w"), feats.alias("_f"),
                        F.posexplode(F.concat(feats, tail.cast("array<string>")))
                         .alias("_pos", "_v"))
                .withColumn(features, F.col("_f"))
                .filter(keep)
                .select(*own, pos.cast("int").alias("attr"), F.col("_v").alias("value"),
                        "label", "w"))


def value_class_counts(rows: DataFrame, keys: Sequence[str], path_col: str | None = None,
                       features: str = "features", label: str = "label",
                       weight: str | None = None, candidates: Sequence[int] | None = None,
                       sentinel: bool = True) -> DataFrame:
    """Counts table: rows per (keys, path, attr, value, label); empty cells are absent."""
    cells = unpivot_features(rows, keys, path_col, features, label, weight, candidates, sentinel)
    group = [*keys, *([path_col] if path_col else []), "attr", "value", "label"]
    return cells.groupBy(*group).agg(F.sum("w").cast("long").alias("n"))


# ------------------------------------------------------ class-level stats ---

def class_totals(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Class totals of each node, summed over its smallest attribute so rows count once."""
    first = counts.groupBy(*node_cols).agg(F.min("attr").alias("attr"))
    return (counts.join(first, [*node_cols, "attr"])
                  .groupBy(*node_cols, "label").agg(F.sum("n").cast("long").alias("n")))


def node_summary(totals: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """rows, classes, entropy (bits) and majority class (ties to the smallest) per node."""
    node = Window.partitionBy(*node_cols)
    return (totals.filter(F.col("n") > 0)
                  .withColumn("_t", F.sum("n").over(node))
                  .groupBy(*node_cols)
                  .agg(F.sum("n").cast("long").alias("rows"),
                       F.count(F.lit(1)).cast("int").alias("classes"),
                       (F.sum(surprise("n", "_t")) / F.sum("n")).alias("entropy"),
                       F.min_by("label", F.struct((-F.col("n")).alias("k"),
                                                   F.col("label").alias("l"))).alias("prediction")))


def majority_label(totals: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Most frequent class per node; a tie goes to the smallest label."""
    return node_summary(totals, node_cols).select(*node_cols, "prediction")


# -------------------------------------------------- attribute-level stats ---

def branch_sums(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Per (node, attr, value): branch size ``nv`` and ``_bits``, its size times its entropy."""
    branch = [*node_cols, "attr", "value"]
    return (counts.withColumn("_nv", F.sum("n").over(Window.partitionBy(*branch)))
                  .groupBy(*branch)
                  .agg(F.sum("n").cast("long").alias("nv"), F.sum(surprise("n", "_nv")).alias("_bits")))


def branch_stats(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Size and class entropy of every branch (node, attr, value)."""
    return branch_sums(counts, node_cols).select(
        *node_cols, "attr", "value", F.col("nv").alias("n"),
        F.when(F.col("nv") > 0, F.col("_bits") / F.col("nv")).alias("entropy"))


def attribute_values(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Distinct values of each attribute at each node, ascending in code-point order."""
    return (counts.select(*node_cols, "attr", "value").distinct()
                  .groupBy(*node_cols, "attr")
                  .agg(F.sort_array(F.collect_list("value")).alias("values")))


def attribute_stats(counts: DataFrame, node_cols: Sequence[str],
                    node_entropy: DataFrame | None = None) -> DataFrame:
    """Per (node, attr): t, n_values, cond_entropy, split_info, entropy, gain, gain_ratio.

    ``gain`` is clamped at 0; ``gain_ratio`` is null when ``split_info`` is 0 (a
    constant attribute).  ``node_entropy`` (node_cols + ``entropy``) supplies
    the class entropy; by default it comes from the counts' own class totals.
    The node entropy reaches its attributes through a union and a window over
    the node's few attribute rows.
    """
    if node_entropy is None:
        node_entropy = node_summary(class_totals(counts, node_cols), node_cols)
    b = branch_sums(counts, node_cols)
    attribute = [*node_cols, "attr"]
    totals = counts.groupBy(*attribute).agg(F.sum("n").cast("long").alias("t"))
    a = (b.join(totals, attribute)
          .groupBy(*attribute, "t")
          .agg(F.count(F.lit(1)).cast("int").alias("n_values"),
               (F.sum("_bits") / F.col("t")).alias("cond_entropy"),
               (F.sum(surprise("nv", "t")) / F.col("t")).alias("split_info"))
          .withColumn("_node_h", F.lit(None).cast("double")))
    e = node_entropy.select(*node_cols, F.lit(None).cast("int").alias("attr"),
                            F.col("entropy").cast("double").alias("_node_h"))
    node = Window.partitionBy(*node_cols) if node_cols else Window.partitionBy()
    both = (a.unionByName(e, allowMissingColumns=True)
             .withColumn("entropy", F.max("_node_h").over(node))
             .filter(F.col("attr").isNotNull())
             .drop("_node_h"))
    gain = F.greatest(F.col("entropy") - F.col("cond_entropy"), F.lit(0.0))
    return (both.withColumn("gain", gain)
                .withColumn("gain_ratio", F.when(F.col("split_info") > 0,
                                                 F.col("gain") / F.col("split_info"))))


def best_split(stats: DataFrame, node_cols: Sequence[str], digits: int = RATIO_DIGITS) -> DataFrame:
    """Best attribute per node among those with two or more values.

    Highest gain ratio compared at ``digits`` decimals; ties go to the highest
    attribute index; a zero gain still splits.  Nodes without a candidate get
    a null ``split_attr``.  Constant attributes are excluded by an integer test
    (``n_values``), never by a floating-point one.
    """
    key = F.struct(rounded_ratio("gain_ratio", digits).alias("r"), F.col("attr").alias("a"))
    best = F.max_by(F.struct("attr", "gain_ratio"), F.when(F.col("n_values") >= 2, key))
    return (stats.groupBy(*node_cols).agg(best.alias("_b"))
                 .select(*node_cols, F.col("_b.attr").alias("split_attr"),
                         F.col("_b.gain_ratio").alias("gain_ratio")))


def sorted_count_lines(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Count lines ``attr value label n`` numbered per node in code-point order of
    the text ``attr value label`` (so attribute 10 sorts before 2).

    The lines of a node with very many values are sorted and numbered by many tasks.
    """
    key = F.concat_ws(" ", F.col("attr").cast("string"), F.col("value"), F.col("label"))
    lines = counts.select(*node_cols, key.alias("_key"), F.concat_ws(" ", key, F.col("n").cast("string")).alias("line"))
    return number_rows(lines, node_cols, ["_key"], "line_no").select(
        *node_cols, F.col("line_no").cast("int").alias("line_no"), "line")


# ------------------------------------- per-statistic views of the same sums ---

def class_distribution(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Class totals of every node: (node, label, n)."""
    return class_totals(counts, node_cols)


def node_entropy(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Class entropy of every node, in bits: (node, rows, entropy)."""
    return node_summary(class_totals(counts, node_cols), node_cols).select(
        *node_cols, "rows", "entropy")


def conditional_entropy(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Branch entropies weighted by branch size: (node, attr, cond_entropy)."""
    return attribute_stats(counts, node_cols).select(*node_cols, "attr", "cond_entropy")


def information_gain(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Class entropy minus conditional entropy, clamped at 0: (node, attr, gain)."""
    return attribute_stats(counts, node_cols).select(*node_cols, "attr", "gain")


def split_information(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Entropy of the branch sizes: (node, attr, split_info)."""
    return attribute_stats(counts, node_cols).select(*node_cols, "attr", "split_info")


def gain_ratio(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Gain over split information, null for a constant attribute: (node, attr, gain_ratio)."""
    return attribute_stats(counts, node_cols).select(*node_cols, "attr", "gain_ratio")


def sort_counts(counts: DataFrame, node_cols: Sequence[str]) -> DataFrame:
    """Count lines in export order (text order of ``attr value label``), numbered per node."""
    return sorted_count_lines(counts, node_cols)
