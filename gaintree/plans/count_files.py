"""Split statistics computed from exported per-node count files alone.

A count line reads ``attr value label n``: the node's rows with that value of
an unused attribute and that class.  At a node whose attributes are all used
the lines read ``<feature count> null label n`` and only carry class totals.
The feature count of a run is taken from its root (node 0), which lists
every attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..operators import stats as st
from ..sources.tables import node_counts

NODE = ["run", "node_id"]
ROOT_NODE_ID = 0


def parse_count_lines(df: DataFrame) -> DataFrame:
    """Lines of exactly four tokens as (attr, value, label, n); other lines are skipped."""
    toks = tokens("line")
    return (df.withColumn("_t", toks)
              .filter(F.size("_t") == 4)
              .select("run", "node_id", "line_no",
                      F.get("_t", 0).try_cast("int").alias("attr"),
                      F.get("_t", 1).alias("value"),
                      F.get("_t", 2).alias("label"),
                      F.get("_t", 3).try_cast("bigint").alias("n")))


def read_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_count_lines(node_counts(spark, data_dir))


def _marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with ``sentinel`` = true for class-total lines of fully used nodes."""
    lines = read_node_counts(spark, data_dir)
    width = (lines.filter(F.col("node_id") == ROOT_NODE_ID)
                  .groupBy("run").agg((F.max("attr") + 1).alias("_width")))
    return (lines.join(width, "run", "left")
                 .withColumn("sentinel", (F.col("value") == F.lit(st.SENTINEL_VALUE))
                             & (F.col("attr") == F.col("_width")))
                 .drop("_width"))


def _summary(lines: DataFrame) -> DataFrame:
    return st.node_summary(st.class_totals(lines, NODE), NODE)


def node_stats_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = _summary(_marked(spark, data_dir))
    return summary.select("run", "node_id", "rows", "classes", "entropy", "prediction")


def _attribute_stats(lines: DataFrame) -> DataFrame:
    summary = _summary(lines)
    return st.attribute_stats(lines.filter(~F.col("sentinel")), NODE, node_entropy=summary)


def gain_ratio_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = _attribute_stats(_marked(spark, data_dir))
    return stats.select("run", "node_id", "attr", "gain", "split_info", "gain_ratio")


def best_split_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _marked(spark, data_dir)
    summary = _summary(lines)
    best = st.best_split(_attribute_stats(lines), NODE).select(*NODE, "split_attr")
    out = summary.join(best, NODE, "left")
    split = F.when(F.col("classes") > 1, F.col("split_attr")).cast("int")
    return out.select("run", "node_id", split.isNull().alias("leaf"), split.alias("split_attr"))
