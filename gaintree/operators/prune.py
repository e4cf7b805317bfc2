"""Pruning grown trees against rows kept aside.

Children are decided before their parents: an inner node becomes a leaf if its majority class
is right for at least as many of the rows as its pruned subtree.  The pass goes over the
stored levels of all trees at once, deepest first, with one small join per level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .tree import walk_tree


def _beginnings(path: str, longest: Column) -> Column:
    """The path of every node above, from the root on, up to so many conditions."""
    return F.transform(F.sequence(F.lit(0), longest), lambda k: F.slice(path, F.lit(1), k))


def node_hits(nodes: DataFrame, records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``right``: the weight ``w`` of records that reach a node and have its majority class.

    A record counts at every node on its way, also if it finds no leaf.
    """
    passed = walk_tree(records, nodes, keys).select(
        *keys, "label", "w", F.explode(_beginnings("walked", F.size("walked"))).alias("path"))
    hits = passed.groupBy(*keys, "path", F.col("label").alias("prediction")).agg(F.sum("w").alias("right"))
    return (nodes.join(hits, [*keys, "path", "prediction"], "left")
                 .withColumn("right", F.coalesce("right", F.lit(0))))


def prune_tree(nodes: DataFrame, records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Leaves of the pruned trees, as nodes whose ``split_attr`` is null.

    ``nodes`` come from :func:`gaintree.operators.tree.fit_tree`; ``records`` are collapsed
    rows (keys, features, label, w) that were kept aside.  A record without a matching child
    is wrong below that node.  A tree without records becomes its root alone.
    """
    keys = list(keys)
    scored = cut_lineage(node_hits(nodes, records, keys), "hits")
    deepest = scored.agg(F.max("depth")).first()[0]
    decided = []
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        level = scored.where(F.col("depth") == depth).withColumn("under", F.lit(0).cast("long"))
        if decided:
            under = (decided[-1].groupBy(*keys, F.slice("path", 1, depth).alias("path"))
                                .agg(F.sum("best").alias("under")))
            level = level.drop("under").join(under, [*keys, "path"], "left")
        stops = F.col("split_attr").isNull() | (F.col("right") >= F.coalesce("under", F.lit(0)))
        decided.append(cut_lineage(level.select(
            *scored.columns, stops.alias("stops"), F.greatest("right", "under").alias("best")), "decided"))
    if not decided:
        return nodes.where("split_attr IS NULL")
    every = decided[0]
    for level in decided[1:]:
        every = every.unionByName(level)
    stops = every.where("stops")
    cut = stops.where("split_attr IS NOT NULL").select(*keys, F.col("path").alias("above"))
    hidden = (stops.where("depth > 0")
                   .select(*keys, "path", F.explode(_beginnings("path", F.size("path") - 1)).alias("above"))
                   .join(cut, [*keys, "above"]).select(*keys, "path").distinct())
    return (stops.join(hidden, [*keys, "path"], "left_anti")
                 .withColumn("split_attr", F.lit(None).cast("int")).select(*nodes.columns))
