"""Growing gain-ratio multiway decision trees, one level per round.

Any number of trees grow side by side, one per value of the ``keys`` columns (a data set,
a sensor, a cross-validation fold...).  Rows carry the number of their node; the node table
holds its *path*, the list of ``(attr, value)`` equalities from the root, stored as
``array<struct<attr:int,value:string>>``.

Round ``d`` works on the rows still open at depth ``d`` (every row of a node
that was split at depth ``d - 1``):

1. counts per open node, attribute, value and class, in one aggregation over the rows
   (partial aggregation first, so a node holding a third of all rows is combined
   map-side before any shuffle);
2. gain ratios, leaves and best splits from those counts (small tables);
3. one join of the rows with the chosen splits, which gives each row its child's number
   and takes the value it was split on out of its features, so rows shrink with depth;
   rows at leaves drop out.

Rows are collapsed to distinct ``(keys, features, label)`` patterns with a
weight before the first round, and each round's open rows and node table are
written as parquet (below the checkpoint folder, or committed in
``state_dir``), so the number of Spark jobs grows with the depth of the tree,
never with the number of nodes, and the finished tree is one scan.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, scratch_path, touch
from .ranks import number_rows
from .stats import PATH_TYPE, RATIO_DIGITS, SENTINEL_VALUE, empty_path


@dataclass
class TreeModel:
    """Result of :func:`fit_tree`.

    ``nodes``: keys, depth, node (a number within its depth), path, rows, classes,
    entropy, prediction, split_attr and its gain_ratio (null at a leaf), pure.  ``counts`` (with
    ``keep_counts``): keys, depth, node, attr, value, label, n for every node, the
    sentinel line ``(feature count, "null", label)`` standing in at nodes with no
    attribute left.
    """

    keys: list[str]
    nodes: DataFrame
    counts: DataFrame | None = None


class _LevelStore:
    """Where finished levels go: one folder per level, below the caller's state
    folder (committed, so that a rerun resumes) or a fresh folder below the
    checkpoint folder.

    Every per-level table is written once as parquet and read back, which cuts
    the lineage to one level and survives lost executors.  The finished tree
    reads all levels back as a single scan; no table stays pinned in the
    session's cache.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None):
        self.spark = spark
        self.resumable = bool(state_dir)
        self.root = state_dir.rstrip("/") if state_dir else scratch_path(spark, "tree")
        self.schemas = {}

    def _path(self, level: int, part: str) -> str:
        return f"{self.root}/level={level}/{part}"

    def committed(self, level: int) -> bool:
        return self.resumable and path_exists(self.spark, self._path(level, "_COMMITTED"))

    def save(self, level: int, part: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(level, part))
        self.schemas[part] = df.schema
        return self.load(level, part)

    def load(self, level: int, part: str) -> DataFrame:
        """A level's table; its columns are looked up in the files only after a restart."""
        if part not in self.schemas:
            self.schemas[part] = self.spark.read.parquet(self._path(level, part)).schema
        return self.spark.read.schema(self.schemas[part]).parquet(self._path(level, part))

    def load_levels(self, levels: int, part: str) -> DataFrame:
        """The ``part`` tables of the first levels as one scan."""
        return self.spark.read.schema(self.schemas[part]).parquet(*[self._path(level, part) for level in range(levels)])

    def has(self, level: int, part: str) -> bool:
        return path_exists(self.spark, self._path(level, part))

    def commit(self, level: int) -> None:
        if self.resumable:
            touch(self.spark, self._path(level, "_COMMITTED"))


def collapse_rows(rows: DataFrame, keys: Sequence[str], features: str = "features",
                  label: str = "label", weight: str | None = None) -> DataFrame:
    """Identical (keys, features, label) rows become one row with weight ``w``."""
    w = F.col(weight) if weight else F.lit(1)
    return (rows.select(*keys, F.col(features).alias("features"), F.col(label).alias("label"),
                        w.cast("long").alias("w"))
                .groupBy(*keys, "features", "label").agg(F.sum("w").cast("long").alias("w")))


def at_root(rows: DataFrame) -> DataFrame:
    """Collapsed rows at the root of their tree: ``node``, and no split behind them."""
    return rows.select("*", F.lit(0).cast("long").alias("node"), F.lit(None).cast("string").alias("origin"))


#: Pseudo attribute whose single branch carries a node's class totals, so that
#: class and attribute statistics come out of the same aggregations.
NODE_ATTR = -1


def _q(name: str) -> str:
    return f"`{name}`"


def _surprise(n: str, total: str) -> str:
    """``n * log2(total / n)``, exact where n is nearly the total."""
    return f"{n} * log1p(CAST({total} - {n} AS DOUBLE) / {n}) / ln(2D)"


def _counts_sql(view: str, keys: list[str], keep_counts: bool) -> str:
    """Counts of every open node, the class-total cell (attr -1) included.

    One pass over the open rows: each row's features, followed by the
    class-total cell and (when counts are kept) the sentinel cell, are
    exploded with their positions; a filter keeps the features left, the class-total
    cell, and the sentinel where no feature is left; a partial + final aggregate sums
    the weights.  The class-total cell's value tells where the node comes from.  Built
    from a positional explode and plain expressions (no lambda functions), the
    whole pass runs inside generated code.
    """
    k = "".join(f"{_q(c)}, " for c in keys)
    tail, keep = "array('')", "pos = width OR (pos < width AND value IS NOT NULL)"
    if keep_counts:
        tail = f"array('', '{SENTINEL_VALUE}')"
        keep += " OR (pos > width AND used)"
    return f"""
SELECT {k}node, attr, value, label, CAST(sum(w) AS BIGINT) AS n
FROM (
  SELECT {k}node, label, w,
         CASE WHEN pos = width THEN {NODE_ATTR} WHEN pos > width THEN width ELSE pos END AS attr,
         CASE WHEN pos = width THEN origin ELSE value END AS value
  FROM (SELECT {k}node, origin, label, w, size(features) AS width, size(array_compact(features)) = 0 AS used,
               posexplode(concat(features, {tail})) AS (pos, value)
        FROM {view})
  WHERE {keep})
GROUP BY {k}node, attr, value, label"""


def _nodes_sql(view: str, keys: list[str], depth: int) -> str:
    """Node statistics and split choice from a counts view.

    A branch's class entropy sums over its classes.  Split information needs the total of
    branches that may be as many as the rows, so branches of one order of magnitude are
    summed first, which leaves at most 64 rows per attribute.  A branch that is alone in
    its order enters by itself, exactly; branches that are not hold at most two thirds of
    the total each, so nothing cancels out in their common sum ``m log2(t) - s``.
    """
    k = "".join(f"{_q(c)}, " for c in keys)
    node = f"{k}node"
    return f"""
WITH cells AS (
  SELECT *, sum(n) OVER (PARTITION BY {node}, attr, value) AS nv FROM {view}
), branches AS (
  SELECT {node}, attr, value, nv, sum({_surprise('n', 'nv')}) AS bits, count(1) AS k,
         min_by(label, named_struct('m', -n, 'l', label)) AS top
  FROM cells GROUP BY {node}, attr, value, nv
), orders AS (
  SELECT {node}, attr, CAST(floor(log2(nv)) AS INT) AS magnitude, sum(nv) AS m, sum(nv * log2(nv)) AS s,
         count(1) AS v, sum(bits) AS bits, max(k) AS k, max(top) AS top,
         max(CASE WHEN attr = {NODE_ATTR} THEN value END) AS origin
  FROM branches GROUP BY {node}, attr, magnitude
), totals AS (
  SELECT *, sum(m) OVER (PARTITION BY {node}, attr) AS t FROM orders
), attrs AS (
  SELECT {node}, attr, t, sum(bits) / t AS cond, sum(v) AS n_values,
         sum(CASE WHEN v = 1 THEN {_surprise('m', 't')} ELSE m * log2(t) - s END) / t AS split,
         max(k) AS k, max(top) AS top, max(origin) AS origin
  FROM totals GROUP BY {node}, attr, t
), keyed AS (
  SELECT *,
    CASE WHEN attr >= 0 AND n_values >= 2 THEN named_struct(
      'r', round(greatest(max(CASE WHEN attr = {NODE_ATTR} THEN cond END)
                          OVER (PARTITION BY {node}) - cond, 0.0) / split, {RATIO_DIGITS}),
      'a', attr) END AS key
  FROM attrs
), agg AS (
  SELECT {node},
         CAST(max(CASE WHEN attr = {NODE_ATTR} THEN t END) AS BIGINT) AS rows,
         CAST(max(CASE WHEN attr = {NODE_ATTR} THEN k END) AS INT) AS classes,
         max(CASE WHEN attr = {NODE_ATTR} THEN cond END) AS entropy,
         max(CASE WHEN attr = {NODE_ATTR} THEN top END) AS prediction,
         max(CASE WHEN attr = {NODE_ATTR} THEN n_values END) AS origins,
         max(origin) AS origin, max(key) AS best
  FROM keyed GROUP BY {node}
)
SELECT {node}, CAST({depth} AS INT) AS depth, rows, classes,
       CASE WHEN classes <= 1 THEN 0.0 ELSE entropy END AS entropy, prediction,
       CAST(CASE WHEN classes > 1 THEN best.a END AS INT) AS split_attr,
       CASE WHEN classes > 1 THEN best.r END AS gain_ratio, classes = 1 AS pure, origin, origins
FROM agg"""


def _sql_over(df: DataFrame, prefix: str, statement) -> DataFrame:
    """Run ``statement(view_name)`` over ``df`` registered under a fresh temporary name.

    The returned frame holds its analysed plan, so the name is dropped at once.
    """
    spark = df.sparkSession
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    try:
        return spark.sql(statement(name))
    finally:
        spark.catalog.dropTempView(name)


def _level_counts(open_rows: DataFrame, keys: list[str], keep_counts: bool) -> DataFrame:
    """Counts of every open node: one pass over the open rows, partial + final aggregate."""
    return _sql_over(open_rows, "gaintree_open", lambda v: _counts_sql(v, keys, keep_counts))


def _level_nodes(counts: DataFrame, keys: list[str], depth: int, parents: DataFrame | None) -> DataFrame:
    """Statistics, split decision and path of every open node, from its counts and its parent.

    Keeping the plan in SQL keeps the driver's work per level small.
    """
    nodes = _sql_over(counts, "gaintree_counts", lambda v: _nodes_sql(v, keys, depth))
    if parents is None:
        return nodes.withColumn("path", empty_path()).drop("origin")
    parent, attr, value = (F.split("origin", " ", 3)[i] for i in range(3))
    above = parents.select(*keys, F.col("node").alias("_parent"), F.col("path").alias("_above"))
    last = F.struct(attr.cast("int").alias("attr"), value.alias("value"))
    return (nodes.withColumn("_parent", parent.cast("long")).join(above, [*keys, "_parent"])
                 .withColumn("path", F.array_append("_above", last).cast(PATH_TYPE))
                 .drop("_parent", "_above", "origin"))


def expand_nodes(rows: DataFrame, splits: DataFrame, keys: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """Route the rows of split nodes to their children.

    ``rows`` carry ``keys``, ``node`` and ``features``; ``splits`` holds ``keys``,
    ``node`` and the chosen ``split_attr``.  A child's number is a hash of its parent and
    value, so no table of children is joined; ``origin`` says what it stands for, and
    :func:`fit_tree` draws new numbers if two children ever share one.  The value leaves
    the features.  Rows of nodes without a split, or without a value there, drop out.
    """
    attr = F.col("split_attr")
    value = F.get("features", attr)
    rest = F.concat(F.slice("features", F.lit(1), attr), F.array(F.lit(None).cast("string")),
                    F.slice("features", attr + 2, F.size("features")))
    return (rows.join(splits, [*keys, "node"]).where(value.isNotNull())
                .select(*keys, F.xxhash64(F.lit(seed), "node", value).alias("node"),
                        F.concat_ws(" ", "node", attr, value).alias("origin"), rest.alias("features"), "label", "w"))


def _fingerprint(start: DataFrame, settings: tuple) -> str:
    """A name for a training run, the same only for equal rows and settings."""
    content = start.agg(F.count("*"), F.sum(F.xxhash64(*start.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((tuple(content), settings)).encode()).hexdigest()[:16]


def fit_tree(rows: DataFrame, keys: Sequence[str] = (), features: str = "features",
             label: str = "label", weight: str | None = None,
             candidates: Sequence[int] | None = None, max_depth: int | None = None,
             keep_counts: bool = False, state_dir: str | None = None) -> TreeModel:
    """Grow the full, unpruned multiway tree of every ``keys`` group, breadth first.

    A node is a leaf when its rows share one class or no unused candidate
    attribute has two values there; otherwise it splits on the unused
    attribute of highest gain ratio (see :func:`stats.best_split`) with one
    child per value present.  Leaves predict the majority class, ties to the
    smallest.  A null feature is no value: it counts nowhere, and its row ends at a node
    that splits on it.  ``max_depth`` stops expanding below that depth (nodes there
    keep their computed ``split_attr``).  With ``state_dir`` every finished
    level is committed as a table below a folder named for the rows and
    settings: a rerun of a stopped run resumes after its last level, and other
    rows or settings start afresh.
    """
    keys = list(keys)
    if candidates is not None:
        chosen = F.array(*[F.lit(int(a)) for a in candidates]).cast("array<int>")
        rows = rows.withColumn(features, F.transform(features, lambda v, i: F.when(F.array_contains(chosen, i), v)))
    start = collapse_rows(rows, keys, features, label, weight)
    if state_dir:
        settings = (keys, candidates and list(candidates), max_depth, keep_counts)
        state_dir = f"{state_dir.rstrip('/')}/{_fingerprint(start, settings)}"
    store = _LevelStore(rows.sparkSession, state_dir)

    def route(level: int, seed: int) -> DataFrame:
        """Write the rows that open the next level."""
        splits = store.load(level, "nodes").where("split_attr IS NOT NULL").select(*keys, "node", "split_attr")
        return store.save(level + 1, "open", expand_nodes(store.load(level, "open"), splits, keys, seed))

    level, seed, open_rows = 0, 0, None
    while store.committed(level):
        level += 1
    if level == 0:
        open_rows = store.save(0, "open", at_root(start))
    elif store.has(level, "open"):
        open_rows = store.load(level, "open")

    while open_rows is not None:
        counts = _level_counts(open_rows, keys, keep_counts).withColumn("depth", F.lit(level))
        if keep_counts:
            counts = store.save(level, "counts", counts)
        parents = store.load(level - 1, "nodes") if level else None
        seen = Observation()
        store.save(level, "nodes", _level_nodes(counts.drop("depth"), keys, level, parents).observe(
            seen, F.count("split_attr").alias("splits"), F.max("origins").alias("origins")))
        if level and seen.get["origins"] > 1:
            seed += 1  # two children have one number: draw again
            open_rows = route(level - 1, seed)
            continue
        more = seen.get["splits"] > 0 and (max_depth is None or level < max_depth)
        open_rows = route(level, seed) if more else None
        store.commit(level)
        level += 1

    store.load(0, "nodes")
    all_nodes = store.load_levels(level, "nodes").drop("origins")
    all_counts = None
    if keep_counts:
        store.load(0, "counts")
        all_counts = store.load_levels(level, "counts").filter(F.col("attr") >= 0)
    return TreeModel(keys, all_nodes, all_counts)


# ------------------------------------------------------- reading the tree ---

def path_values(path: str = "path") -> Column:
    return F.transform(F.col(path), lambda c: c["value"])


def path_text(path: str = "path") -> Column:
    """A path written as ``' i v'`` per condition from the root (empty at the root)."""
    return F.array_join(F.transform(F.col(path), lambda c: F.concat(
        F.lit(" "), c["attr"].cast("string"), F.lit(" "), c["value"])), "")


def rule_text(path: str = "path", prediction: str = "prediction") -> Column:
    """A rule line: the path's conditions, then a space and the predicted class."""
    return F.concat(path_text(path), F.lit(" "), F.col(prediction))


def number_breadth_first(nodes: DataFrame, keys: Sequence[str], name: str, start: int) -> DataFrame:
    """Number the nodes of each tree by depth, then path values in code-point order.

    The numbers come from a distributed sort: no task holds a whole tree.
    """
    order = {"_depth": F.col("depth"), "_values": path_values("path")}
    return number_rows(nodes.withColumns(order), keys, list(order), name, start).drop(*order)


def number_nodes(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``node_id``, 0 at the root, in breadth-first order."""
    return number_breadth_first(nodes, keys, "node_id", 0)


def leaf_nodes(nodes: DataFrame) -> DataFrame:
    """Leaves of the tree, with ``pure`` telling why each one stopped."""
    return nodes.filter(F.col("split_attr").isNull())


def extract_rules(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One rule per leaf, numbered ``rule_id`` from 1 in breadth-first order:
    keys, rule_id, conditions (the path, root first), prediction, depth, rows."""
    return number_breadth_first(leaf_nodes(nodes), keys, "rule_id", 1).select(
        *keys, "rule_id", F.col("path").alias("conditions"), "prediction", "depth", "rows")


def walk_tree(records: DataFrame, nodes: DataFrame, keys: Sequence[str] = (),
              features: str = "features") -> DataFrame:
    """Add ``walked``, ``prediction`` and ``matches`` (1, or 0 when unmatched) to every record.

    Each record walks down its own tree (``keys`` pick the tree): at a split
    node its path grows by the split attribute and the record's value there;
    it stops at a leaf, whose prediction it takes, or at a value the
    node has no child for (unmatched, null prediction).  This gives
    what scoring the tree's rules would, since leaves never overlap.

    Each level of the deepest tree is one left join with the nodes of that
    level alone.  Levels near the root, where many records share a path, hold
    few nodes, so Spark can send them to the records; records that have
    stopped keep a path of another length and match nothing.
    """
    keys = list(keys)
    deepest = nodes.agg(F.max("depth")).first()[0]
    state = records.select("*", empty_path().alias("_path"), F.lit(None).cast("string").alias("prediction"),
                           F.lit(0).cast("long").alias("matches"))
    split = F.col("_split")
    child = F.struct(split.alias("attr"), F.get(F.col(features), split).alias("value"))
    at_leaf = F.col("_hit").isNotNull() & split.isNull()
    for depth in range(0 if deepest is None else deepest + 1):
        level = nodes.filter(F.col("depth") == depth).select(
            *keys, F.col("path").alias("_path"), F.col("split_attr").alias("_split"),
            F.col("prediction").alias("_pred"), F.lit(True).alias("_hit"))
        state = state.join(level, [*keys, "_path"], "left").select(
            *records.columns,
            F.when(split.isNotNull(), F.array_append("_path", child)).otherwise(F.col("_path")).alias("_path"),
            F.when(at_leaf, F.col("_pred")).otherwise(F.col("prediction")).alias("prediction"),
            F.when(at_leaf, F.lit(1)).otherwise(F.col("matches")).cast("long").alias("matches"))
    return state.select(*records.columns, F.col("_path").alias("walked"), "prediction", "matches")


def classify_with_tree(records: DataFrame, nodes: DataFrame, keys: Sequence[str] = (),
                       features: str = "features") -> DataFrame:
    """Add ``prediction``, ``leaf`` (its path) and ``matches`` to every record; see :func:`walk_tree`."""
    return walk_tree(records, nodes, keys, features).select(
        *records.columns, "prediction", F.when(F.col("matches") > 0, F.col("walked")).alias("leaf"), "matches")


def tree_size(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Nodes (root and leaves included), leaves, and the depth of the deepest leaf."""
    leaf = F.col("split_attr").isNull()
    return nodes.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("nodes"),
        F.count_if(leaf).cast("long").alias("leaves"),
        F.max(F.when(leaf, F.col("depth"))).cast("int").alias("max_depth"))


def level_stats(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per tree and depth: nodes, leaves, rows reaching them, rows at nodes split further."""
    leaf = F.col("split_attr").isNull()
    return nodes.groupBy(*keys, "depth").agg(
        F.count(F.lit(1)).cast("long").alias("nodes"),
        F.count_if(leaf).cast("long").alias("leaves"),
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~leaf, F.col("rows"))), F.lit(0)).cast("long").alias("open_rows"))
