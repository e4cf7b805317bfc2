"""Queries over the labeled training lines: root statistics, trees, rules and scores.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Labeled lines belong to a data set (``set_name``); every data set grows its
own tree, and all trees are trained side by side in the same Spark jobs.
Rows whose ``line_id`` is a multiple of 5 are held out for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labeled as lab
from ..operators import prune as pr
from ..operators import rules as rl
from ..operators import score as sc
from ..operators import stats as st
from ..operators import tree as tr
from ..session import cut_lineage
from ..sources.tables import labeled_records, rule_lines

SET = ["set_name"]
#: The rule model that scores each data set's held-out lines.
SCORING_MODELS = {"conn7": "conn7_a", "wide11": "wide11_a", "sky4": "sky4_a"}
#: Path of the node that :func:`rows_at_path` selects: attribute 0 = tcp and 2 = SF of conn7.
EXAMPLE_SET, EXAMPLE_PATH = "conn7", [(0, "tcp"), (2, "SF")]


# ------------------------------------------------------------------ inputs ---

def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of every data set: parentheses removed, right width, class last."""
    return lab.usable_rows(labeled_records(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(spark, data_dir).filter(~lab.is_test_row())


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(spark, data_dir).filter(lab.is_test_row())


def root_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root counts of every data set: set_name, attr, value, label, n."""
    return st.value_class_counts(usable(spark, data_dir), SET, sentinel=False)


# ------------------------------------------------------------ line checks ---

def parse_labeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonblank lines as a feature list and a class (the last token), tokens as they are."""
    return lab.parse_labeled(labeled_records(spark, data_dir)).select(
        "line_id", "set_name", "features", "label")


def labeled_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.line_defects(labeled_records(spark, data_dir))


def strip_parentheses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.strip_parentheses_lines(labeled_records(spark, data_dir))


def rows_at_path(spark: SparkSession, data_dir: str, set_name: str = EXAMPLE_SET,
                 path=EXAMPLE_PATH) -> DataFrame:
    """Usable rows of one data set that reach the node with the given path."""
    rows = usable(spark, data_dir).filter(F.col("set_name") == set_name)
    return rows.filter(st.path_filter(path)).select("line_id", "features", "label")


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = usable(spark, data_dir)
    return (rows.select("set_name", "line_id", "label",
                        F.posexplode("features").alias("attr", "value"))
                .select("set_name", "line_id", F.col("attr").cast("int").alias("attr"),
                        "value", "label"))


# --------------------------------------------------------- root statistics ---

def value_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return root_counts(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = usable(spark, data_dir)
    return rows.groupBy("set_name", "label").agg(F.count(F.lit(1)).cast("long").alias("n"))


def _root_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.node_summary(class_distribution(spark, data_dir), SET)


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = class_distribution(spark, data_dir)
    summary = st.node_summary(totals, SET)
    top = totals.select("set_name", F.col("label").alias("prediction"), "n")
    return summary.join(top, ["set_name", "prediction"]).select("set_name", "prediction", "n", "rows")


def node_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _root_summary(spark, data_dir).select("set_name", "rows", "entropy")


def branch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.branch_stats(root_counts(spark, data_dir), SET)


def _attr_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.attribute_stats(cut_lineage(root_counts(spark, data_dir), "counts"), SET)


def conditional_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr_stats(spark, data_dir).select("set_name", "attr", "cond_entropy")


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr_stats(spark, data_dir).select("set_name", "attr", "gain")


def split_information(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr_stats(spark, data_dir).select("set_name", "attr", "split_info")


def gain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr_stats(spark, data_dir).select("set_name", "attr", "gain", "split_info",
                                               "gain_ratio")


def attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.attribute_values(root_counts(spark, data_dir), SET)


def sorted_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.sorted_count_lines(root_counts(spark, data_dir), SET)


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.best_split(_attr_stats(spark, data_dir), SET).select(
        "set_name", F.col("split_attr").alias("attr"), "gain_ratio")


# ------------------------------------------------------------------- trees ---

def fit(spark: SparkSession, data_dir: str, keep_counts: bool = False,
        max_depth: int | None = None, state_dir: str | None = None) -> tr.TreeModel:
    """One tree per data set over its training rows."""
    return tr.fit_tree(training_rows(spark, data_dir), SET, keep_counts=keep_counts,
                       max_depth=max_depth, state_dir=state_dir)


def fit_tree_nodes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    nodes = tr.number_nodes(fit(spark, data_dir, state_dir=state_dir).nodes, SET)
    return nodes.select("set_name", "node_id", tr.path_text("path").alias("path"), "depth",
                        "rows", "entropy", "prediction", "split_attr")


def leaf_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.leaf_nodes(fit(spark, data_dir).nodes).select(
        "set_name", tr.path_text("path").alias("path"), "depth", "rows", "prediction", "pure")


def extract_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.extract_rules(fit(spark, data_dir).nodes, SET).select(
        "set_name", "rule_id", "conditions", "prediction")


def train_rules(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One rule per leaf of every data set's tree, with its rule line and training rows."""
    rules = tr.extract_rules(fit(spark, data_dir, state_dir=state_dir).nodes, SET)
    return rules.select("set_name", "rule_id",
                        tr.rule_text("conditions", "prediction").alias("rule_line"),
                        "depth", "prediction", "rows")


def pruned_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of each data set's tree, grown on three fifths of the lines and pruned on another."""
    rows = lab.common_width_rows(labeled_records(spark, data_dir))
    part = F.pmod("line_id", F.lit(5))
    nodes = tr.fit_tree(rows.filter(part >= 2), SET).nodes
    return pr.prune_tree(nodes, tr.collapse_rows(rows.filter(part == 1), SET), SET)


def train_pruned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short rule list per data set: lines of any width, the tree pruned on lines kept aside."""
    return pruned_leaves(spark, data_dir).select(
        "set_name", tr.rule_text("path", "prediction").alias("rule_line"), "prediction", "rows")


def tree_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.tree_size(fit(spark, data_dir).nodes, SET)


def tree_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.level_stats(fit(spark, data_dir).nodes, SET)


def expand_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children of every root: attr, value, rows, entropy, and whether each stops."""
    nodes = fit(spark, data_dir, max_depth=1).nodes.filter(F.col("depth") == 1)
    first = F.element_at("path", 1)
    return nodes.select("set_name", first["attr"].alias("attr"), first["value"].alias("value"),
                        "rows", "entropy", F.col("split_attr").isNull().alias("leaf"))


def export_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines of every node, numbered per node in text order."""
    model = fit(spark, data_dir, keep_counts=True)
    ids = tr.number_nodes(model.nodes, SET).select("set_name", "depth", "node", "node_id")
    counts = model.counts.join(ids, ["set_name", "depth", "node"]).drop("depth", "node")
    return st.sorted_count_lines(counts, ["set_name", "node_id"])


def training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    patterns = tr.collapse_rows(training_rows(spark, data_dir), SET)
    scored = tr.classify_with_tree(patterns, fit(spark, data_dir).nodes, SET)
    return scored.groupBy("set_name").agg(
        sc.weight_where(F.lit(True), "w").alias("rows"),
        sc.weight_where(F.col("prediction") == F.col("label"), "w").alias("correct"),
        sc.weight_where(F.col("matches") == 0, "w").alias("unmatched"),
        sc.weight_where(F.col("matches") > 1, "w").alias("multi"))


def kfold_tree_accuracy(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated accuracy: fold k = rows with line_id % folds = k; every
    (set, fold) tree is trained on the other folds, all 15 trees side by side.

    The lines are read once, into counted patterns that train and test the trees."""
    rows = usable(spark, data_dir).withColumn("fold", F.pmod("line_id", F.lit(folds)).cast("int"))
    keys = ["set_name", "fold"]
    patterns = cut_lineage(tr.collapse_rows(rows, keys), "patterns")
    others = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    train = patterns.select("set_name", F.explode(others).alias("fold"), "features", "label", "w")
    nodes = tr.fit_tree(train, keys, weight="w").nodes
    acc = sc.accuracy(tr.classify_with_tree(patterns, nodes, keys), keys, weight="w")
    sizes = nodes.filter(F.col("depth") == 0).select(*keys, F.col("rows").alias("train_rows"))
    return (acc.join(sizes, keys, "left")
               .select(*keys, F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
                       F.col("total").alias("test_rows"), "correct", "unmatched", "accuracy_pct"))


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    totals = train.groupBy("set_name", "label").agg(F.count(F.lit(1)).cast("long").alias("n"))
    pred = st.node_summary(totals, SET).select("set_name", "prediction")
    test = test_rows(spark, data_dir).join(pred, "set_name", "left")
    acc = test.groupBy("set_name").agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.count_if(F.col("label") == F.col("prediction")).cast("long").alias("correct"))
    return (pred.join(acc, "set_name", "left")
                .select("set_name", "prediction",
                        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
                        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"))
                .withColumn("accuracy_pct", sc.percent("correct", "test_rows")))


# ------------------------------------------------------- saved rule models ---

def model_for_set(mapping: dict[str, str] = SCORING_MODELS):
    expr = None
    for set_name, model in mapping.items():
        cond = F.col("set_name") == set_name
        expr = F.when(cond, F.lit(model)) if expr is None else expr.when(cond, F.lit(model))
    return expr


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonblank held-out lines, parentheses removed, with the model that scores them."""
    rows = lab.parse_labeled(labeled_records(spark, data_dir), strip=True)
    return rows.filter(lab.is_test_row()).withColumn("model", model_for_set())


def saved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.parse_rules(rule_lines(spark, data_dir))


def scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.classify(scoring_input(spark, data_dir), saved_rules(spark, data_dir))


def score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_lines(spark, data_dir).select("line_id", "set_name", "model", "prediction",
                                                "label")


def prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_lines(spark, data_dir).select("line_id", sc.prediction_line().alias("text"))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model on the held-out lines of the data set its name starts with."""
    rules = saved_rules(spark, data_dir)
    models = rule_lines(spark, data_dir).select("model").distinct().withColumn(
        "set_name", F.substring_index("model", "_", 1))
    rows = lab.parse_labeled(labeled_records(spark, data_dir), strip=True).filter(lab.is_test_row())
    records = rows.join(models, "set_name")
    acc = sc.accuracy(sc.classify_patterns(records, rules, ["label"]), ["model"], weight="w")
    used = rules.groupBy("model").agg(F.count(F.lit(1)).cast("long").alias("rules"))
    return (models.join(used, "model", "left").join(acc, "model", "left")
                  .select("model", F.coalesce("rules", F.lit(0)).cast("long").alias("rules"),
                          F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                          F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
                          F.coalesce("unmatched", F.lit(0)).cast("long").alias("unmatched"),
                          "accuracy_pct"))
