"""Queries over the raw capture log (``conn_records``) and its holdout window.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Preparation is row-local (one projection, no shuffle); attribute rankings and
trees are grouped aggregations over the prepared rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import as_int64
from ..functions.text import utc_date
from ..operators import prepare as pp
from ..operators import score as sc
from ..operators import stats as st
from ..operators import tree as tr
from ..session import cut_lineage
from ..sources.tables import conn_holdout, conn_records

#: Candidate attributes of the original trainer, which only ever considered the first six.
FIRST_SIX = list(range(6))
#: Quantiles reported for transferred bytes.
BYTE_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
#: Share of all rows from which a source host counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
#: Fraction of the prepared capture log used for the sampled attribute ranking.
SAMPLE_FRACTION = 0.1


# ------------------------------------------------------------------ inputs ---

def _width_rows(df: DataFrame) -> DataFrame:
    return pp.with_fields(df).filter(pp.has_width())


def prepared(df: DataFrame, keep=("record_id",), overlap: str = "first") -> DataFrame:
    """Valid rows of a capture table as prepared records (the seven attributes and class)."""
    return pp.prepared_conn(df, keep, overlap)


def training_rows(df: DataFrame, keep=("record_id",)) -> DataFrame:
    """Prepared rows with the attributes packed as ``features``."""
    return prepared(df, keep).select(*keep, pp.conn_features().alias("features"), "label")


# --------------------------------------------------------------- reading ---

def read_conn_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.read_conn_fields(conn_records(spark, data_dir))


def prepare_conn_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """First preparation job: eight fields unchanged, label binarized."""
    rows = pp.with_fields(conn_records(spark, data_dir))
    valid = rows.filter(pp.labeled_defect().isNull())
    return pp.prepare_labeled(pp.select_fields(valid))


def prepare_conn_discretized(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(conn_records(spark, data_dir), overlap="all")


def prepare_conn_discretized_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(conn_records(spark, data_dir), overlap="first")


def prepare_holdout_discretized(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(conn_holdout(spark, data_dir), overlap="first")


# ------------------------------------------------------- single operators ---

def binarize_conn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _width_rows(conn_records(spark, data_dir)).select(
        "record_id", pp.raw_field("label").alias("raw_label"))
    return pp.binarize_label(rows, "raw_label", out="label")


def recode_logged_in(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _width_rows(conn_records(spark, data_dir)).select(
        "record_id", pp.raw_field("logged_in").alias("raw"))
    return pp.recode_string_flag(rows, "raw", out="logged_in")


def _int_field_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = _width_rows(conn_records(spark, data_dir)).select(
        "record_id", pp.raw_field(name).alias("raw"))
    return rows.filter(as_int64("raw").isNotNull())


def recode_land(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.recode_zero_flag(_int_field_rows(spark, data_dir, "land"), "raw", out="land")


def bin_conn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _int_field_rows(spark, data_dir, "conn_count")
    return pp.bin_closed_ranges(rows, "raw", pp.COUNT_BINS, "all", out="conn_count")


def bin_src_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _int_field_rows(spark, data_dir, "src_bytes")
    return pp.bin_with_fallback(rows, "raw", pp.BYTE_BINS, pp.BYTE_FALLBACK, "all", out="src_bytes")


def bin_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid lines yield 1, 2 or 4 prepared rows under overlapping bins."""
    rows = pp.valid_rows(conn_records(spark, data_dir))
    count_bins = pp.bin_array(as_int64(pp.raw_field("conn_count")), pp.COUNT_BINS)
    byte_bins = pp.bin_array(as_int64(pp.raw_field("src_bytes")), pp.BYTE_BINS, pp.BYTE_FALLBACK)
    fanout = (F.size(count_bins) * F.size(byte_bins)).cast("int")
    return (rows.groupBy(fanout.alias("fanout"))
                .agg(F.count(F.lit(1)).cast("long").alias("lines"))
                .withColumn("out_rows", (F.col("lines") * F.col("fanout")).cast("long")))


def label_mix_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _width_rows(conn_records(spark, data_dir))
    normal = pp.raw_field("label") == F.lit(pp.POSITIVE_LABEL)
    return rows.groupBy("sensor").agg(
        F.count_if(normal).cast("long").alias("normal_rows"),
        F.count_if(~normal).cast("long").alias("unnormal_rows"),
        F.count(F.lit(1)).cast("long").alias("rows"))


# ------------------------------------------------------------ validation ---

def conn_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = pp.with_defect(conn_records(spark, data_dir))
    return (rows.groupBy(F.coalesce("reason", F.lit("ok")).alias("defect"))
                .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def quarantine_conn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.quarantine(conn_records(spark, data_dir))


def dedupe_conn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_id: the first delivery's columns and the number of deliveries.

    A grouped aggregation (partial first), so a record delivered many times
    is combined map-side rather than gathered in one task.
    """
    df = conn_records(spark, data_dir)
    # rows tied on (record_id, ingested_at) are copies; the remaining columns only
    # make the choice deterministic should a tied pair ever differ
    order = F.struct("ingested_at", "line", "captured_at", "sensor", "src_host")
    first = F.min_by(F.struct("sensor", "src_host", "captured_at", "line"), order)
    return (df.groupBy("record_id")
              .agg(first.alias("_f"), F.min("ingested_at").alias("first_ingested_at"),
                   F.count(F.lit(1)).cast("long").alias("deliveries"))
              .select("record_id", "_f.sensor", "_f.src_host", "_f.captured_at",
                      "first_ingested_at", "_f.line", "deliveries"))


# ------------------------------------------------------ attribute ranking ---

def _ranked(stats: DataFrame, keys=()) -> DataFrame:
    names = F.element_at(F.array(*[F.lit(n) for n in pp.FEATURE_NAMES]), F.col("attr") + 1)
    order = (Window.partitionBy(*keys) if keys else Window).orderBy(
        F.round("gain_ratio", st.RATIO_DIGITS).desc_nulls_last(), F.col("attr").desc())
    return stats.withColumn("name", names).withColumn("rank", F.row_number().over(order).cast("int"))


def conn_attribute_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain ratio of every prepared attribute at the root, ranked (the entry query)."""
    rows = training_rows(conn_records(spark, data_dir))
    counts = cut_lineage(st.value_class_counts(rows, [], sentinel=False), "counts")
    stats = st.attribute_stats(counts, [])
    return _ranked(stats).select("attr", "name", "gain", "split_info", "gain_ratio", "rank")


def gain_ratio_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(conn_records(spark, data_dir), keep=("record_id", "captured_at"))
    rows = rows.filter(F.col("captured_at").isNotNull()).withColumn(
        "day", utc_date("captured_at"))
    counts = cut_lineage(st.value_class_counts(rows, ["day"], sentinel=False), "counts")
    stats = st.attribute_stats(counts, ["day"])
    return stats.select("day", "attr", F.col("t").alias("rows"), "gain_ratio")


def sampled_gain_ratio(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                       seed: int = 7) -> DataFrame:
    """Attribute ranking estimated on a Bernoulli sample of the capture log, drawn before parsing."""
    rows = training_rows(conn_records(spark, data_dir).sample(fraction=fraction, seed=seed))
    counts = cut_lineage(st.value_class_counts(rows, [], sentinel=False), "counts")
    stats = st.attribute_stats(counts, [])
    return _ranked(stats).select("attr", "name", F.col("t").alias("sample_rows"), "gain",
                                 "gain_ratio", "rank")


# -------------------------------------------------------------- sketches ---

def approx_distinct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per kept field.

    Counted exactly, which meets any error bound: the (field, value) pairs
    are unpivoted, de-duplicated with a partial + final aggregate and counted
    per field.  This is two small shuffles and, unlike HyperLogLog++ at a
    precision that guarantees a few percent, it stays fast in Spark.
    """
    rows = _width_rows(conn_records(spark, data_dir))
    names = [n for n, _ in pp.CONN_FIELDS]
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), pp.raw_field(n).alias("v")) for n in names])
    cells = rows.select(F.explode(pairs).alias("p")).select("p.field", "p.v")
    return (cells.distinct().groupBy("field")
                 .agg(F.count(F.lit(1)).cast("double").alias("distinct_estimate")))


def approx_src_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _int_field_rows(spark, data_dir, "src_bytes").select(as_int64("raw").alias("v"))
    qs = F.percentile_approx("v", F.array(*[F.lit(p) for p in BYTE_QUANTILES]), 10000)
    return (rows.agg(qs.alias("q"))
                .select(F.posexplode("q").alias("i", "value"))
                .select(F.element_at(F.array(*[F.lit(p) for p in BYTE_QUANTILES]),
                                     F.col("i") + 1).alias("p"),
                        F.col("value").cast("long").alias("value")))


def approx_heavy_hitter_hosts(spark: SparkSession, data_dir: str,
                              share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Hosts sending at least ``share`` of all rows, with their row counts.

    Counts are exact per-host aggregates (partial aggregation bounds the
    shuffle by the number of distinct hosts); the total is a scalar subquery.
    """
    df = conn_records(spark, data_dir)
    total = df.select(F.count(F.lit(1))).scalar()
    per_host = (df.filter(F.col("src_host").isNotNull())
                  .groupBy("src_host").agg(F.count(F.lit(1)).alias("n")))
    return (per_host.filter(F.col("n") >= F.lit(share) * total)
                    .select("src_host", F.col("n").cast("double").alias("rows_estimate")))


def approx_distinct_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (attributes, class) patterns of the prepared log, counted exactly
    (a grouped aggregate, so repeats are combined map-side), and the valid rows."""
    rows = prepared(conn_records(spark, data_dir))
    per_pattern = rows.groupBy(*[n for n, _ in pp.CONN_FIELDS]).agg(F.count(F.lit(1)).alias("c"))
    return per_pattern.agg(F.count(F.lit(1)).cast("double").alias("patterns_estimate"),
                           F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("valid_rows"))


# ------------------------------------------------------------------ trees ---

def fit_conn_tree(spark: SparkSession, data_dir: str, candidates=None, keys=(),
                  state_dir: str | None = None) -> tr.TreeModel:
    rows = training_rows(conn_records(spark, data_dir), keep=("record_id", *keys))
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return tr.fit_tree(rows, list(keys), candidates=candidates, state_dir=state_dir)


def _rule_rows(model: tr.TreeModel, keys=()) -> DataFrame:
    rules = tr.extract_rules(model.nodes, list(keys))
    return rules.select(*keys, "rule_id",
                        tr.rule_text("conditions", "prediction").alias("rule_line"),
                        "prediction", "rows")


def train_conn_rules(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _rule_rows(fit_conn_tree(spark, data_dir, state_dir=state_dir))


def train_conn_rules_six(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(fit_conn_tree(spark, data_dir, candidates=FIRST_SIX))


def train_rules_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(fit_conn_tree(spark, data_dir, keys=("sensor",)), keys=("sensor",))


def score_with_tree(records: DataFrame, model: tr.TreeModel) -> DataFrame:
    """Records scored by the leaves of a trained tree (``keys`` must match the tree's)."""
    return tr.classify_with_tree(records, model.nodes, model.keys)


def _holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(conn_holdout(spark, data_dir), keep=("record_id", "line"))


def conn_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_conn_tree(spark, data_dir)
    scored = score_with_tree(_holdout_rows(spark, data_dir), model)
    return scored.select("record_id", "label", "prediction")


def train_score_conn(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: train on the capture log, score the holdout window, one row of counts."""
    model = fit_conn_tree(spark, data_dir)
    size = tr.tree_size(model.nodes, []).select("nodes", F.col("leaves").alias("rules"))
    train = model.nodes.filter(F.col("depth") == 0).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("train_rows"))
    patterns = tr.collapse_rows(_holdout_rows(spark, data_dir), [])
    acc = sc.accuracy(score_with_tree(patterns, model), weight="w").select(F.col("total").alias("test_rows"), "correct", "unmatched")
    # each part is one row; side by side they need no join
    parts = train.unionByName(size, True).unionByName(acc, True)
    out = parts.agg(*[F.max(c).alias(c) for c in parts.columns])
    return out.select("train_rows", "nodes", "rules", "test_rows", "correct", "unmatched",
                      sc.percent("correct", "test_rows").alias("accuracy_pct"))


def sensor_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each sensor's own tree on the holdout rows of the same sensor.

    All sensors' trees grow side by side; holdout rows of a sensor without a
    tree, or outside every leaf, count as unmatched.
    """
    model = fit_conn_tree(spark, data_dir, keys=("sensor",))
    rows = training_rows(conn_holdout(spark, data_dir), keep=("record_id", "sensor"))
    patterns = tr.collapse_rows(rows.filter(F.col("sensor").isNotNull()), ["sensor"])
    acc = sc.accuracy(score_with_tree(patterns, model), ["sensor"], weight="w")
    return acc.select("sensor", F.col("total").alias("test_rows"), "correct", "unmatched",
                      "accuracy_pct")
