"""Batch jobs with their outputs: the preparation, training, export and scoring runs.

Each job reads the input tables of ``data_dir``, writes its outputs below
``out_dir`` (overwriting earlier output of the same job) and returns a small
summary.  Training takes a ``state_dir`` so that a stopped run resumes after
the last finished tree level.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labeled as lab
from ..operators import prepare as pp
from ..operators import score as sc
from ..operators import tree as tr
from ..session import scratch_path
from ..sources import text_files as tf
from ..sources.tables import conn_holdout, conn_records, labeled_records
from . import conn, labeled

RECORD_COLUMNS = [n for n, _ in pp.CONN_FIELDS]


def prepare_job(spark: SparkSession, data_dir: str, out_dir: str, overlap: str = "first",
                table: str = "conn_records") -> dict:
    """Prepare a capture table: text records to ``records``, rejected rows to ``quarantine``."""
    df = conn_records(spark, data_dir) if table == "conn_records" else conn_holdout(spark, data_dir)
    checked = pp.with_defect(df).persist()
    prepared = pp.prepare_discretized(
        pp.select_fields(checked.filter(F.col("reason").isNull())), overlap, strict=False)
    tf.write_labeled_text(prepared, RECORD_COLUMNS, os.path.join(out_dir, "records"))
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "record_id", "ingested_at", "line", "reason")
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    summary = {r["reason"] or "ok": r["n"] for r in
               checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    checked.unpersist()
    return summary


def prepare_labeled_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """First preparation job: eight fields unchanged, label binarized, written as text."""
    df = pp.with_fields(conn_records(spark, data_dir))
    checked = df.withColumn("reason", pp.labeled_defect())
    valid = pp.prepare_labeled(pp.select_fields(checked.filter(F.col("reason").isNull())))
    tf.write_labeled_text(valid, RECORD_COLUMNS, os.path.join(out_dir, "records"))
    checked.filter(F.col("reason").isNotNull()).select(
        "record_id", "ingested_at", "line", "reason").write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    return {"records": spark.read.text(os.path.join(out_dir, "records")).count()}


def train_job(spark: SparkSession, data_dir: str, out_dir: str, state_dir: str) -> dict:
    """Grow one tree per data set and write its rules, one file per set, in rule order.

    Lines of the wrong width are dropped and counted.  ``state_dir`` holds
    the finished levels: a rerun after a stop resumes there and writes the
    same rules.
    """
    rows = labeled_records(spark, data_dir)
    defects = lab.line_defects(rows).collect()
    model = tr.fit_tree(labeled.training_rows(spark, data_dir), labeled.SET, state_dir=state_dir)
    rules = tr.extract_rules(model.nodes, labeled.SET)
    tf.write_rules(rules, os.path.join(out_dir, "rules"), keys=labeled.SET)
    return {"dropped_wrong_width": {r["set_name"]: r["wrong_width"] for r in defects},
            "rules": {r["set_name"]: r["n"] for r in
                      rules.groupBy("set_name").agg(F.count(F.lit(1)).alias("n")).collect()}}


def export_counts_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the sorted count lines of every node of every tree, one folder per node."""
    lines = labeled.export_node_counts(spark, data_dir)
    tf.write_counts(lines, os.path.join(out_dir, "counts"), keys=["set_name", "node_id"])


def score_job(spark: SparkSession, data_dir: str, out_dir: str) -> list[str]:
    """Score held-out labeled lines with the saved models; write predictions and
    return (and print) one accuracy sentence per model."""
    scored = labeled.scored_lines(spark, data_dir).persist()
    tf.write_predictions(scored, os.path.join(out_dir, "predictions"))
    acc = sc.accuracy(scored, ["model"]).select("model", sc.accuracy_sentence().alias("s"))
    sentences = [f"{r['model']}: {r['s']}" for r in acc.orderBy("model").collect()]
    scored.unpersist()
    for s in sentences:
        print(s)
    return sentences


def train_score_conn_job(spark: SparkSession, data_dir: str, out_dir: str,
                         state_dir: str) -> str:
    """End to end on the capture log: prepare both windows, train, write the rule
    file, score the holdout window, write predictions and report accuracy."""
    prepare_job(spark, data_dir, os.path.join(out_dir, "train"), table="conn_records")
    prepare_job(spark, data_dir, os.path.join(out_dir, "test"), table="conn_holdout")
    model = conn.fit_conn_tree(spark, data_dir, state_dir=state_dir)
    rules = tr.extract_rules(model.nodes, [])
    tf.write_rules(rules, os.path.join(out_dir, "rules"))
    holdout_rows = conn.training_rows(conn_holdout(spark, data_dir), keep=("record_id", "line"))
    scored = conn.score_with_tree(holdout_rows, model).persist()
    tf.write_predictions(scored, os.path.join(out_dir, "predictions"))
    row = sc.accuracy(scored).select(sc.accuracy_sentence().alias("s")).first()
    scored.unpersist()
    print(row["s"])
    return row["s"]


def text_files_to_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain with text files between its stages; returns one row of counts.

    Both capture windows are prepared with every bin a value falls in and written as
    records; the tree grows from the training file over the first six attributes; its
    rules are written, read back and score the test file.  Every stage reads what the one
    before has written, below ``out_dir`` or a new folder of the checkpoint folder:
    ``train``, ``test``, ``rules`` and ``predictions``.
    """
    out_dir = out_dir or scratch_path(spark, "text-files")
    train, test, rule_file = (os.path.join(out_dir, name) for name in ("train", "test", "rules"))
    for table, path in ((conn_records, train), (conn_holdout, test)):
        tf.write_labeled_text(pp.prepared_conn(table(spark, data_dir), overlap="all"), RECORD_COLUMNS, path)
    nodes = tr.fit_tree(tf.read_labeled_text(spark, train), candidates=conn.FIRST_SIX).nodes
    tf.write_rules(tr.extract_rules(nodes, []), rule_file)
    rules = tf.read_rules(spark, rule_file)
    records = tf.read_labeled_text(spark, test).withColumn("model", F.lit(rule_file))
    tf.write_predictions(sc.classify(records, rules), os.path.join(out_dir, "predictions"))
    scored = sc.accuracy(sc.classify_patterns(records, rules, ["label"]), weight="w")
    print(scored.select(sc.accuracy_sentence()).first()[0])
    return scored.select(
        F.lit(spark.read.text(train).count()).cast("long").alias("train_records"),
        F.lit(rules.count()).cast("long").alias("rules"), F.col("total").alias("test_records"),
        "correct", "unmatched", "accuracy_pct")


def prune_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write each data set's pruned rules, one file per set, replacing earlier ones.

    Returns how many lines of each set were dropped for their width.
    """
    rules = tr.extract_rules(labeled.pruned_leaves(spark, data_dir), labeled.SET)
    tf.write_rules(rules, os.path.join(out_dir, "rules"), keys=labeled.SET)
    lines = labeled_records(spark, data_dir)
    kept = lab.common_width_rows(lines).groupBy("set_name").agg(F.count(F.lit(1)).alias("kept"))
    counts = lines.groupBy("set_name").agg(F.count(F.lit(1)).alias("lines")).join(kept, "set_name", "left")
    return {"dropped_wrong_width": {r["set_name"]: r["lines"] - (r["kept"] or 0) for r in counts.collect()}}


def train_conn_job(spark: SparkSession, data_dir: str, out_dir: str, state_dir: str,
                   candidates=None, by_sensor: bool = False) -> dict:
    """Train on the prepared capture log and write the rule file (one per sensor
    with ``by_sensor``); rejected lines go to ``quarantine``."""
    checked = pp.with_defect(conn_records(spark, data_dir))
    checked.filter(F.col("reason").isNotNull()).select(
        "record_id", "ingested_at", "line", "reason").write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    keys = ("sensor",) if by_sensor else ()
    model = conn.fit_conn_tree(spark, data_dir, candidates=candidates, keys=keys,
                               state_dir=state_dir)
    rules = tr.extract_rules(model.nodes, list(keys))
    tf.write_rules(rules, os.path.join(out_dir, "rules"), keys=list(keys))
    return {"rules": rules.count()}


def dedupe_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one row per connection record, replacing earlier output."""
    conn.dedupe_conn_records(spark, data_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "deduped"))
