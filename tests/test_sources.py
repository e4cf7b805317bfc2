"""Text sources and sinks: exact lines and round trips through a fresh folder."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from gaintree.operators import labeled as lab
from gaintree.operators import stats as st
from gaintree.operators import tree as tr
from gaintree.operators import score as sc
from gaintree.sources import text_files as tf
from tests.test_tree import WEATHER


def _lines(folder):
    out = []
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.startswith("part-"):
                with open(os.path.join(root, name)) as fh:
                    out.extend(fh.read().splitlines())
    return out


def _weather(spark):
    rows = [(i, "w", line) for i, line in enumerate(WEATHER.splitlines())]
    return lab.parse_labeled(spark.createDataFrame(rows, "line_id long, set_name string, line string"))


def test_masked_csv_keeps_marked_fields(spark, tmp_path):
    path = tmp_path / "raw.csv"
    # made-up three-field lines
    path.write_text("a,b,c\n\nd,e,f\n")
    df = tf.read_masked_csv(spark, str(path), "101", ["x", "z"])
    assert sorted(tuple(r) for r in df.collect()) == [("a", "c"), ("d", "f")]
    path.write_text("a,b,c\nd,e\n")
    with pytest.raises(PySparkException):
        tf.read_masked_csv(spark, str(path), "101", ["x", "z"]).collect()


def test_rules_round_trip_and_append(spark, tmp_path):
    model = tr.fit_tree(_weather(spark), ["set_name"])
    rules = tr.extract_rules(model.nodes, ["set_name"]).drop("set_name")
    folder = str(tmp_path / "rules")
    tf.write_rules(rules, folder)
    assert _lines(folder) == [" 0 overcast yes", " 0 rain 3 strong no", " 0 rain 3 weak yes",
                              " 0 sunny 2 high no", " 0 sunny 2 normal yes"]
    back = tf.read_rules(spark, folder).orderBy("rule_id").collect()
    assert [r["prediction"] for r in back] == ["yes", "no", "yes", "no", "yes"]
    appended = str(tmp_path / "runs")
    first = tf.write_rules(rules, appended, mode="append")
    second = tf.write_rules(rules.limit(1), appended, mode="append")
    assert first.endswith("run-0001") and second.endswith("run-0002")
    both = tf.read_rules(spark, appended).orderBy("rule_id").collect()
    assert len(both) == 6 and both[-1]["prediction"] == "yes"


def test_counts_round_trip(spark, tmp_path):
    counts = st.value_class_counts(_weather(spark), ["set_name"], sentinel=False)
    lines = st.sorted_count_lines(counts, ["set_name"]).withColumnRenamed("set_name", "node_id")
    folder = str(tmp_path / "counts")
    tf.write_counts(lines, folder)
    text = _lines(folder)
    assert len(text) == 19 and text[:5] == ["0 overcast yes 4", "0 rain no 2", "0 rain yes 3",
                                            "0 sunny no 3", "0 sunny yes 2"]
    back = tf.read_counts(spark, folder)
    assert back.agg({"n": "sum"}).first()[0] == 56


def test_predictions_file(spark, tmp_path):
    model = tr.fit_tree(_weather(spark), ["set_name"])
    rules = tr.extract_rules(model.nodes, ["set_name"]).withColumn("model", tr.F.lit("w"))
    # made-up test lines, scored with the weather rules
    test = ["sunny cool high strong no", "overcast mild normal weak yes",
            "rain hot high strong yes", "fog mild high weak yes"]
    df = lab.parse_labeled(spark.createDataFrame([(i, l) for i, l in enumerate(test)],
                                                 "line_id long, line string"))
    scored = sc.classify(df.withColumn("model", tr.F.lit("w")), rules).orderBy("line_id")
    folder = str(tmp_path / "pred")
    tf.write_predictions(scored.coalesce(1), folder)
    assert sorted(_lines(folder)) == sorted(["no,no,sunny cool high strong no",
                                             "yes,yes,overcast mild normal weak yes",
                                             "no,yes,rain hot high strong yes",
                                             ",yes,fog mild high weak yes"])


def test_writer_rejects_whitespace_values(spark, tmp_path):
    df = spark.createDataFrame([("a b", "y")], "f string, label string")
    with pytest.raises(PySparkException):
        tf.write_labeled_text(df, ["f", "label"], str(tmp_path / "bad"))
