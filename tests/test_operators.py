"""Preparation, scoring and accuracy operators on small tables built in the test."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaintree.operators import prepare as pp
from gaintree.operators import rules as rl
from gaintree.operators import score as sc


def _line(values):
    """A made-up 42-field raw line with the eight kept fields set and the rest 9."""
    fields = ["9"] * 42
    for (name, pos), v in zip(pp.CONN_FIELDS, values):
        fields[pos] = v
    return ",".join(fields)


# Selected fields of five made-up connection records and their prepared forms.
RAW = [
    ("tcp http SF 215 0 1 1 normal.", "tcp http SF 520 same insuc 0 normal", 1),
    ("icmp ecr_i SF 1032 0 0 511 smurf.", "icmp ecr_i SF 1032 same suc 511 unnormal", 1),
    ("tcp private S0 0 0 0 100 neptune.", "tcp private S0 0 same suc 200 unnormal", 4),
    ("udp domain_u SF 200 1 00 300 normal", "udp domain_u SF 105 diff insuc 200 unnormal", 4),
    ("tcp smtp SF 600 00 1 101 normal.", "tcp smtp SF 520 same insuc 200 normal", 1),
]


@pytest.fixture()
def raw(spark):
    rows = [(i, _line(r[0].split(" "))) for i, r in enumerate(RAW)]
    return spark.createDataFrame(rows, "record_id long, line string")


def test_prepare_first_and_all(spark, raw):
    first = pp.prepared_conn(raw, overlap="first").orderBy("record_id").collect()
    assert [" ".join(r[1:]) for r in first] == [r[1] for r in RAW]
    counts = {r["record_id"]: r["count"] for r in
              pp.prepared_conn(raw, overlap="all").groupBy("record_id").count().collect()}
    assert [counts[i] for i in range(len(RAW))] == [r[2] for r in RAW]


# Bin boundaries of the count bins and the byte bins with fallback (overlap "all").
COUNT_CASES = {"-1": ["0"], "0": ["0"], "99": ["0"], "100": ["200", "0"], "101": ["200"],
               "299": ["200"], "300": ["200", "511"], "301": ["511"]}
BYTE_CASES = {"0": ["0", "1032"], "1": ["105", "1032"], "200": ["105", "1032"], "201": ["520"],
              "600": ["520"], "-1": ["1032"], "601": ["1032"], "4294967296": ["1032"]}


def _bins(spark, op, cases, overlap="all"):
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    out = op(df, "x", overlap=overlap, out="b").collect()
    got = {}
    for r in out:
        got.setdefault(r["x"], []).append(r["b"])
    return got


def test_count_bins(spark):
    got = _bins(spark, pp.bin_closed_ranges, COUNT_CASES)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in COUNT_CASES.items()}
    first = _bins(spark, pp.bin_closed_ranges, COUNT_CASES, "first")
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in COUNT_CASES.items()}


def test_byte_bins(spark):
    got = _bins(spark, pp.bin_with_fallback, BYTE_CASES)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in BYTE_CASES.items()}
    first = _bins(spark, pp.bin_with_fallback, BYTE_CASES, "first")
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in BYTE_CASES.items()}


def test_null_passes_through_as_one_row(spark):
    df = spark.createDataFrame([(None,)], "x string")
    assert [r["b"] for r in pp.bin_closed_ranges(df, "x", out="b").collect()] == [None]
    assert [r["x"] for r in pp.recode_zero_flag(df, "x").collect()] == [None]
    assert [r["x"] for r in pp.binarize_label(df, "x").collect()] == [None]


@pytest.mark.parametrize("value", ["x", "1.5", "12k", " 5"])
def test_non_integer_raises(spark, value):
    df = spark.createDataFrame([(value,)], "x string")
    with pytest.raises(PySparkException):
        pp.bin_with_fallback(df, "x").collect()


def test_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["0", "00", "-0", "1", "01", " 0", ""]], "x string")
    login = {r["x"]: r["y"] for r in pp.recode_string_flag(df, "x", out="y").collect()}
    assert login == {"0": "suc", "00": "insuc", "-0": "insuc", "1": "insuc", "01": "insuc",
                     " 0": "insuc", "": "insuc"}
    ints = df.filter(F.col("x").isin("0", "00", "-0", "1", "01"))
    land = {r["x"]: r["y"] for r in pp.recode_zero_flag(ints, "x", out="y").collect()}
    assert land == {"0": "same", "00": "same", "-0": "same", "1": "diff", "01": "diff"}


def test_defects_in_order(spark):
    good = _line("tcp http SF 1 0 0 1 normal.".split(" "))
    rows = [(1, "   "), (2, "a,b"), (3, good.replace("http", "ht tp")),
            (4, _line("tcp http SF 1.5 0 0 1 normal.".split(" "))), (5, good), (6, good + ",x")]
    df = spark.createDataFrame(rows, "record_id long, line string")
    got = {r["record_id"]: r["reason"] for r in pp.with_defect(df).collect()}
    assert got == {1: "blank", 2: "width", 3: "text", 4: "src_bytes", 5: None, 6: "width"}


def _rules(spark, lines, model="m"):
    df = spark.createDataFrame([(model, "f", i + 1, line) for i, line in enumerate(lines)],
                               "model string, file_name string, line_no int, line string")
    return rl.parse_rules(df)


def _score(spark, rules, features_list):
    recs = spark.createDataFrame([(i, "m", f, "y") for i, f in enumerate(features_list)],
                                 "id long, model string, features array<string>, label string")
    return sorted((r["id"], r["prediction"]) for r in sc.classify(recs, rules).collect())


def test_last_matching_rule_wins(spark):
    rules = _rules(spark, [" 0 a y", " 1 x n"])
    assert _score(spark, rules, [["a", "x"]]) == [(0, "n")]


def test_duplicates_survive_and_empty_rule_matches_all(spark):
    assert _score(spark, _rules(spark, [" 0 a y"]), [["a", "x"], ["a", "x"]]) == [(0, "y"), (1, "y")]
    assert _score(spark, _rules(spark, [" y"]), [["a", "x"]]) == [(0, "y")]


def test_no_rules_and_out_of_range(spark):
    assert _score(spark, _rules(spark, ["   "]), [["a", "x"]]) == [(0, None)]
    assert _score(spark, _rules(spark, [" 5 a y"]), [["a", "x"]]) == [(0, None)]
    assert _score(spark, _rules(spark, [" 0 a 0 b y"]), [["a", "x"]]) == [(0, None)]


def test_accuracy_and_sentence(spark):
    df = spark.createDataFrame([("no", "no"), ("yes", "yes"), ("no", "yes"), (None, "yes")],
                               "prediction string, label string")
    row = sc.accuracy(df).select("*", sc.accuracy_sentence().alias("s")).first()
    assert (row["total"], row["correct"], row["unmatched"]) == (4, 2, 1)
    assert row["accuracy_pct"] == 50.0
    assert row["s"] == "Classifier achieved: 50.0 % accuracy"
    empty = sc.accuracy(df.filter(F.lit(False))).first()
    assert empty["total"] == 0 and empty["accuracy_pct"] is None


def test_rule_line_defects(spark):
    df = spark.createDataFrame(
        [("m", "f", i + 1, line) for i, line in enumerate(["", " 0 a", " x a y", " -1 a y", " y"])],
        "model string, file_name string, line_no int, line string")
    got = {r["line_no"]: r["reason"] for r in rl.rule_line_defects(df).collect()}
    assert got == {1: "blank", 2: "even", 3: "index", 4: "index"}
