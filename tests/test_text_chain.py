"""Pruned rules and the chain of text files, against single-machine versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from gaintree.functions.text import PARENTHESES
from gaintree.operators.ranks import number_rows
from gaintree.plans import jobs, labeled
from gaintree.sources import text_files as tf
from gaintree.sources.tables import conn_holdout, conn_records, labeled_records
from tests import brute_tree

INT = range(-2**63, 2**63)


def tokens(line: str) -> list[str]:
    for c in "\t\r\n\f":
        line = line.replace(c, " ")
    return [t for t in line.split(" ") if t]


def integer(text: str) -> int | None:
    digits = text[1:] if text[:1] in ("+", "-") else text
    return int(text) if digits.isascii() and digits.isdigit() and int(text) in INT else None


def prepared(rows) -> list[tuple[tuple, str]]:
    """Every record of a capture window with all bins its values fall in."""
    out = []
    for row in rows:
        f = row.line.split(",")
        if len(f) != 42 or any(not f[i] or tokens(f[i]) != [f[i]] for i in (1, 2, 3)):
            continue
        y, land, x = (integer(f[i]) for i in (4, 6, 22))
        if None in (y, land, x):
            continue
        sizes = ["0"] * (y == 0) + ["105"] * (0 < y <= 200) + ["520"] * (200 < y <= 600) + ["1032"] * (
            y <= 200 or y > 600)
        counts = ["200"] * (100 <= x <= 300) + ["511"] * (x >= 300) + ["0"] * (x <= 100)
        out += [((f[1], f[2], f[3], size, "same" if land == 0 else "diff", "suc" if f[11] == "0" else "insuc", count),
                 "normal" if f[41] == "normal." else "unnormal") for size in sizes for count in counts]
    return out


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_rows_keep_their_results_through_text_files(spark, request, tmp_path, tables, capsys):
    data_dir = request.getfixturevalue(tables)
    train, test = (prepared(t(spark, data_dir).collect()) for t in (conn_records, conn_holdout))
    nodes = brute_tree.grow(train, candidates=range(6))
    rules = {tuple(sorted(n["path"])): n["prediction"] for n in nodes if n["split_attr"] is None}
    shapes = {tuple(a for a, _ in path) for path in rules}
    found = [next((rules[key] for shape in shapes if (key := tuple((a, f[a]) for a in shape)) in rules), None)
             for f, _ in test]
    out = str(tmp_path / "chain")
    row = jobs.text_files_to_accuracy(spark, data_dir, out).collect()
    correct = sum(p == label for p, (_, label) in zip(found, test))
    assert [tuple(r) for r in row] == [(len(train), len(rules), len(test), correct, found.count(None),
                                        pytest.approx(100 * correct / len(test)))]
    assert "Classifier achieved: " in capsys.readouterr().out
    lines = Counter(r.value for r in spark.read.text(os.path.join(out, "predictions")).collect())
    assert lines == Counter(f"{p or ''},{label},{' '.join([*f, label])}" for p, (f, label) in zip(found, test))


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_pruned_rules_equal_a_recursive_pruner(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows, widths = defaultdict(list), defaultdict(Counter)
    for r in labeled_records(spark, data_dir).collect():
        found = tokens(r.line.translate({ord(c): None for c in PARENTHESES}))
        if found:
            rows[r.set_name].append((r.line_id % 5, tuple(found[:-1]), found[-1]))
            widths[r.set_name][len(found)] += 1
    expected, grown = set(), 0
    for name, rs in rows.items():
        width = max(widths[name], key=lambda w: (widths[name][w], w))
        rs = [r for r in rs if len(r[1]) == width - 1]
        nodes = brute_tree.grow([r[1:] for r in rs if r[0] >= 2])
        grown += sum(n["split_attr"] is None for n in nodes)
        for n in brute_tree.prune(nodes, [r[1:] for r in rs if r[0] == 1]):
            line = "".join(f" {a} {v}" for a, v in n["path"]) + " " + n["prediction"]
            expected.add((name, line, n["prediction"], n["rows"]))
    found = labeled.train_pruned_rules(spark, data_dir).collect()
    assert len(found) == len(expected) < grown and {tuple(r) for r in found} == expected


def test_pruned_rule_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "pruned")
    dropped = jobs.prune_job(spark, sf0001, out)["dropped_wrong_width"]
    rules = spark.read.text(os.path.join(out, "rules"))
    assert set(dropped) == {r.set_name for r in rules.select("set_name").distinct().collect()}
    assert rules.count() == labeled.train_pruned_rules(spark, sf0001).count()


def test_numbers_go_on_across_tasks(spark):
    df = spark.range(1000).selectExpr("IF(id % 3 = 0, NULL, 'g') AS g", "1000 - id AS v", "id % 2 AS g2").repartition(7)
    groups = defaultdict(list)
    for r in number_rows(df, ["g", "g2"], ["v"], "n", start=5).collect():
        groups[r.g, r.g2].append((r.n, r.v))
    assert len(groups) == 4
    for rows in groups.values():
        assert [n for n, _ in sorted(rows)] == list(range(5, 5 + len(rows)))
        assert [v for _, v in sorted(rows)] == sorted(v for _, v in rows)


def test_lines_of_a_split_file_are_numbered_in_order(spark, tmp_path):
    """Made-up rules; small blocks make several tasks read the one file."""
    lines = [f" 0 v{i} y{i}" for i in range(5000)]
    (tmp_path / "rules").write_text("\r\n".join(lines) + "\r\n\n", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.minPartitionNum", "30")
    try:
        assert spark.read.text(str(tmp_path / "rules")).rdd.getNumPartitions() > 5
        rules = tf.read_rules(spark, str(tmp_path / "rules")).orderBy("rule_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert [r.prediction for r in rules] == [f"y{i}" for i in range(5000)]
