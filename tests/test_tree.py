"""Tree growth: golden cases, a brute-force comparison and invariants."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaintree.operators import labeled as lab
from gaintree.operators import score as sc
from gaintree.operators import tree as tr
from gaintree.plans import conn, labeled
from tests import brute_tree

# Quinlan's (1986) weather table, the textbook example of the method.
WEATHER = """sunny hot high weak no
sunny hot high strong no
overcast hot high weak yes
rain mild high weak yes
rain cool normal weak yes
rain cool normal strong no
overcast cool normal strong yes
sunny mild high weak no
sunny cool normal weak yes
rain mild normal weak yes
sunny mild normal strong yes
overcast mild high strong yes
overcast hot normal weak yes
rain mild high strong no"""


def _rows(spark, text, set_name="s"):
    data = [(i, set_name, line) for i, line in enumerate(text.split(";" if ";" in text else "\n"))]
    return lab.parse_labeled(spark.createDataFrame(data, "line_id long, set_name string, line string"))


def _rules(spark, text, **kw):
    model = tr.fit_tree(_rows(spark, text), ["set_name"], **kw)
    rules = tr.extract_rules(model.nodes, ["set_name"])
    return [r[0] for r in rules.orderBy("rule_id").select(
        tr.rule_text("conditions", "prediction")).collect()]


def test_weather_tree(spark):
    model = tr.fit_tree(_rows(spark, WEATHER), ["set_name"])
    assert model.nodes.count() == 8
    assert _rules(spark, WEATHER) == [" 0 overcast yes", " 0 rain 3 strong no",
                                      " 0 rain 3 weak yes", " 0 sunny 2 high no",
                                      " 0 sunny 2 normal yes"]
    root = model.nodes.filter("depth = 0").first()
    assert root["rows"] == 14 and abs(root["entropy"] - 0.940286) < 1e-6


# Small made-up tables for the tie and stopping rules.
EDGE_CASES = [
    ("a a y; b b n", [" 1 a y", " 1 b n"]),
    ("0 0 n; 0 1 y; 1 0 y; 1 1 n", [" 1 0 0 0 n", " 1 0 0 1 y", " 1 1 0 0 y", " 1 1 0 1 n"]),
    ("a r1 y; a r2 y; b r3 n; b r4 n", [" 0 a y", " 0 b n"]),
    ("a x yes; a x no; b x yes", [" 0 a no", " 0 b yes"]),
    ("a yes; a no; b yes", [" 0 a no", " 0 b yes"]),
    ("a x yes; b y yes", [" yes"]),
    ("a x r; b x g; c x b; c x b", [" 0 a r", " 0 b g", " 0 c b"]),
]


@pytest.mark.parametrize("text,expected", EDGE_CASES)
def test_edge_cases(spark, text, expected):
    text = ";".join(part.strip() for part in text.split(";"))
    assert _rules(spark, text) == expected


def test_labeled_trees_match_brute_force(spark, sf001):
    got = {}
    for r in labeled.train_rules(spark, sf001).collect():
        got.setdefault(r["set_name"], []).append((r["rule_id"], r["rule_line"], r["rows"]))
    rows = defaultdict(list)
    for r in labeled.training_rows(spark, sf001).collect():
        rows[r["set_name"]].append((tuple(r["features"]), r["label"]))
    assert set(got) == set(rows)
    for set_name, rs in rows.items():
        nodes = brute_tree.grow(rs)
        expected = brute_tree.rule_lines(nodes)
        assert [line for _, line, _ in sorted(got[set_name])] == expected, set_name


def test_fit_tree_nodes_match_brute_force(spark, sf001):
    got = defaultdict(list)
    for r in labeled.fit_tree_nodes(spark, sf001).orderBy("set_name", "node_id").collect():
        got[r["set_name"]].append(r)
    rows = defaultdict(list)
    for r in labeled.training_rows(spark, sf001).collect():
        rows[r["set_name"]].append((tuple(r["features"]), r["label"]))
    for set_name, rs in rows.items():
        nodes = brute_tree.grow(rs)
        assert len(nodes) == len(got[set_name])
        for mine, ref in zip(got[set_name], nodes):
            assert mine["path"] == "".join(f" {a} {v}" for a, v in ref["path"])
            assert mine["rows"] == ref["rows"] and mine["depth"] == ref["depth"]
            assert mine["prediction"] == ref["prediction"]
            assert mine["split_attr"] == ref["split_attr"]
            assert abs(mine["entropy"] - ref["entropy"]) < 1e-9


def test_conn_tree_matches_brute_force(spark, sf0001):
    rows = [(tuple(r["features"]), r["label"])
            for r in conn.training_rows(conn.conn_records(spark, sf0001)).collect()]
    expected = brute_tree.rule_lines(brute_tree.grow(rows))
    got = [r["rule_line"] for r in conn.train_conn_rules(spark, sf0001).orderBy("rule_id").collect()]
    assert got == expected
    six = brute_tree.rule_lines(brute_tree.grow(rows, candidates=range(6)))
    got6 = [r["rule_line"] for r in conn.train_conn_rules_six(spark, sf0001).orderBy("rule_id").collect()]
    assert got6 == six


def test_kfold_matches_brute_force(spark, sf001):
    usable = defaultdict(list)
    for r in labeled.usable(spark, sf001).collect():
        usable[r["set_name"]].append((r["line_id"] % 5, tuple(r["features"]), r["label"]))
    got = {(r["set_name"], r["fold"]): r for r in labeled.kfold_tree_accuracy(spark, sf001).collect()}
    for set_name, rs in usable.items():
        for k in range(5):
            train = [(f, lab_) for fold, f, lab_ in rs if fold != k]
            test = [(f, lab_) for fold, f, lab_ in rs if fold == k]
            nodes = brute_tree.grow(train)
            preds = [brute_tree.predict(nodes, f) for f, _ in test]
            row = got[(set_name, k)]
            assert row["train_rows"] == len(train) and row["test_rows"] == len(test)
            assert row["correct"] == sum(p == lab_ for p, (_, lab_) in zip(preds, test))
            assert row["unmatched"] == sum(p is None for p in preds)


def test_children_sum_to_parent_and_every_row_reaches_one_leaf(spark, sf001):
    fit = labeled.training_fit(spark, sf001).collect()
    assert all(r["unmatched"] == 0 and r["multi"] == 0 for r in fit)
    levels = labeled.tree_level_stats(spark, sf001).collect()
    by = {(r["set_name"], r["depth"]): r for r in levels}
    for (s, d), r in by.items():
        if (s, d + 1) in by:
            assert by[(s, d + 1)]["rows"] == r["open_rows"]


def test_tree_ignores_duplication_and_partitioning(spark):
    base = _rows(spark, WEATHER)
    doubled = base.unionByName(base).repartition(7)
    one = tr.fit_tree(base, ["set_name"])
    two = tr.fit_tree(doubled, ["set_name"])
    a = sorted((r["depth"], tuple(v for _, v in r["path"]), r["split_attr"], r["prediction"])
               for r in one.nodes.collect())
    b = sorted((r["depth"], tuple(v for _, v in r["path"]), r["split_attr"], r["prediction"])
               for r in two.nodes.collect())
    assert a == b
    assert {r["rows"] for r in two.nodes.filter("depth = 0").collect()} == {28}


def _paths(model) -> set:
    return {(r["depth"], tuple(map(tuple, r["path"])), r["split_attr"], r["prediction"])
            for r in model.nodes.collect()}


def test_state_of_other_rows_or_settings_is_not_used(spark, tmp_path):
    base, state = _rows(spark, WEATHER), str(tmp_path / "state")
    assert tr.fit_tree(base, ["set_name"], state_dir=state, max_depth=1).nodes.count() == 4
    assert _paths(tr.fit_tree(base, ["set_name"], state_dir=state)) == _paths(tr.fit_tree(base, ["set_name"]))
    fewer = base.limit(3)
    assert _paths(tr.fit_tree(fewer, ["set_name"], state_dir=state)) == _paths(tr.fit_tree(fewer, ["set_name"]))


def test_children_that_share_a_number_are_numbered_again(spark, monkeypatch):
    base, expand = _rows(spark, WEATHER), tr.expand_nodes
    expected, seeds = _paths(tr.fit_tree(base, ["set_name"])), []

    def clash_at_first(rows, splits, keys, seed=0):
        seeds.append(seed)
        routed = expand(rows, splits, keys, seed)
        return routed if seed else routed.withColumn("node", F.lit(7).cast("long"))

    monkeypatch.setattr(tr, "expand_nodes", clash_at_first)
    assert _paths(tr.fit_tree(base, ["set_name"])) == expected
    assert seeds == [0, 1, 1]


def test_stopped_run_resumes_to_the_same_tree(spark, tmp_path, monkeypatch):
    base, state = _rows(spark, WEATHER), str(tmp_path / "state")
    commit = tr._LevelStore.commit

    def stop_after_first(store, level):
        commit(store, level)
        raise KeyboardInterrupt

    monkeypatch.setattr(tr._LevelStore, "commit", stop_after_first)
    with pytest.raises(KeyboardInterrupt):
        tr.fit_tree(base, ["set_name"], state_dir=state)
    monkeypatch.undo()
    assert _paths(tr.fit_tree(base, ["set_name"], state_dir=state)) == _paths(tr.fit_tree(base, ["set_name"]))


def test_sensor_trees_match_brute_force(spark, sf0001):
    train = defaultdict(list)
    for r in conn.training_rows(conn.conn_records(spark, sf0001),
                                keep=("record_id", "sensor")).collect():
        if r["sensor"] is not None:
            train[r["sensor"]].append((tuple(r["features"]), r["label"]))
    trees = {s: brute_tree.grow(rs) for s, rs in train.items()}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in conn.training_rows(conn.conn_holdout(spark, sf0001),
                                keep=("record_id", "sensor")).collect():
        if r["sensor"] is None:
            continue
        pred = brute_tree.predict(trees[r["sensor"]], r["features"]) if r["sensor"] in trees else None
        e = expected[r["sensor"]]
        e[0] += 1
        e[1] += pred == r["label"]
        e[2] += pred is None
    got = {r["sensor"]: [r["test_rows"], r["correct"], r["unmatched"]]
           for r in conn.sensor_tree_accuracy(spark, sf0001).collect()}
    assert got == dict(expected)


def test_trees_on_odd_rows_match_brute_force(spark, odd_dir):
    rows = defaultdict(list)
    for r in labeled.training_rows(spark, odd_dir).collect():
        rows[r["set_name"]].append((tuple(r["features"]), r["label"]))
    got = defaultdict(list)
    for r in labeled.train_rules(spark, odd_dir).orderBy("set_name", "rule_id").collect():
        got[r["set_name"]].append(r["rule_line"])
    for set_name, rs in rows.items():
        assert got[set_name] == brute_tree.rule_lines(brute_tree.grow(rs)), set_name
    conn_rows = [(tuple(r["features"]), r["label"])
                 for r in conn.training_rows(conn.conn_records(spark, odd_dir)).collect()]
    got_conn = [r["rule_line"] for r in conn.train_conn_rules(spark, odd_dir).orderBy("rule_id").collect()]
    assert got_conn == brute_tree.rule_lines(brute_tree.grow(conn_rows))


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_tree_walk_equals_rule_scoring(spark, request, tables):
    """Walking rows down the tree gives what the tree's rule list gives, whether Spark
    broadcasts the nodes or shuffles them."""
    data_dir = request.getfixturevalue(tables)
    model = labeled.fit(spark, data_dir)
    rows = labeled.test_rows(spark, data_dir).union(labeled.training_rows(spark, data_dir))
    # a width no tree was trained on and a data set without a tree: both unmatched
    extra = lab.parse_labeled(spark.createDataFrame(
        [(10**9, "no-such-set", "a b c yes"), (10**9 + 1, "wide11", "x normal")],
        "line_id long, set_name string, line string"))
    rows = rows.unionByName(extra, allowMissingColumns=True).select("set_name", "features", "label")
    rules = tr.extract_rules(model.nodes, ["set_name"]).withColumn("model", F.col("set_name"))
    by_rules = (sc.classify(rows.withColumn("model", F.col("set_name")), rules)
                .join(rules.select("model", "rule_id", F.col("conditions").alias("leaf")),
                      ["model", "rule_id"], "left"))

    def outcome(df):
        return sorted((r["set_name"], tuple(r["features"] or ()), r["label"], r["prediction"],
                       str(r["leaf"]), r["matches"])
                      for r in df.select("set_name", "features", "label", "prediction",
                                         "leaf", "matches").collect())

    expected = outcome(by_rules)
    assert outcome(tr.classify_with_tree(rows, model.nodes, ["set_name"])) == expected
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        assert outcome(tr.classify_with_tree(rows, model.nodes, ["set_name"])) == expected
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert any(m == 0 for *_, m in expected) and any(m == 1 for *_, m in expected)
