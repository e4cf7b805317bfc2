"""Split statistics on the weather table, and the small row operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaintree.operators import labeled as lab
from gaintree.operators import stats as st
from gaintree.operators import tree as tr
from tests.test_tree import WEATHER

# Root statistics of the weather table: attr -> (cond_entropy, gain, split_info, gain_ratio).
EXPECTED = {
    0: (0.693536, 0.246750, 1.577406, 0.156428),
    1: (0.911063, 0.029223, 1.556657, 0.018773),
    2: (0.788450, 0.151836, 1.000000, 0.151836),
    3: (0.892159, 0.048127, 0.985228, 0.048849),
}


@pytest.fixture()
def counts(spark):
    rows = [(i, "w", line) for i, line in enumerate(WEATHER.splitlines())]
    parsed = lab.parse_labeled(spark.createDataFrame(rows, "line_id long, set_name string, line string"))
    return st.value_class_counts(parsed, ["set_name"], sentinel=False)


def _by_attr(df, col):
    return {r["attr"]: r[col] for r in df.collect()}


def test_statistics(counts):
    node = ["set_name"]
    assert st.node_entropy(counts, node).first()["entropy"] == pytest.approx(0.940286, abs=1e-6)
    totals = {r["label"]: r["n"] for r in st.class_distribution(counts, node).collect()}
    assert totals == {"yes": 9, "no": 5}
    for i, col in enumerate(["cond_entropy", "gain", "split_info", "gain_ratio"]):
        fn = [st.conditional_entropy, st.information_gain, st.split_information, st.gain_ratio][i]
        got = _by_attr(fn(counts, node), col)
        assert got == pytest.approx({a: v[i] for a, v in EXPECTED.items()}, abs=1e-6)
    best = st.best_split(st.attribute_stats(counts, node), node).first()
    assert best["split_attr"] == 0
    lines = st.sort_counts(counts, node).orderBy("line_no").collect()
    assert [r["line"] for r in lines[:2]] == ["0 overcast yes 4", "0 rain no 2"]


def test_filter_by_path_and_expand(spark):
    rows = [(i, "w", line) for i, line in enumerate(WEATHER.splitlines())]
    parsed = lab.parse_labeled(spark.createDataFrame(rows, "line_id long, set_name string, line string"))
    assert st.filter_by_path(parsed, [(0, "sunny"), (2, "high")]).count() == 3
    assert st.filter_by_path(parsed, []).count() == 14
    open_rows = tr.at_root(tr.collapse_rows(parsed, ["set_name"]))
    splits = spark.createDataFrame([("w", 0, 0)], "set_name string, node long, split_attr int")
    children = tr.expand_nodes(open_rows, splits, ["set_name"])
    sizes = {r["origin"]: r["n"] for r in children.groupBy("node", "origin").agg(F.sum("w").alias("n")).collect()}
    assert sizes == {"0 0 sunny": 5, "0 0 overcast": 4, "0 0 rain": 5}
    assert all(r["features"][0] is None and r["features"][1] for r in children.collect())


def test_strip_parentheses_columns(spark):
    # made-up values with parentheses
    df = spark.createDataFrame([("p(rivate)", ["a(b)", "()"])], "v string, t array<string>")
    row = lab.strip_parentheses(df, ["v", "t"]).first()
    assert row["v"] == "private" and row["t"] == ["ab", ""]


def test_ratio_stays_exact_over_a_billion_rows(spark):
    """Two attributes that split alike tie, and the ratio has all its digits."""
    from decimal import Decimal, getcontext

    getcontext().prec = 50
    cells = [("a", "no", 10**9), ("b", "yes", 3), ("b", "no", 2)]
    rows = spark.createDataFrame([([v, v], label, n) for v, label, n in cells],
                                 "features array<string>, label string, w long")
    stats = st.attribute_stats(st.value_class_counts(rows, [], weight="w", sentinel=False), [])

    def entropy(*counts):
        t = Decimal(sum(counts))
        return sum(c / t * (t / c).ln() / Decimal(2).ln() for c in map(Decimal, counts))

    total = 10**9 + 5
    gain = entropy(10**9 + 2, 3) - entropy(3, 2) * 5 / total
    expected = float(gain / entropy(10**9, 5))
    assert [r["gain_ratio"] for r in stats.collect()] == pytest.approx([expected] * 2, abs=1e-9)
    assert st.best_split(stats, []).first()["split_attr"] == 1


@pytest.mark.parametrize("cells", [
    [("a", "c", "no", 10**9), ("b", "c", "yes", 3), ("b", "d", "no", 2)],
    [("a", "c", "no", 10**9), ("a", "d", "yes", 1), ("b", "c", "yes", 3), ("c", "d", "no", 2), ("d", "d", "yes", 2)],
    [("a", "c", "no", 6 * 10**8), ("b", "c", "no", 5 * 10**8), ("c", "d", "yes", 7), ("c", "c", "no", 5)],
])
def test_trainer_is_exact_over_a_billion_rows(spark, cells):
    """The trainer's ratios keep the digits that exact decimals have."""
    from decimal import Decimal, getcontext

    getcontext().prec = 50
    total = Decimal(sum(c[-1] for c in cells))

    def entropy(counts):
        t = Decimal(sum(counts))
        return sum(c / t * (t / c).ln() / Decimal(2).ln() for c in map(Decimal, counts) if c)

    def ratio(attr):
        branches = {}
        for *values, label, n in cells:
            branches.setdefault(values[attr], {}).setdefault(label, []).append(n)
        sums = [[sum(n) for n in b.values()] for b in branches.values()]
        classes = [sum(c[-1] for c in cells if c[-2] == label) for label in ("yes", "no")]
        inside = sum(entropy(b) * sum(b) / total for b in sums)
        return (entropy(classes) - inside) / entropy([sum(b) for b in sums])

    rows = spark.createDataFrame([(list(values), label, n) for *values, label, n in cells],
                                 "features array<string>, label string, w long")
    expected = {a: float(ratio(a)) for a in (0, 1)}
    for attr, value in expected.items():
        root = tr.fit_tree(rows, weight="w", candidates=[attr]).nodes.where("depth = 0").first()
        assert (root["split_attr"], root["gain_ratio"]) == (attr, pytest.approx(value, abs=6e-10))
    best = max(expected, key=lambda a: (round(expected[a], 9), a))
    assert tr.fit_tree(rows, weight="w").nodes.where("depth = 0").first()["split_attr"] == best
