"""Learned bins against a recursive version that tries every cut."""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from gaintree.operators.bins import learn_bins
from gaintree.plans.fields import learn_field_bins


def entropy(hits: int, n: int) -> float:
    return -sum(p * math.log2(p) for p in (hits / n, 1 - hits / n) if p)


def bins(rows) -> list[tuple]:
    """``low, high, rows, hits`` of the bins of sorted ``(value, hit)`` rows."""
    def bits(h: int, m: int) -> float:
        return ((h > 0) + (h < m)) * entropy(h, m)

    n, hits, left, best = len(rows), sum(hit for _, hit in rows), 0, None
    for i in range(1, n):
        left += rows[i - 1][1]
        if rows[i - 1][0] < rows[i][0] and 0 < hits < n:
            gain = round(entropy(hits, n) - (i * entropy(left, i) + (n - i) * entropy(hits - left, n - i)) / n, 9)
            if best is None or gain > best[0]:
                best = gain, i, left
    if best:
        gain, i, left = best
        cost = math.log2(n - 1) + math.log2(7) - bits(hits, n) + bits(left, i) + bits(hits - left, n - i)
        if gain > cost / n:
            return bins(rows[:i]) + bins(rows[i:])
    return [(rows[0][0], rows[-1][0], n, hits)]


def numbered(by_field) -> set[tuple]:
    return {(field, i, *found) for field, rows in by_field.items() for i, found in enumerate(bins(sorted(rows)), 1)}


def test_bins_of_made_up_fields(spark):
    rng = random.Random(3)
    by_field = {
        0: [(float(v), v // 20 % 2 == 0) for v in range(100) for _ in range(3)],   # five clean stretches
        1: [(0.0, rng.random() < 0.1) for _ in range(300)] + [(rng.random(), rng.random() < 0.8) for _ in range(150)],
        2: [(rng.gauss(0, 1), rng.random() < 0.5) for _ in range(200)],            # tells nothing
        3: [(7.0, True), (7.0, False)],
        4: [(1.0, True)],
    }
    rows = [(field, value, hit) for field, found in by_field.items() for value, hit in found]
    odd = [(None, 1.0, True), (0, None, True), (0, 1.0, None)]
    schema = "field int, value double, hit boolean"
    found = {tuple(row) for row in learn_bins(spark.createDataFrame(rows + odd, schema)).collect()}
    assert found == numbered(by_field)
    assert len([row for row in found if row[0] == 0]) == 5
    assert learn_bins(spark.createDataFrame([], schema)).count() == 0


def test_bins_of_the_capture_log(spark, odd_dir):
    by_field = defaultdict(list)
    for line in pq.read_table(os.path.join(odd_dir, "conn_records.parquet"))["line"].to_pylist():
        fields = (line or "").split(",")
        if len(fields) == 42:
            for i in (0, *range(4, 41)):
                if re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", fields[i]):
                    by_field[i].append((float(fields[i]) + 0.0, fields[41] != "normal."))
    assert {tuple(row) for row in learn_field_bins(spark, odd_dir).collect()} == numbered(by_field)
