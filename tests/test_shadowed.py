"""Shadowed rules against a comparison of all rules, with equal, long and empty ones."""

from __future__ import annotations

import random

from gaintree.operators.rules import CONDITIONS_TYPE, shadowed_rules


def test_equal_long_and_empty_rules(spark):
    rng = random.Random(5)
    rules = []
    for model in ("a", "b"):
        for rule_id in range(1, 121):
            width = rng.choice([0] if rule_id in (40, 60) else [1, 2, 3, 13, 14, 15])
            pairs = [(attr, rng.choice("xxxy")) for attr in rng.sample(range(15), width)]
            rules.append((model, rule_id, pairs, "p"))
        rules += [(model, rule_id, [(1, "x"), (1, "x")], "p") for rule_id in range(121, 150)]
    expected = {}
    for model, rule_id, pairs, _ in rules:
        later = [i for m, i, other, _ in rules if m == model and i > rule_id and set(other) <= set(pairs)]
        if later:
            expected[model, rule_id] = min(later)
    found = shadowed_rules(spark.createDataFrame(
        rules, f"model string, rule_id long, conditions {CONDITIONS_TYPE}, prediction string"))
    assert {(row.model, row.rule_id): row.shadowed_by for row in found.collect()} == expected
