"""Scoring with rules of many different shapes, compared with trying every rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gaintree.operators import score as sc

RULES = "model string, rule_id long, conditions array<struct<attr:int,value:string>>, prediction string"
RECORDS = "id long, model string, features array<string>"


def test_decisions_equal_trying_every_rule(spark):
    rng = random.Random(4)
    rules = [(m, i, [(a, rng.choice("xyz")) for a in rng.choices(range(7), k=rng.randint(0 if i < 3 else 1, 4))], f"p{i % 5}")
             for m in ("a", "b") for i in range(300)]
    records = [(i, rng.choice("abc"), rng.choices(["x", "y", "z", None], k=rng.randint(0, 7))) for i in range(150)]
    records += [(200, "a", None), (201, None, ["x"]), *records[:5]]
    expected = []
    for key, model, features in records:
        own = features or []
        met = [(i, p) for m, i, conditions, p in rules
               if m == model and all(a < len(own) and own[a] == v for a, v in conditions)]
        # records without a feature vector are met by no rule
        met = met if features is not None else []
        expected.append((key, *(max(met) if met else (None, None)), len(met)))
    found = sc.classify(spark.createDataFrame(records, RECORDS), spark.createDataFrame(rules, RULES))
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r) for r in found.select("id", "rule_id", "prediction", "matches").collect()) == order(expected)


def test_patterns_meet_few_of_many_shapes(spark):
    """Each of 10,000 rules tests attributes of its own and one value that a third of them share."""
    rules = (spark.range(10_000).select(
        F.lit("m").alias("model"), F.col("id").alias("rule_id"),
        F.expr("array(named_struct('attr', 0, 'value', if(id % 3 = 0, 'hot', concat('v', id))),"
               " named_struct('attr', cast(1 + id % 100 as int), 'value', concat('w', id)),"
               " named_struct('attr', cast(101 + id div 100 as int), 'value', 'same'))").alias("conditions"),
        F.lit("p").alias("prediction")))
    anchored = sc.anchored_rules(sc.rule_shapes(rules))
    assert anchored.select("shape").distinct().count() == anchored.count() == 10_000
    patterns = spark.range(50).select(
        "id", F.lit("m").alias("model"),
        F.expr("transform(sequence(0, 200), i -> case when i = 0 then 'hot' when i > 100 then 'same'"
               " else concat('w', id * 3) end)").alias("features"))
    tried = sc.shapes_to_try(patterns, anchored).where("shape is not null")
    assert tried.count() <= 100
    assert sc.classify(patterns, rules).where("matches = 1 and rule_id = id * 3").count() == 50
