"""Scoring records with an ordered rule list, and accuracy reports.

A rule matches a record when, for each of its ``(attr, value)`` pairs, the
record has a feature at that index equal to the value; a rule without pairs
matches every record.  The matching rule with the highest ``rule_id`` decides;
a record that no rule matches gets a null prediction.

Plan (no cross join, no row id, repeats kept):

* a rule's *shape* is its sorted list of attributes and its *key* the values
  at them; contradictory rules (one attribute, two values) never match and
  are dropped, and rules sharing shape and key keep only the latest;
* a rule is filed under its *anchor*, the condition that fewest rules of its
  model share;
* records are first counted by distinct feature vector, and by whatever other
  columns a report needs; each of these patterns meets only the shapes filed
  under one of its own values, projects its key, and equi-joins the rules on
  ``(model, anchor, shape, key)``, so rules of thousands of shapes do not
  multiply the patterns;
* reports sum the weights of the scored patterns, so they read the records
  once; only record-level results join the decisions back to the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_shapes(rules: DataFrame) -> DataFrame:
    """Rules reduced to ``(model, shape, key, rule_id, prediction, n_rules)``,
    one row per distinct (model, shape, key), the latest rule winning."""
    pairs = F.sort_array(F.array_distinct(F.col("conditions")))
    r = (rules.select("model", "rule_id", "prediction", pairs.alias("_p"))
              .filter(F.size(F.array_distinct(F.col("_p")["attr"])) == F.size("_p"))
              .select("model", "rule_id", "prediction",
                      F.col("_p")["attr"].alias("shape"), F.col("_p")["value"].alias("key")))
    return (r.groupBy("model", "shape", "key")
             .agg(F.max_by(F.struct("rule_id", "prediction"), "rule_id").alias("_w"),
                  F.count(F.lit(1)).cast("long").alias("n_rules"))
             .select("model", "shape", "key", F.col("_w.rule_id").alias("rule_id"),
                     F.col("_w.prediction").alias("prediction"), "n_rules"))


def _condition(attr: Column, value: Column) -> Column:
    return F.struct(attr.cast("int").alias("attr"), value.alias("value"))


def _anywhere() -> Column:
    """Anchor of rules that no single value of a record can point to."""
    return _condition(F.lit(None), F.lit(None).cast("string"))


def anchored_rules(shaped: DataFrame) -> DataFrame:
    """Add ``anchor`` to rules from :func:`rule_shapes`: the condition fewest rules share, ties
    to the lower attribute.  Rules without conditions, or with a null value, stand under a
    null condition that every record meets."""
    pairs = F.transform("shape", lambda attr, i: _condition(attr, F.get("key", i)))
    findable = (F.size("shape") > 0) & ~F.exists("key", lambda v: v.isNull())
    filed = shaped.withColumn("_pair", F.explode(F.when(findable, pairs).otherwise(F.array(_anywhere()))))
    shared = filed.groupBy("model", "_pair").agg(F.count(F.lit(1)).alias("_shared"))
    return (filed.join(shared, ["model", "_pair"])
                 .groupBy(*shaped.columns)
                 .agg(F.min_by("_pair", F.struct("_shared", "_pair")).alias("anchor")))


def shapes_to_try(patterns: DataFrame, anchored: DataFrame, features: str = "features") -> DataFrame:
    """Each pattern with every ``anchor, shape`` that a matching rule may have; ``shape`` is null
    where none has."""
    shapes = anchored.groupBy("model", "anchor").agg(F.collect_set("shape").alias("_shapes"))
    own = F.transform(features, lambda value, attr: _condition(attr, value))
    met = F.concat(F.coalesce(own, F.array().cast("array<struct<attr:int,value:string>>")), F.array(_anywhere()))
    return (patterns.withColumn("anchor", F.explode(met))
                    .join(shapes, ["model", "anchor"], "left")
                    .select(*patterns.columns, "anchor", F.explode_outer("_shapes").alias("shape")))


def classify_patterns(records: DataFrame, rules: DataFrame, by: Sequence[str] = (),
                      features: str = "features") -> DataFrame:
    """Score the distinct ``(model, features, *by)`` patterns of the records.

    Adds ``w``, the number of records with the pattern, and ``rule_id``,
    ``prediction`` and ``matches`` (0 when unmatched).  ``records`` needs a
    ``model`` column naming the rule model that scores it; ``rules`` is
    ``(model, rule_id, conditions, prediction)``.
    """
    anchored = anchored_rules(rule_shapes(rules))
    pattern = ["model", features, *by]
    patterns = records.groupBy(*pattern).agg(F.count(F.lit(1)).cast("long").alias("w"))
    probes = (shapes_to_try(patterns, anchored, features)
              .withColumn("key", F.transform("shape", lambda i: F.get(F.col(features), i))))
    return (probes.join(anchored, ["model", "anchor", "shape", "key"], "left")
                  .groupBy(*pattern, "w")
                  .agg(F.max_by(F.struct("rule_id", "prediction"), "rule_id").alias("_w"),
                       F.coalesce(F.sum("n_rules"), F.lit(0)).cast("long").alias("matches"))
                  .select(*pattern, "w", F.col("_w.rule_id").alias("rule_id"),
                          F.col("_w.prediction").alias("prediction"), "matches"))


def classify(records: DataFrame, rules: DataFrame, features: str = "features") -> DataFrame:
    """Add ``rule_id``, ``prediction`` and ``matches`` (0 when unmatched) to every record.

    Takes what :func:`classify_patterns` takes.  Exactly one output row per
    input row, duplicates included.
    """
    decisions = (classify_patterns(records, rules, features=features)
                 .filter(F.col("matches") > 0).drop("w"))
    return (records.join(decisions, ["model", features], "left")
                   .withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long")))


def weight_where(condition: Column, weight: str | None = None) -> Column:
    """Number of records that meet a condition, from rows that stand for ``weight`` records each."""
    each = F.col(weight) if weight else F.lit(1)
    return F.coalesce(F.sum(F.when(condition, each)), F.lit(0)).cast("long")


def accuracy(scored: DataFrame, keys: Sequence[str] = (), prediction: str = "prediction",
             label: str = "label", weight: str | None = None) -> DataFrame:
    """total, correct, unmatched (counted wrong) and accuracy_pct per group.

    ``accuracy_pct`` is ``100 * correct / total``, null when there is no row.
    """
    pred, lab = F.col(prediction), F.col(label)
    out = scored.groupBy(*keys).agg(
        weight_where(F.lit(True), weight).alias("total"),
        weight_where(pred == lab, weight).alias("correct"),
        weight_where(pred.isNull(), weight).alias("unmatched"))
    return out.withColumn("accuracy_pct", percent("correct", "total"))


def percent(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.lit(100.0) * F.col(part) / F.col(whole))


def accuracy_sentence(correct: str = "correct", total: str = "total") -> Column:
    """The report line ``Classifier achieved: <pct> % accuracy`` (pct = correct / total * 100)."""
    pct = F.when(F.col(total) > 0,
                 (F.col(correct).cast("double") / F.col(total)) * F.lit(100.0))
    return F.concat(F.lit("Classifier achieved: "), F.coalesce(pct.cast("string"), F.lit("NaN")),
                    F.lit(" % accuracy"))


def prediction_line(prediction: str = "prediction", label: str = "label",
                    line: str = "line") -> Column:
    """``prediction,label,line`` unquoted, with an empty prediction when unmatched and an empty
    label for a line that holds none."""
    return F.concat_ws(",", F.coalesce(F.col(prediction), F.lit("")),
                       F.coalesce(F.col(label), F.lit("")), F.col(line))


def confusion(scored: DataFrame, keys: Sequence[str] = (), prediction: str = "prediction",
              label: str = "label", weight: str | None = None) -> DataFrame:
    """Rows per (label, prediction) pair, a null prediction for unmatched rows."""
    return (scored.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
                  .agg(weight_where(F.lit(True), weight).alias("rows")))


def rule_coverage(scored: DataFrame, rules: DataFrame, label: str = "label",
                  weight: str | None = None) -> DataFrame:
    """Per rule: rows it decides and how many of those it gets right (rules that never win: 0)."""
    won = (scored.filter(F.col("rule_id").isNotNull())
                 .groupBy("model", "rule_id")
                 .agg(weight_where(F.lit(True), weight).alias("wins"),
                      weight_where(F.col("prediction") == F.col(label), weight).alias("correct")))
    return (rules.select("model", "rule_id", "prediction")
                 .join(won, ["model", "rule_id"], "left")
                 .select("model", "rule_id", "prediction",
                         F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
                         F.coalesce("correct", F.lit(0)).cast("long").alias("correct")))
