"""Saved rule models: parsing, validation and analysis of rule lines.

A rule line holds ``attr value`` pairs, then the predicted class, all
separated by whitespace (`` 0 tcp 2 SF normal``); a line with only a class is
a rule without conditions.  Within a model, rules are ordered by file name
(appended runs sort by name) and line number, and a later rule has priority.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import DIGITS_PATTERN
from ..functions.text import tokens

CONDITIONS_TYPE = "array<struct<attr:int,value:string>>"
#: Rules with at most this many distinct conditions are checked for shadowing by
#: enumerating their condition subsets; longer ones look up the sets they contain.
SUBSET_ENUMERATION_LIMIT = 12


def _index_tokens(toks: Column) -> Column:
    n = F.size(toks)
    return F.filter(toks, lambda t, i: (i % 2 == 0) & (i < n - 1))


def _index_ok(t: Column) -> Column:
    return t.rlike(DIGITS_PATTERN) & t.try_cast("int").isNotNull()


def reason_of(toks: Column) -> Column:
    """Why a tokenized line is not a usable rule (null when it is one)."""
    n = F.size(toks)
    return (F.when(n == 0, F.lit("blank"))
             .when(n % 2 == 0, F.lit("even"))
             .when(~F.forall(_index_tokens(toks), lambda t: t.rlike(DIGITS_PATTERN)),
                   F.lit("index"))
             .when(~F.forall(_index_tokens(toks), _index_ok), F.lit("index")))


def with_rule_tokens(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Tokenize rule lines and add ``_tokens`` and ``rule_reason`` (null for a usable rule)."""
    toks = tokens(line_col)
    reason = reason_of(F.col("_tokens"))
    return (df.select("*", F.explode(F.array(toks)).alias("_tokens"))
              .withColumn("rule_reason", reason))


def rule_line_defects(df: DataFrame, keep=("model", "file_name", "line_no", "line"),
                      line_col: str = "line") -> DataFrame:
    """Every line that is not a usable rule, unchanged, with the reason."""
    t = with_rule_tokens(df, line_col)
    return (t.filter(F.col("rule_reason").isNotNull())
             .select(*keep, F.col("rule_reason").alias("reason")))


def conditions_of(toks: Column) -> Column:
    """The ``(attr, value)`` pairs of a tokenized rule line, in line order."""
    idx = _index_tokens(toks)
    return F.transform(idx, lambda t, j: F.struct(
        t.try_cast("int").alias("attr"), F.get(toks, j * 2 + 1).alias("value"))).cast(CONDITIONS_TYPE)


def parse_rules(df: DataFrame, model_col: str = "model",
                order_cols: Sequence[str] = ("file_name", "line_no"),
                line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Usable rules numbered per model: model, rule_id (from 1; larger wins),
    conditions (in line order), prediction, plus the ``keep`` columns.

    The numbering window holds one model's rules: sized by the model.
    """
    t = with_rule_tokens(df, line_col).filter(F.col("rule_reason").isNull())
    w = Window.partitionBy(model_col).orderBy(*order_cols)
    return t.select(F.col(model_col).alias("model"),
                    F.row_number().over(w).cast("long").alias("rule_id"),
                    conditions_of(F.col("_tokens")).alias("conditions"),
                    F.element_at("_tokens", -1).alias("prediction"),
                    *keep)


def depth_profile(rules: DataFrame) -> DataFrame:
    """Usable rules per model and number of conditions."""
    return (rules.groupBy("model", F.size("conditions").cast("int").alias("depth"))
                 .agg(F.count(F.lit(1)).cast("long").alias("rules")))


def condition_set(conditions: str = "conditions") -> Column:
    """The distinct pairs of a rule sorted by attr, then value (its order-free identity)."""
    return F.sort_array(F.array_distinct(F.col(conditions)))


def conditions_text(cond: Column) -> Column:
    return F.array_join(F.transform(cond, lambda c: F.concat(
        F.lit(" "), c["attr"].cast("string"), F.lit(" "), c["value"])), "")


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Condition sets held by two or more rules of a model, and which prediction wins."""
    return (rules.withColumn("_set", condition_set())
                 .groupBy("model", "_set")
                 .agg(F.count(F.lit(1)).cast("long").alias("rules"),
                      F.sort_array(F.collect_set("prediction")).alias("predictions"),
                      F.max_by("prediction", "rule_id").alias("winner"))
                 .filter(F.col("rules") >= 2)
                 .select("model", conditions_text(F.col("_set")).alias("conditions"),
                         "rules", "predictions", "winner"))


def _subsets(pairs: Column) -> Column:
    """All subsets of a pair list (each keeps the list's order), one per bit mask."""
    n = F.size(pairs)
    masks = F.sequence(F.lit(0), (F.pow(F.lit(2), n) - 1).cast("int"))
    return F.transform(masks, lambda m: F.filter(
        pairs, lambda p, i: F.pmod(F.floor(m / F.pow(F.lit(2), i)), F.lit(2)) == 1))


def _next_holder(asked: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule that asks about a pair set, the next later rule that has exactly this set.

    One pass over each set's askers and holders in order, however many rules are equal.
    """
    backwards = (Window.partitionBy("model", "sub").orderBy(F.desc("rule_id"), "holds")
                 .rowsBetween(Window.unboundedPreceding, -1))
    rows = asked.select("model", "sub", "rule_id", F.lit(0).alias("holds")).union(
        rules.select("model", F.col("pairs").alias("sub"), "rule_id", F.lit(1).alias("holds")))
    later = F.last(F.when(F.col("holds") == 1, F.col("rule_id")), ignorenulls=True).over(backwards)
    return (rows.withColumn("s_id", later).filter((F.col("holds") == 0) & F.col("s_id").isNotNull())
                .select("model", "rule_id", "s_id"))


def _contained_sets(long_rules: DataFrame, rules: DataFrame) -> DataFrame:
    """The non-empty pair sets of a model that each long rule contains.

    A set is looked up by the one of its pairs that the fewest long rules have, so that a
    rule meets only sets that share a rare pair with it.
    """
    mine = long_rules.select("model", "rule_id", "pairs", F.explode("pairs").alias("p"))
    common = mine.groupBy("model", "p").agg(F.count(F.lit(1)).alias("n"))
    sets = rules.select("model", F.col("pairs").alias("sub")).distinct()
    filed = (sets.select("model", "sub", F.explode("sub").alias("p")).join(common, ["model", "p"], "left")
                 .groupBy("model", "sub")
                 .agg(F.min_by("p", F.struct(F.coalesce("n", F.lit(0)), "p")).alias("p")))
    return (mine.join(filed, ["model", "p"]).filter(F.size(F.array_except("sub", "pairs")) == 0)
                .select("model", "sub", "rule_id"))


def shadowed_rules(rules: DataFrame) -> DataFrame:
    """Rules that never decide a row: a later rule's pairs are a subset of theirs.

    A rule with at most :data:`SUBSET_ENUMERATION_LIMIT` distinct pairs asks about every
    subset of them, a longer one about the sets it contains; rules without conditions
    are contained in all.  The result names the earliest shadowing rule.
    """
    r = rules.select("model", "rule_id", condition_set().alias("pairs"))
    fits = F.size("pairs") <= SUBSET_ENUMERATION_LIMIT
    asked = (r.filter(fits).select("model", F.explode(_subsets(F.col("pairs"))).alias("sub"), "rule_id")
              .union(_contained_sets(r.filter(~fits), r))
              .union(r.filter(~fits).select("model", F.slice("pairs", 1, 0).alias("sub"), "rule_id")))
    return (_next_holder(asked, r).groupBy("model", "rule_id")
                .agg(F.min("s_id").cast("long").alias("shadowed_by")))


def shape_profile(rules: DataFrame) -> DataFrame:
    """Distinct attribute sets (shapes) per model and how many usable rules have each.

    The number of shapes bounds the fan-out of shape-keyed scoring.  A rule
    that tests one attribute against two values can never match and is left out.
    """
    pairs = F.sort_array(F.array_distinct(F.col("conditions")))
    attrs = pairs["attr"]
    return (rules.select("model", attrs.alias("_a"))
                 .filter(F.size(F.array_distinct("_a")) == F.size("_a"))
                 .groupBy("model", F.array_join(F.transform("_a", lambda a: a.cast("string")), " ")
                          .alias("shape"))
                 .agg(F.count(F.lit(1)).cast("long").alias("rules")))
