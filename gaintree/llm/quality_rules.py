"""Quality rules whose cutoffs limit how many good documents they may reject.

Each rule rejects documents in which some share (symbols, capitals, repeated
words, ...) lies above a cutoff.  Cutoffs are chosen on labelled documents: a
cutoff is allowed only if an exact binomial bound shows, after correction for
every cutoff that is tried, that it rejects at most ``limit`` of the good
documents of its stratum.  Each rule takes the lowest cutoff so allowed, or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, table_path

#: Share of good documents that all rules together may reject in a stratum, and
#: the chance that any of the chosen cutoffs breaks its part of that limit.
LIMIT = 0.05
ERROR = 0.05
#: Cutoffs tried per rule: 0, 1/50, 2/50, ... of the share's range.
STEPS = 50
#: Strata by number of words; a document is judged by the cutoffs of its own.
STRATA = (100, 400)

WORD = r"[^\x20\x09-\x0D]+"

#: Shares between 0 and 1 that the rules look at.
SHARES = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "line_share": "n_dup_lines / n_lines",
}

#: Statistics of one text.  ``transform(array(x), v -> ...)[0]`` names a value, so
#: that words, window hashes and lines are made once.  Windows of five words are
#: compared by hash: a sorted copy shows whether any repeats, and only then are
#: hashes sorted with their places to count the words that repeated windows cover.
STATISTICS = r"""
transform(array(regexp_extract_all(body, '[^\\x20\\x09-\\x0D]+', 0)), w -> struct(
  cast(size(w) as bigint) as n_words,
  transform(array(if(size(w) < 6, cast(array() as array<bigint>),
      transform(sequence(0, size(w) - 5), i -> xxhash64(w[i], w[i+1], w[i+2], w[i+3], w[i+4])))), g ->
    if(size(g) = size(array_distinct(g)), 0L,
      transform(array(sort_array(transform(g, (h, i) -> struct(h as h, i as i)))), s ->
        transform(array(sort_array(transform(
            filter(s, (x, i) -> (i > 0 and s[greatest(i - 1, 0)].h = x.h)
                             or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].h = x.h)),
            x -> x.i))), p ->
          aggregate(sequence(0, size(p) - 1), 0L, (n, k) ->
            n + if(k = size(p) - 1, 5, least(5, p[least(k + 1, size(p) - 1)] - p[k]))))[0])[0]))[0]
  as n_repeat_words))[0]
"""

LINES = r"""
transform(array(filter(split(body, '\n', -1), x -> x rlike '[^\\x20\\x09-\\x0D]')), l ->
  struct(cast(size(l) as bigint) as n_lines, cast(size(l) - size(array_distinct(l)) as bigint) as n_dup_lines))[0]
"""


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, null counted as empty."""
    body = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    return body.select(
        "doc_id", F.expr(STATISTICS).alias("w"), F.expr(LINES).alias("l"),
        (F.length("body") - F.regexp_count("body", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit(r"[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("body", F.lit(r"[!?]")).cast("long").alias("n_marks"),
    ).select("doc_id", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
             "l.n_lines", "n_capitals", "n_marks")


def _stratum():
    return F.when(F.col("n_words") < STRATA[0], 0).when(F.col("n_words") < STRATA[1], 1).otherwise(2)


def risk_controlled_cutoffs(good: DataFrame, limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """Lowest allowed cutoff per stratum and rule: one row per stratum, one column per rule.

    ``good`` holds the shares of labelled good documents with their ``stratum``.
    For ``k`` of ``n`` rejected at a cutoff, the cutoff is allowed when a binomial
    variable with ``n`` trials of chance ``limit / rules`` is at most ``k`` with a
    probability below ``error / (rules * cutoffs * strata)``.
    """
    chance = limit / len(SHARES)
    level = error / (len(SHARES) * STEPS * (len(STRATA) + 1))
    long = good.select("stratum", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"),
                 F.least(F.lit(STEPS), F.ceil(F.col(name) * STEPS)).cast("int").alias("step"))
        for name in SHARES])).alias("r")).select("stratum", "r.*")
    counts = long.groupBy("stratum", "rule").pivot("step", list(range(STEPS + 1))).count()
    steps = counts.select("stratum", "rule", F.posexplode(F.array(*[
        F.coalesce(F.col(str(i)), F.lit(0)) for i in range(STEPS + 1)])).alias("step", "n"))
    by_rule = Window.partitionBy("stratum", "rule")
    above = by_rule.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    tried = steps.select("stratum", "rule", "step", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("k"),
                         F.sum("n").over(by_rule).alias("n")).where(F.col("k") < F.col("n") * chance)
    # the terms of the binomial sum follow from each other; logarithms keep them in range
    tail = F.expr(f"""
        aggregate(sequence(0L, k), struct(n * ln(1 - {chance}D) as term, 0D as total),
          (a, j) -> struct(a.term + if(j < k, ln((n - j) / (j + 1) * {chance / (1 - chance)}D), 0D) as term,
                           a.total + exp(a.term) as total), a -> a.total)""")
    allowed = tried.where(tail <= level).groupBy("stratum", "rule").agg(F.min("step").alias("step"))
    return allowed.groupBy("stratum").pivot("rule", list(SHARES)).agg(F.first(F.col("step") / STEPS))


def judge_documents(documents: DataFrame, labels: DataFrame, limit: float = LIMIT,
                    error: float = ERROR) -> DataFrame:
    """Counts, base rule and verdict for every document.

    ``base_failed`` holds for fewer than 10 words or more than 20% of words in
    repeated windows.  ``kept`` is false if the base rule failed or a share lies
    above its stratum's cutoff.  Empty and null texts fail the base rule; without
    labelled good documents no cutoff is allowed and only the base rule rejects.
    Labels that repeat a ``doc_id`` count once, and contradicting ones not at all.
    """
    shares = [F.coalesce(F.expr(f"try_divide({rule.replace(' / ', ', ')})"), F.lit(0.0)).alias(name)
              for name, rule in SHARES.items()]
    counted = cut_lineage(text_statistics(documents).select("*", _stratum().alias("stratum"), *shares),
                          "quality-counts")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
            .select(F.col("doc_id").alias("_id")))
    cutoffs = risk_controlled_cutoffs(
        counted.where(~base).join(good, F.col("doc_id") == F.col("_id"), "left_semi"), limit, error)
    names = {name: f"{name}_cutoff" for name in SHARES}
    # at most one row per stratum, so the cutoffs are small by construction
    judged = counted.join(F.broadcast(cutoffs.withColumnsRenamed(names)), "stratum", "left")
    fires = [F.coalesce(F.col(name) > F.col(cutoff), F.lit(False)) for name, cutoff in names.items()]
    rejected = F.array_compact(F.array(*[F.when(f, F.lit(n)) for f, n in zip(fires, names)]))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & (F.size(rejected) == 0)).alias("kept"),
                         F.array_join(rejected, ",").alias("failed_rules"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents of a data folder, with cutoffs learned from its labels."""
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "labels")))
