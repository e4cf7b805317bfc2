"""Scan texts for licenses with ordered signature rules.

Texts become lower-case words with single spaces, so that line breaks, markup and
punctuation cannot hide a phrase.  A keyword gate picks the rules that could match,
and only their regular expressions run.  Where detections overlap, one that lies
inside another is suppressed; of two over the same words the stronger rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .license_rules import GRANT, NAMED, rules

#: Phrases that are always reported, wherever their words stand next to each other.
BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Word parts that most keywords share, so that few strings gate all of them.
STEMS = ("licen", "gpl", " public", "rights reserved", "attribution", "permi", "creative")


def gates(keywords: list[str]) -> list[str]:
    """Few strings of which every keyword contains one: a text without any can match no rule."""
    found = list(STEMS)
    for keyword in sorted(set(keywords), key=lambda k: (len(k), k)):
        if not any(g in keyword for g in found):
            found.append(keyword)
    return found


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def normalized(text: Column) -> Column:
    """``' w1 w2 ... '``: ASCII letters lowered, other ASCII characters between words dropped."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _phrase(phrase: str) -> str:
    """Number of places of a phrase and its first and last word; words before a place are its spaces."""
    return f"""
      transform(array(split(words, ' {phrase}(?= )', -1)), p ->
        if(size(p) = 1, struct(0L as n, cast(null as bigint) as first_word, cast(null as bigint) as last_word),
           struct(cast(size(p) - 1 as bigint) as n, cast({_spaces('p[0]')} as bigint) as first_word,
                  cast({_spaces('words')} - {_spaces('p[size(p) - 1]')} - {phrase.count(' ') + 1} as bigint)
                  as last_word)))[0]"""


#: Word intervals of all matches of the gated rules, each with its label and strength.
DETECTIONS = f"""
flatten(transform(filter(rules, r -> contains(words, r.keyword)), r ->
  transform(array(regexp_extract_all(words, r.pattern, 0)), m ->
    if(size(m) = 0, cast(array() as array<struct<s:int,e:int,strength:int,label:string>>),
      transform(array(split(words, r.pattern, -1)), p ->
        aggregate(sequence(0, size(m) - 1),
          struct(0 as at, cast(array() as array<struct<s:int,e:int,strength:int,label:string>>) as found),
          (a, i) -> struct(
            a.at + {_spaces('p[i]')} + {_spaces('m[i]')} as at,
            concat(a.found, array(struct(a.at + {_spaces('p[i]')} as s,
              a.at + {_spaces('p[i]')} + {_spaces('m[i]')} as e, r.strength as strength, r.label as label))) as found),
          a -> a.found))[0]))[0]))
"""

#: From left to right, longest and strongest first: what ends inside the words
#: already covered is contained in an earlier detection and is dropped.
UNCONTAINED = """
aggregate(array_sort(detections, (x, y) -> case
    when x.s <> y.s then x.s - y.s when x.e <> y.e then y.e - x.e
    when x.strength <> y.strength then y.strength - x.strength
    when x.label < y.label then -1 when x.label > y.label then 1 else 0 end),
  struct(0 as covered, 0 as strength, cast(array() as array<string>) as labels),
  (a, d) -> if(d.e <= a.covered, a, struct(
    d.e as covered, greatest(a.strength, d.strength) as strength,
    array_union(a.labels, array(d.label)) as labels)))
"""


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licenses of every whole text.

    ``n_words`` words; ``n_base`` places of the base phrases with the smallest and
    largest word they start at (null without one) and ``base_labels``; ``labels``
    adds those of the rules.  ``score`` is the strength of the strongest detection,
    1 for a sentence that grants a license, 0 for none.  Null texts have no words.
    """
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(f" {keyword}").alias("keyword"),
                               F.lit(strength).alias("strength"), F.lit(f" (?:{pattern})(?= )").alias("pattern"))
                      for label, keyword, strength, pattern in rules()])
    keywords = [f" {keyword}" for _, keyword, _, _ in rules()] + [f" {p}" for p in BASE_PHRASES.values()]
    gate = " or ".join(f"contains(words, '{g}')" for g in gates(keywords))
    words = documents.select("doc_id", normalized(F.col("text")).alias("words"))
    gated = words.select(
        "doc_id", F.expr(f"cast({_spaces('words')} - 1 as bigint)").alias("n_words"),
        # a one-element generator keeps the gate and its text from being worked out per use
        F.explode(F.array(F.expr(f"if({gate}, words, '')"))).alias("words")).withColumn("rules", table)
    found = gated.select("doc_id", "n_words", *[F.expr(_phrase(p)).alias(b) for b, p in BASE_PHRASES.items()],
                         F.expr(DETECTIONS).alias("detections"))
    best = found.withColumn("best", F.expr(UNCONTAINED))
    base = F.array_compact(F.array(*[F.when(F.col(b)["n"] > 0, F.lit(b)) for b in sorted(BASE_PHRASES)]))
    return best.select(
        "doc_id", "n_words", sum((F.col(b)["n"] for b in BASE_PHRASES), F.lit(0)).cast("long").alias("n_base"),
        F.least(*[F.col(b)["first_word"] for b in BASE_PHRASES]).alias("first_word"),
        F.greatest(*[F.col(b)["last_word"] for b in BASE_PHRASES]).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("best.labels"))), ",").alias("labels"),
        (F.greatest(F.col("best.strength"), F.when(F.size(base) > 0, NAMED).otherwise(0)) / GRANT).alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents of a data folder for licenses."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
