"""Whitespace-separated labeled records: tokenizing, cleaning and width checks.

A labeled line is a list of categorical values with the class last.  Values
are opaque text compared exactly: case, Unicode and the text ``null`` all
count.  Parentheses are removed from every token before training and scoring
so that a value such as ``p(rivate)`` matches ``private`` in both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (PARENTHESES, clean_tokens, col_of, is_blank,
                              strip_token_parentheses, tokens)

#: Expected token count (attributes plus the class) of each labeled data set.
EXPECTED_WIDTHS = {"conn7": 8, "wide11": 12, "sky4": 5}
#: Rows whose id modulo this number is 0 are held out for testing.
HOLDOUT_MODULUS = 5


def line_tokens(line: Column | str, strip: bool = False) -> Column:
    return clean_tokens(line) if strip else tokens(line)


def with_tokens(df: DataFrame, toks: Column) -> DataFrame:
    """Attach a token array as ``_tokens`` through a one-element ``explode``.

    Filters on the tokens cannot be pushed below a Generate, so the regular
    expression runs once per line instead of once per reference.
    """
    return df.select("*", F.explode(F.array(toks)).alias("_tokens"))


def parse_labeled(df: DataFrame, line_col: str = "line", strip: bool = False,
                  keep_tokens: bool = False) -> DataFrame:
    """Add ``features`` (all tokens but the last) and ``label`` (the last token).

    Blank lines are dropped; no width check is made.  With ``strip`` the
    parentheses are then removed from every token (a line of parentheses
    only is kept, with no features and a null label).
    """
    out = with_tokens(df, tokens(line_col)).filter(F.size("_tokens") > 0)
    if strip:
        out = out.withColumn("_tokens", strip_token_parentheses("_tokens"))
    out = (out.withColumn("features", F.slice("_tokens", 1, F.greatest(F.size("_tokens") - 1,
                                                                        F.lit(0))))
              .withColumn("label", F.try_element_at("_tokens", F.lit(-1))))
    return out if keep_tokens else out.drop("_tokens")


def width_expr(set_col: str = "set_name", widths: Mapping[str, int] = EXPECTED_WIDTHS) -> Column:
    """The expected token count of a row's data set (null for an unknown set)."""
    expr = None
    for name, width in widths.items():
        cond = col_of(set_col) == F.lit(name)
        expr = F.when(cond, F.lit(width)) if expr is None else expr.when(cond, F.lit(width))
    return expr


def usable_rows(df: DataFrame, line_col: str = "line", set_col: str = "set_name",
                widths: Mapping[str, int] = EXPECTED_WIDTHS) -> DataFrame:
    """Rows with parentheses removed whose token count is their data set's width."""
    toks = line_tokens(line_col, strip=True)
    return (with_tokens(df, toks)
              .filter(F.size("_tokens") == width_expr(set_col, widths))
              .withColumn("features", F.slice("_tokens", 1, F.greatest(F.size("_tokens") - 1, F.lit(0))))
              .withColumn("label", F.element_at("_tokens", -1))
              .drop("_tokens"))


def common_width_rows(df: DataFrame, line_col: str = "line", set_col: str = "set_name") -> DataFrame:
    """Rows with parentheses removed that have their data set's most frequent number of tokens.

    No widths need to be known beforehand.  Of equally frequent ones the larger counts;
    blank lines never do.
    """
    rows = with_tokens(df, line_tokens(line_col, strip=True)).withColumn("_width", F.size("_tokens"))
    rows = rows.filter(F.col("_width") > 0)
    counts = rows.groupBy(set_col, "_width").agg(F.count(F.lit(1)).alias("_n"))
    widths = counts.groupBy(set_col).agg(F.max_by("_width", F.struct("_n", "_width")).alias("_width"))
    return (rows.join(widths, [set_col, "_width"])
                .withColumn("features", F.slice("_tokens", F.lit(1), F.col("_width") - 1))
                .withColumn("label", F.element_at("_tokens", -1))
                .drop("_tokens", "_width"))


def is_test_row(id_col: str = "line_id", modulus: int = HOLDOUT_MODULUS) -> Column:
    return F.pmod(F.col(id_col), F.lit(modulus)) == 0


def line_defects(df: DataFrame, line_col: str = "line", set_col: str = "set_name",
                 widths: Mapping[str, int] = EXPECTED_WIDTHS) -> DataFrame:
    """Per data set: lines, blank, wrong width, with parentheses, usable."""
    toks = tokens(line_col)
    expected = width_expr(set_col, widths)
    blank = is_blank(line_col)
    wrong = ~blank & (expected.isNull() | (F.size(toks) != expected))
    parens = F.col(line_col).rlike("[" + "".join("\\" + p for p in PARENTHESES) + "]")
    return (df.groupBy(set_col)
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(blank).alias("blank"),
                   F.count_if(wrong).alias("wrong_width"),
                   F.count_if(parens).alias("parentheses"),
                   F.count_if(~blank & ~wrong).alias("usable")))


def strip_parentheses_lines(df: DataFrame, line_col: str = "line",
                            keep=("line_id", "set_name")) -> DataFrame:
    """Lines that hold a parenthesis, cleaned: tokens without parentheses joined by one space."""
    toks = clean_tokens(line_col)
    has = F.col(line_col).contains("(") | F.col(line_col).contains(")")
    return (df.filter(has & (F.size(tokens(line_col)) > 0))
              .select(*keep, F.array_join(toks, " ").alias("cleaned")))


def to_text_line(features: str = "features", label: str = "label", sep: str = " ") -> Column:
    """A labeled record as one text line, label last."""
    return F.array_join(F.array_append(F.col(features), F.col(label)), sep)


def strip_parentheses(df: DataFrame, cols) -> DataFrame:
    """Remove '(' and ')' from string columns and from the tokens of array columns."""
    out = df
    for name in cols:
        dtype = dict(df.dtypes)[name]
        if dtype.startswith("array"):
            out = out.withColumn(name, F.transform(F.col(name),
                                                   lambda t: F.translate(t, PARENTHESES, "")))
        else:
            out = out.withColumn(name, F.translate(F.col(name), PARENTHESES, ""))
    return out
