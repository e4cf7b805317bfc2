"""Column expressions for tokenizing and cleaning text lines.

Every text format of the project separates values by whitespace, where
whitespace means exactly the five characters space, tab, carriage return,
line feed and form feed (no Unicode spaces), or by single commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token: a maximal run of characters other than space, tab, CR, LF and form feed.
TOKEN_PATTERN = r"[^ \t\r\n\f]+"
#: A line without any token.
BLANK_PATTERN = r"^[ \t\r\n\f]*\z"
#: A non-empty value without any of the separator characters.
WORD_PATTERN = r"^[^ \t\r\n\f]+\z"
#: Characters removed from values before training and scoring.
PARENTHESES = "()"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Split a line into its whitespace-separated tokens (empty array for a blank line)."""
    return F.regexp_extract_all(col_of(line), F.lit(TOKEN_PATTERN), 0)


def is_blank(line: Column | str) -> Column:
    """True when the line holds no token."""
    return col_of(line).rlike(BLANK_PATTERN)


def is_word(value: Column | str) -> Column:
    """True for a non-empty value that holds no separator character."""
    return col_of(value).rlike(WORD_PATTERN)


def strip_parentheses(value: Column | str) -> Column:
    """Remove every '(' and ')' from a string value."""
    return F.translate(col_of(value), PARENTHESES, "")


def strip_token_parentheses(toks: Column | str) -> Column:
    """Remove parentheses from each token; tokens that become empty are dropped."""
    cleaned = F.transform(col_of(toks), lambda t: F.translate(t, PARENTHESES, ""))
    return F.filter(cleaned, lambda t: F.length(t) > 0)


def clean_tokens(line: Column | str) -> Column:
    """Tokens of a line with parentheses removed and emptied tokens dropped.

    Same result as :func:`strip_token_parentheses` over :func:`tokens`: a
    parenthesis is never a separator, so removing them from the line first
    neither joins nor splits tokens, and a token of parentheses only leaves
    nothing to extract.  One translate and one regular expression per line,
    no per-token function.
    """
    return tokens(strip_parentheses(line))


def comma_fields(line: Column | str) -> Column:
    """Split on every comma, with no quoting or trimming; empty fields are kept."""
    return F.split(col_of(line), ",", -1)


def field(fields: Column | str, position: int) -> Column:
    """0-based field of a split line (null beyond its end)."""
    return F.get(col_of(fields), position)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / 3600) * 3600)
