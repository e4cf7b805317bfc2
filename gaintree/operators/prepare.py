"""Preparation of raw connection lines into categorical training records.

A raw line holds 42 comma-separated fields.  Eight of them are kept; the
label becomes binary, two flags are recoded and two counters are binned.
Everything here is a narrow (row-local) transformation: Catalyst collapses
the chain into one projection inside whole-stage code generation, the
parquet scan reads only the columns that are used, and no step shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import as_int64, is_int64
from ..functions.text import col_of, comma_fields, field, is_blank, is_word

#: Number of comma-separated fields of a raw connection line.
CONN_WIDTH = 42

#: The eight kept fields: output name and 0-based position in the raw line
#: (positions 1, 2, 3, 4, 6, 11, 22 and 41, the field mask of the preparation job).
CONN_FIELDS = [
    ("protocol_type", 1),
    ("service", 2),
    ("flag", 3),
    ("src_bytes", 4),
    ("land", 6),
    ("logged_in", 11),
    ("conn_count", 22),
    ("label", 41),
]
FIELD_POSITION = dict(CONN_FIELDS)
#: The seven attributes in training order (attribute index = list position).
FEATURE_NAMES = [name for name, _ in CONN_FIELDS[:-1]]

#: Label recoding: exactly this text is the ordinary class, everything else is not.
POSITIVE_LABEL = "normal."
LABEL_YES, LABEL_NO = "normal", "unnormal"
#: Login flag recoding, a comparison on text.
LOGIN_MATCH, LOGIN_YES, LOGIN_NO = "0", "suc", "insuc"
#: Land flag recoding, a comparison on the integer value.
LAND_ZERO, LAND_NONZERO = "same", "diff"
#: Connection-count bins, closed ranges tested in this order: (bin, low, high).
COUNT_BINS = [("200", 100, 300), ("511", 300, None), ("0", None, 100)]
#: Byte bins, closed integer ranges in this order, and the fallback bin.
BYTE_BINS = [("0", 0, 0), ("105", 1, 200), ("520", 201, 600)]
BYTE_FALLBACK = "1032"

#: Defect names of a raw line, in the order they are tested.
DEFECTS = ["blank", "width", "text", "src_bytes", "land", "conn_count"]

_FIELDS = "_fields"


# ---------------------------------------------------------------- reading ---

def with_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Attach the comma-split fields of the raw line as a hidden array column.

    The split comes out of a one-element ``explode`` (a Generate node) rather
    than a projection: the validity filter references the fields a dozen
    times, and a filter pushed below a projection would inline the alias and
    split the line once per reference.  Filters cannot cross a Generate, so
    each line is split exactly once.
    """
    return df.select("*", F.explode(F.array(comma_fields(line_col))).alias(_FIELDS))


def has_width(fields: Column | str = _FIELDS, width: int = CONN_WIDTH) -> Column:
    return F.size(col_of(fields)) == width


def raw_field(name_or_position: str | int, fields: Column | str = _FIELDS) -> Column:
    position = FIELD_POSITION.get(name_or_position, name_or_position)
    return field(fields, int(position))


def select_fields(df: DataFrame, keep: Sequence[str] = ("record_id",),
                  names: Sequence[str] | None = None) -> DataFrame:
    """Project ``keep`` columns plus the named raw fields, as strings."""
    names = list(names or [n for n, _ in CONN_FIELDS])
    return df.select(*keep, *[raw_field(n).alias(n) for n in names])


def read_conn_fields(df: DataFrame, keep: Sequence[str] = ("record_id",),
                     line_col: str = "line") -> DataFrame:
    """Rows whose line has exactly 42 fields, with the eight kept fields as text."""
    withf = with_fields(df, line_col)
    return select_fields(withf.filter(has_width()), keep)


# --------------------------------------------------------------- validity ---

def conn_defect(line_col: str = "line") -> Column:
    """The first defect of a raw line that the preparation job rejects, null when none."""
    f = col_of(_FIELDS)
    text_ok = is_word(raw_field(1)) & is_word(raw_field(2)) & is_word(raw_field(3))
    return (F.when(is_blank(line_col), F.lit("blank"))
            .when(~has_width(f), F.lit("width"))
            .when(~F.coalesce(text_ok, F.lit(False)), F.lit("text"))
            .when(~is_int64(raw_field(4)), F.lit("src_bytes"))
            .when(~is_int64(raw_field(6)), F.lit("land"))
            .when(~is_int64(raw_field(22)), F.lit("conn_count")))


def with_defect(df: DataFrame, line_col: str = "line", out: str = "reason") -> DataFrame:
    """Split the line and add the name of its first defect (null for a usable line)."""
    if _FIELDS not in df.columns:
        df = with_fields(df, line_col)
    return df.withColumn(out, conn_defect(line_col))


def quarantine(df: DataFrame, keep: Sequence[str] = ("record_id", "ingested_at", "line"),
               line_col: str = "line") -> DataFrame:
    """Rows the preparation job cannot use, unchanged, with the reason they were set aside."""
    checked = with_defect(df, line_col)
    return checked.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def valid_rows(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows the preparation job keeps, with the split fields attached."""
    checked = with_defect(df, line_col)
    return checked.filter(F.col("reason").isNull()).drop("reason")


def labeled_defect(line_col: str = "line") -> Column:
    """Defect test of the first preparation job: width, then seven non-empty single-word fields."""
    words = [is_word(raw_field(p)) for p in (1, 2, 3, 4, 6, 11, 22)]
    ok = words[0]
    for w in words[1:]:
        ok = ok & w
    return (F.when(is_blank(line_col), F.lit("blank"))
            .when(~has_width(), F.lit("width"))
            .when(~F.coalesce(ok, F.lit(False)), F.lit("text")))


# ---------------------------------------------------------------- recoding ---

def binarize_label(df: DataFrame, col: str, positive: str = POSITIVE_LABEL,
                   yes: str = LABEL_YES, no: str = LABEL_NO, out: str | None = None) -> DataFrame:
    """Exactly ``positive`` gives ``yes``; any other text gives ``no``; null stays null."""
    c = F.col(col)
    return df.withColumn(out or col, F.when(c.isNull(), F.lit(None).cast("string"))
                         .when(c == F.lit(positive), F.lit(yes)).otherwise(F.lit(no)))


def recode_string_flag(df: DataFrame, col: str, match: str = LOGIN_MATCH, yes: str = LOGIN_YES,
                       no: str = LOGIN_NO, out: str | None = None) -> DataFrame:
    """A text comparison: only the exact string ``match`` gives ``yes`` (so ``00`` gives ``no``)."""
    c = F.col(col)
    return df.withColumn(out or col, F.when(c.isNull(), F.lit(None).cast("string"))
                         .when(c == F.lit(match), F.lit(yes)).otherwise(F.lit(no)))


def recode_zero_flag(df: DataFrame, col: str, zero: str = LAND_ZERO, nonzero: str = LAND_NONZERO,
                     out: str | None = None, strict: bool = True) -> DataFrame:
    """A numeric comparison: integer 0 (``0``, ``00``, ``-0``) gives ``zero``, others ``nonzero``.

    A non-integer raises when ``strict``; otherwise it gives null.
    """
    c = F.col(col)
    v = as_int64(c)
    expr = (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(v == 0, F.lit(zero)).when(v.isNotNull(), F.lit(nonzero)))
    if strict:
        expr = expr.otherwise(F.raise_error(F.concat(F.lit(f"{col} is not an integer: "), c)))
    return df.withColumn(out or col, expr)


# ------------------------------------------------------------------ binning ---

def _in_range(v: Column, low: int | None, high: int | None) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (v >= F.lit(low))
    if high is not None:
        cond = cond & (v <= F.lit(high))
    return cond


def _bin_expr(v: Column, bins, fallback: str | None, overlap: str) -> Column:
    tests = [(_in_range(v, lo, hi), label) for label, lo, hi in bins]
    if overlap == "first":
        expr = None
        for cond, label in tests:
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr.otherwise(F.lit(fallback)) if fallback is not None else expr
    if overlap != "all":
        raise ValueError(f"overlap must be 'all' or 'first', not {overlap!r}")
    hits = [F.when(cond, F.lit(label)) for cond, label in tests]
    if fallback is not None:
        hits.append(F.when(~tests[-1][0], F.lit(fallback)))
    return F.array_compact(F.array(*hits))


def bin_array(value: Column, bins, fallback: str | None = None) -> Column:
    """Every bin an integer value falls in, in test order (the ``overlap="all"`` rule)."""
    return _bin_expr(value, bins, fallback, "all")


def _apply_bins(df: DataFrame, col: str, bins, fallback, overlap, out, strict) -> DataFrame:
    raw = F.col(col)
    v = as_int64(raw)
    bad = raw.isNotNull() & v.isNull()
    if overlap == "first":
        expr = F.when(raw.isNull(), F.lit(None).cast("string")).otherwise(
            _bin_expr(v, bins, fallback, overlap))
        if strict:
            expr = F.when(bad, F.raise_error(F.concat(F.lit(f"{col} is not an integer: "), raw))
                          ).otherwise(expr)
        return df.withColumn(out or col, expr)
    arr = F.when(raw.isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        _bin_expr(v, bins, fallback, overlap))
    if strict:
        arr = F.when(bad, F.raise_error(F.concat(F.lit(f"{col} is not an integer: "), raw))
                     ).otherwise(arr)
    return df.withColumn(out or col, F.explode(arr))


def bin_closed_ranges(df: DataFrame, col: str, bins=COUNT_BINS, overlap: str = "all",
                      out: str | None = None, strict: bool = True) -> DataFrame:
    """Bin an integer text field into closed ranges tested in order.

    ``overlap="all"`` emits one row per range that holds (edges shared by two
    ranges give two rows); ``"first"`` keeps the first range that holds.
    """
    return _apply_bins(df, col, bins, None, overlap, out, strict)


def bin_with_fallback(df: DataFrame, col: str, bins=BYTE_BINS, fallback: str = BYTE_FALLBACK,
                      overlap: str = "all", out: str | None = None, strict: bool = True) -> DataFrame:
    """Bin with a fallback.  With ``overlap="all"`` the fallback is emitted whenever the
    *last* range fails, in addition to any earlier range that held; with ``"first"``
    it is the value when no range holds."""
    return _apply_bins(df, col, bins, fallback, overlap, out, strict)


# ------------------------------------------------------------ whole jobs ---

def prepare_labeled(raw: DataFrame) -> DataFrame:
    """First preparation job: the eight fields unchanged, with a binary label."""
    return binarize_label(raw, "label")


def prepare_discretized(raw: DataFrame, overlap: str = "all", strict: bool = True) -> DataFrame:
    """Second preparation job: binary label, text login flag, binned count,
    binned bytes and numeric land flag, in that order.

    With ``overlap="all"`` a record yields 1, 2 or 4 rows; with ``"first"`` one.
    No step shuffles: the whole chain is one projection (plus generators).
    """
    out = binarize_label(raw, "label")
    out = recode_string_flag(out, "logged_in")
    out = bin_closed_ranges(out, "conn_count", COUNT_BINS, overlap, strict=strict)
    out = bin_with_fallback(out, "src_bytes", BYTE_BINS, BYTE_FALLBACK, overlap, strict=strict)
    out = recode_zero_flag(out, "land", strict=strict)
    return out


def prepared_conn(df: DataFrame, keep: Sequence[str] = ("record_id",), overlap: str = "first",
                  line_col: str = "line") -> DataFrame:
    """Valid rows of a capture table as prepared records (fields in training order)."""
    rows = select_fields(valid_rows(df, line_col), keep)
    # the integer fields were validated above, so the per-value checks can be skipped
    prepared = prepare_discretized(rows, overlap, strict=False)
    return prepared.select(*keep, *[n for n, _ in CONN_FIELDS])


def conn_features(prefix: str = "") -> Column:
    """The seven prepared attributes packed as an array, in training order."""
    return F.array(*[F.col(prefix + n) for n in FEATURE_NAMES])


def to_text_record(cols: Sequence[str], sep: str = " ") -> Column:
    """Join prepared fields into one text record, label last."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])
