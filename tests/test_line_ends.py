"""Values that end in a line break are neither integers nor words."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaintree.functions.numeric import as_int64
from gaintree.functions.text import BLANK_PATTERN, WORD_PATTERN
from gaintree.operators.score import prediction_line


def test_trailing_line_breaks(spark):
    # values made up for the test
    df = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("tcp\r",), ("\u0085",)], "v string")
    rows = df.select(as_int64("v"), F.col("v").rlike(WORD_PATTERN), F.col("v").rlike(BLANK_PATTERN)).collect()
    assert [tuple(r) for r in rows] == [(5, True, False), (None, False, False), (None, False, False),
                                        (None, False, False), (None, True, False)]


def test_prediction_line_keeps_three_fields(spark):
    df = spark.createDataFrame([(None, None, "()")], "prediction string, label string, line string")
    assert df.select(prediction_line()).first()[0] == ",,()"
