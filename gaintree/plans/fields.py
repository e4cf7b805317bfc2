"""Queries over all raw fields of the capture log, without hand-made bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import comma_fields
from ..operators import prepare as pp
from ..operators.bins import learn_bins
from ..sources.tables import conn_records

#: Fields 1 to 3 hold text and the last one the label; all others are numbers.
TEXT_FIELDS = [1, 2, 3]
LABEL_FIELD = 41
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"


def numeric_fields(df: DataFrame) -> DataFrame:
    """``field, value, hit`` for every number of every line of full width.

    Only plain decimals count, and -0 is 0; ``hit`` says that the line is not normal traffic.
    """
    lines = df.select(F.explode(F.array(comma_fields("line"))).alias("fields")).filter(pp.has_width("fields"))
    return (lines.select((pp.raw_field(LABEL_FIELD, "fields") != pp.POSITIVE_LABEL).alias("hit"),
                         F.posexplode("fields").alias("field", "text"))
                 .filter(~F.col("field").isin(*TEXT_FIELDS, LABEL_FIELD) & F.col("text").rlike(DECIMAL_PATTERN))
                 .select("field", (F.col("text").cast("double") + F.lit(0.0)).alias("value"), "hit"))


def learn_field_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to cut each numeric connection field, learned from the labels of the capture log."""
    return (learn_bins(numeric_fields(conn_records(spark, data_dir)))
            .select("field", F.col("bin").cast("int").alias("bin"), "low", "high", "rows",
                    F.col("hits").alias("unnormal")))
