"""Explicit schemas of the project's input tables and a reader that enforces them.

Tables are read with a declared schema, never an inferred one, so a changed
upstream type fails fast instead of silently changing comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path

CONN_SCHEMA = ("record_id BIGINT, sensor STRING, src_host STRING, captured_at TIMESTAMP, "
               "ingested_at TIMESTAMP, line STRING")
LABELED_SCHEMA = "line_id BIGINT, set_name STRING, line STRING"
RULE_LINES_SCHEMA = "rule_line_id BIGINT, model STRING, file_name STRING, line_no INT, line STRING"
NODE_COUNTS_SCHEMA = "count_line_id BIGINT, run STRING, node_id BIGINT, line_no INT, line STRING"

SCHEMAS = {
    "conn_records": CONN_SCHEMA,
    "conn_holdout": CONN_SCHEMA,
    "labeled_records": LABELED_SCHEMA,
    "rule_lines": RULE_LINES_SCHEMA,
    "node_counts": NODE_COUNTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def conn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_records")


def conn_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_holdout")


def labeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_records")


def rule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_lines")


def node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_counts")
