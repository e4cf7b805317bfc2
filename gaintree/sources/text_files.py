"""Text-file sources and sinks of the pipeline.

* raw connection lines (headerless, unquoted CSV with a field mask),
* labeled records (whitespace-separated, class last),
* count files (one folder per tree node, sorted ``attr value label n`` lines),
* rule files (one rule per line, a later line has priority),
* prediction files (``prediction,label,line``, unquoted).

Writers overwrite by default and reject values that the text formats cannot
hold (null, empty, or containing whitespace); readers never infer a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..operators import labeled as lab
from ..operators import rules as rl
from ..operators.ranks import number_rows
from ..operators.score import prediction_line
from ..session import list_names


# ------------------------------------------------------------ raw lines ---

def read_masked_csv(spark: SparkSession, path: str, mask: str, names: Sequence[str],
                    sep: str = ",") -> DataFrame:
    """Read headerless, unquoted delimited lines and keep the fields marked ``1`` in ``mask``.

    Every line must have exactly ``len(mask)`` fields; a line of another width
    raises, and blank lines are skipped.  Kept fields stay strings.
    """
    keep = [i for i, flag in enumerate(mask) if flag == "1"]
    if len(keep) != len(names):
        raise ValueError(f"mask keeps {len(keep)} fields but {len(names)} names were given")
    lines = spark.read.text(path).filter(F.col("value").rlike(r"[^ \t\r\n\f]"))
    fields = F.split(F.col("value"), sep if sep != "|" else r"\|", -1)
    checked = lines.select(F.when(F.size(fields) == len(mask), fields).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(mask)} fields: "), F.col("value"))))
        .alias("_f"))
    return checked.select(*[F.get("_f", i).alias(n) for i, n in zip(keep, names)])


def read_conn_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw connection lines from text files, as the ``line`` column of a capture table."""
    return spark.read.text(path).select(F.lit(None).cast("bigint").alias("record_id"),
                                        F.col("value").alias("line"))


# ---------------------------------------------------------- labeled text ---

def _text_safe(c: Column, name: str) -> Column:
    bad = c.isNull() | ~c.rlike(r"^[^ \t\r\n\f]+\z")
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"{name} cannot be written as a text token: "), F.coalesce(c, F.lit("NULL"))))
    ).otherwise(c)


def write_labeled_text(df: DataFrame, cols: Sequence[str], path: str, sep: str = " ") -> None:
    """Write records as ``sep``-joined lines (label last), overwriting the target."""
    line = F.concat_ws(sep, *[_text_safe(F.col(c), c) for c in cols])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_labeled_text(spark: SparkSession, path: str, strip: bool = False) -> DataFrame:
    """Labeled lines from text: ``line``, ``features`` and ``label`` (blank lines skipped)."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lab.parse_labeled(lines, strip=strip)


# ----------------------------------------------------------- count files ---

def write_counts(lines: DataFrame, path: str, keys: Sequence[str] = ("node_id",)) -> None:
    """Write count lines into one folder per node (``keys``), each in ``line_no`` order.

    ``lines`` holds the keys, ``line_no`` and ``line`` (see
    :func:`gaintree.operators.stats.sorted_count_lines`).  A node's lines go to
    one task, which is sized by the model, not by the training rows.
    """
    (lines.repartition(*keys).sortWithinPartitions(*keys, "line_no")
          .select(*keys, F.col("line").alias("value"))
          .write.mode("overwrite").partitionBy(*keys).text(path))


def _numbered_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Every line of the text files below ``path`` with its file and 1-based line number.

    Several tasks read one large file, each a block of it.  Lines are ordered by file,
    block and place in the block, and numbered by a distributed sort.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    lines = reader.option("lineSep", "\n").text(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"), F.regexp_replace("value", r"\r\z", "").alias("_line"))
    return (number_rows(lines.drop("value"), ["_file"], ["_block", "_place"], "line_no")
            .withColumn("line_no", F.col("line_no").cast("int")).drop("_block", "_place"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Exported count files: partition columns (e.g. ``node_id``), line_no, attr, value, label, n.

    Lines of four tokens are kept; a tab or a space before ``n`` reads the same.
    """
    lines = _numbered_lines(spark, path)
    t = tokens(F.col("_line"))
    return (lines.withColumn("_t", t).filter(F.size("_t") == 4)
                 .withColumn("attr", F.get("_t", 0).try_cast("int"))
                 .withColumn("value", F.get("_t", 1))
                 .withColumn("label", F.get("_t", 2))
                 .withColumn("n", F.get("_t", 3).try_cast("bigint"))
                 .drop("_t", "_line", "_file"))


# ------------------------------------------------------------ rule files ---

def write_rules(rules: DataFrame, path: str, keys: Sequence[str] = (), mode: str = "overwrite",
                run_prefix: str = "run-") -> str:
    """Write one rule per line in ``rule_id`` order, one folder per ``keys`` group.

    ``mode="append"`` keeps earlier runs and writes the next numbered run
    folder (``run-0001``, ``run-0002``...), which sorts after them, so the new
    rules take priority when the folder is read back.  Returns the folder written.
    """
    spark = rules.sparkSession
    target = path
    if mode == "append":
        runs = [n for n in list_names(spark, path) if n.startswith(run_prefix)]
        numbers = [int(n[len(run_prefix):]) for n in runs if n[len(run_prefix):].isdigit()]
        target = f"{path.rstrip('/')}/{run_prefix}{(max(numbers) + 1 if numbers else 1):04d}"
    elif mode != "overwrite":
        raise ValueError("mode must be 'overwrite' or 'append'")
    text = F.concat(F.array_join(F.transform(F.col("conditions"), lambda c: F.concat(
        F.lit(" "), c["attr"].cast("string"), F.lit(" "), _text_safe(c["value"], "value"))), ""),
        F.lit(" "), _text_safe(F.col("prediction"), "prediction"))
    # a global sort writes range-partitioned part files whose names follow rule order,
    # so a large model is written by many tasks and still reads back in order
    out = rules.select(*keys, "rule_id", text.alias("value")).orderBy(*keys, "rule_id")
    writer = out.drop("rule_id").write.mode("overwrite")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.text(target)
    return target


def read_rules(spark: SparkSession, path: str, model: str = "model") -> DataFrame:
    """Rule files below ``path`` as numbered rules (file name, then line, sets priority)."""
    lines = _numbered_lines(spark, path, recursive=True).withColumn(model, F.lit(path))
    return rl.parse_rules(lines.withColumnRenamed("_line", "line").withColumnRenamed(
        "_file", "file_name"), model_col=model)


# ------------------------------------------------------ prediction files ---

def write_predictions(scored: DataFrame, path: str, line_col: str = "line") -> None:
    """Write ``prediction,label,line`` lines, unquoted, with an empty prediction when unmatched."""
    scored.select(prediction_line(line=line_col).alias("value")).write.mode("overwrite").text(path)


__all__ = ["read_conn_lines", "read_counts", "read_labeled_text",
           "read_masked_csv", "read_rules", "write_counts", "write_labeled_text",
           "write_predictions", "write_rules"]
