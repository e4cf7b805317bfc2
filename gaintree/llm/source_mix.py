"""Mix the sources of a corpus to target weights, cut at exact word budgets.

Every source gets a budget in words.  Its documents are put in a hash-random
order, a distributed running total of their sizes is computed, and the source
is cut where the budget ends; a budget above the source's size repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, table_path
from .prefix_sums import running_totals
from .whole_rows import folded, one_row_per_id, unfolded

WORD = r"[^\x20\x09-\x0D]+"
#: Weights dealt to the sources in code-point order, again and again.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of the corpus, and how often a source may be used.
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources are numbered in code-point order (null last) by a range sort whose
    partitions are counted and offset, so no task holds all sources.  A source
    whose weighted share exceeds ``max_epochs`` times its size stops there and
    the excess is shared again by weight among the others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranged = cut_lineage(
        totals.repartitionByRange(F.col("source").isNull(), F.col("source").asc_nulls_last())
        .withColumn("part", F.spark_partition_id()), "sources")
    parts = ranged.groupBy("part").agg(F.count("*").alias("n"))
    first = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("first") + F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = cut_lineage(
        ranged.withColumn("place", place).join(first, "part")
        .select("source", "source_size", weight.alias("weight"),
                (F.col("source_size") * F.lit(max_epochs)).alias("most")), "weights")
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        row = weighted.agg(F.sum("source_size").alias("all"),
                           F.sum(full.cast("long")).alias("n"),
                           F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("used"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if row["all"] is None or row["n"] == capped or not row["open"]:
            break
        capped, level = row["n"], (share * row["all"] - row["used"]) / row["open"]
    return weighted.select("source", "source_size",
                           F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Words the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    A null text has size 0 and is taken 0 times; an empty table gives no rows.
    The order depends on ``seed`` and ``doc_id`` alone, so reruns agree, and the
    one document in which a source's budget ends is taken in part.
    """
    sizes = cut_lineage(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes")
    ordered = running_totals(sizes, ["source"], F.xxhash64(F.lit(seed), F.col("doc_id")), ["doc_id"],
                             "size", sizes.count())
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: documents with their columns, repeated as often as they are taken.

    A document taken in part keeps its first words, with their white space.  Rows that
    repeat a ``doc_id`` are one document.
    """
    documents = one_row_per_id(documents)
    taken = mix_sources(documents, seed).where("taken > 0").select("doc_id", "size", "taken")
    words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                                 1, F.col("words").cast("int")), "")
    copies = F.transform(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")),
                         lambda k: F.least(F.col("size"), F.col("taken") - (k - 1) * F.col("size")))
    return unfolded(folded(documents).join(taken, "doc_id").withColumn("words", F.explode(copies)), documents.columns,
                    F.when(F.col("words") < F.col("size"), words).otherwise(F.col("text")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents of a data folder to the weights above."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
