"""Find near-duplicate documents with HyperMinHash sketches and exact confirmation.

Texts with the same shingles are one class and only its first document goes on.  Bands of
sketch registers bring similar documents together; similarities estimated from the
sketches, corrected for chance agreement, leave small families; and within a family links
are confirmed on the full shingle sets.  Documents that links connect are near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, table_path
from .components import connected_components
from .id_filter import likely_among
from .shingle_sketch import BUCKETS, estimate, fingerprints, shingles, sketches
from .text_bytes import blocks, release_memory, utf8
from .whole_rows import one_row_per_id

#: Documents are linked from this Jaccard similarity on, as a fraction of whole numbers.
SHARED, TOTAL = 75, 100
#: Registers per band: at the least similarity a pair shares none of the bands once in 100,000.
BAND = 3
#: Estimates may fall short of the true similarity by five standard deviations.
MARGIN = 5 * (0.75 * 0.25 / BUCKETS) ** 0.5
#: Documents compared with each other in one group, and rows in a task's group of groups.
GROUP_ROWS = 512
TASK_ROWS = 4000


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, two fingerprints of the set and its registers, per whole text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, starts = shingles(*utf8(block.column("text")))
            registers = sketches(found, starts)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(starts)), *map(pa.array, fingerprints(found, starts)),
                 pa.array([row.tobytes() for row in registers], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary")


def join_labels(linked: np.ndarray) -> np.ndarray:
    """Smallest row that each row reaches in a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label, len(label)).min(1))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _groups(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    table = table.sort_by([("grp", "ascending"), ("doc_id", "ascending")])
    keys = table["grp"].to_numpy()
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    for start, end in zip(cuts, cuts[1:]):
        if end - start > 1:
            yield int(keys[start]), table.slice(start, end - start)


def _split(members: pa.Table) -> pa.Table:
    """Split groups into families that estimates hold together; equal families get one name."""
    release_memory()
    docs, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, group in _groups(members):
        ids, sizes = group["doc_id"].to_numpy(), group["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
        i, j = np.triu_indices(len(ids), 1)
        near = np.zeros((len(ids), len(ids)), bool)
        for at in range(0, len(i), 50_000):
            a, b = i[at:at + 50_000], j[at:at + 50_000]
            near[a, b] = estimate(registers[a], registers[b], sizes[a], sizes[b]) >= SHARED / TOTAL - MARGIN
        label = join_labels(near | near.T)
        number = np.bincount(label, minlength=len(ids))
        with np.errstate(over="ignore"):
            scattered = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            scattered = (scattered ^ scattered >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            name = np.zeros(len(ids), np.uint64)
            np.add.at(name, label, scattered)
        keep = number[label] > 1
        docs.append(ids[keep])
        names.append(name[label][keep].view(np.int64))
    return pa.table([np.concatenate(docs), np.concatenate(names)], ["doc_id", "grp"])


def _confirm(members: pa.Table) -> pa.Table:
    """Links within families, checked on full sets: each document and the first it is joined to."""
    release_memory()
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, group in _groups(members):
        ids = group["doc_id"].to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in group["found"].to_pylist()]
        sizes = np.array([len(x) for x in found])
        values, place = np.unique(np.concatenate(found), return_inverse=True)
        row = np.repeat(np.arange(len(ids)), sizes)
        shared = np.zeros((len(ids), len(ids)), np.float32)
        order = np.argsort(place, kind="stable")
        place, row = place[order], row[order]
        for first in range(0, len(values), 4096):
            a, b = np.searchsorted(place, [first, first + 4096])
            part = np.zeros((len(ids), 4096), np.float32)
            part[row[a:b], place[a:b] - first] = 1
            shared += part @ part.T
        union = sizes[:, None] + sizes - shared
        label = join_labels(TOTAL * shared.astype(np.int64) >= SHARED * union.astype(np.int64))
        joined = label != np.arange(len(ids))
        left.append(ids[joined])
        right.append(ids[label[joined]])
    return pa.table([np.concatenate(left), np.concatenate(right)], ["a", "b"])


def _in_tasks(members: DataFrame, rows: int):
    """Put whole groups together into tasks of a bounded size."""
    return members.groupBy(F.pmod(F.xxhash64("grp"), F.lit(max(8, rows // TASK_ROWS))).alias("task"))


def confirmed_links(documents: DataFrame, first: DataFrame, members: DataFrame) -> DataFrame:
    """Links ``a, b`` between the members ``grp, doc_id`` of the same groups.

    ``first`` holds the sketches.  The links connect what the pairs of at least the least
    similarity connect; most pairs themselves are left out.
    """
    rows = members.count()
    families = cut_lineage(_in_tasks(members.join(first, "doc_id"), rows).applyInArrow(
        lambda t: _split(t), "doc_id bigint, grp bigint").distinct(), "families")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, starts = shingles(*utf8(block.column("text")))
            groups = block.column("groups")
            row = np.repeat(np.arange(len(block)), np.diff(groups.offsets.to_numpy()))
            data = [found[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            for at in range(0, len(row), 500):
                some = row[at:at + 500]
                yield pa.RecordBatch.from_arrays(
                    [groups.flatten().slice(at, 500), block.column("doc_id").take(pa.array(some)),
                     pa.array([data[i] for i in some], pa.binary())], ["grp", "doc_id", "found"])

    wanted = families.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("grp").alias("groups"))
    texts = likely_among(documents.select("doc_id", "text"), families)
    full = (texts.join(wanted, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "groups").mapInArrow(sets, "grp bigint, doc_id bigint, found binary"))
    return _in_tasks(full, rows).applyInArrow(lambda t: _confirm(t), "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    A document's set holds its distinct shingles of five words, or its whole word
    sequence if that is shorter; null texts and texts without words have none and stand
    alone.  ``component_id`` is the smallest ``doc_id`` that links reach, and only that
    document is kept.
    """
    sketched = cut_lineage(sketch_documents(documents), "sketches")
    classes = cut_lineage(sketched.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")), "classes")
    first = classes.select("doc_id", "n_shingles", "registers")
    bands = first.select("doc_id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", 2 * i + 1, 2 * BAND))
        for i in range(0, BUCKETS - BAND + 1, BAND)])).alias("band"))
    sizes = bands.groupBy(F.col("band").alias("_band")).agg(F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(bands.join(sizes, F.col("band") == F.col("_band")).select("band", "size", "doc_id"), "bands")
    # a large band is dealt into groups at random, otherwise in each band, so that groups overlap
    part = F.pmod(F.xxhash64("doc_id", "band"), F.ceil(F.col("size") / GROUP_ROWS))
    links = cut_lineage(confirmed_links(documents, first, members.select(
        F.xxhash64("band", part).alias("grp"), "doc_id")), "links")
    large = members.where(F.col("size") > GROUP_ROWS)
    if not large.isEmpty():
        links = links.union(confirmed_links(documents, first, _across(large, connected_components(links))))
    joined = connected_components(links).select(F.col("id").alias("doc_id"), "component")
    component = classes.join(joined, "doc_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    return (sketched.join(component, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def _across(large: DataFrame, joined: DataFrame) -> DataFrame:
    """Groups that compare, in large bands, what is not yet joined with everything else.

    Members outside the band's largest component are few when a band holds copies of one
    text.  They are dealt into parts, and each part meets all parts of its band.
    """
    marked = large.join(joined, F.col("doc_id") == F.col("id"), "left").select(
        "band", "size", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    main = marked.groupBy("band").agg(F.mode("component").alias("main"), F.first("size").alias("all"))
    rest = marked.join(main, "band").withColumn("apart", F.col("component") != F.col("main"))
    number = rest.groupBy("band").agg(F.ceil(F.sum(F.col("apart").cast("int")) / GROUP_ROWS).cast("int").alias("parts"))
    dealt = rest.join(number.where("parts > 0"), "band").withColumn(
        "whole", F.ceil(F.col("all") / GROUP_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    column = F.pmod(F.xxhash64("doc_id"), F.col("whole"))
    meets = dealt.select("band", "doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.xxhash64("band", p.cast("bigint"), column))).alias("grp"))
    asks = dealt.where("apart").select("band", "doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("whole") - 1), lambda c: F.xxhash64("band", own, c.cast("bigint")))).alias("grp"))
    return meets.union(asks).select("grp", "doc_id").distinct()


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Documents with their columns, one of each group of near duplicates.

    Rows that repeat a ``doc_id`` are one document.
    """
    documents = one_row_per_id(documents)
    kept = near_duplicate_groups(documents).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents of a data folder."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
