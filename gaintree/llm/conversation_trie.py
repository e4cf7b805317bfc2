"""The tree of all beginnings that conversations share.

Turns stand in columns by position, a few to a block.  One ROLLUP over these columns counts
every beginning at once: its grouping sets are the conversation's first turn, its first two,
and so on.  A long conversation goes on in further blocks, each keyed by the node that the
block before ends at, so one statement covers conversations of any length.

A turn is named by a digest of its role, text and position, and a beginning by the exclusive
or of its turns' names.  Names have 128 bits, so different beginnings do not meet in practice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Depths that a block of columns covers.
BLOCK = 8
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of joined ids that go to a digest at once.
ID_BYTES = 16_384
NO_IDS = hashlib.sha256().hexdigest()

LEVELS = range(BLOCK)
#: Turn-id columns of a block; the first is part of the block's key.
COLUMNS = ", ".join(f"t{i}" for i in LEVELS[1:])


def _named(lane: str) -> str:
    """Name of the beginning that a row of the rollup stands for, in one of two lanes."""
    return " ^ ".join([f"node_{lane}", *[f"coalesce(t{i}.{lane}, 0)" for i in LEVELS[1:]]])


def _at_level(values: list[str]) -> str:
    """The value that belongs to a row's grouping set; ``grouping_id`` has a bit per column left out."""
    return f"element_at(array({', '.join(values)}), {BLOCK} - bit_count(grouping_id()))"


def _rollup(blocks: DataFrame, values: str) -> DataFrame:
    """Aggregate all beginnings together: depth, name, name of the last turn, and ``values``."""
    return blocks.sparkSession.sql(f"""
SELECT * FROM (
  SELECT CAST(block * {BLOCK} + {BLOCK - 1} - bit_count(grouping_id()) AS BIGINT) AS depth,
         {_named('a')} AS a, {_named('b')} AS b,
         {_at_level(['min(t0)', *[f't{i}' for i in LEVELS[1:]]])} AS turn, {values}
  FROM {{blocks}}
  GROUP BY block, node_a, node_b, ROLLUP({COLUMNS}))
WHERE turn IS NOT NULL""", blocks=blocks)


def turn_blocks(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Conversations as rows of turn-id columns: conv_id, block, t0.., w0.. (words), node, last.

    Place 0 is the root, which every conversation has, one in ``members`` without turns too.
    ``last`` is the conversation's number of turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    placed = (turns.select("conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
              .select("conv_id", F.row_number().over(order).cast("long").alias("place"), "digest", "words")
              .select("conv_id", "place", F.struct(F.xxhash64("place", "digest").alias("a"),
                                                   F.xxhash64("digest", "place").alias("b")).alias("t"), "words"))
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = (turns if members is None else members).select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("place"), nothing.alias("t"), F.lit(0).alias("words"))
    level = F.col("place") % BLOCK
    blocks = (placed.unionByName(roots).groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        *[F.max(F.when(level == i, F.col("t"))).alias(f"t{i}") for i in LEVELS],
        *[F.coalesce(F.max(F.when(level == i, F.col("words"))), F.lit(0)).cast("long").alias(f"w{i}") for i in LEVELS],
        F.bit_xor("t.a").alias("_a"), F.bit_xor("t.b").alias("_b"), F.max("place").alias("last")))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    for lane in "ab":
        before = F.coalesce(F.bit_xor(f"_{lane}").over(earlier), F.lit(0))
        blocks = blocks.withColumn(f"node_{lane}", before.bitwiseXOR(F.col(f"t0.{lane}")))
    return blocks.withColumn("last", F.max("last").over(whole)).drop("_a", "_b")


def ending_digests(blocks: DataFrame) -> DataFrame:
    """Per beginning that is a whole conversation: SHA-256 of the ids of its copies, in order.

    The ids are sorted across all tasks and joined to long strings first, so a conversation
    with very many copies reaches its digest as few rows.
    """
    node = ["depth", "a", "b"]
    ends = (blocks.where(F.col("last") < (F.col("block") + 1) * BLOCK)
            .selectExpr("last AS depth", f"{_named('a')} AS a", f"{_named('b')} AS b", "conv_id"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in node)))
            ids = batch.column("conv_id").to_pylist()
            rows, held, size = [], [], 0
            for i, conv in enumerate(ids):
                held.append(str(conv))
                size += len(held[-1]) + 1
                if i + 1 == len(ids) or keys[i + 1] != keys[i] or size > ID_BYTES:
                    rows.append((*keys[i], ids[i + 1 - len(held)], ",".join(held)))
                    held, size = [], 0
            columns = zip(zip(*rows) if rows else [()] * 5, [*[pa.int64()] * 4, pa.string()])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], [*node, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, text = None, None
        for batch in batches:
            rows = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in [*node, "ids"])):
                if own == key:
                    text.update(b"," + ids.encode())
                    continue
                if key:
                    rows.append((*key, text.hexdigest()))
                key, text = own, hashlib.sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), [*node, "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, text.hexdigest())], [*node, "ends_sha256"])

    names = "depth bigint, a bigint, b bigint, "
    return (ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id")
            .mapInArrow(join, names + "first bigint, ids string")
            .repartition(*node).sortWithinPartitions(*node, "first")
            .mapInArrow(digest, names + "ends_sha256 string"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``conv_id, turn, role, text``.

    A node is named by ``depth`` and ``conv_id``, the smallest conversation through it.
    ``saved_tokens`` are the words that need not be read again if the turns of the node and
    of all below it are shared.  Null roles and texts count as empty, null turns come first,
    and turns of one number are ordered by their digest.  Without conversations there is no
    row; conversations of ``members`` without turns belong to the root alone.

    A conversation owns the nodes whose smallest member it is: those from some depth on, as
    fewer and fewer conversations share its path.  All other turns on its path are shared.
    So sums over a subtree are sums over its conversations, which the same rollup yields.
    """
    blocks = cut_lineage(turn_blocks(turns, members), "turns")
    owned = (_rollup(blocks, "min(conv_id) AS conv_id, max(last) AS longest").groupBy("conv_id")
             .agg(F.min("depth").alias("owned_from"), F.max(F.col("longest") == F.col("depth")).alias("leaf")))
    depth = [F.col("block") * BLOCK + i for i in LEVELS]
    known = (blocks.join(owned, "conv_id", "left")
             .withColumn("owned_from", F.coalesce("owned_from", F.col("last") + 1))
             .withColumns({f"w{i}": F.when(depth[i] < F.col("owned_from"), F.col(f"w{i}")).otherwise(0) for i in LEVELS}))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    known = known.withColumn("later", F.coalesce(F.sum(sum(F.col(f"w{i}") for i in LEVELS)).over(later), F.lit(0)))
    saved = [f"sum(later + {' + '.join(f'w{j}' for j in LEVELS[i:])})" for i in LEVELS]
    children = [f"count_if(block * {BLOCK} + {i + 1} BETWEEN owned_from AND last)" for i in LEVELS]
    nodes = cut_lineage(_rollup(known, f"""
        min(struct(conv_id, owned_from)) AS top, count(*) AS n_convs, {_at_level(children)} AS n_children,
        count_if(leaf) AS n_leaves, {_at_level(saved)} AS saved_tokens""").select(
            "depth", "a", "b", "turn", "top.*", "n_convs", "n_children", "n_leaves", "saved_tokens"), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("_a"), F.col("b").alias("_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    first = (F.col("depth") == F.col("owned_from")) & (F.col("depth") > 0)
    joined = (nodes.where(first).withColumns({f"_{c}": F.col(c).bitwiseXOR(F.col(f"turn.{c}")) for c in "ab"})
              .join(parents, ["depth", "_a", "_b"]).drop("_a", "_b"))
    own = nodes.where(~first).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return (joined.unionByName(own).join(ending_digests(blocks), ["depth", "a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
