"""Nearest vectors by cosine, found through several indexes over binary codes.

Vectors are turned by learned rotations and coded by their signs.  A code is split into
bytes and each byte indexes the vectors by itself: if two codes differ in at most ``r`` of
their bits, some byte differs in at most ``r / bytes``, so probing the buckets around a
query's bytes finds every code within ``r``.  Those found are ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .sampling import bounded_sample

#: Vectors that rotations and radius are learned on at most; every vector is indexed.
SAMPLE_ROWS = 4000
#: Rotations; each gives as many bits as a vector has components.
ROTATIONS = 4
#: Share of true neighbours in the sample that the radius must reach.
RECALL = 0.98
NEIGHBOURS = 5
#: Vectors in a shard of the index, queries that meet it at once, and least number of shards.
SHARD_ROWS = 50_000
QUERY_ROWS = 5_000
MIN_SHARDS = 64
PAIRS_AT_ONCE = 100_000

_ONES = np.bitwise_count(np.arange(256, dtype=np.uint8))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, rng: np.random.Generator, steps: int = 30) -> np.ndarray:
    """A rotation after which the vectors lie close to the corners that their signs name."""
    turn = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ turn), full_matrices=False)
        turn = left @ right
    return turn


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of bytes, padded to whole 64-bit words."""
    bits = np.packbits(vectors @ rotations > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of different bits between codes, row by row."""
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(-1, dtype=np.int64)


def learn_codes(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """Rotations side by side, and the radius that holds most true neighbours in the sample."""
    rng, sample = np.random.default_rng(11), unit(sample)
    rotations = np.hstack([learn_rotation(sample, rng) for _ in range(ROTATIONS)])
    codes = encode(sample, rotations)
    asked = np.arange(0, len(sample), max(1, len(sample) // 300))
    near = sample[asked] @ sample.T
    near[np.arange(len(asked)), asked] = -2
    best = np.argsort(-near, axis=1)[:, :max(1, min(NEIGHBOURS, len(sample) - 1))]
    apart = distances(np.repeat(codes[asked], best.shape[1], axis=0), codes[best.ravel()])
    return rotations, int(np.ceil(np.quantile(apart, RECALL)))


def probe(queries: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and code that differ in at most ``radius`` bits.

    With ``radius = a * bytes + b``, the first ``b + 1`` bytes are probed up to ``a``
    different bits and the others up to ``a - 1``: a pair that all of them miss differs
    in more than ``radius`` bits.
    """
    parts = codes.shape[1]
    most, extra = divmod(radius, parts)
    met = np.zeros((len(queries), len(codes)), bool)
    for part in range(parts):
        reach = most if part <= extra else most - 1
        if reach < 0:
            continue
        order = np.argsort(codes[:, part], kind="stable")
        ends = np.searchsorted(codes[order, part], np.arange(257))
        for value in np.flatnonzero(np.diff(ends)):
            near = np.flatnonzero(_ONES[queries[:, part] ^ np.uint8(value)] <= reach)
            met[np.ix_(near, order[ends[value]:ends[value + 1]])] = True
    query, code = np.nonzero(met)
    inside = np.concatenate([np.zeros(0, bool), *(
        distances(queries[query[i:i + PAIRS_AT_ONCE]], codes[code[i:i + PAIRS_AT_ONCE]]) <= radius
        for i in range(0, len(query), PAIRS_AT_ONCE))])
    return query[inside], code[inside]


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 rotations: np.ndarray, radius: int, k: int = NEIGHBOURS) -> tuple[np.ndarray, ...]:
    """Best ``k`` of a shard for each query: query id, vector id, cosine.

    Queries that find fewer than ``k`` others search again with a wider radius, up to
    the length of the codes, which holds every vector.
    """
    queries, vectors = unit(queries), unit(vectors)
    asked, codes = encode(queries, rotations), encode(vectors, rotations)
    open_, found = np.arange(len(queries)), []
    while len(open_):
        query, row = probe(asked[open_], codes, radius)
        query = open_[query]
        other = query_ids[query] != ids[row]
        query, row = query[other], row[other]
        counts = np.bincount(query, minlength=len(queries))
        done = np.zeros(len(queries), bool)
        done[open_] = (counts[open_] >= k) | (radius >= codes.shape[1] * 8)
        query, row = query[done[query]], row[done[query]]
        score = np.concatenate([np.zeros(0), *(
            np.einsum("ij,ij->i", queries[query[i:i + PAIRS_AT_ONCE]], vectors[row[i:i + PAIRS_AT_ONCE]])
            for i in range(0, len(query), PAIRS_AT_ONCE))])
        order = np.lexsort((ids[row], -score, query))
        sorted_query = query[order]
        place = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
        best = order[place < k]
        found.append((query_ids[query[best]], ids[row[best]], score[best]))
        open_, radius = open_[~done[open_]], radius + max(8, radius // 4)
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v``: vectors whose components are all finite and not all zero."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(finite & F.exists("v", lambda x: x != 0))


def _numbers(n: int) -> Column:
    """A row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest others of each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.  Vectors that are
    null, zero, not finite or of another length than most take no part; ties go to the
    smaller ``vec_id``.  Each shard of the index meets the queries in groups, so a task
    holds a bounded number of both.
    """
    schema = "query_id bigint, vec_id bigint, score double"
    rows = usable(vectors)
    sizes = {r["size"]: r["count"] for r in rows.groupBy(F.size("v").alias("size")).count().collect()}
    if not sizes:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = max(sizes, key=lambda s: (sizes[s], s))
    rows = rows.where(F.size("v") == size)
    sample = bounded_sample(rows, "vec_id", SAMPLE_ROWS).select("v").toArrow()
    if not len(sample):
        sample = rows.select("v").limit(NEIGHBOURS).toArrow()
    rotations, radius = learn_codes(_matrix(sample["v"]))
    shards = max(MIN_SHARDS, -(-sizes[size] // SHARD_ROWS))
    groups = -(-sizes[size] // (every * QUERY_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    group = F.pmod(F.xxhash64(F.lit(1), F.col("vec_id")), F.lit(groups)).alias("asked")
    index = rows.select("*", shard, _numbers(groups).alias("asked"))
    queries = (rows.where(F.col("vec_id") % every == 0)
               .select("*", group, _numbers(shards).alias("shard")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(left) and len(right):
            found = search_shard(left["vec_id"].to_numpy(), _matrix(left["v"]), right["vec_id"].to_numpy(),
                                 _matrix(right["v"]), rotations, radius, k)
        return pa.table([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = (queries.groupBy("shard", "asked").cogroup(index.groupBy("shard", "asked")).applyInArrow(search, schema))
    return (found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "b"))
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score")))


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every fiftieth vector of a data folder among all others."""
    return nearest_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
