"""Pack tokenized documents into training sequences by best fit.

Documents of one length are alike for packing, and so are gaps of one size.  The match
therefore runs in rounds over sizes, longest documents first: a sweep finds the smallest
gaps that hold the documents of a length, documents and gaps are paired by rank, and the
gaps shrink before the next round.  Only counts per length, at most as many as a sequence
has places, reach the driver; ranks and places of the documents are computed on Spark.
"""

from __future__ import annotations

import bisect
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, table_path
from .prefix_sums import running_totals
from .text_bytes import blocks, release_memory

SEQUENCE_TOKENS = 4096
VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 1
#: Words whose ids a task remembers at most.
CACHED_WORDS = 1_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@lru_cache(maxsize=1)
def _vocabulary(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, each closed by the end id, and where each ends.

    The vocabulary never joins characters across white space, so every word is encoded
    once and its ids are put wherever it stands.
    """
    tokenizer, known = _vocabulary(path)
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = parts.flatten().dictionary_encode()
    # the vocabulary lowers letters itself, so ASCII words that differ only in case are one
    plain = pc.if_else(pc.string_is_ascii(encoded.dictionary), pc.ascii_lower(encoded.dictionary), encoded.dictionary)
    lowered = plain.dictionary_encode()
    words, at = lowered.dictionary.to_pylist(), lowered.indices.to_numpy()[encoded.indices.to_numpy()]
    if len(known) > CACHED_WORDS:
        known.clear()
    # marks after a letter are encoded by themselves too
    cuts = []
    for word in words:
        bare = word.rstrip(".,!?;:")
        cuts.append((bare, word[len(bare):]) if "a" <= bare[-1:] <= "z" else (word, ""))
    new = [piece for piece in {piece for cut in cuts for piece in cut} if piece not in known]
    for piece, code in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        known[piece] = array("I", code.ids).tobytes()
    ids = [known[bare] + known[marks] for bare, marks in cuts]
    flat = np.frombuffer(b"".join(ids), np.uint32)
    counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    first, taken = np.cumsum(counts) - counts, counts[at]
    before = np.r_[0, np.cumsum(taken)]
    stream = flat[np.repeat(first[at] - before[:-1], taken) + np.arange(before[-1])]
    ends = before[parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py()]
    return np.insert(stream, ends, END_OF_TEXT), ends + np.arange(1, len(ends) + 1)


def tokenize_pieces(documents: DataFrame, vocabulary: str, with_ids: bool = False,
                    tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``tokens`` ids, with a checksum, and the ids themselves if asked for.

    A null or empty text has one piece that holds the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for block in blocks(batches, size=2_000_000 if with_ids else 8_000_000):
                ids, ends = token_ids(block.column("text"), vocabulary)
                size = np.diff(np.r_[0, ends])
                pieces = -(-size // tokens)
                row = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * tokens
                length = np.minimum(size[row] - start, tokens)
                at, data = (ends - size)[row] + start, memoryview(ids.astype("<u4").tobytes())
                held = [data[4 * a:4 * b] for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = [block.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                           pa.array(length), pa.array([zlib.crc32(x) for x in held], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in held], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
        finally:
            # the worker goes on to other jobs, which need the memory
            _vocabulary.cache_clear()
            release_memory()

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


def best_fit_rounds(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Pair documents and gaps size by size, longest documents first.

    Each row says: documents of ``length`` from rank ``rank`` on go ``each`` to a sequence,
    into sequences from ``sequence`` on, at ``offset``.  Rows are sorted by length and rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    opened, rows = 0, []

    def add(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in gaps:
                gaps[free] = []
                bisect.insort(sizes, free)
            gaps[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, number = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            else:
                free, first, number = size, opened, -(-left // (size // length))
                opened += number
            each = free // length
            full = min(number, left // each)
            if full:
                rows.append((length, rank, each, first, size - free))
                add(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < number:
                rows.append((length, rank, left, first + full, size - free))
                add(free - left * length, first + full, 1)
                full, left = full + 1, 0
            add(free, first + full, number - full)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    ranked = running_totals(pieces.withColumn("_one", F.lit(1)), ["length"],
                            F.xxhash64("doc_id", "piece", "ids_crc32"), ["doc_id", "piece"], "_one",
                            sum(counts.values()))
    names = pieces.columns
    # a few rows per length, however many documents there are
    sent = pieces.sparkSession.sparkContext.broadcast(best_fit_rounds(counts, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds = sent.value
        keys = rounds[:, 0] * 2**48 + rounds[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "before"))
            row = rounds[np.searchsorted(keys, length * 2**48 + rank, "right") - 1]
            turn, place_in = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(row[:, 3] + turn),
                 pa.array(row[:, 4] + place_in * length)], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (ranked.select(*names, F.col("before").cast("long").alias("before"))
            .mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint"))


def pack_documents(documents: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and place their pieces in sequences without gaps between them.

    Token ids wait in the written table while the other columns are placed, and join them once.
    """
    pieces = tokenize_pieces(documents, vocabulary, with_ids)
    if not with_ids:
        return place_pieces(cut_lineage(pieces, "pieces"))
    pieces = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = place_pieces(pieces.drop("ids")).select("_row", "sequence_id", "offset")
    return pieces.join(placed, "_row").drop("_row")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents of a data folder; vocabularies lie in ``tokenizers``, by default
    the folder that the environment variable TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, VOCABULARY))
