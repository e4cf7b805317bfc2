"""Rearrange texts for fill-in-the-middle training, and restore them.

A text is cut into lines, its units.  Two units drawn by a hash of the document's id end its
prefix and its middle.  Each part is dealt out in pieces keyed by document and place in the
output.  Spark brings the pieces of a document together and sorts them inside partitions, so
one pass streams them in order and no task ever holds a whole text.  The output's own marks
tell where each part belongs; a second sort of the same partitions puts it back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

#: Bytes of a piece at most; pieces of so many bytes go to Spark together.
PIECE_BYTES = 16_384
BATCH_BYTES = 4_000_000
#: Marks before prefix, suffix and middle, and the order of the parts in the text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PART_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Places of one part, so that places of different parts never meet.
PART_PLACES = 1 << 40

#: A document's first row, at place -1, describes it; the others hold its pieces.
PIECES = ("doc_id bigint, version bigint, place bigint, piece binary, n bigint, form string, "
          "prefix_chars bigint, middle_chars bigint, copies bigint")
RESULT = ("doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
          "output_sha256 string, restored_sha256 string")


def _batches(rows: Iterable[tuple], schema: pa.Schema, size_at: int | None = None) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + (len(row[size_at] or b"") if size_at is not None else 0)
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_PIECE_ROWS = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("place", pa.int64()),
                         ("piece", pa.binary()), ("n", pa.int64()), ("form", pa.string()),
                         ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("copies", pa.int64())])
_RESULT_ROWS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                          ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                          ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def arranged_parts(doc_id: int | None, data: bytes, seed: int, plain_from: int,
                   suffix_first: int) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """Units, form, characters of prefix and middle, and the parts in output order, marks included."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    n = len(ends)
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    draw = hashlib.sha256(name.encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    if not data or h3 % 100 >= plain_from or any(mark in data for mark in PART_ORDER):
        return n, "plain", None, None, [data]
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = data[:first], data[first:second], data[second:]
    sizes = len(prefix.decode()), len(middle.decode())
    if h4 % 100 < suffix_first:
        return n, "spm", *sizes, [SUFFIX + suffix, PREFIX + prefix, MIDDLE + middle]
    return n, "psm", *sizes, [PREFIX + prefix, SUFFIX + suffix, MIDDLE + middle]


def arrange_texts(documents: DataFrame, seed: int = 7, plain_from: int = 100, suffix_first: int = 50) -> DataFrame:
    """Pieces of every document's rearranged text, sorted by place inside its partition.

    A document stays plain if its text is null, empty or holds a mark, or if its draw from 0
    to 99 is ``plain_from`` or more; ``suffix_first`` percent of the others begin with the
    suffix.  Repeated rows share their pieces.  Rows with one ``doc_id`` and different texts
    are told apart by ``version``.  Joined in order of ``place``, the pieces are the output.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc, version, text in zip(*(batch.column(c) for c in ("doc_id", "version", "text"))):
                    key, data = (doc.as_py(), version.as_py()), (text.as_py() or "").encode()
                    n, form, prefix, middle, parts = arranged_parts(key[0], data, seed, plain_from, suffix_first)
                    yield *key, -1, None, n, form, prefix, middle, 1
                    place = 0
                    for part in parts:
                        for at in range(0, len(part), PIECE_BYTES):
                            yield *key, place, part[at:at + PIECE_BYTES], None, None, None, None, None
                            place += 1
        return _batches(rows(), _PIECE_ROWS, 3)

    keyed = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    return (keyed.mapInArrow(deal, PIECES).repartition("doc_id", "version")
            .sortWithinPartitions("doc_id", "version", "place"))


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of sorted pieces; repeated rows come once, with their number in ``copies``."""
    held = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in _PIECE_ROWS.names)):
            if held is not None and row[:3] == held[:3]:
                if row[2] == -1:
                    held = (*held[:-1], held[-1] + row[-1])
                continue
            if held is not None:
                yield held
            held = row
    if held is not None:
        yield held


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Pieces of the original texts, from nothing but the outputs and their form.

    Takes and returns sorted pieces.  A document's first row now holds, as its piece, the
    SHA-256 digest of the output that was read.  Documents stay in their partitions.
    """
    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            about, digest, place = None, None, 0
            for row in _in_order(batches):
                if row[2] == -1:
                    if about:
                        yield *about[:3], digest.digest(), *about[4:]
                    about, digest, place = row, hashlib.sha256(), 0
                    continue
                piece = row[3]
                digest.update(piece)
                if about[5] != "plain" and piece[:3] in PART_ORDER:
                    place, piece = PART_ORDER[piece[:3]] * PART_PLACES, piece[3:]
                yield *row[:2], place, piece, *row[4:]
                place += 1
            if about:
                yield *about[:3], digest.digest(), *about[4:]
        return _batches(rows(), _PIECE_ROWS, 3)

    return arranged.mapInArrow(put_back, PIECES).sortWithinPartitions("doc_id", "version", "place")


def text_digests(restored: DataFrame) -> DataFrame:
    """One row per document: its units, form, sizes, and digests of its output and restored text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            about, text = None, None
            for row in _in_order(batches):
                if row[2] == -1:
                    if about:
                        yield from [(about[0], *about[4:8], about[3].hex(), text.hexdigest())] * about[8]
                    about, text = row, hashlib.sha256()
                else:
                    text.update(row[3])
            if about:
                yield from [(about[0], *about[4:8], about[3].hex(), text.hexdigest())] * about[8]
        return _batches(rows(), _RESULT_ROWS)

    return restored.mapInArrow(digest, RESULT)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training and prove that it can be restored."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return text_digests(restore_texts(arrange_texts(documents)))
