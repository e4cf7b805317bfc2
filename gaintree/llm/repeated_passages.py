"""Remove passages that also occur in an earlier document, by sorting suffixes.

Texts are put together in chunks.  A first exchange of hashes finds the pieces that occur
in more than one document.  Each chunk then sorts the suffixes at those pieces and sends
them as front-coded runs; runs of the same pieces are merged by trees of losers, and where
merged suffixes agree, the windows that an earlier document holds go back to their chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, table_path
from .suffix_runs import (BEFORE, PIECE, WINDOW, WORDS, anchors, as_words, front_code, front_decode, merge_runs, suffixes,
                          window_firsts)
from .text_bytes import blocks, release_memory, utf8
from .whole_rows import folded, one_row_per_id, unfolded

#: Bytes of text for each part that pieces are dealt into, and their least number.
PART_BYTES = 16_000_000
MIN_PARTS = 16


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _ints(values: list[bytes], kind) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, values)), kind)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId() << 32
    for number, block in enumerate(blocks(batches)):
        data, offsets = utf8(block.column("text"))
        ids = block.column("doc_id").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array([task + number]), *(pa.array([_packed(x)], pa.binary()) for x in (ids, offsets, data))],
            ["chunk", "ids", "offsets", "data"])


def _open(table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(_ints([table[c][0].as_py()], kind) for c, kind in (
        ("ids", np.int64), ("offsets", np.int64), ("data", np.uint8)))


def _bounds(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches of equal numbers in a sorted array."""
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else [0]
    for start, end in zip(cuts, cuts[1:]):
        yield int(part[start]), int(start), int(end)


def _send_pieces(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                _, offsets, data = _open(row := batch.slice(i, 1))
                place, piece = anchors(data, offsets)
                text = np.searchsorted(offsets, place, "right")
                order = np.lexsort((text, piece))
                piece, text = piece[order], text[order]
                # once, or twice if two texts of the chunk have the piece
                new = np.r_[True, piece[1:] != piece[:-1]] if len(piece) else np.zeros(0, bool)
                other = np.r_[False, (text[1:] != text[:-1]) & ~new[1:]] if len(piece) else new
                second = np.flatnonzero(other)
                group = np.cumsum(new)[second]
                second = second[np.r_[True, group[1:] != group[:-1]]] if len(second) else second
                piece = np.concatenate([piece[new], piece[second]])
                part = (piece % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                values = (piece >> np.uint64(32)).astype(np.uint32)[order]
                found = [(p, values[a:b].tobytes()) for p, a, b in _bounds(part[order])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in found], pa.int64()), pa.array([row["chunk"][0].as_py()] * len(found), pa.int64()),
                     pa.array([v for _, v in found], pa.binary())], ["part", "chunk", "pieces"])

    return send


def _repeated(table: pa.Table) -> pa.Table:
    """Per chunk the pieces that more than one text has."""
    release_memory()
    part, sent = table["part"][0].as_py(), [np.frombuffer(x, np.uint32) for x in table["pieces"].to_pylist()]
    _, which, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    several = np.split(counts[which] > 1, np.cumsum([len(x) for x in sent])[:-1])
    kept = [np.unique(x[s]).astype(np.uint64) | np.uint64(part << 32) for x, s in zip(sent, several)]
    return pa.table([table["chunk"], pa.array([_packed(x) for x in kept], pa.binary())], ["chunk", "pieces"])


RUN = "part bigint, chunk bigint, shared binary, rest binary, starts binary, doc_id binary, place binary"


def _send_runs(parts: int):
    def send(chunk: pa.Table, pieces: pa.Table) -> pa.Table:
        """Sorted distinct suffixes at repeated pieces, and who has each, for every part."""
        release_memory()
        rows: list[tuple] = []
        if len(chunk) and len(pieces):
            ids, offsets, data = _open(chunk)
            place, piece = anchors(data, offsets)
            part = (piece % np.uint64(parts)).astype(np.int64)
            wanted = np.isin(piece >> np.uint64(32) | part.astype(np.uint64) << np.uint64(32),
                             _ints(pieces["pieces"].to_pylist(), np.uint64))
            place, part = place[wanted], part[wanted]
            text = np.searchsorted(offsets, place, "right") - 1
            found = suffixes(data, offsets, place, text)
            order = np.lexsort((*as_words(found).T[::-1], part))
            found, part = found[order], part[order]
            new = np.ones(len(order), bool)
            new[1:] = (found[1:] != found[:-1]).any(1) | (part[1:] != part[:-1])
            for p, a, b in _bounds(part):
                shared, rest = front_code(found[a:b][new[a:b]])
                rows.append((p, chunk["chunk"][0].as_py(), *map(_packed, (
                    shared, rest, new[a:b], ids[text[order[a:b]]], place[order[a:b]].astype(np.uint32)))))
        names = ["part", "chunk", "shared", "rest", "starts", "doc_id", "place"]
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.table([pa.array(c, pa.int64() if i < 2 else pa.binary()) for i, c in enumerate(columns)], names)

    return send


def _merge(table: pa.Table) -> pa.Table:
    """Windows to remove, per chunk: places of pieces, and which windows around each."""
    release_memory()
    shared = [_ints([x], np.uint8) for x in table["shared"].to_pylist()]
    ends = np.cumsum([len(s) for s in shared])
    rows = np.zeros((ends[-1], 8 * WORDS), np.uint8)
    runs = np.split(rows, ends[:-1])
    for run, s, x in zip(runs, shared, table["rest"]):
        front_decode(s, _ints([x.as_py()], np.uint8), run)
    order, common = merge_runs([run.view(">u8") for run in runs], [(s // 8).tobytes() for s in shared])
    # the rows of each run come out in their own order, so a stable sort finds them again
    back = np.argsort(order, kind="stable")
    number = (np.cumsum(common < WORDS) - 1)[back]
    # one mark per place, set where the next suffix of the run starts
    suffix = number[np.cumsum(_ints(table["starts"].to_pylist(), np.uint8), dtype=np.int64) - 1]
    docs = _ints(table["doc_id"].to_pylist(), np.int64)
    first = np.full(number.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, suffix, docs)
    # suffixes of the same piece in different surroundings may still share windows
    distinct = common < WORDS
    piece = np.cumsum(common[distinct] < PIECE // 8)
    several = np.flatnonzero(np.bincount(piece)[piece] > 1)
    bits = np.where(first[suffix] < docs, np.uint64((1 << BEFORE + 1) - 1), np.uint64(0))
    if len(several):
        sample = np.zeros(len(first), np.int64)
        sample[number] = np.arange(len(number))
        for before, low in enumerate(window_firsts(rows[sample[several]], first[several])):
            first[several] = low
            bits |= (first[suffix] < docs).astype(np.uint64) << np.uint64(before)
    places = [_ints([x], np.uint32) for x in table["place"].to_pylist()]
    bits = np.split(bits, np.cumsum([len(p) for p in places])[:-1])
    return pa.table([table["chunk"], pa.array([_packed(p[b > 0]) for p, b in zip(places, bits)], pa.binary()),
                     pa.array([_packed(b[b > 0]) for b in bits], pa.binary())], ["chunk", "place", "windows"])


def _remove(chunk: pa.Table, found: pa.Table) -> pa.Table:
    """Cut the windows out of a chunk's texts."""
    release_memory()
    ids, offsets, data = _open(chunk)
    place = _ints(found["place"].to_pylist(), np.uint32).astype(np.int64)
    windows = _ints(found["windows"].to_pylist(), np.uint64)
    text = np.searchsorted(offsets, place, "right") - 1
    starts = np.zeros(len(data) + WINDOW, np.int32)
    for before in range(BEFORE + 1):
        at = place - before
        taken = (windows >> np.uint64(before) & np.uint64(1) > 0) & (at >= offsets[text]) & (at + WINDOW <= offsets[text + 1])
        starts[at[taken] + WINDOW] = 1
    sums = np.cumsum(starts, dtype=np.int32)
    gone = sums[WINDOW:] > sums[:-WINDOW]
    first = gone.copy()
    first[1:] &= ~gone[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = gone[heads]
    removed, spans = (np.searchsorted(np.flatnonzero(x), offsets) for x in (gone, first))
    rest = data[~gone].tobytes()
    at = offsets - removed
    kept = [rest[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]
    return pa.table([pa.array(x) for x in (
        ids, np.diff(offsets), np.diff(removed), np.diff(spans), [hashlib.sha256(x).hexdigest() for x in kept])]
        + [pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    A byte goes if a string of 50 bytes around it also starts in a document with a smaller
    ``doc_id``; strings are judged on the whole input and do not cross documents.  ``kept``
    is the remaining text, without characters that were cut in the middle.  Null texts are empty; texts below 50 bytes stay whole.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(MIN_PARTS, size // PART_BYTES)
    chunks = cut_lineage(documents.select("doc_id", "text").mapInArrow(
        _chunks, "chunk bigint, ids binary, offsets binary, data binary"), "chunks")
    pieces = cut_lineage(chunks.mapInArrow(_send_pieces(parts), "part bigint, chunk bigint, pieces binary")
                         .groupBy("part").applyInArrow(lambda t: _repeated(t), "chunk bigint, pieces binary"), "pieces")
    runs = chunks.groupBy("chunk").cogroup(pieces.groupBy("chunk")).applyInArrow(_send_runs(parts), RUN)
    # not written in between: Spark then deals out the chunks once for both of their uses
    found = runs.groupBy("part").applyInArrow(lambda t: _merge(t), "chunk bigint, place binary, windows binary")
    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        lambda c, f: _remove(c, f),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string")


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents with their columns, without repeated passages; those left without words go.

    Rows that repeat a ``doc_id`` are one document.
    """
    documents = one_row_per_id(documents)
    kept = remove_repeated_passages(documents).select("doc_id", "n_removed", "kept")
    joined = folded(documents).join(kept, "doc_id").where(
        (F.col("n_removed") == 0) | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
    return unfolded(joined, documents.columns,
                    F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents of a data folder."""
    return remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
