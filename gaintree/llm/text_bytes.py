"""Texts of an Arrow batch as one array of UTF-8 bytes, for NumPy code inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def release_memory() -> None:
    """Give back memory that is free but still held: workers outlive their tasks and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and where each starts, with the end last; null is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a block's texts hold about ``size`` bytes."""
    release_memory()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
        release_memory()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes without white space; no run crosses texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = inside[1:] & (~inside[:-1] | first)
    end = inside[:-1] & (~inside[1:] | first)
    return np.flatnonzero(start), np.flatnonzero(end)


#: Bytes whose powers are kept; those of later places are products of two.
_STRIDE = 1 << 16


@lru_cache(maxsize=4)
def _powers(base: int, size: int = _STRIDE) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the given stretches of bytes, equal for equal bytes anywhere."""
    strides = len(data) // _STRIDE + 1
    up, down = (np.array([pow(x, _STRIDE * i, 2**64) for i in range(strides)], np.uint64) for x in (_STEP, _BACK))
    sums = np.zeros(len(data) + 1, np.uint64)
    for i in range(strides):
        part = data[i * _STRIDE:(i + 1) * _STRIDE]
        place = i * _STRIDE
        np.cumsum(_CODES[part] * _powers(_STEP)[:len(part)] * up[i], out=sums[place + 1:place + 1 + len(part)])
        sums[place + 1:place + 1 + len(part)] += sums[place]
    found = sums[end] - sums[start]
    found *= _powers(_BACK)[start % _STRIDE]
    found *= down[start // _STRIDE]
    return mixed(found + (end - start).astype(np.uint64))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` between offsets; 0 for empty stretches."""
    total = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        total[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return total
