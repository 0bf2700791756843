"""Vectorised hashing of text inside Spark tasks.

Arrow hands a task whole columns of text as one byte buffer with offsets. The helpers here cut
that buffer into blocks of bounded size and hash bytes, words and windows of many documents at
once, so no Python code runs per character or word.

Hashes are polynomials modulo 2**64 over random values: the hash of ``values[i:j]`` is the
difference of two prefix sums, scaled back to position 0. Two of them with different bases make a
128-bit fingerprint.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


Batches = Iterator[pa.RecordBatch]


def release_unused() -> None:
    """Give memory that Arrow has freed back to the system. Python workers serve many tasks, and Arrow keeps it otherwise."""
    pa.default_memory_pool().release_unused()


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run``, a function for ``mapInArrow``, without memory that stays behind in the worker after a task."""
    def released(batches: Batches) -> Batches:
        yield from run(batches)
        release_unused()
    return released


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


@functools.cache
def byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0])) | np.uint64(1)


@functools.cache
def _powers(size: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, modulo 2**64."""
    base = _BASES[which]
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, b, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class SpanHash:
    """Hashes of arbitrary spans of one array of 64-bit values."""

    def __init__(self, values: np.ndarray, which: int = 0):
        size = 1 << max(12, int(len(values)).bit_length())
        up, self.down = _powers(size, which)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as an Arrow column of Spark's signed long type."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset at which each row begins; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]: offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` bytes; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the rows, and the index of each row's first word.

    Words are runs of bytes other than space and the control characters 0x09 to 0x0D. ``lower``
    hashes them with A-Z in lower case. ``offsets`` counts from the start of ``data``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = SpanHash(byte_values()[_LOWER[data] if lower else data])(start, end)
    return hashes, np.searchsorted(start, offsets)
