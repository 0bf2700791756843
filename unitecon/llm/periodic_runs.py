"""Find passages that repeat themselves back to back, by internal pattern matching.

Documents are joined into one array of word names, each ended by a name of its own. Every run of at least
three periods holds a block at a multiple of its own dyadic length that occurs again one period later.
So each block asks for its occurrences just behind itself: a range successor query on a wavelet tree over
the suffix array. Occurrences in so short a window form an arithmetic progression, which leaves at most
four candidate periods per block. Each is extended as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import SpanHash, row_groups, text_bytes, words

# Runs have at least this many words and periods. The argument for the candidates relies on both.
LEAST_LENGTH = 24
LEAST_PERIODS = 3
SMALLEST_BLOCK = 8


class RangeSuccessor:
    """Wavelet tree (in matrix form) over an array of distinct positions, for batches of queries."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            before = np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)
            self.levels.append(before)
            values = np.concatenate([values[zero], values[~zero]])

    def _below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in ``[low, high)`` are smaller than ``bound``."""
        total = np.where(bound >> self.bits > 0, high - low, 0)
        for bit, before in zip(range(self.bits - 1, -1, -1), self.levels, strict=True):
            one = (bound >> bit) & 1 == 1
            zeros = before[low], before[high]
            total += np.where(one & (bound >> self.bits == 0), zeros[1] - zeros[0], 0)
            low = np.where(one, before[-1] + low - zeros[0], zeros[0])
            high = np.where(one, before[-1] + high - zeros[1], zeros[1])
        return total

    def __call__(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Smallest value of at least ``bound`` in each ``[low, high)``, or -1."""
        rank = self._below(low, high, bound)
        found = rank < high - low
        rank, result = np.where(found, rank, 0), np.zeros(len(low), dtype=np.int64)
        for bit, before in zip(range(self.bits - 1, -1, -1), self.levels, strict=True):
            zeros = before[low], before[high]
            one = rank >= zeros[1] - zeros[0]
            rank = np.where(one, rank - zeros[1] + zeros[0], rank)
            result += one.astype(np.int64) << bit
            low = np.where(one, before[-1] + low - zeros[0], zeros[0])
            high = np.where(one, before[-1] + high - zeros[1], zeros[1])
        return np.where(found, result, -1)


def suffix_order(names: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Suffix array by doubling, and the interval in it of every block that occurs again.

    Blocks start at multiples of their length, a power of two from ``SMALLEST_BLOCK`` to ``longest``; the
    list holds, for each length, their positions and the first and last place of their occurrences.
    Suffixes that share no ``SMALLEST_BLOCK`` names with another one can't begin such a block and are
    left out.
    """
    total = len(names)
    _, kind, count = np.unique(names, return_inverse=True, return_counts=True)
    order, size = np.argsort(kind, kind="stable"), count[kind]
    first = (np.cumsum(count) - count)[kind]  # place at which the suffixes that begin alike begin
    open_, length = np.flatnonzero(size > 1), 1
    left_in, blocks = np.zeros(total, dtype=bool), []
    while len(open_) and length <= longest:
        if length == SMALLEST_BLOCK:
            repeated = np.zeros(total, dtype=bool)
            repeated[open_] = True
            left_in = repeated[order]
        if length >= SMALLEST_BLOCK:
            at = open_[open_ % length == 0]
            blocks.append((at, first[at], first[at] + size[at]))
        behind = open_ + length
        after = np.where(behind < total, first[np.minimum(behind, total - 1)] + 1, 0)
        key = first[open_] * (total + 1) + after
        turn = np.argsort(key)
        open_, key = open_[turn], key[turn]
        group = first[open_]
        place = group + np.arange(len(group)) - np.searchsorted(group, group)
        order[place] = open_
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(begin, len(key)))
        first[open_], size[open_] = np.repeat(place[begin], count), np.repeat(count, count)
        open_, length = open_[size[open_] > 1], 2 * length
    place = np.concatenate([[0], np.cumsum(left_in)])
    return order[left_in], [(at, place[low], place[high]) for at, low, high in blocks]


def _common(spans: SpanHash, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """Length of the longest common extension of positions ``a`` and ``b``, at most ``most``."""
    low, high = np.zeros(len(a), dtype=np.int64), most.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = spans(a - middle, a) == spans(b - middle, b) if back else spans(a, a + middle) == spans(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(names: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in an array of names, ordered by start and period.

    ``longest`` bounds the length of a run. A run has ``LEAST_LENGTH`` names and ``LEAST_PERIODS`` periods
    or more and can't be extended.
    """
    total = len(names)
    order, blocks = suffix_order(names, max(SMALLEST_BLOCK, longest // LEAST_PERIODS))
    if not blocks:
        return order, order, order
    spans, successor = SpanHash(names), RangeSuccessor(order)

    def extent(at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretch around ``at`` in which names ``period`` apart are equal."""
        return (at - _common(spans, at, at + period, at, back=True),
                at + period + _common(spans, at, at + period, total - at - period))

    candidates = []
    for level, (at, low, high) in enumerate(blocks):
        length = SMALLEST_BLOCK << level
        if level == 0:
            near = successor(low, high, at + 1)
            found = (near > 0) & (near < at + length)
            candidates.append((at[found], near[found] - at[found]))
        one = successor(low, high, at + length)
        found = (one > 0) & (one < at + 2 * length)
        at, low, high, one = at[found], low[found], high[found], one[found]
        candidates.append((at, one - at))
        two = successor(low, high, one + 1)
        found = (two > 0) & (two < at + 2 * length)
        at, one, two = at[found], one[found], two[found]
        candidates.append((at, two - at))
        # More occurrences all lie in one stretch of period `step`; its ends must match those around `at`.
        step = two - one
        here, there = extent(at, step), extent(one, step)
        candidates += [(at, there[0] - here[0]), (at, there[1] - here[1])]
    at, period = (np.concatenate(x) for x in zip(*candidates, strict=True))
    usable = (period > 0) & (at + period < total)
    at, period = at[usable], period[usable]
    start, end = extent(at, period)
    long_enough = end - start >= np.maximum(LEAST_LENGTH, LEAST_PERIODS * period)
    found = np.unique(np.column_stack([start, end, period])[long_enough], axis=0)
    if len(found):  # a multiple of a period holds in the same stretch
        found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))]
        found = found[np.lexsort([found[:, 2], found[:, 0]])]
    return found[:, 0], found[:, 1], found[:, 2]


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most periods, compared as exact fractions; of equal ones the first."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def _collapsed(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The text's words joined by one space, without those that a run repeats."""
    found = text.encode().split()
    if runs:
        gone = np.zeros(len(found), dtype=bool)
        for start, length, period in runs:
            gone[start + period: start + length] = True
        found = [w for w, g in zip(found, gone.tolist(), strict=True) if not g]
    return b" ".join(found).decode()


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for low, high in row_groups(offsets):
            block = offsets[low: high + 1]
            tokens, first = words(data[block[0]: block[-1]], block - block[0])
            rows = high - low
            ends = np.arange(1, rows + 1, dtype=np.uint64)  # names that no word has and no two rows share
            begins = first[:-1] + np.arange(rows)
            start, end, period = find_runs(np.insert(tokens, first[1:], ends), int(np.diff(first).max()))
            row = np.searchsorted(begins, start, "right") - 1
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(rows)]
            for r, s, e, p in zip(*(x.tolist() for x in (row, start - begins[row], end - begins[row], period)), strict=True):
                runs[r].append((s, e - s, p))
            texts = batch.column(1).slice(low, rows).to_pylist()

            def structs(items: list) -> list:
                return [x and dict(zip(("start", "length", "period"), x, strict=True)) for x in items]

            yield pa.record_batch([
                batch.column(0).slice(low, rows), pa.array([structs(r) for r in runs], pa.list_(run)),
                pa.array(structs([_strongest(r) for r in runs]), run),
                pa.array([_collapsed(t or "", r) for t, r in zip(texts, runs, strict=True)], pa.string())],
                names=["id", "runs", "strongest", "collapsed_text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find words that repeat back to back in each text and keep each run's first period.

    Words are runs of characters other than space and 0x09-0x0D, compared as they are and numbered from 0. A
    run is a stretch of at least 24 words and three periods, with its smallest period, that can't be
    extended; runs may overlap. Returns one row per input row: the id column, ``runs`` (array of ``start,
    length, period``, by start and period), ``strongest`` (the run with most periods; of equal ones the
    first; null without runs) and ``collapsed_text`` (words joined by one space, without those that a run
    holds after its first period). Null and empty texts have no runs and an empty text. Other columns are
    not read, and nothing is shuffled. A task holds a text's words about 30 times over as numbers.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    run = "struct<start: long, length: long, period: long>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _found, f"id {kind}, runs array<{run}>, strongest {run}, collapsed_text string").withColumnRenamed("id", id_col)
