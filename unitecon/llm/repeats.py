"""Find every window of text that occurs more than once in a corpus, exactly.

A window is a fixed number of consecutive units (bytes or words) of one document. Hashing every
window of a corpus would shuffle many times its size, so windows are handled in groups:

1. Every window picks an anchor inside itself by its own content alone, so equal windows pick the
   same anchor. Neighbouring windows mostly share theirs, and make one *piece*.
2. Pieces whose anchor text occurs nowhere else hold no repeated window and are dropped.
3. Pieces that occur twice as a whole hold repeated windows only.
4. Where pieces with the same anchor differ, one piece of each content is resolved window by window.

Every step is a grouped aggregation with partial sums or a plain equi-join, so a passage that a
large share of documents contain is split over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import BLOCK, SpanHash, byte_values, mixed, row_groups, signed, text_bytes
from unitecon.llm.graph import saved

_LOW = np.uint64(BLOCK - 1)


@dataclass(frozen=True)
class Windows:
    """How documents are cut into windows and where in a window its anchor may lie.

    ``units`` turns a block of text into one 64-bit value (or byte) per unit and each row's first
    unit. ``priority`` gives each unit's rank as an anchor, lowest first. The anchor lies
    ``first`` to ``last`` units into the window; ``before`` and ``after`` units around it are
    its text, which must lie in the window too.
    """

    length: int
    units: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    priority: Callable[[np.ndarray], np.ndarray]
    first: int
    last: int
    before: int
    after: int

    def __post_init__(self):
        if self.before > self.first or self.last + self.after > self.length or self.first > self.last:
            raise ValueError("an anchor and its text must lie inside every window")


def anchored_pieces(how: Windows, units: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of window starts with one anchor: first start, number of starts, anchor and content hash."""
    total, reach = len(units), how.last - how.first + 1
    for low in range(0, max(0, total - how.length + 1), BLOCK - how.length + 1):
        part = units[low: low + BLOCK]
        values = byte_values()[part] if part.dtype == np.uint8 else part
        rank = (how.priority(values) & ~_LOW) | np.arange(len(part), dtype=np.uint64)
        width = 1  # rank[i] becomes the least of `width` ranks from i on
        while width < reach:
            step = min(width, reach - width)
            rank = np.minimum(rank[:-step], rank[step:])
            width += step
        starts = len(part) - how.length + 1
        anchor = (rank[how.first: how.first + starts] & _LOW).astype(np.int64)
        # Windows that would run over the end of their row do not exist.
        edges = rows[(rows > low) & (rows < low + len(part))] - low
        crossing = np.zeros(len(part) + 1, dtype=np.int32)
        np.add.at(crossing, np.maximum(edges - how.length + 1, 0), 1)
        np.add.at(crossing, edges, -1)
        exists = np.cumsum(crossing)[:starts] == 0
        changes = np.ones(starts, dtype=bool)
        changes[1:] = (anchor[1:] != anchor[:-1]) | (exists[1:] != exists[:-1])
        begin = np.flatnonzero(changes)
        count = np.diff(np.append(begin, starts))
        begin, count = begin[exists[begin]], count[exists[begin]]
        if len(begin):
            spans, at = SpanHash(values), anchor[begin]
            yield (begin + low, count, spans(at - how.before, at + how.after),
                   spans(begin, begin + count - 1 + how.length))


def _blocks(column: pa.Array, how: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, last in row_groups(offsets):
        block = offsets[first: last + 1]
        units, rows = how.units(data[block[0]: block[-1]], block - block[0])
        yield first, units, rows


def _pieces(how: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, units, rows in _blocks(batch.column(1), how):
                for begin, count, anchor, content in anchored_pieces(how, units, rows):
                    row = np.searchsorted(rows, begin, "right") - 1
                    yield pa.record_batch([signed(anchor), signed(content), pa.array(keys[first + row]),
                                           pa.array(begin - rows[row]), pa.array(count.astype(np.int32))],
                                          names=["anchor", "content", "key", "start", "n"])
    return run


def _windows(how: Windows):
    """Two hashes of every window in the listed pieces of a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            listed = batch.column(2)
            for first, units, rows in _blocks(batch.column(1), how):
                values = byte_values()[units] if units.dtype == np.uint8 else units
                one, two = SpanHash(values), SpanHash(mixed(values + np.uint64(1)), 1)
                for row in range(len(rows) - 1):
                    pieces = listed[first + row].values
                    start, n, known = (pieces.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                    if not len(at):
                        continue
                    here = at + rows[row]
                    yield pa.record_batch([signed(one(here, here + how.length)), signed(two(here, here + how.length)),
                                           pa.array(np.full(len(at), keys[first + row])), pa.array(at),
                                           pa.array(np.repeat(known, n))],
                                          names=["h1", "h2", "key", "start", "known"])
    return run


def repeated_spans(texts: DataFrame, how: Windows, resolve: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Spans covered by windows whose content also starts anywhere else.

    ``texts`` has ``key`` (long, one value per document) and ``text``. Returns ``key, spans``, the
    latter an unordered array of ``start, end`` in units that may overlap; documents without a
    repeated window have no row. ``resolve`` finds the repeated windows of open pieces (those whose
    anchor has several contents); by default each window is counted.
    """
    resolve = resolve or by_window
    all_pieces = texts.mapInArrow(_pieces(how), "anchor long, content long, key long, start long, n int")
    shared = all_pieces.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    pieces = saved(all_pieces.join(shared, "anchor"))
    contents = saved(pieces.groupBy("anchor", "content").agg(
        F.count("*").alias("c"), F.min(F.struct("key", "start", "n")).alias("one")))
    whole = pieces.join(contents.where("c > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "key", "start", (F.col("start") + F.col("n") - 1 + how.length).alias("end"))
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_pieces = contents.join(kinds, "anchor").select(
        "one.*", "anchor", "kinds", (F.col("c") > 1).alias("known"))
    return whole.union(resolve(texts, open_pieces, how)).groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))


def with_text(texts: DataFrame, open_pieces: DataFrame) -> DataFrame:
    """``key, text, pieces`` of the documents that hold open pieces."""
    listed = open_pieces.groupBy("key").agg(
        F.collect_list(F.struct("start", "n", "known", "anchor")).alias("pieces"))
    return texts.join(listed, "key").select("key", "text", "pieces")


def by_window(texts: DataFrame, open_pieces: DataFrame, how: Windows) -> DataFrame:
    """Resolve open pieces by counting every window's 128-bit hash over the whole corpus."""
    windows = saved(with_text(texts, open_pieces).mapInArrow(
        _windows(how), "h1 long, h2 long, key long, start long, known boolean"))
    again = windows.groupBy("h1", "h2").agg(F.count("*").alias("c")).where("c > 1").select("h1", "h2")
    return windows.where("not known").join(again, ["h1", "h2"]).select(
        "key", "start", (F.col("start") + how.length).alias("end"))


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as sorted, disjoint spans that do not touch."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > reach[:-1]
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]
