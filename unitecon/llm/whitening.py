"""Whiten embedding vectors with a covariance recovered from variances alone.

Entries become whole numbers, so every sum is exact whatever the number of vectors or their order. By
polarisation, the covariance of two dimensions is half of what the variance of their sum exceeds the two
variances by. Tasks therefore only add up squares: one sum per dimension and one per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
SHIFT = 1_000_000
# Entries whose whole number would have more bits count as not finite; sums of squares then fit a decimal.
BITS = 40
ROWS = 4096


def _usable(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers of the vectors of ``size`` usable entries, and the rows they stand in."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    full = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(full)).flatten().cast(pa.float64())
    values = entries.to_numpy(zero_copy_only=False).reshape(len(full), size)
    scaled = np.floor(values * SCALE)
    good = (np.abs(scaled) < 2.0**BITS).all(axis=1)  # false for nulls, which read as NaN, and infinities
    return scaled[good].astype(np.int64) + SHIFT, full[good]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            values, rows = _usable(part.column(part.num_columns - 1), size)
            if len(rows):
                yield part.column(0).take(pa.array(rows)), values


def _totals(parts: DataFrame) -> dict[tuple[int, int], int]:
    """Exact sums by place, one row per dimension or pair of dimensions."""
    rows = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    return {(r.i, r.j): int(r.total) for r in rows}


def _sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of usable vectors and the sum of each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=object)
        for _, values in _blocks(batches, size):
            total += np.append(values.sum(axis=0), len(values)).astype(object)
        yield _placed([(i, i) for i in range(size + 1)], total)

    total = _totals(vectors.mapInArrow(run, "i int, j int, total decimal(38,0)"))
    return total.get((size, size), 0), [total.get((i, i), 0) for i in range(size)]


def _placed(places: list[tuple[int, int]], totals: np.ndarray) -> pa.RecordBatch:
    i, j = zip(*places, strict=True)
    return pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                            pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], names=["i", "j", "total"])


def covariance(vectors: DataFrame, size: int, count: int, sums: list[int]) -> np.ndarray:
    """Covariance of all usable vectors, each entry rounded once from its exact value.

    Values are centred at the whole part of their mean before squaring; what the fraction adds to the
    sums of squares is known exactly and taken off.
    """
    centre = np.array([s // count for s in sums], dtype=np.int64)
    places = [(i, j) for i in range(size) for j in range(i, size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places), dtype=object)
        for _, values in _blocks(batches, size):
            off = values - centre
            if np.abs(off).max() >= 1 << 24:  # squares of pair sums times ROWS would not fit 64 bits
                off = off.astype(object)
            squares = []
            for i in range(size):
                pair = off[:, i:] + off[:, i: i + 1]
                pair[:, 0] = off[:, i]
                squares.append((pair * pair).sum(axis=0))
            total += np.concatenate(squares).astype(object)
        yield _placed(places, total)

    squares = _totals(vectors.mapInArrow(run, "i int, j int, total decimal(38,0)"))
    rest = [s - count * int(c) for s, c in zip(sums, centre, strict=True)]

    def variance(i: int, j: int) -> int:
        """``count**2`` times the variance of a dimension, or of the sum of two."""
        return count * squares[i, j] - (rest[i] if i == j else rest[i] + rest[j]) ** 2

    result = np.empty((size, size))
    own = [variance(i, i) for i in range(size)]
    for i, j in places:
        exact = own[i] if i == j else (variance(i, j) - own[i] - own[j]) // 2
        result[i, j] = result[j, i] = exact / count**2
    return result


@dataclass(frozen=True)
class Whitening:
    """What was learned from the vectors; all of it is bounded by the number of dimensions."""

    size: int
    count: int
    sums: list[int]
    weights: np.ndarray  # one column per component, already divided by its standard deviation
    explained: list[float]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Learn the components of largest variance from all usable vectors.

    Vectors have as many dimensions as the longest one. Those that are null, shorter, or hold a null or
    non-finite entry are not usable. Directions without variance can't be whitened and give no component.
    """
    chosen = vectors.select(F.col(vector_col).alias("vector"))
    size = chosen.agg(F.max(F.size("vector"))).first()[0] or 0
    count, sums = _sums(chosen, size) if size > 0 else (0, [])
    if not count:
        return Whitening(max(size, 0), 0, sums, np.zeros((max(size, 0), 0)), [])
    matrix = covariance(chosen, size, count, sums)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1], directions[:, ::-1]
    known = values[:components] > max(values[0], 0.0) * size * np.finfo(float).eps
    values, directions = values[:components][known], directions[:, :components][:, known]
    return Whitening(size, count, sums, directions / np.sqrt(values), (values / np.trace(matrix)).tolist())


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project each usable vector on the fitted components, scaled to unit variance.

    Returns the id column, ``deviation`` (exact sum over dimensions of the squared difference between
    ``count`` times the entry and the dimension's sum, as a decimal) and the array ``whitened``. Rows whose
    vector is not usable are left out; repeated rows stay, and other columns are not read.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    size, count, weights = fitted.size, fitted.count, fitted.weights
    centre = np.array([s // count for s in fitted.sums] if count else [], dtype=np.int64)
    rest = np.array([s % count for s in fitted.sums] if count else [], dtype=np.int64)
    constant = sum(int(r) ** 2 for r in rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _blocks(batches, size) if count else ():
            off = values - centre
            exact = off.astype(object) if np.abs(off).max() * max(count, 1 << 29) >= 1 << 53 else off
            squares, products = (exact * exact).sum(axis=1).tolist(), (exact * rest).sum(axis=1).tolist()
            deviation = [Decimal(count * count * int(q) - 2 * count * int(p) + constant)
                         for q, p in zip(squares, products, strict=True)]
            flat = ((off - rest / count) @ weights).ravel()
            ends = np.arange(len(off) + 1, dtype=np.int32) * weights.shape[1]
            yield pa.record_batch([ids, pa.array(deviation, pa.decimal128(38, 0)),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                  names=["id", "deviation", "whitened"])

    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInArrow(
        run, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_col)


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest absolute difference between the covariance of whitened vectors and the identity."""
    if not components:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, square = 0, np.zeros(components), np.zeros((components, components))
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, components)
            count, total, square = count + len(values), total + values.sum(axis=0), square + values.T @ values
        yield pa.record_batch([pa.array([count]), pa.array([total.tolist()]), pa.array([square.ravel().tolist()])],
                              names=["n", "total", "square"])

    parts = whitened.select("whitened").mapInArrow(run, "n long, total array<double>, square array<double>")
    places = parts.select("n", F.posexplode(F.concat("total", "square")))
    rows = places.groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    means = np.array([r.total / r.n for r in rows])
    mean, square = means[:components], means[components:].reshape(components, components)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(components)).max())
