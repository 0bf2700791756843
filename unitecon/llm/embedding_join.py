"""Find vectors with high cosine similarity by a pigeonhole join over subspaces.

Unit vectors with cosine ``c`` are ``2 - 2c`` apart in squared distance, and a rotation keeps that. Cut
into ``BLOCKS`` blocks, a pair of similar vectors must be within a proportional share of that distance
in at least one block. Each block is joined on its own by range: a grid over its first coordinates sends
every vector to its own cell and the cells within reach. Pairs found in any block are verified exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.graph import components, saved

BLOCKS = 4
AXES = 2
# Vectors per tile: cells with more are split, and each tile meets all visitors of its cell.
TILE = 20_000
_SLACK = 1e-5  # rounding of single-precision blocks


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block depends on how an embedding orders its dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _to_cells(reach: float, tiles: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            keys = batch.column(0).to_numpy()
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)
            begin = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                vectors = flat[begin[own][:, None] + np.arange(size)]
                vectors /= np.abs(vectors).max(1, keepdims=True)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(int(size))
                for number, block in enumerate(np.array_split(vectors, min(BLOCKS, size), axis=1)):
                    axes = min(AXES, block.shape[1])
                    home = np.floor(block[:, :axes] / reach).astype(np.int64)
                    tile = keys[own] % tiles
                    for move in itertools.product((-1, 0, 1), repeat=axes):
                        # Of two neighbouring cells only one is visited by the other's vectors.
                        if move < (0,) * axes:
                            continue
                        edge = (home + np.maximum(move, 0)) * reach
                        gap = np.where(np.array(move) == 0, 0.0, np.abs(block[:, :axes] - np.where(
                            np.array(move) > 0, edge, home * reach)))
                        near = np.flatnonzero((gap**2).sum(1) <= reach**2 + _SLACK)
                        cell = home[near] + move
                        name = ((size * BLOCKS + number) * 4096 + cell[:, 0] + 2048) * 4096 + (
                            cell[:, 1] + 2048 if axes > 1 else 0)
                        for k in range(tiles):
                            at_home = (tile[near] == k) & (not any(move))
                            yield pa.record_batch([
                                pa.array(name * tiles + k), pa.array(keys[own][near]), pa.array(at_home),
                                pa.array(list(block[near].astype(np.float32)), pa.list_(pa.float32()))],
                                names=["cell", "key", "home", "part"])
    return run


def _within(budget: float):
    def run(table: pa.Table) -> pa.Table:
        keys, home = table.column("key").to_numpy(), table.column("home").to_numpy()
        part = np.stack(table.column("part").to_numpy())
        norms, found = (part**2).sum(1), []
        own = np.flatnonzero(home)
        for rows in np.array_split(own, max(1, len(own) * len(keys) // 10_000_000 + 1)):
            near = norms[rows, None] + norms - 2 * part[rows] @ part.T <= budget + _SLACK
            a, b = np.nonzero(near)
            a, b = keys[rows[a]], keys[b]
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b])
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pairs[0], "b": pairs[1]})
    return run


def _similar(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.stack(batch.column(i).to_numpy(zero_copy_only=False)).astype(float) if len(batch)
                          else np.zeros((0, 1)) for i in (2, 3))
            one, other = (x / np.abs(x).max(1, keepdims=True) for x in (one, other))
            cosine = (one * other).sum(1) / np.sqrt((one**2).sum(1) * (other**2).sum(1))
            keep = pa.array(cosine >= least)
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(keep)
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more and group them by reachability.

    Returns one row per input row: the id column, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the row has that id). Vectors that are
    null, zero or hold a null or non-finite component link with nothing, as do vectors of different
    lengths. Equal vectors are joined once and counted as often as they occur; repeated rows count as
    rows of their own. Other columns are not read.
    """
    vector = F.col(vector_col)
    usable = vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    distinct = saved(rows.where("vector is not null").groupBy("vector").agg(
        F.count("*").alias("n"), F.min("id").alias("least_id")).withColumn("key", F.shiftrightunsigned(F.xxhash64("vector"), 1)))
    tiles = distinct.count() // TILE + 1
    budget = 2 * (1 - least) / BLOCKS
    found = distinct.select("key", "vector").mapInArrow(
        _to_cells(budget**0.5, tiles), "cell long, key long, home boolean, part array<float>").groupBy("cell").applyInArrow(
        _within(budget), "a long, b long").distinct()
    sides = [distinct.select(F.col("key").alias(k), F.col("vector").alias(f"vector_{k}")) for k in "ab"]
    links = saved(found.join(sides[0], "a").join(sides[1], "b").where("size(vector_a) = size(vector_b)").select(
        "a", "b", "vector_a", "vector_b").mapInArrow(_similar(least), "a long, b long"))
    counts = links.union(links.select("b", "a")).join(distinct.select(F.col("key").alias("b"), "n"), "b").groupBy(
        F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    groups = components(links).withColumnRenamed("id", "key")
    placed = distinct.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = placed.join(lowest, "component").join(counts, "key", "left").select(
        "vector", "component_id", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
