"""Intermediate tables in the shared folder, and connected components of links between records."""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.session import remove_at_exit, remove_now, shared_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows with whole texts that go to Python at once. A task holds each batch several times over.
TEXTS = 1000


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def shuffles_freed(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Have Spark delete the shuffle files of what runs inside as soon as it ends, not when the driver next collects garbage."""
    return _setting(spark, FREE_SHUFFLES, "true")


def small_batches(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Have Spark hand at most ``TEXTS`` rows at once to the Python functions of what runs inside."""
    rows = int(spark.conf.get(BATCH_ROWS))
    return _setting(spark, BATCH_ROWS, str(min(rows, TEXTS) if rows > 0 else TEXTS))


class Scratch:
    """Tables that one computation writes to the shared folder to cut their lineage."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = os.path.join(shared_dir(spark), "materialized", uuid.uuid4().hex)
        self.tables = 0

    def save(self, df: DataFrame, texts: bool = False) -> DataFrame:
        """Write ``df`` and read it back. What is never cleared goes when the application ends.

        ``texts`` tells that Python functions get whole texts on the way; they then come in small batches.
        """
        self.tables += 1
        path = os.path.join(self.folder, str(self.tables))
        with shuffles_freed(self.spark), small_batches(self.spark) if texts else contextlib.nullcontext():
            df.write.parquet(path)
        if self.tables == 1:
            remove_at_exit(self.spark, self.folder)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove all tables; nothing that is still to run may read them."""
        if self.tables:
            remove_now(self.spark, self.folder)


def saved(df: DataFrame, texts: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder, to stay until the application ends, and cut its lineage there."""
    return Scratch(df.sparkSession).save(df, texts)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has long columns ``a`` and ``b``; rows with nulls and self-links are ignored. Returns
    ``id, component`` for every id with a link. Alternates two steps until nothing changes: every
    id's larger neighbours, then its smaller ones, are linked to the smallest id around it. Long
    chains shrink by a constant factor each time, and the number of links never grows. Each step is
    one grouped minimum, combined before the shuffle, and one join, so an id with very many links
    is split over tasks. Each round's links are removed once the next ones are written.
    """
    current = Scratch(links.sparkSession)
    edges = current.save(_distinct(links.where("a is not null and b is not null")))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"),
                                                                              F.col("m").alias("b")))).alias("e"))
        following = Scratch(links.sparkSession)
        edges = following.save(_distinct(small.select("e.*")))
        current.clear()
        current, digest = following, _digest(edges)
        if digest == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = digest


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
