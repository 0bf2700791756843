"""Mix sources of documents to target weights, with Spark's built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitecon.llm.graph import saved

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
BUCKET = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source contributes to a mix as large as all sources together.

    ``sizes`` has ``source, size``. Sources in code-point order, null last, weigh 1, 2, 3 and so on
    in turn. A source gives ``MOST_EPOCHS`` times its size at most; what exceeds that goes to the
    others by weight. So there is one level such that each source gives the smaller of its limit
    and its weight times the level: with sources ordered by limit per weight, the level follows from
    running sums. The table has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("number", F.row_number().over(turn)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1)
    ).withColumn("limit", F.col("source_size") * MOST_EPOCHS)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
             ) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level).withColumn(
        "fits", F.col("level") * F.col("weight") <= F.col("limit"))
    return levels.withColumn("level", F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).select(
        "source", "number", "n", "source_size",
        F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.lit(0.0)).cast("double").alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words of each document a mix with target weights takes.

    Documents of a source are put in a random order that depends on their content alone, and whole
    passes over the source are followed by its first documents in that order up to the exact target;
    the document at the cut gives a part. Positions come from running sums in two steps, over
    buckets of the order and inside each, so a source that holds most rows is spread over tasks.

    Returns one row per input row: the id column, ``size`` in words, ``source_size``, ``target`` of
    its source and ``taken`` (words taken, repeats counted). Texts that are null or have no words
    give 0. A null source is a source of its own. Repeated rows are separate documents.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size")).withColumn(
        "order", F.shiftrightunsigned(F.xxhash64("id", "source", "size"), 1)))
    sources = saved(source_targets(rows))
    placed = rows.join(sources, rows.source.eqNullSafe(sources.source)).select(
        "id", "size", "order", "number", "source_size", "target",
        F.floor(F.col("order") / F.lit(2.0**63) * F.ceil(F.col("n") / BUCKET)).alias("bucket"))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy("number", "bucket").agg(F.sum("size").alias("words")).select(
        "number", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("number", "bucket").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at = placed.join(buckets, ["number", "bucket"]).withColumn(
        "start", F.col("ahead") + F.sum("size").over(inside) - F.col("size"))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)).cast("long")
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - F.col("start")))
    return at.select(F.col("id").alias(id_col), "size", "source_size", "target",
                     (epochs * F.col("size") + last).cast("long").alias("taken"))
