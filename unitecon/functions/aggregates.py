"""Distributed aggregates that Spark does not offer in a skew-safe form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_of_counted(value: str) -> F.Column:
    """Aggregate that reads a group's exact median off rows prepared by ``with_middle``."""
    low, high = (F.max(F.when(F.col(flag), F.col(value))).cast("double") for flag in ("_low", "_high"))
    return (low + high) / 2


def with_middle(counts: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """Flag, per ``group``, the distinct values at the two middle ranks as ``_low`` and ``_high``.

    ``counts`` has one row per group and distinct value with its number of
    occurrences (0 for the NULL value), so the ordered running count runs over
    distinct values only and no task gathers all values of a group.
    """
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto, total = F.sum(count).over(ordered), F.sum(count).over(Window.partitionBy(group))
    ranked = counts.withColumns({"_upto": upto, "_total": total})

    def holds(rank):
        return (F.col("_upto") - F.col(count) < rank) & (rank <= F.col("_upto"))

    return ranked.withColumns({"_low": holds(F.floor((F.col("_total") + 1) / 2)),
                               "_high": holds(F.floor(F.col("_total") / 2) + 1)}).drop("_upto", "_total")


def exact_median_by(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for an even count).

    Values are first counted per (group, value) with a map-side partial
    aggregate. Returns one row per group that has a non-NULL value.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")))
    return with_middle(counts, group, value, "_n").groupBy(group).agg(median_of_counted(value).alias(alias))
