"""Source-level jobs: typed scan with row counts, and data-quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.sources.loader import Sources, check_files
from unitecon.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS

# Reference checks: (table, column, target table, target column, check name).
REFERENCE_CHECKS = (
    ("merchant_ids", "original_merchant_id", "orig_merchants", "original_merchant_id", "orphan_original_merchant"),
    ("gl_lines", "account_department_id", "pnl_account_departments", "account_department_id",
     "orphan_account_department"),
    ("orig_merchants", "agent_id", "agent_days", "agent_id", "orphan_agent"),
    ("residual_payments", "merchant_id", "merchant_ids", "merchant_id", "orphan_merchant"),
    ("erp_transactions", "created_from_id", "erp_transactions", "transaction_id", "orphan_origin"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def source_scan(src: Sources) -> DataFrame:
    """One row per source: rows read (repeats included) and declared column count.

    Loading every table first validates all twelve schemas; a missing or
    mistyped column raises before any row is counted.
    """
    tables = {name: src.table(name) for name in SOURCE_NAMES}
    for name in SOURCE_NAMES:
        check_files(src.spark, src.source_dir, name)
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(SOURCE_SCHEMAS[name].fields)).alias("column_count"))
        for name, df in tables.items()])


def _check(table: str, check: str, violating: DataFrame) -> DataFrame:
    return violating.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                            F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint").alias("violating_rows"))


def source_quality_checks(src: Sources) -> DataFrame:
    """Null keys, repeated keys, repeated rows and dangling references per source."""
    frames = []
    for name in SOURCE_NAMES:
        df = src.table(name)
        key = df.columns[0]
        frames.append(_check(name, "null_first_column",
                             df.agg(F.count_if(F.col(key).isNull()).alias("violating_rows"))))
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                    .agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("violating_rows")))
        frames.append(_check(name, "repeated_first_column", repeated))
        # rows minus distinct rows = sum over groups of identical rows of (size - 1)
        copies = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                  .agg(F.sum(F.col("_n") - 1).alias("violating_rows")))
        frames.append(_check(name, "repeated_row", copies))
    for table, column, target, target_column, check in REFERENCE_CHECKS:
        values = src.table(table).where(F.col(column).isNotNull()).select(F.col(column).alias("_value"))
        targets = src.table(target).select(F.col(target_column).alias("_value")).distinct()
        orphans = values.join(targets, "_value", "left_anti").agg(F.count(F.lit(1)).alias("violating_rows"))
        frames.append(_check(table, check, orphans))
    return _union(frames)
