"""Generated dimensions: the closed-month spine and the CAC metric catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.config import Config, add_months, month_start

# The acquisition-cost statement's 32 metrics, by index (1-based). The first
# three are counts; every other metric's unit repeats its label.
METRIC_LABELS = (
    "Services Revenue",
    "Hardware Revenue",
    "Hardware Revenue (Activated in other periods)",
    "Incremental CAC (Replacement Hardware)",
    "Shipping Revenue",
    "Shipping Revenue (Activated in other periods)",
    "Refunds Revenue",
    "Hardware Costs (Direct)",
    "Hardware Costs (Incremental Dealer)",
    "Hardware Costs (Activated in other periods)",
    "Services Costs",
    "Deployment Costs",
    "File Build Costs",
    "Implementation Costs",
    "Implementation Costs (Activated in other periods)",
    "Marketing Costs",
    "Customer Success Costs",
    "BDR Costs with Deal",
    "BDR Costs No Deal",
    "Agent Compensation (Salaries AE with Deals)",
    "Agent Compensation (Salaries & Fringe No Deals)",
    "Agent Compensation (Allocated Commissions)",
    "Agent Compensation (Direct Commissions)",
    "Agent Compensation (SPIFs)",
    "Agent Compensation (Incremental Revenue Bonus)",
    "Agent Compensation (Benefits)",
    "Agent Compensation (Mid Market)",
    "Sales Management Non Dealer Salary",
    "Sales Management Non Dealer Commission",
    "Sales Management Dealer Management",
    "Sales Management Non Dealer Non Deal Costs",
    "Incremental CAC (Timing)",
)
COUNT_METRICS = (1, 2, 3)


def spine_months(cfg: Config) -> list[dt.date]:
    """Closed months: from the report start's month up to two months before as_of's."""
    cutoff = add_months(cfg.as_of, -1)
    if cfg.report_start >= cutoff:
        return []
    months, current = [], month_start(cfg.report_start)
    while current < cutoff:
        months.append(current)
        current = add_months(current, 1)
    return months


def month_spine(spark: SparkSession, cfg: Config) -> DataFrame:
    """One row per closed month (``base_month``).

    Its size is bounded by the calendar, not by the data, so joins against it
    broadcast it.
    """
    first = month_start(cfg.report_start)
    count = len(spine_months(cfg))
    return spark.range(count).select(
        F.add_months(F.lit(first), F.col("id").cast("int")).alias("base_month"))


def metric_catalog(spark: SparkSession) -> DataFrame:
    """The 32 statement metrics: index, label and unit."""
    labels = F.array(*[F.lit(label) for label in METRIC_LABELS])
    index = (F.col("id") + 1).cast("int")
    return spark.range(len(METRIC_LABELS)).select(
        index.alias("metric_index"),
        F.element_at(labels, index).alias("metric_label"),
        F.when(index.isin(*COUNT_METRICS), F.lit("count"))
        .otherwise(F.element_at(labels, index)).alias("metric_unit"))
