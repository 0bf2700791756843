"""Ledger revenue per original merchant: software run rate and revenue phases.

Both reports read monthly ledger rows that name a MID, map the MID to its
original merchant, and keep merchants of recent activation cohorts. The
per-merchant measures are conditional aggregates in a single group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.functions import cond_sum, in_list, month_of, try_ratio

SUM_TYPE = "decimal(28,2)"
TOTAL_TYPE = "decimal(38,2)"
REVENUE_L1 = ("Revenue", "Cost Of Revenue")

# Revenue phase measures: (output column, pnl_l3 value).
PHASED_LINES = (
    ("hardware_revenue", "Hardware Revenue"),
    ("hardware_cost", "Hardware Cost Of Revenue"),
    ("shipping_revenue", "Shipping Revenue"),
)
UNPHASED_LINES = (
    ("shipping_cost", "Shipping Cost Of Revenue"),
    ("refunds", "Other Non-Recurring Revenue"),
    ("services_revenue", "Services Revenue"),
)
PHASE_COLUMNS = (
    "original_merchant_id", "first_full_month",
    *[f"activation_{c}" for c, _ in PHASED_LINES], *[f"replacement_{c}" for c, _ in PHASED_LINES],
    *[c for c, _ in UNPHASED_LINES], "total_amount",
)


def merchant_revenue_rows(monthly: DataFrame, merchant_ids: DataFrame, lifecycle: DataFrame,
                          cfg: Config) -> DataFrame:
    """Monthly revenue and cost-of-revenue rows of recent cohorts, with their original merchant.

    Merchants are joined by shuffle: their files look small enough to broadcast long before their rows are.
    """
    rows = monthly.where(F.col("merchant_id").isNotNull() & (F.col("period") >= F.lit(cfg.report_start))
                         & in_list("pnl_l1", REVENUE_L1))
    mids = merchant_ids.where(F.col("original_merchant_id").isNotNull()).select(
        "merchant_id", "original_merchant_id").hint("merge")
    cohort = lifecycle.where(F.col("activation_month") >= F.lit(cfg.revenue_cohort_start)).select(
        "original_merchant_id", "first_full_month").hint("merge")
    return rows.join(mids, "merchant_id", "inner").join(cohort, "original_merchant_id", "inner")


def merchant_software_run_rate(rows: DataFrame, cfg: Config) -> DataFrame:
    """Monthly software revenue estimate around activation and its implied cost."""
    software = F.col("pnl_l3") == "Software Revenue"
    period, first = F.col("period"), F.col("first_full_month")
    prior = (software & (F.col("amount") < 0)
             & period.between(F.add_months(first, -3), F.add_months(first, -1)))
    per_merchant = rows.groupBy("original_merchant_id", "first_full_month").agg(
        F.coalesce(cond_sum(software & (period == first), F.col("amount")), F.lit(0))
        .cast("double").alias("first_month_software_revenue"),
        # an exact decimal sum, so the result does not depend on row order; divided at full precision
        F.try_divide(F.sum(F.when(prior, F.col("amount"))).cast("double"), F.count(F.when(prior, F.col("amount"))))
        .alias("avg_prior_software_revenue"))
    first_value, avg_value = F.col("first_month_software_revenue"), F.col("avg_prior_software_revenue")
    estimate = F.when((first_value == 0) | (avg_value < first_value), avg_value).otherwise(first_value)
    return (per_merchant.withColumn("software_revenue_estimate", estimate)
            .withColumn("software_cost_estimate", F.col("software_revenue_estimate") * F.lit(-cfg.software_cost_ratio)))


def merchant_revenue_phases(rows: DataFrame) -> DataFrame:
    """Hardware and shipping by activation and replacement phase, plus refunds, services and total."""
    l3, period, first = F.col("pnl_l3"), F.col("period"), F.col("first_full_month")
    zero = F.lit(0).cast(SUM_TYPE)

    def total(condition: F.Column, name: str) -> F.Column:
        return F.coalesce(cond_sum(condition, F.col("amount")).cast(SUM_TYPE), zero).alias(name)

    aggs = [total((l3 == line) & (period <= first), f"activation_{name}") for name, line in PHASED_LINES]
    aggs += [total((l3 == line) & (period > first), f"replacement_{name}") for name, line in PHASED_LINES]
    aggs += [total(l3 == line, name) for name, line in UNPHASED_LINES]
    aggs.append(F.coalesce(F.sum("amount").cast(SUM_TYPE), zero).alias("total_amount"))
    return rows.groupBy("original_merchant_id", "first_full_month").agg(*aggs).select(*PHASE_COLUMNS)


def merchant_monthly_margin(lines: DataFrame, merchant_ids: DataFrame, compensation: DataFrame) -> DataFrame:
    """Revenue, cost of revenue and agent pay per original merchant and month, with the margin to date.

    ``lines`` are ledger rows of any grain. They are summed per merchant id before its original merchant
    is looked up, then meet the pay in one grouping, so a month may have either side or both. Pay that
    names no merchant has rows of its own, with a NULL merchant.
    """
    entries = (lines.where(in_list("pnl_l1", REVENUE_L1) & F.col("merchant_id").isNotNull())
               .groupBy("merchant_id", F.col("period").alias("month"), F.col("pnl_l1").alias("kind"))
               .agg(F.sum("amount").cast(TOTAL_TYPE).alias("amount")))
    mids = merchant_ids.where(F.col("original_merchant_id").isNotNull()).select("merchant_id", "original_merchant_id")
    is_residual = F.coalesce(F.col("type") == "residual", F.lit(False))
    pay = compensation.select("original_merchant_id", month_of(F.col("accrual_at")).alias("month"),
                              F.when(is_residual, "residual").otherwise("other").alias("kind"),
                              F.col("amount").cast(TOTAL_TYPE).alias("amount"))
    booked = entries.join(mids, "merchant_id").select("original_merchant_id", "month", "kind", "amount")

    def total(kind: str, sign: int = 1) -> F.Column:
        return F.coalesce(sign * cond_sum(F.col("kind") == kind, F.col("amount")), F.lit(0)).cast(TOTAL_TYPE)

    monthly = booked.unionByName(pay).groupBy("original_merchant_id", "month").agg(
        total("Revenue", -1).alias("revenue"), total("Cost Of Revenue").alias("cost_of_revenue"),
        total("residual").alias("residual_pay"), total("other").alias("other_pay"))
    margin = F.col("revenue") - F.col("cost_of_revenue") - F.col("residual_pay") - F.col("other_pay")
    to_date = Window.partitionBy("original_merchant_id").orderBy("month")
    return monthly.withColumn("margin", margin.cast(TOTAL_TYPE)).withColumn(
        "margin_to_date", F.sum("margin").over(to_date).cast(TOTAL_TYPE))


def revenue_movement_monthly(rollforward: DataFrame) -> DataFrame:
    """Recurring revenue per month, split by how each merchant's revenue changed since the month before.

    A merchant only matters in months in which it has revenue and in the month after. So each month with
    revenue gives a row for itself and, where the next month has none, one for the loss; no merchant is
    spread over all months.
    """
    zero = F.lit(0).cast(TOTAL_TYPE)
    rows = rollforward.where(F.col("lookback_period") == "Month").distinct().select(
        "original_merchant_id", month_of(F.col("month")).alias("month"),
        (F.coalesce("processing_revenue", F.lit(0)) + F.coalesce("software_revenue", F.lit(0))).alias("revenue"))
    monthly = rows.groupBy("original_merchant_id", "month").agg(F.sum("revenue").cast(TOTAL_TYPE).alias("now"))

    life = Window.partitionBy("original_merchant_id").orderBy("month")
    following = F.add_months("month", 1)
    active = monthly.where("now <> 0").withColumns({
        "_last": F.lag("month").over(life), "_revenue": F.lag("now").over(life), "_next": F.lead("month").over(life)})
    before = F.when(F.add_months("_last", 1) == F.col("month"), F.col("_revenue")).otherwise(zero)
    own = F.struct("month", before.alias("before"), "now", F.col("_last").isNull().alias("first"))
    loss = F.struct(following.alias("month"), F.col("now").alias("before"), zero.alias("now"), F.lit(False).alias("first"))
    is_lost = F.coalesce(F.col("_next") != following, F.lit(True))
    changes = active.select(F.inline(F.when(is_lost, F.array(own, loss)).otherwise(F.array(own))))

    p, r = F.col("before"), F.col("now")
    groups = {"new": (p == 0) & F.col("first"), "returned": (p == 0) & ~F.col("first"),
              "expansion": (p != 0) & (r != 0) & (r > p), "contraction": (p != 0) & (r != 0) & (r < p), "lost": r == 0}
    sums = changes.groupBy("month").agg(
        F.sum(p).alias("opening_revenue"), F.sum(r).alias("closing_revenue"),
        *[cond_sum(condition, r - p).alias(f"{name}_revenue") for name, condition in groups.items()],
        *[F.count_if(groups[name]).alias(f"{name}_count") for name in ("new", "lost")])
    months = rows.agg(F.min("month").alias("low"), F.max("month").alias("high")).select(
        F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    amounts = [f"{name}_revenue" for name in ("opening", *groups, "closing")]
    kept = sum(F.col(f"{name}_revenue") for name in ("opening", "expansion", "contraction", "lost"))
    return (months.join(sums, "month", "left")
            .select("month", *[F.coalesce(c, F.lit(0)).cast(TOTAL_TYPE).alias(c) for c in amounts],
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_count", "lost_count")])
            .withColumn("retention", F.when(F.col("opening_revenue") > 0, try_ratio(kept, F.col("opening_revenue")))))
