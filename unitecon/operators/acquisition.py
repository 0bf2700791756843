"""Customer acquisition cost: cohort denominators, pool allocation, statement and summary.

Plan shape: the activated cohort (merchant grain) joins three month-grain
tables — segment denominators, acquisition pools and headcounts — whose size
is bounded by months × segments, then every cost is a column expression.
Nothing here needs a window over merchants: cohort denominators are
aggregates of the segment table, and the statement's 32 rows per merchant
come from a generator, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.functions import div0, exact_sum, try_ratio
from unitecon.functions.aggregates import median_of_counted, with_middle
from unitecon.operators.calendar import METRIC_LABELS

SEGMENT_KEYS = ("activation_month", "approved_vertical", "sales_channel", "lead_source")
MEASURES = ("approved_arr", "activated_arr", "first_full_month_gpv", "first_full_month_processing_revenue",
            "first_full_month_software_revenue")
TOTAL_TYPE = "decimal(38,2)"

# Metric index -> the value defined for it (the rest are labels only).
DEFINED_METRICS = (1, 2, 3, 4, 5, 6, 7, 18, 19)


def acquisition_cohort(dimension: DataFrame, cfg: Config) -> DataFrame:
    """Merchants activated with positive ARR since the report start."""
    return dimension.where((F.col("activated_arr") > 0)
                           & (F.col("activation_month") >= F.lit(cfg.report_start)))


def cohort_segment_stats(cohort: DataFrame) -> DataFrame:
    """Count and sums per (activation month, approved vertical, sales channel, lead source)."""
    return cohort.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("merchant_count"), *[F.sum(m).alias(m) for m in MEASURES])


def cohort_month_totals(stats: DataFrame) -> DataFrame:
    """Each segment with its month's totals and the month's BDR and referral denominators.

    The window runs over segment rows (months × a few labels), not merchants.
    """
    month = Window.partitionBy("activation_month")
    lead = F.col("lead_source")
    bdr, referral = lead == "BDR", lead == "Merchant Referral"
    month_bdr_count = F.sum(F.when(bdr, F.col("merchant_count")).otherwise(0)).over(month)
    month_bdr_arr = F.sum(F.when(bdr, F.col("activated_arr")).otherwise(0)).over(month)
    month_referrals = F.sum(F.when(referral, F.col("merchant_count")).otherwise(0)).over(month)
    return stats.select(
        *SEGMENT_KEYS,
        F.sum("merchant_count").over(month).alias("month_merchant_count"),
        *[F.sum(m).over(month).cast(TOTAL_TYPE).alias(f"month_{m}") for m in MEASURES],
        F.when(bdr, month_bdr_count).otherwise(0).cast("bigint").alias("month_bdr_merchant_count"),
        F.when(bdr, month_bdr_arr).otherwise(0).cast(TOTAL_TYPE).alias("month_bdr_activated_arr"),
        F.when(referral, month_referrals).otherwise(0).cast("bigint").alias("month_referral_count"))


def allocated_cohort(cohort: DataFrame, totals: DataFrame, pools: DataFrame, headcount: DataFrame,
                     productive: DataFrame) -> DataFrame:
    """Cohort merchants with every allocated acquisition cost (merchant grain).

    Spreads the BDR pools equally over the month's BDR merchants (productive,
    non-productive and bonus parts), the BDR bonus pool alternatively by ARR
    share, and the referral pool equally over referred merchants.
    """
    denominators = totals.select(*SEGMENT_KEYS, "month_bdr_merchant_count", "month_bdr_activated_arr",
                                 "month_referral_count")
    month_pools = pools.select(F.col("period").alias("_pool_month"), "bdr_non_commission_pool",
                               "bdr_bonus_pool", "referral_pool")
    heads = (headcount.select("base_month", "bdr_headcount")
             .join(productive.select("base_month", "bdr_productive"), "base_month")
             .withColumnRenamed("base_month", "_head_month"))
    rows = (cohort.select(*SEGMENT_KEYS, "original_merchant_id", "activated_arr")
            .join(F.broadcast(denominators), list(SEGMENT_KEYS), "left")
            .join(F.broadcast(month_pools), F.col("activation_month") == F.col("_pool_month"), "left")
            .join(F.broadcast(heads), F.col("activation_month") == F.col("_head_month"), "left"))
    is_bdr = F.col("lead_source") == "BDR"
    is_referral = F.col("lead_source") == "Merchant Referral"
    heads_h, heads_p = F.col("bdr_headcount"), F.col("bdr_productive")
    share = div0(F.when(is_bdr, F.lit(1)).otherwise(F.lit(0)), F.col("month_bdr_merchant_count"))
    return (rows.withColumns({
        "bdr_merchant_count": F.col("month_bdr_merchant_count"),
        "productive_pct": F.when(is_bdr, div0(heads_p, heads_h)),
        "non_productive_pct": F.when(is_bdr, div0(heads_h - heads_p, heads_h)),
        "_share": share,
    }).withColumns({
        "productive_cost": F.col("_share") * F.col("bdr_non_commission_pool") * F.col("productive_pct"),
        "non_productive_cost": F.col("_share") * F.col("bdr_non_commission_pool") * F.col("non_productive_pct"),
        "bonus_cost": F.col("_share") * F.col("bdr_bonus_pool"),
        "bonus_cost_by_arr": div0(F.when(is_bdr, F.col("activated_arr")).otherwise(F.lit(0)),
                                  F.col("month_bdr_activated_arr")) * F.col("bdr_bonus_pool"),
        "referral_count": F.col("month_referral_count"),
        "referral_cost": div0(F.when(is_referral, F.lit(1)).otherwise(F.lit(0)),
                              F.col("month_referral_count")) * F.col("referral_pool"),
    }).withColumn("deal_cost", F.col("productive_cost") + F.col("non_productive_cost") + F.col("bonus_cost"))
        .drop("_share", "_pool_month", "_head_month"))


def bdr_cost_allocation(allocated: DataFrame) -> DataFrame:
    return allocated.select("original_merchant_id", "activation_month", "lead_source", "bdr_merchant_count",
                            "productive_pct", "non_productive_pct", "productive_cost",
                            "non_productive_cost", "bonus_cost", "deal_cost")


def bdr_bonus_by_arr(allocated: DataFrame) -> DataFrame:
    return allocated.select("original_merchant_id", "activation_month", "activated_arr", "bonus_cost_by_arr")


def referral_cost_allocation(allocated: DataFrame) -> DataFrame:
    return allocated.select("original_merchant_id", "activation_month", "lead_source", "referral_count",
                            "referral_cost")


def allocation_reconciliation(allocated: DataFrame, cohort: DataFrame | None = None) -> DataFrame:
    """BDR denominators recomputed from merchant rows, minus the ones the allocation used.

    With ``cohort``, the merchants that were allocated, the recount reads them
    and need not repeat the allocation's joins.
    """
    is_bdr = F.col("lead_source") == "BDR"
    recount = ((cohort or allocated).groupBy(F.col("activation_month").alias("_month"))
               .agg(F.sum(F.when(is_bdr, F.lit(1)).otherwise(F.lit(0))).alias("_recount"),
                    F.sum(F.when(is_bdr, F.col("activated_arr")).otherwise(F.lit(0))).alias("_rearr")))
    rows = allocated.join(F.broadcast(recount), F.col("activation_month") == F.col("_month"), "left")
    arr_check = (F.col("_rearr") - F.col("month_bdr_activated_arr")).cast(TOTAL_TYPE)
    return rows.select(
        "original_merchant_id", "activation_month", "lead_source",
        (F.col("_recount") - F.col("bdr_merchant_count")).cast("bigint").alias("bdr_count_check"),
        arr_check.alias("bdr_arr_check"), "deal_cost",
        F.coalesce((arr_check != 0) & (F.col("deal_cost") != 0), F.lit(False)).alias("flagged"))


def merchant_cac_statement(allocated: DataFrame, phases: DataFrame) -> DataFrame:
    """Long-format statement: 32 metric rows per cohort merchant, values where defined."""
    revenue = phases.select("original_merchant_id", "services_revenue", "activation_hardware_revenue",
                            "replacement_hardware_revenue", "activation_shipping_revenue", "refunds")
    labels = F.array(*[F.lit(label) for label in METRIC_LABELS])
    rows = (allocated.select("original_merchant_id", "activation_month", "bonus_cost", "productive_cost",
                             "non_productive_cost")
            .join(revenue, "original_merchant_id", "left")
            .withColumn("metric_index", F.explode(F.sequence(F.lit(1), F.lit(len(METRIC_LABELS))))))
    index = F.col("metric_index")

    def money(name: str) -> F.Column:
        return F.col(name).cast("double")

    value = (F.when(index == 1, money("services_revenue"))
             .when(index == 2, money("activation_hardware_revenue"))
             .when(index.isin(3, 6), F.lit(0.0))
             .when(index == 4, money("replacement_hardware_revenue"))
             .when(index == 5, money("activation_shipping_revenue"))
             .when(index == 7, money("refunds"))
             .when(index == 18, F.col("bonus_cost") + F.col("productive_cost"))
             .when(index == 19, F.col("non_productive_cost")))
    return rows.select("original_merchant_id", "activation_month", index.cast("int").alias("metric_index"),
                       F.element_at(labels, index).alias("metric_label"), value.alias("metric_value"),
                       index.isin(*DEFINED_METRICS).alias("is_defined"))


def _monthly_summary(rows: DataFrame, median: F.Column) -> DataFrame:
    """``rows`` are merchants, or merchants summed by deal cost; the sums are exact either way."""
    return rows.groupBy("activation_month").agg(
        exact_sum(F.col("referral_cost")).alias("referral_cost_total"),
        F.max("deal_cost").alias("deal_cost_max"),
        median.alias("deal_cost_median"),
        F.min("deal_cost").alias("deal_cost_min"),
        exact_sum(F.col("deal_cost_sum")).alias("deal_cost_total"),
        exact_sum(F.col("bonus_cost")).alias("bonus_cost_total"),
        exact_sum(F.col("non_productive_cost")).alias("non_productive_cost_total"),
    ).orderBy(F.col("activation_month").desc())


def cac_monthly_summary(allocated: DataFrame) -> DataFrame:
    """Per activation month: BDR deal-cost distribution (exact median) and cost totals, newest first."""

    def total(name: str) -> F.Column:
        return F.sum(F.col(name).cast("decimal(38,12)"))

    by_cost = allocated.groupBy("activation_month", "deal_cost").agg(
        F.count("deal_cost").alias("merchants"), total("deal_cost").alias("deal_cost_sum"),
        *[total(name).alias(name) for name in ("referral_cost", "bonus_cost", "non_productive_cost")])
    return _monthly_summary(with_middle(by_cost, "activation_month", "deal_cost", "merchants"),
                            median_of_counted("deal_cost"))


def cac_monthly_summary_approx(allocated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``cac_monthly_summary`` with a mergeable-sketch median (rank error ≤ n / accuracy)."""
    return _monthly_summary(allocated.withColumn("deal_cost_sum", F.col("deal_cost")),
                            F.percentile_approx("deal_cost", 0.5, accuracy))


def cac_metric_totals(statement: DataFrame) -> DataFrame:
    """Per activation month and metric: merchants with a value and the total of the defined values."""
    return (statement.where(F.col("is_defined"))
            .groupBy("activation_month", "metric_index", "metric_label")
            .agg(F.count("metric_value").alias("merchants_with_value"),
                 exact_sum(F.col("metric_value")).alias("metric_total")))


def cac_statement_by_segment(statement: DataFrame, dimension: DataFrame) -> DataFrame:
    """The statement's defined metrics summed per segment: month, vertical, channel and lead source.

    A NULL channel or vertical is a segment of its own. ``metric_total`` is
    NULL where no merchant of the segment has a value.
    """
    segments = dimension.select("original_merchant_id", "approved_vertical", "sales_channel", "lead_source")
    return (statement.where(F.col("is_defined")).join(segments, "original_merchant_id")
            .groupBy(*SEGMENT_KEYS, "metric_index", "metric_label")
            .agg(F.count(F.lit(1)).alias("merchant_count"), F.count("metric_value").alias("valued_count"),
                 exact_sum(F.col("metric_value")).alias("metric_total")))


def acquisition_efficiency_monthly(spine: DataFrame, lines: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per closed month, acquisition spend per activated merchant and per unit of recurring revenue.

    The trailing ratios divide sums over three months, as spend comes before the activation it buys. Each
    month's totals are handed on to the two months after it, so months before the first one count too.
    """
    spend = (lines.where((F.col("cac_treatment") == "keep as CAC") & (F.col("cac_class") != "Non CAC")
                         & (F.col("pnl_l1") != "Revenue"))
             .groupBy(F.col("period").alias("month")).agg(F.sum("amount").cast(TOTAL_TYPE).alias("spend"))
             .select("month", "spend", F.lit(0).cast("bigint").alias("count"), F.lit(0).cast(TOTAL_TYPE).alias("arr")))
    activated = (lifecycle.where((F.col("activated_arr") > 0) & F.col("activation_month").isNotNull())
                 .groupBy(F.col("activation_month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("count"), F.sum("activated_arr").cast(TOTAL_TYPE).alias("arr"))
                 .select("month", F.lit(0).cast(TOTAL_TYPE).alias("spend"), "count", "arr"))
    handed = spend.unionByName(activated).withColumn("age", F.explode(F.array(*map(F.lit, range(3)))))
    measures = ("spend", "count", "arr")
    sums = handed.groupBy(F.add_months("month", F.col("age")).alias("base_month")).agg(
        *[F.sum(F.when(F.col("age") == 0, F.col(m))).alias(m) for m in measures],
        *[F.sum(m).alias(f"trailing_{m}") for m in measures])

    def ratio(prefix: str, divisor: str) -> F.Column:
        return try_ratio(F.col(f"{prefix}spend"), F.col(f"{prefix}{divisor}"))

    return (F.broadcast(spine).join(sums, "base_month", "left")
            .fillna(0, [*measures, *[f"trailing_{m}" for m in measures]])
            .select("base_month", F.col("spend").cast(TOTAL_TYPE).alias("acquisition_spend"),
                    F.col("count").alias("activated_count"), F.col("arr").cast("decimal(28,2)").alias("activated_arr"),
                    ratio("", "count").alias("cost_per_merchant"), ratio("", "arr").alias("cost_per_arr"),
                    ratio("trailing_", "count").alias("trailing_cost_per_merchant"),
                    ratio("trailing_", "arr").alias("trailing_cost_per_arr")))
