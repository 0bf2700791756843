"""Acquisition cost of further functions per merchant, and how cohorts pay it back.

A merchant is served by several functions at once, each with its own circle of merchants and its own
pool. Pools and circles are month-grain tables; only the merchant rows themselves grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions import as_double, cond_sum, div0, exact_sum, in_list, try_ratio
from unitecon.operators.calendar import METRIC_LABELS
from unitecon.operators.ledger import BONUS_CATEGORY, SUM_TYPE

# Functions and the merchants that they serve.
CHANNEL_FUNCTIONS = (
    ("Salary", "sales_channel = 'Salary'"),
    ("Commission Only", "sales_channel = 'Commission'"),
    ("1099s", "sales_channel = '1099'"),
    ("Dealer", "sales_channel = 'Dealer'"),
    ("Dealer Management", "sales_channel = 'Dealer'"),
    ("Sales Management", "sales_channel <> 'Dealer'"),
)
# Functions that serve every merchant. Their pools leave out what they sell and referral pay.
SHARED_FUNCTIONS = ("Marketing", "Customer Success", "Deployment")
REVENUE_L1 = ("Revenue", "Cost Of Revenue")

# Functions whose cost splits by productive heads: (function, productive column, headcount column).
HEADED_FUNCTIONS = (
    ("Salary", "salary_productive", "salary_headcount"),
    ("Commission Only", "commission_productive", "commission_headcount"),
)


def function_pools(lines: DataFrame) -> DataFrame:
    """Per month and function, bonus and other acquisition spend; lines may be summed by month before."""
    shared = in_list("sub_function", SHARED_FUNCTIONS)
    left_out = F.coalesce(in_list("pnl_l1", REVENUE_L1), F.lit(False)) | F.coalesce(
        F.col("unit_economics_l3") == "Merchant Referral", F.lit(False))
    named = in_list("sub_function", [*(name for name, _ in CHANNEL_FUNCTIONS), *SHARED_FUNCTIONS])
    bonus, amount = F.col("unit_economics_l3") == BONUS_CATEGORY, F.col("amount")
    return (lines.where((F.col("cac_class") != "Non CAC") & named & ~(shared & left_out))
            .groupBy("period", "sub_function")
            .agg(cond_sum(bonus, amount).cast(SUM_TYPE).alias("bonus_pool"),
                 cond_sum(~bonus, amount).cast(SUM_TYPE).alias("non_commission_pool")))


def _head_shares(headcount: DataFrame, productive: DataFrame) -> DataFrame:
    """Per month and headed function, the productive and the other share of its heads."""
    heads = F.array(*[F.struct(F.lit(name).alias("sub_function"), F.col(p).alias("_p"), F.col(h).alias("_h"))
                      for name, p, h in HEADED_FUNCTIONS])
    return headcount.join(productive, "base_month").select("base_month", F.inline(heads)).select(
        F.col("base_month").alias("activation_month"), "sub_function",
        div0(F.col("_p"), F.col("_h")).alias("_productive"),
        div0(F.col("_h") - F.col("_p"), F.col("_h")).alias("_non_productive"))


def function_cost_allocation(cohort: DataFrame, pools: DataFrame, headcount: DataFrame,
                             productive: DataFrame) -> DataFrame:
    """Each function's monthly pools spread equally over the activated merchants that it serves."""
    serving = F.array_compact(F.array(
        *[F.when(F.expr(rule), F.lit(name)) for name, rule in CHANNEL_FUNCTIONS],
        *[F.lit(name) for name in SHARED_FUNCTIONS]))
    served = cohort.select("original_merchant_id", "activation_month", F.explode(serving).alias("sub_function"))
    keys = ["activation_month", "sub_function"]
    counts = served.groupBy(*keys).agg(F.count(F.lit(1)).alias("merchant_count"))
    shares = (counts.join(pools.withColumnRenamed("period", "activation_month"), keys, "left")
              .join(_head_shares(headcount, productive), keys, "left")
              .withColumns({"bonus_cost": as_double(F.col("bonus_pool")) / F.col("merchant_count"),
                            "non_commission_cost": as_double(F.col("non_commission_pool")) / F.col("merchant_count")})
              .withColumns({"productive_cost": F.col("non_commission_cost") * F.col("_productive"),
                            "non_productive_cost": F.col("non_commission_cost") * F.col("_non_productive")}))
    return served.join(F.broadcast(shares), keys).select(
        "original_merchant_id", "activation_month", "sub_function", "merchant_count", "bonus_cost",
        "non_commission_cost", "productive_cost", "non_productive_cost")


def _of(function: str, value: str) -> F.Column:
    return F.max(F.when(F.col("sub_function") == function, F.col(value)))


def _all_of(function: str) -> F.Column:
    """Bonus and other cost together; a missing part counts as 0 unless both are missing."""
    bonus, other = _of(function, "bonus_cost"), _of(function, "non_commission_cost")
    return F.when(bonus.isNotNull() | other.isNotNull(), F.coalesce(bonus, F.lit(0.0)) + F.coalesce(other, F.lit(0.0)))


def merchant_cac_cost_metrics(allocation: DataFrame, phases: DataFrame, implementation: DataFrame,
                              direct: DataFrame) -> DataFrame:
    """Values for the statement's cost metrics that come from other functions and direct cost.

    ``implementation`` has ``original_merchant_id, implementation_cost``. Every activated merchant is in
    ``allocation``, because some functions serve all of them.
    """
    costs = allocation.groupBy("original_merchant_id", "activation_month").agg(
        _all_of("Deployment").alias("m12"), _all_of("Marketing").alias("m16"), _all_of("Customer Success").alias("m17"),
        _of("Salary", "productive_cost").alias("m20"), _of("Salary", "non_productive_cost").alias("m21"),
        _of("Commission Only", "bonus_cost").alias("m22"), _of("Sales Management", "non_commission_cost").alias("m28"),
        _of("Sales Management", "bonus_cost").alias("m29"), _all_of("Dealer Management").alias("m30"))
    parts = (phases.select("original_merchant_id", as_double(F.col("activation_hardware_cost")).alias("m8")),
             implementation.select("original_merchant_id", F.col("implementation_cost").alias("m14")),
             direct.select("original_merchant_id", as_double(F.col("commissions_direct")).alias("m23")))
    for part in parts:
        costs = costs.join(part, "original_merchant_id", "left")
    metrics = F.array(*[F.struct(F.lit(i).alias("metric_index"), F.lit(METRIC_LABELS[i - 1]).alias("metric_label"),
                                 F.col(f"m{i}").alias("metric_value"))
                        for i in (8, 12, 14, 16, 17, 20, 21, 22, 23, 28, 29, 30)])
    return costs.select("original_merchant_id", "activation_month", F.inline(metrics))


def cohort_cost_recovery(costs: DataFrame, rollforward: DataFrame) -> DataFrame:
    """Per cohort, lead source and age in months, revenue to date against cost.

    ``costs`` has one row per merchant: ``original_merchant_id, activation_month, lead_source, cost,
    uncosted``. Whether a merchant has recovered its cost only changes in months in which it has revenue, so
    each merchant contributes its changes, and running sums over the few ages of a group add them up.
    """
    group = ["activation_month", "lead_source"]
    month, start = F.col("month"), F.col("activation_month")
    age = ((F.year(month) - F.year(start)) * 12 + F.month(month) - F.month(start)).alias("age_months")
    revenue = (rollforward.where(F.col("lookback_period") == "Month").distinct()
               .select("original_merchant_id", "month",
                       (F.coalesce("processing_revenue", F.lit(0)) + F.coalesce("software_revenue", F.lit(0))).alias("revenue")))
    monthly = (costs.join(revenue, "original_merchant_id").withColumn("age_months", age).where("age_months >= 0")
               .groupBy(*group, "original_merchant_id", "age_months", "cost").agg(F.sum("revenue").alias("revenue")))
    life = Window.partitionBy("original_merchant_id").orderBy("age_months")
    recovered = F.when(as_double(F.sum("revenue").over(life)) >= F.col("cost"), 1).otherwise(0)
    at_start = F.when(F.col("cost") <= 0, 1).otherwise(0)
    by_age = (monthly.withColumn("_now", recovered)
              .withColumn("_change", F.col("_now") - F.coalesce(F.lag("_now").over(life), at_start))
              .groupBy(*group, "age_months").agg(F.sum("revenue").alias("_revenue"), F.sum("_change").alias("_change")))
    totals = costs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("merchant_count"), exact_sum(F.col("cost")).alias("cost_total"),
        F.count_if("uncosted").alias("uncosted_count"), F.sum(at_start).alias("_at_start"))
    ages = Window.partitionBy(*group).orderBy("age_months")
    return (by_age.withColumns({"revenue_to_date": F.sum("_revenue").over(ages).cast(SUM_TYPE),
                                "_changes": F.sum("_change").over(ages)})
            .join(F.broadcast(totals), group)
            .select(*group, "age_months", "merchant_count", "cost_total", "uncosted_count", "revenue_to_date",
                    F.when(F.col("cost_total") > 0, try_ratio(F.col("revenue_to_date"), F.col("cost_total")))
                    .alias("recovered_share"),
                    (F.col("_at_start") + F.col("_changes")).cast("bigint").alias("recovered_count")))
