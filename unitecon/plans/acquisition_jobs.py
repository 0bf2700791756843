"""Acquisition-cost, ledger-revenue and fulfillment jobs, and the merchant roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.operators import acquisition, fulfillment, function_costs, revenue
from unitecon.plans.context import Run


def cohort_segment_stats(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Activated cohort counted and summed by month, vertical, channel and lead source."""
    return Run(spark, source_dir, cfg).segment_stats


def cohort_month_totals(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Each segment with its month's totals and allocation denominators."""
    return Run(spark, source_dir, cfg).month_totals


def bdr_cost_allocation(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """BDR pools spread equally over the month's BDR activations."""
    return acquisition.bdr_cost_allocation(Run(spark, source_dir, cfg).allocated)


def bdr_bonus_by_arr(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """BDR bonus pool spread by share of activated ARR."""
    return acquisition.bdr_bonus_by_arr(Run(spark, source_dir, cfg).allocated)


def referral_cost_allocation(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Referral pool spread equally over the month's referred activations."""
    return acquisition.referral_cost_allocation(Run(spark, source_dir, cfg).allocated)


def allocation_reconciliation(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """BDR denominators checked against counts recomputed from merchant rows."""
    run = Run(spark, source_dir, cfg)
    return acquisition.allocation_reconciliation(run.allocated, run.acquisition_cohort)


def merchant_cac_statement(spark: SparkSession, source_dir: str, cfg: Config | None = None,
                           output_path: str | None = None) -> DataFrame:
    """Long-format acquisition cost statement, 32 metrics per merchant.

    With ``output_path`` the statement is also written there as Parquet
    partitioned by activation month and read back.
    """
    run = Run(spark, source_dir, cfg, reuse=("ledger_monthly", "dimension"))
    statement = acquisition.merchant_cac_statement(run.allocated, run.revenue_phases)
    if output_path is None:
        return statement
    statement.write.mode("overwrite").partitionBy("activation_month").parquet(output_path)
    return spark.read.parquet(output_path).select(*statement.columns)


def cac_monthly_summary(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per activation month, BDR deal-cost distribution and cost totals, newest first."""
    return acquisition.cac_monthly_summary(Run(spark, source_dir, cfg, reuse=("dimension",)).allocated)


def cac_monthly_summary_approx(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """The monthly summary with an approximate median."""
    return acquisition.cac_monthly_summary_approx(Run(spark, source_dir, cfg).allocated)


def merchant_software_run_rate(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per recent merchant, the monthly software revenue estimate and its cost."""
    return Run(spark, source_dir, cfg).software_run_rate


def merchant_revenue_phases(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per recent merchant, hardware and shipping by phase, refunds, services and total."""
    return Run(spark, source_dir, cfg).revenue_phases


def fulfillment_order_lineage(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Item fulfillments with their originating sales order."""
    return fulfillment.fulfillment_order_lineage(Run(spark, source_dir, cfg).src.erp_transactions)


def fulfillment_cogs(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """COGS lines of item fulfillments with item and merchant."""
    src = Run(spark, source_dir, cfg).src
    return fulfillment.fulfillment_cogs(fulfillment.fulfillment_order_lineage(src.erp_transactions),
                                        src.erp_lines, src.merchant_ids)


def merchant_hardware_cogs(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly hardware COGS per original merchant."""
    return fulfillment.merchant_hardware_cogs(fulfillment_cogs(spark, source_dir, cfg))


def merchant_unit_economics(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """One wide row per original merchant: implementation, acquisition, agent pay and revenue.

    The ledger summary, merchant dimension and winning cases each feed
    several parts of this report, so they are materialised once and shared.
    """
    run = Run(spark, source_dir, cfg, reuse=("ledger_monthly", "dimension", "cases"))
    acquisition_costs = run.allocated.select("original_merchant_id", "deal_cost", "bonus_cost", "referral_cost")
    direct = run.direct_compensation.select("original_merchant_id", "residuals_direct", "commissions_direct")
    software = run.software_run_rate.select("original_merchant_id", "software_cost_estimate")
    revenue_total = run.revenue_phases.select("original_merchant_id", F.col("total_amount").alias("revenue_total"))
    merchants = run.dimension.select("original_merchant_id", "activation_month", "lead_source", "activated_arr")
    joined = merchants
    for part in (run.merchant_implementation, acquisition_costs, direct, software, revenue_total):
        joined = joined.join(part, "original_merchant_id", "left")
    return joined.select("original_merchant_id", "activation_month", "lead_source", "activated_arr",
                         "standard_cost", "implementation_cost", "deal_cost", "bonus_cost", "referral_cost",
                         "residuals_direct", "commissions_direct", "software_cost_estimate", "revenue_total")


def merchant_hardware_cogs_phases(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per original merchant, hardware COGS in the activation phase versus replacements later."""
    run = Run(spark, source_dir, cfg)
    monthly = fulfillment.merchant_hardware_cogs(fulfillment.fulfillment_cogs(
        fulfillment.fulfillment_order_lineage(run.src.erp_transactions), run.src.erp_lines, run.src.merchant_ids))
    return fulfillment.merchant_hardware_cogs_phases(monthly, run.lifecycle)


def cac_metric_totals(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Statement totals per activation month and defined metric, to reconcile with the pools."""
    run = Run(spark, source_dir, cfg, reuse=("ledger_monthly", "dimension"))
    return acquisition.cac_metric_totals(acquisition.merchant_cac_statement(run.allocated, run.revenue_phases))


def cac_statement_by_segment(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Statement totals per activation month, vertical, channel, lead source and defined metric."""
    run = Run(spark, source_dir, cfg, reuse=("ledger_monthly", "dimension"))
    statement = acquisition.merchant_cac_statement(run.allocated, run.revenue_phases)
    return acquisition.cac_statement_by_segment(statement, run.dimension)


def function_cost_allocation(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Cost pools of nine functions, from salaried sales to marketing, spread over the merchants they serve."""
    return Run(spark, source_dir, cfg, reuse=("dimension",)).function_costs


def merchant_cac_cost_metrics(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Values for twelve cost metrics that the acquisition cost statement only labels."""
    run = Run(spark, source_dir, cfg, reuse=("ledger_monthly", "dimension"))
    return function_costs.merchant_cac_cost_metrics(run.function_costs, run.revenue_phases, run.merchant_implementation,
                                                    run.direct_compensation)


def cohort_cost_recovery(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per activation cohort, lead source and age, how far revenue has paid back acquisition and implementation."""
    run = Run(spark, source_dir, cfg, reuse=("ledger_monthly", "dimension"))
    allocated = run.allocated.join(F.broadcast(run.spine), F.col("activation_month") == F.col("base_month"), "left_semi")
    merchants = allocated.select("original_merchant_id", "activation_month", "lead_source", "deal_cost", "referral_cost")
    for part in (run.merchant_implementation.select("original_merchant_id", "implementation_cost"),
                 run.direct_compensation.select("original_merchant_id", "commissions_direct")):
        merchants = merchants.join(part, "original_merchant_id", "left")
    cost = sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))
               for c in ("deal_cost", "referral_cost", "implementation_cost", "commissions_direct"))
    uncosted = (F.col("lead_source") == "BDR") & F.col("deal_cost").isNull()
    costs = merchants.select("original_merchant_id", "activation_month", "lead_source", cost.alias("cost"),
                             uncosted.alias("uncosted"))
    return function_costs.cohort_cost_recovery(costs, run.src.revenue_rollforward)


def acquisition_efficiency_monthly(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Cost of acquiring a merchant and a unit of recurring revenue, per closed month and over three months."""
    run = Run(spark, source_dir, cfg)
    return acquisition.acquisition_efficiency_monthly(run.spine, run.ledger_lines, run.lifecycle)


def merchant_monthly_margin(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Revenue against cost of revenue and agent pay per original merchant and month, with the margin to date."""
    run = Run(spark, source_dir, cfg)
    return revenue.merchant_monthly_margin(run.ledger_lines, run.src.merchant_ids, run.compensation_ledger)


def revenue_movement_monthly(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """How recurring revenue moved from month to month through new, returning, changed and lost merchants."""
    return revenue.revenue_movement_monthly(Run(spark, source_dir, cfg).src.revenue_rollforward)


def hardware_order_margin(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Ordered, invoiced and shipped amounts per hardware sales order, with the margin over the goods' cost."""
    run = Run(spark, source_dir, cfg)
    return fulfillment.hardware_order_margin(run.src.erp_transactions, run.src.erp_lines)
