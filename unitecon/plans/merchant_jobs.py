"""Merchant-dimension and monthly-driver jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitecon.config import Config
from unitecon.operators import activity, merchants, workforce
from unitecon.plans.context import Run


def merchant_lifecycle(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Original merchants with a CRM account, with acceptance, activation and first full month."""
    return Run(spark, source_dir, cfg).lifecycle


def merchant_agent_at_acceptance(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """The selling agent's status, employee id, dealer flag and channel on the acceptance day."""
    run = Run(spark, source_dir, cfg)
    return merchants.merchant_agent_at_acceptance(run.lifecycle, run.src.agent_days)


def merchant_first_full_month(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """GPV, processing and software revenue in the first full month after activation."""
    run = Run(spark, source_dir, cfg)
    return merchants.merchant_first_full_month(run.lifecycle, run.src.revenue_rollforward)


def merchant_agent_segments(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Dealer group, agent class and merchant type, with the named-dealer override."""
    run = Run(spark, source_dir, cfg)
    return merchants.merchant_agent_segments(run.lifecycle, run.src.agent_days, run.cfg)


def merchant_residual_buckets(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Agent residual share and its band."""
    return merchants.merchant_residual_buckets(Run(spark, source_dir, cfg).lifecycle)


def merchant_lead_attribution(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Lead source and credited BDR rep."""
    return merchants.merchant_lead_attribution(Run(spark, source_dir, cfg).lifecycle)


def merchant_dimension(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """The original-merchant dimension used by every merchant-grain report."""
    return Run(spark, source_dir, cfg).dimension


def monthly_activations(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per closed month, activations by vertical and dealer channel, plus the total."""
    return Run(spark, source_dir, cfg).activations


def monthly_productive_headcount(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per closed month, distinct salaried agents, commission agents and BDRs with an activation."""
    return Run(spark, source_dir, cfg).productive_headcount


def monthly_activations_approx(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Approximate activation and productive-headcount distinct counts."""
    run = Run(spark, source_dir, cfg)
    return activity.monthly_activations_approx(run.spine, run.dimension)


def employee_functions(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Active or on-leave non-contractor census rows with their sub-function."""
    return Run(spark, source_dir, cfg).employee_functions


def employee_latest_snapshot(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Every census row of each month's last payroll file."""
    return Run(spark, source_dir, cfg).latest_census


def function_headcount(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per closed month, distinct employees in five sales functions."""
    return Run(spark, source_dir, cfg).function_headcount


def function_headcount_approx(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Approximate function headcount from the month's last census file."""
    run = Run(spark, source_dir, cfg)
    return workforce.function_headcount_approx(run.spine, run.latest_census)


def monthly_drivers(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Report: per closed month, milestones, install units, activations and headcounts (23 columns).

    Activations and productive headcount both read the merchant dimension,
    so it is materialised once.
    """
    run = Run(spark, source_dir, cfg, reuse=("dimension",))
    return (run.case_activity
            .join(run.activations, "base_month", "left")
            .join(run.productive_headcount, "base_month", "left")
            .join(run.function_headcount, "base_month", "left"))


def agent_status_history(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """One row per agent and period of unchanged status, for lookups at a point in time."""
    return workforce.agent_status_history(Run(spark, source_dir, cfg).src.agent_days)
