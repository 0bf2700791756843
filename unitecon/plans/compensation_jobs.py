"""Agent-compensation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitecon.config import Config
from unitecon.operators import compensation
from unitecon.plans.context import Run


def residual_entries(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Residual payments that count as agent compensation."""
    return Run(spark, source_dir, cfg).residual_entries


def transaction_classification(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Agent pay transactions with accrual time, type detail and residual detail."""
    return Run(spark, source_dir, cfg).classified_transactions


def transaction_signed_amounts(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Classified transactions with normalised signs."""
    return Run(spark, source_dir, cfg).signed_transactions


def compensation_ledger(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """All agent compensation in one table, tagged by feed."""
    return Run(spark, source_dir, cfg).compensation_ledger


def merchant_direct_compensation(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per recent merchant: first-full-month residuals and all other agent pay."""
    return Run(spark, source_dir, cfg).direct_compensation


def agent_compensation_monthly(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Compensation per agent, accrual month, feed, type and residual detail."""
    return compensation.agent_compensation_monthly(Run(spark, source_dir, cfg).compensation_ledger)


def merchant_compensation_monthly(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Agent pay per original merchant and accrual month, residuals versus other pay."""
    return compensation.merchant_compensation_monthly(Run(spark, source_dir, cfg).compensation_ledger)


def residual_payout_reconciliation(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Residual payments per agent and month against the payouts that they replace in the ledger."""
    return compensation.residual_payout_reconciliation(Run(spark, source_dir, cfg).compensation_ledger)


def agent_monthly_scorecard(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Merchants and revenue that each agent activated in a month, beside its pay."""
    run = Run(spark, source_dir, cfg)
    return compensation.agent_monthly_scorecard(run.lifecycle, run.compensation_ledger, run.src.agent_days)
