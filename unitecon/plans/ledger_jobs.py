"""Ledger jobs: scope, per-line labels, monthly summary, pools and review views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from unitecon.config import Config
from unitecon.operators import ledger
from unitecon.plans.context import Run


def ledger_scope(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Ledger lines inside unit-economics scope, with their P&L mapping."""
    return Run(spark, source_dir, cfg).ledger_scope


def ledger_merchant_resolution(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Merchant id per scoped line: the tagged MID, else the first MID-shaped memo token."""
    return ledger.ledger_merchant_resolution(Run(spark, source_dir, cfg).ledger_scope)


def ledger_employee_resolution(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Payroll employee id named in a scoped line's memo."""
    return ledger.ledger_employee_resolution(Run(spark, source_dir, cfg).ledger_scope)


def ledger_cac_exclusion(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Three-way acquisition-cost treatment of each scoped line."""
    return ledger.ledger_cac_exclusion(Run(spark, source_dir, cfg).ledger_scope)


def ledger_cost_categories(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Unit-economics cost category of each scoped line."""
    run = Run(spark, source_dir, cfg)
    return ledger.ledger_cost_categories(run.ledger_scope, run.cfg)


def ledger_monthly(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly ledger amounts over the ten reporting keys."""
    return Run(spark, source_dir, cfg).ledger_monthly


def implementation_pool(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly implementation pool, installers versus other departments."""
    return Run(spark, source_dir, cfg).implementation_pool


def implementation_pool_untagged(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly implementation pool from CAC spend naming no merchant."""
    return Run(spark, source_dir, cfg).implementation_pool_untagged


def merchant_tagged_implementation(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Implementation spend booked against a merchant, per MID and month."""
    run = Run(spark, source_dir, cfg)
    return ledger.merchant_tagged_implementation(run.ledger_lines, run.cfg)


def acquisition_cost_pools(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Monthly acquisition cost pools per sales function."""
    return Run(spark, source_dir, cfg).acquisition_pools


def function_category_costs(spark: SparkSession, source_dir: str, cfg: Config | None = None,
                            month: dt.date | None = None) -> DataFrame:
    """One month's spend outside Non CAC by category, sub-function and CAC class."""
    run = Run(spark, source_dir, cfg)
    return ledger.function_category_costs(run.ledger_lines, month or run.cfg.category_costs_month)


def ledger_spend_review(spark: SparkSession, source_dir: str, cfg: Config | None = None,
                        month: dt.date | None = None) -> DataFrame:
    """One month's spend by category, department and account, in whole units, sorted."""
    run = Run(spark, source_dir, cfg)
    return ledger.ledger_spend_review(run.ledger_lines, month or run.cfg.spend_review_month)


def spend_review_sub_functions(spark: SparkSession, source_dir: str, cfg: Config | None = None,
                               month: dt.date | None = None) -> DataFrame:
    """Companion of the spend review: the month's sub-functions outside Non CAC."""
    run = Run(spark, source_dir, cfg)
    return ledger.spend_review_sub_functions(run.ledger_lines, month or run.cfg.spend_review_month)


def ledger_control_totals(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Per period: raw, scoped and summarised ledger totals."""
    run = Run(spark, source_dir, cfg)
    return ledger.ledger_control_totals(run.src.gl_lines, run.src.pnl_account_departments, run.cfg)


def ledger_posting_lag(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """How much of a month's acquisition spend was posted by each later month, per function."""
    run = Run(spark, source_dir, cfg)
    scope = ledger.ledger_scope(run.src.gl_lines, run.src.pnl_account_departments, run.cfg, also=("posted_at",))
    return ledger.ledger_posting_lag(scope)


def payroll_function_check(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """The function that each employee's payroll is booked to against the census."""
    run = Run(spark, source_dir, cfg)
    return ledger.payroll_function_check(run.ledger_scope, run.latest_census)


def ledger_activation_timing(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """How much of each month's ledger belongs to merchants activated then, in other months or never."""
    run = Run(spark, source_dir, cfg)
    return ledger.ledger_activation_timing(run.ledger_lines, run.src.merchant_ids, run.lifecycle)
