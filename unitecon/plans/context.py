"""Shared intermediate relations of one job run.

``Run`` memoises the intermediate DataFrames of a job (scoped ledger,
merchant dimension, winning cases, ...) so a composed report builds each
once, and every job reads the sources through one schema-checked
``Sources`` instance.
"""

from __future__ import annotations

import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.config import DEFAULT, Config
from unitecon.functions import exact_sum
from unitecon.operators import (
    acquisition,
    activity,
    calendar,
    compensation,
    function_costs,
    implementation,
    ledger,
    merchants,
    revenue,
    workforce,
)
from unitecon.session import remove_at_exit, shared_dir
from unitecon.sources import Sources


# Intermediates a report may materialise once because several of its parts read them.
REUSABLE = ("ledger_monthly", "dimension", "cases")


class Run:
    """Intermediate relations of one job.

    ``reuse`` names the relations (from ``REUSABLE``) that the report reads
    more than once. Each is written once as Parquet to the shared folder
    named by ``spark.checkpoint.dir``, so its consumers read the small
    materialised result instead of rescanning and re-joining the large
    sources (the ledger, agent days), and the lineage is cut so a lost
    executor recomputes only from the written table.
    """

    def __init__(self, spark: SparkSession, source_dir: str, cfg: Config | None = None,
                 reuse: tuple[str, ...] = ()):
        unknown = set(reuse) - set(REUSABLE)
        if unknown:
            raise ValueError(f"cannot reuse {sorted(unknown)}")
        self.spark = spark
        self.cfg = cfg or DEFAULT
        self.src = Sources(spark, source_dir)
        self.reuse = frozenset(reuse)

    def _reused(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once as Parquet under the shared folder and read it back.

        Parquet, unlike a row checkpoint, lets each consumer read only its
        columns and push its filters into the scan. Every run writes to a new
        folder, which goes when the application ends.
        """
        if name not in self.reuse:
            return df
        path = os.path.join(shared_dir(self.spark), "materialized", f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(path)
        remove_at_exit(self.spark, path)
        return self.spark.read.schema(df.schema).parquet(path)

    # calendar -------------------------------------------------------------
    @functools.cached_property
    def spine(self) -> DataFrame:
        return calendar.month_spine(self.spark, self.cfg)

    # ledger ---------------------------------------------------------------
    @functools.cached_property
    def ledger_scope(self) -> DataFrame:
        return ledger.ledger_scope(self.src.gl_lines, self.src.pnl_account_departments, self.cfg)

    @functools.cached_property
    def ledger_lines(self) -> DataFrame:
        return ledger.classified_lines(self.ledger_scope, self.cfg)

    @functools.cached_property
    def ledger_monthly(self) -> DataFrame:
        return self._reused("ledger_monthly", ledger.ledger_monthly(self.ledger_lines))

    @functools.cached_property
    def pool_input(self) -> DataFrame:
        """Ledger rows the pools are summed from.

        Pools are exact sums, so they are the same over lines or over the
        monthly summary. Without a reused summary the pools sum the lines
        (one shuffle); with one they read it instead of rescanning the ledger.
        """
        return self.ledger_monthly if "ledger_monthly" in self.reuse else self.ledger_lines

    @functools.cached_property
    def implementation_pool(self) -> DataFrame:
        return ledger.implementation_pool(self.pool_input, self.cfg)

    @functools.cached_property
    def implementation_pool_untagged(self) -> DataFrame:
        return ledger.implementation_pool_untagged(self.pool_input, self.cfg)

    @functools.cached_property
    def acquisition_pools(self) -> DataFrame:
        return ledger.acquisition_cost_pools(self.pool_input)

    # merchants ------------------------------------------------------------
    @functools.cached_property
    def lifecycle(self) -> DataFrame:
        return merchants.merchant_lifecycle(self.src.orig_merchants)

    @functools.cached_property
    def dimension(self) -> DataFrame:
        return self._reused("dimension", merchants.merchant_dimension(
            self.src.orig_merchants, self.src.agent_days, self.src.revenue_rollforward, self.cfg))

    @functools.cached_property
    def merchant_months(self) -> DataFrame:
        """Lifecycle merchants' activation and first full month."""
        source = self.dimension if "dimension" in self.reuse else self.lifecycle
        return source.select("original_merchant_id", "activation_month", "first_full_month")

    # implementation -------------------------------------------------------
    @functools.cached_property
    def cases(self) -> DataFrame:
        return self._reused("cases", implementation.implementation_cases(
            self.src.impl_cases, self.src.merchant_ids, self.src.agent_days, self.cfg))

    @functools.cached_property
    def case_activity(self) -> DataFrame:
        return implementation.monthly_case_activity(self.spine, self.cases)

    @functools.cached_property
    def unit_rates(self) -> DataFrame:
        return implementation.unit_rates(self.case_activity, self.implementation_pool, self.cfg)

    @functools.cached_property
    def unit_rates_untagged(self) -> DataFrame:
        return implementation.unit_rates(self.case_activity, self.implementation_pool_untagged, self.cfg)

    @functools.cached_property
    def work_units(self) -> DataFrame:
        return implementation.merchant_work_units(self.cases, self.src.merchant_ids, self.merchant_months,
                                                  self.spine, self.cfg)

    @functools.cached_property
    def implementation_cost(self) -> DataFrame:
        return implementation.merchant_implementation_cost(self.work_units, self.unit_rates)

    # workforce and activity ----------------------------------------------
    @functools.cached_property
    def employee_functions(self) -> DataFrame:
        return workforce.employee_functions(self.src.worker_snapshots, self.src.pnl_account_departments,
                                            self.cfg)

    @functools.cached_property
    def latest_census(self) -> DataFrame:
        return workforce.employee_latest_snapshot(self.employee_functions)

    @functools.cached_property
    def function_headcount(self) -> DataFrame:
        return workforce.function_headcount(self.spine, self.latest_census)

    @functools.cached_property
    def activations(self) -> DataFrame:
        return activity.monthly_activations(self.spine, self.dimension)

    @functools.cached_property
    def productive_headcount(self) -> DataFrame:
        return activity.monthly_productive_headcount(self.spine, self.dimension)

    # compensation ---------------------------------------------------------
    @functools.cached_property
    def residual_entries(self) -> DataFrame:
        return compensation.residual_entries(self.src.residual_payments, self.src.merchant_ids,
                                             self.src.agent_transactions, self.cfg)

    @functools.cached_property
    def classified_transactions(self) -> DataFrame:
        return compensation.transaction_classification(self.src.agent_transactions, self.src.merchant_ids,
                                                       self.cfg)

    @functools.cached_property
    def signed_transactions(self) -> DataFrame:
        return compensation.transaction_signed_amounts(self.classified_transactions)

    @functools.cached_property
    def compensation_ledger(self) -> DataFrame:
        return compensation.compensation_ledger(self.residual_entries, self.signed_transactions)

    @functools.cached_property
    def direct_compensation(self) -> DataFrame:
        return compensation.merchant_direct_compensation(self.dimension, self.compensation_ledger, self.cfg)

    # acquisition cost and revenue -----------------------------------------
    @functools.cached_property
    def acquisition_cohort(self) -> DataFrame:
        return acquisition.acquisition_cohort(self.dimension, self.cfg)

    @functools.cached_property
    def segment_stats(self) -> DataFrame:
        return acquisition.cohort_segment_stats(self.acquisition_cohort)

    @functools.cached_property
    def month_totals(self) -> DataFrame:
        return acquisition.cohort_month_totals(self.segment_stats)

    @functools.cached_property
    def allocated(self) -> DataFrame:
        return acquisition.allocated_cohort(self.acquisition_cohort, self.month_totals, self.acquisition_pools,
                                            self.function_headcount, self.productive_headcount)

    @functools.cached_property
    def function_costs(self) -> DataFrame:
        return function_costs.function_cost_allocation(
            self.acquisition_cohort, function_costs.function_pools(self.pool_input), self.function_headcount,
            self.productive_headcount)

    @functools.cached_property
    def merchant_implementation(self) -> DataFrame:
        """Standard and allocated implementation cost per original merchant."""
        return self.implementation_cost.groupBy("original_merchant_id").agg(
            exact_sum(F.col("standard_cost")).alias("standard_cost"),
            exact_sum(F.col("allocated_total")).alias("implementation_cost"))

    @functools.cached_property
    def revenue_rows(self) -> DataFrame:
        return revenue.merchant_revenue_rows(self.ledger_monthly, self.src.merchant_ids, self.merchant_months,
                                             self.cfg)

    @functools.cached_property
    def revenue_phases(self) -> DataFrame:
        return revenue.merchant_revenue_phases(self.revenue_rows)

    @functools.cached_property
    def software_run_rate(self) -> DataFrame:
        return revenue.merchant_software_run_rate(self.revenue_rows, self.cfg)
