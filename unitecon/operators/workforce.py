"""Payroll census: worker functions, each month's last file, and function headcount.

The last file of a month is found with one aggregate per month (a max over
a (file_date, synced_at, file_id) struct). That month-grain result is
bounded by the calendar and is broadcast back to the census rows, so no
window holds a whole month in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.functions import in_list, month_of

EMPLOYEE_COLUMNS = (
    "file_id", "employee_id", "file_date", "file_month", "synced_at", "position_status",
    "worker_category", "department_code", "agent_id", "sub_function",
)
CONTRACTOR_CATEGORY = "Contractor - 1099"
ACTIVE_STATUSES = ("Active", "Leave")

# Sales functions counted in the monthly headcount: (sub_function, column).
HEADCOUNT_FUNCTIONS = (
    ("BDR", "bdr_headcount"),
    ("Commission Only", "commission_headcount"),
    ("Salary", "salary_headcount"),
    ("Dealer Management", "dealer_mgmt_headcount"),
    ("Sales Management", "sales_mgmt_headcount"),
)


def employee_functions(workers: DataFrame, pnl: DataFrame, cfg: Config) -> DataFrame:
    """Active or on-leave non-contractor census rows with their department's sub-function."""
    mapping = pnl.select(F.col("account_department_id").alias("_key"), "sub_function")
    rows = (workers.where((F.col("worker_category") != CONTRACTOR_CATEGORY)
                          & in_list("position_status", ACTIVE_STATUSES))
            .withColumns({
                "file_month": month_of(F.col("file_date")),
                "_key": F.concat(F.lit(cfg.payroll_account + "|"), F.col("department_code").cast("string")),
            }))
    return rows.join(mapping, "_key", "left").select(*EMPLOYEE_COLUMNS)


def employee_latest_snapshot(functions: DataFrame) -> DataFrame:
    """Every row of each month's last file, by (file_date, synced_at, file_id)."""
    latest = (functions.groupBy("file_month")
              .agg(F.max(F.struct("file_date", "synced_at", "file_id"))["file_id"].alias("file_id")))
    return functions.join(F.broadcast(latest), ["file_month", "file_id"], "left_semi").select(*EMPLOYEE_COLUMNS)


def _headcount_rows(latest: DataFrame) -> DataFrame:
    """Distinct (month, function, employee) rows of the five counted functions."""
    return (latest.where(in_list("sub_function", [f for f, _ in HEADCOUNT_FUNCTIONS]))
            .select("file_month", "sub_function", "employee_id").distinct())


def function_headcount(spine: DataFrame, latest: DataFrame) -> DataFrame:
    """Per spine month, distinct employees of five sales functions in the month's last file."""
    monthly = (_headcount_rows(latest).groupBy("file_month")
               .agg(*[F.count_if(F.col("sub_function") == f).alias(c) for f, c in HEADCOUNT_FUNCTIONS]))
    return (F.broadcast(spine).join(monthly, spine["base_month"] == monthly["file_month"], "left")
            .select("base_month", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                                    for _, c in HEADCOUNT_FUNCTIONS]))


def function_headcount_approx(spine: DataFrame, latest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the same headcounts, for very large censuses."""
    rows = latest.where(in_list("sub_function", [f for f, _ in HEADCOUNT_FUNCTIONS]))
    monthly = rows.groupBy("file_month").agg(*[
        F.approx_count_distinct(F.when(F.col("sub_function") == f, F.col("employee_id")), rsd).alias(c)
        for f, c in HEADCOUNT_FUNCTIONS])
    return (F.broadcast(spine).join(monthly, spine["base_month"] == monthly["file_month"], "left")
            .select("base_month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for _, c in HEADCOUNT_FUNCTIONS]))


def agent_status_history(agent_days: DataFrame) -> DataFrame:
    """Daily agent snapshots as one row per period of unchanged status.

    Days without a snapshot don't end a period. An agent has at most one snapshot a day, so the window over
    an agent is bounded by the calendar, and the grouping after it needs no further shuffle.
    """
    status = ("employee_id", "agent_type", "is_dealer", "sales_channel")
    days = Window.partitionBy("agent_id").orderBy("day")
    changed = ~F.struct(*status).eqNullSafe(F.lag(F.struct(*status)).over(days))
    periods = agent_days.select("agent_id", "day", *status).withColumn("_changed", changed.cast("int")).withColumn(
        "_period", F.sum("_changed").over(days))
    return (periods.groupBy("agent_id", "_period", *status)
            .agg(F.min("day").alias("valid_from"), F.max("day").alias("valid_to"), F.count(F.lit(1)).alias("snapshot_days"))
            .select("agent_id", "valid_from", "valid_to", *status, "snapshot_days",
                    (F.date_diff("valid_to", "valid_from") + 1 - F.col("snapshot_days")).alias("missing_days")))
