"""Implementation cases, monthly work drivers, unit rates and per-MID implementation cost.

Design notes for scale:

* The winning case per account is a ``min`` over a struct ordered by
  (priority, created_at, case_id). It is a hash aggregate with a map-side
  partial step, so an account with millions of cases never lands whole in
  one task, unlike a window with ``row_number``.
* Month-grain tables (spine, pools, rates, cohort sums) are bounded by the
  calendar and are broadcast to the merchant-grain rows.
* Tables that grow with merchants or agents are joined by shuffle: Parquet
  files look small enough to broadcast long before their rows are.
* Cohort sums are aggregated per activation month and broadcast back
  (null-safe on the month), instead of a window partitioned by a
  low-cardinality key that would put a whole month, or all unactivated
  merchants, into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.functions.aggregates import exact_median_by
from unitecon.functions import div0, first_match, flag, month_of, try_ratio

COMPLETE_STATUS = "Implementation Complete"

# The six onboarding milestones: (date column, output prefix).
MILESTONES = (
    ("welcome_call_date", "welcome_call"),
    ("onboarding_date", "onboarding"),
    ("menu_build_date", "menu_build"),
    ("menu_consult_date", "menu_consult"),
    ("follow_up_consult_date", "follow_up_consult"),
    ("final_consult_date", "final_consult"),
)

CASE_COLUMNS = (
    "account_id", "case_id", "status", "created_at", "welcome_call_date", "onboarding_date",
    "menu_build_date", "menu_consult_date", "follow_up_consult_date", "final_consult_date",
    "install_date", "install_resource", "extra_days", "extra_person", "planned_units",
)

WORK_UNIT_COLUMNS = (
    "merchant_id", "original_merchant_id", "status", "activation_month", "rate_month",
    "install_completed_flag", "extra_days", "installers_count", "completed_units", "staffed_units",
    *[f"{name}_flag" for _, name in MILESTONES], "milestone_count",
)

FLAGSHIP_COLUMNS = (
    "merchant_id", "original_merchant_id", "status", "activation_month", "rate_month",
    "install_completed_flag", "extra_days", "installers_count", "completed_units",
    "cost_per_install_unit", *[f"{name}_cost" for _, name in MILESTONES], "install_cost",
    "standard_cost", "staffed_units", "month_staffed_units", "installer_unit_cost",
    "installer_cost", *[f"{name}_flag" for _, name in MILESTONES], "milestone_count",
    "month_milestones", "other_unit_cost", "other_cost", "allocated_total",
)


def non_dealer_accounts(merchant_ids: DataFrame, agent_days: DataFrame) -> DataFrame:
    """Accounts with a MID whose agent was a non-dealer on the MID's acceptance day."""
    non_dealer_days = agent_days.where(F.col("is_dealer") == F.lit(False)).select(
        F.col("agent_id").alias("_agent"), F.col("day").alias("_day")).hint("merge")
    return (merchant_ids.join(non_dealer_days, (merchant_ids["agent_id"] == non_dealer_days["_agent"])
                              & (merchant_ids["accepted_date"] == non_dealer_days["_day"]), "left_semi")
            .select("account_id"))


def planned_units_expr() -> F.Column:
    extra_days = F.coalesce(F.col("extra_days"), F.lit(0))
    return ((extra_days + 1) * (flag(F.col("extra_person")) + 1)).cast("int")


def implementation_cases(cases: DataFrame, merchant_ids: DataFrame, agent_days: DataFrame,
                         cfg: Config) -> DataFrame:
    """One implementation case per non-dealer account: completed first, then oldest, then by id."""
    candidates = (cases.where(F.col("case_type") == cfg.implementation_case_type)
                  .join(non_dealer_accounts(merchant_ids, agent_days).hint("merge"), "account_id", "left_semi"))
    return pick_winning_cases(candidates.withColumn("planned_units", planned_units_expr()))


def pick_winning_cases(candidates: DataFrame) -> DataFrame:
    """Per account the case that is completed first, then earliest created, then smallest id."""
    payload = [c for c in CASE_COLUMNS if c != "account_id"]
    priority = F.when(F.col("status") == COMPLETE_STATUS, F.lit(1)).otherwise(F.lit(2))
    ranked = F.struct(priority.alias("_priority"), F.col("created_at").alias("_created"),
                      F.col("case_id").alias("_case"), *[F.col(c) for c in payload])
    return (candidates.groupBy("account_id").agg(F.min(ranked).alias("_win"))
            .select("account_id", *[F.col("_win")[c].alias(c) for c in payload]))


def monthly_case_activity(spine: DataFrame, cases: DataFrame) -> DataFrame:
    """Per spine month: six milestone counts (each by its own date) and planned install units.

    One unpivot feeds one aggregation, so the seven measures share a single
    shuffle of partial aggregates by month.
    """
    events = [F.struct(F.lit(name).alias("kind"), F.col(column).alias("day"),
                       F.lit(None).cast("int").alias("units"))
              for column, name in MILESTONES]
    events.append(F.struct(F.lit("install").alias("kind"), F.col("install_date").alias("day"),
                           F.col("planned_units").alias("units")))
    exploded = (cases.select(F.inline(F.array(*events)))
                .where(F.col("day").isNotNull())
                .withColumn("month", month_of(F.col("day"))))
    aggs = [F.count_if(F.col("kind") == name).alias(f"{name}_count") for _, name in MILESTONES]
    aggs.append(F.sum(F.when(F.col("kind") == "install", F.col("units"))).cast("bigint").alias("install_units"))
    monthly = exploded.groupBy("month").agg(*aggs)
    counts = {f"{name}_count": F.coalesce(F.col(f"{name}_count"), F.lit(0).cast("bigint"))
              for _, name in MILESTONES}
    return (F.broadcast(spine).join(monthly, spine["base_month"] == monthly["month"], "left")
            .select("base_month", *[counts[k].alias(k) for k in counts], "install_units"))


def monthly_milestones(activity: DataFrame) -> DataFrame:
    return activity.select("base_month", *[f"{name}_count" for _, name in MILESTONES])


def monthly_install_units(activity: DataFrame) -> DataFrame:
    return activity.select("base_month", "install_units")


def unit_rates(activity: DataFrame, pool: DataFrame, cfg: Config) -> DataFrame:
    """Per spine month: cost per milestone and per install unit; placeholders in as_of's month."""
    milestone_units = sum((F.col(f"{name}_count") for _, name in MILESTONES[1:]),
                          F.col(f"{MILESTONES[0][1]}_count"))
    open_month = F.col("base_month") == F.lit(cfg.as_of.replace(day=1))
    joined = activity.join(F.broadcast(pool), activity["base_month"] == pool["period"], "left")
    return (joined.select(
        "base_month", milestone_units.cast("bigint").alias("milestone_units"), "install_units",
        "installers_amount", "other_amount", "total_amount")
        .withColumns({
            "cost_per_milestone": F.when(open_month, F.lit(cfg.open_month_milestone_rate))
            .otherwise(try_ratio(F.col("other_amount"), F.col("milestone_units"))),
            "cost_per_install_unit": F.when(open_month, F.lit(cfg.open_month_install_rate))
            .otherwise(try_ratio(F.col("installers_amount"), F.col("install_units"))),
        }))


def merchant_work_units(cases: DataFrame, merchant_ids: DataFrame, lifecycle: DataFrame,
                        spine: DataFrame, cfg: Config) -> DataFrame:
    """Per MID of an account whose winning case is recent: completion and unit measures."""
    recent = cases.where(F.col("created_at") >= F.lit(cfg.report_start).cast("timestamp_ntz"))
    mids = merchant_ids.select("merchant_id", "original_merchant_id", "account_id").hint("merge")
    activation = lifecycle.select("original_merchant_id", "activation_month").hint("merge")
    rate_months = spine.select(F.col("base_month").alias("rate_month"))
    rows = (recent.join(mids, "account_id", "inner")
            .join(activation, "original_merchant_id", "inner")
            .join(F.broadcast(rate_months), F.col("activation_month") == F.col("rate_month"), "left"))
    completed = flag((F.col("status") == COMPLETE_STATUS)
                     | (month_of(F.col("install_date")) <= F.col("rate_month")))
    extra_days = F.coalesce(F.col("extra_days"), F.lit(0))
    extra_person = flag(F.col("extra_person"))
    milestone_flags = {f"{name}_flag": flag(F.col(column).isNotNull()) for column, name in MILESTONES}
    return (rows.withColumns({"install_completed_flag": completed, "extra_days": extra_days,
                              "_extra_person": extra_person, **milestone_flags})
            .withColumns({
                "installers_count": F.col("_extra_person") + F.col("install_completed_flag"),
                "staffed_units": (F.col("_extra_person") + flag(F.col("install_resource").isNotNull()))
                * (F.col("extra_days") + 1),
                "milestone_count": sum((F.col(k) for k in list(milestone_flags)[1:]),
                                       F.col(list(milestone_flags)[0])),
            })
            .withColumn("completed_units",
                        (F.col("extra_days") + F.col("install_completed_flag")) * F.col("installers_count"))
            .select(*WORK_UNIT_COLUMNS))


def with_rates(work_units: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the activation month's unit rates and pools, all in one join, so the ledger is read once."""
    month_rates = rates.select(F.col("base_month").alias("_rate_month"),
                               F.col("cost_per_milestone").alias("_milestone_rate"),
                               F.col("cost_per_install_unit").alias("_install_rate"),
                               F.col("installers_amount").alias("_installers"),
                               F.col("other_amount").alias("_other"),
                               F.col("total_amount").alias("_total"))
    return work_units.join(F.broadcast(month_rates), F.col("rate_month") == F.col("_rate_month"), "left")


def with_standard_cost(rated: DataFrame) -> DataFrame:
    """Rate × units at the activation month's rates; zero when there is no rate month."""
    return (rated.withColumns({
        "cost_per_install_unit": F.coalesce(F.col("_install_rate"), F.lit(0.0)),
        "milestone_unit_cost": F.coalesce(F.col("_milestone_rate"), F.lit(0.0)),
    }).withColumn("install_cost", F.col("cost_per_install_unit") * F.col("completed_units"))
        .withColumn("standard_cost", F.lit(6) * F.col("milestone_unit_cost") + F.col("install_cost")))


def with_cohort_allocation(rated: DataFrame, work_units: DataFrame) -> DataFrame:
    """Spread the activation month's pools over its cohort by staffed units and milestones."""
    cohort = (work_units.groupBy(F.col("activation_month").alias("_cohort"))
              .agg(F.sum("staffed_units").alias("month_staffed_units"),
                   F.sum("milestone_count").alias("month_milestones")))
    joined = rated.join(F.broadcast(cohort), F.col("activation_month").eqNullSafe(F.col("_cohort")), "left")
    return (joined.withColumns({
        "installer_unit_cost": div0(F.col("_installers"), F.col("month_staffed_units")),
        "other_unit_cost": div0(F.col("_other"), F.col("month_milestones")),
    }).withColumns({
        "installer_cost": F.col("installer_unit_cost") * F.col("staffed_units"),
        "other_cost": F.col("other_unit_cost") * F.col("milestone_count"),
    }).withColumn("allocated_total", first_match(
        [(F.col("other_cost") == 0, div0(F.col("_total"), F.col("staffed_units") + F.col("milestone_count")))],
        F.col("installer_cost") + F.col("other_cost"))))


def merchant_standard_cost(work_units: DataFrame, rates: DataFrame) -> DataFrame:
    return with_standard_cost(with_rates(work_units, rates)).select(
        "merchant_id", "cost_per_install_unit", "milestone_unit_cost", "install_cost", "standard_cost")


def merchant_cohort_allocation(work_units: DataFrame, rates: DataFrame) -> DataFrame:
    return with_cohort_allocation(with_rates(work_units, rates), work_units).select(
        "merchant_id", "month_staffed_units", "month_milestones", "installer_unit_cost",
        "installer_cost", "other_unit_cost", "other_cost", "allocated_total")


def merchant_implementation_cost(work_units: DataFrame, rates: DataFrame) -> DataFrame:
    """Work units, standard cost and cohort allocation side by side, one row per MID."""
    costed = with_cohort_allocation(with_standard_cost(with_rates(work_units, rates)), work_units)
    milestone_costs = {f"{name}_cost": F.col("milestone_unit_cost") for _, name in MILESTONES}
    return costed.withColumns(milestone_costs).select(*FLAGSHIP_COLUMNS)


def onboarding_funnel(lifecycle: DataFrame, cases: DataFrame) -> DataFrame:
    """Per acceptance month and vertical, merchants that reached each onboarding stage and median durations."""
    group = F.struct("accepted_month", "approved_vertical").alias("_group")
    reached = sum(F.col(column).isNotNull().cast("int") for column, _ in MILESTONES)
    merchants = lifecycle.join(
        cases.select("account_id", "status", "install_date", F.lit(True).alias("_case"), reached.alias("_reached")),
        "account_id", "left").select(
        group, "status", "_case", "_reached", "install_date", "activation_month", "activated_arr",
        F.datediff("install_date", "accepted_date").alias("_install"),
        F.datediff("first_transaction_date", "accepted_date").alias("_transaction"))
    counts = merchants.groupBy("_group").agg(
        F.count(F.lit(1)).alias("accepted_count"), F.count("_case").alias("case_count"),
        F.count_if(F.col("_reached") > 0).alias("started_count"),
        F.count_if(F.col("_reached") == len(MILESTONES)).alias("all_milestones_count"),
        F.count("install_date").alias("installed_count"),
        F.count_if(F.col("status") == COMPLETE_STATUS).alias("completed_count"),
        F.count_if(F.col("activation_month").isNotNull() & (F.col("activated_arr") > 0)).alias("activated_count"))
    for value, name in (("_install", "days_to_install"), ("_transaction", "days_to_first_transaction")):
        counts = counts.join(exact_median_by(merchants, "_group", value, name), "_group", "left")
    return counts.select("_group.*", *[c for c in counts.columns if c != "_group"])
