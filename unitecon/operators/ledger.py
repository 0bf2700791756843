"""General ledger: scope, merchant resolution, categories, monthly summary and pools.

The ledger is the largest input. Its plan is: one scan with the amount and
account filters pushed into Parquet, a join to the P&L mapping (a small
dimension that Catalyst broadcasts when its measured size is under the
broadcast threshold), per-line classification in generated code, and one
partially-aggregated group-by. Every pool below is a month- or
merchant-grain aggregate over the classified lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.functions import cond_sum, first_match, in_list, month_of, starts_ci, try_ratio

# Decimal type of an exact sum of ledger amounts.
SUM_TYPE = "decimal(28,2)"

# Cost-of-revenue lines excluded from acquisition cost when they sit in one of
# the service sub-functions below. Both spellings of services cost of revenue
# occur in the mapping.
COST_OF_REVENUE_L3 = (
    "Cost of Revenue Allocation",
    "Software Cost Of Revenue",
    "Transaction Cost Of Revenue",
    "Services Cost Of Revenu",
    "Services Cost Of Revenue",
    "Hardware Cost Of Revenue",
)
SERVICE_SUB_FUNCTIONS = ("Call Center", "Deployment", "Implementation", "Shared Services")
ALLOCATION_L3 = "Cost of Revenue Allocation"

# P&L lines regrouped into unit-economics categories.
FACILITIES_L3 = (
    "Allocations",
    "Building Lease Payments",
    "Cloud Services",
    "Contractors and Consultants",
    "Equipment And Supplies",
    "Facilities And Other",
    "Marketing Expenses",
    "Misc Expenses",
    "Other Outside Services",
    "Taxes",
)
FRINGE_L3 = ("401(K) Match", "Employee Welfare", "Other Employee Expenses", "Payroll Benefits", "Payroll Taxes")
BONUS_L3 = ("Bonuses", "Commissions")
GAAP_COMMISSION_L3 = ("Commissions Capitalization", "Commissions Amortization")
REFERRAL_LINE_MEMO = "Client Referral Bonus"
REFERRAL_MEMO_PREFIX = "Referred"

# A MID is a run of 24 lower-case alphanumerics; payroll memos name a
# 9-character employee id after one of three prefixes.
MID_PATTERN = "[a-z0-9]{24}"
EMPLOYEE_PATTERN = "(?:ADPID#_|ADPID#|ADPAID#)([A-Z0-9]{9})"

SCOPE_COLUMNS = (
    "gl_line_id", "period", "account_department_id", "account_number", "department_number",
    "class_name", "amount", "tagged_merchant_id", "memo", "line_memo",
    "pnl_l1", "pnl_l2", "pnl_l3", "sub_function", "cac_class",
)

MONTHLY_KEYS = (
    "period", "department_number", "merchant_id", "pnl_l1", "pnl_l2", "pnl_l3",
    "cac_treatment", "unit_economics_l3", "sub_function", "cac_class",
)


def _line_in_scope(cfg: Config) -> F.Column:
    return ((F.col("amount") != 0)
            & ~F.col("account_number").startswith(cfg.excluded_account_prefix)
            & ~in_list("coalesce(class_name, 'na')", cfg.excluded_classes))


def _mapping_in_scope(pnl: DataFrame) -> DataFrame:
    return pnl.where(
        (F.col("ebitda_presentation") == "EBITDA")
        & (F.col("net_revenue_presentation") == "Net Revenue")
        & (F.col("pnl_l2") != "G&A")
        & (F.col("pnl_l3") != "Severance")
    ).select("account_department_id", "pnl_l1", "pnl_l2", "pnl_l3", "sub_function", "cac_class")


def ledger_scope(gl_lines: DataFrame, pnl: DataFrame, cfg: Config, also: tuple[str, ...] = ()) -> DataFrame:
    """Ledger lines inside unit-economics scope with their P&L mapping attached, and further line columns."""
    return (gl_lines.where(_line_in_scope(cfg))
            .join(_mapping_in_scope(pnl), "account_department_id", "inner").select(*SCOPE_COLUMNS, *also))


def merchant_id_expr() -> F.Column:
    """Tagged MID, else the first MID-shaped token of the line memo, else NULL."""
    return F.coalesce(F.col("tagged_merchant_id"),
                      F.regexp_substr(F.col("line_memo"), F.lit(MID_PATTERN)))


def employee_id_expr() -> F.Column:
    return F.nullif(F.regexp_extract(F.col("line_memo"), EMPLOYEE_PATTERN, 1), F.lit(""))


def cac_treatment_expr() -> F.Column:
    l3 = F.col("pnl_l3")
    return first_match([
        (in_list("pnl_l3", COST_OF_REVENUE_L3) & in_list("sub_function", SERVICE_SUB_FUNCTIONS), "exclude from CAC"),
        (l3 == ALLOCATION_L3, "the rest of allocations"),
    ], "keep as CAC")


def cost_category_expr(cfg: Config) -> F.Column:
    l3 = F.col("pnl_l3")
    return first_match([
        (in_list("account_number", cfg.shipping_accounts), "Shipping Cost of Revenue"),
        (in_list("pnl_l3", FACILITIES_L3), "Facilities & 3rd Party Services"),
        (in_list("pnl_l3", FRINGE_L3), "Fringe Benefits"),
        (in_list("pnl_l3", BONUS_L3), "Bonuses Commissions"),
        (in_list("pnl_l3", GAAP_COMMISSION_L3), "GAAP Commissions"),
        ((l3 == cfg.referral_l3) & starts_ci(F.col("memo"), REFERRAL_MEMO_PREFIX)
         & (F.col("line_memo") == REFERRAL_LINE_MEMO), "Merchant Referral"),
        (l3 == cfg.referral_l3, "Other Referral"),
    ], l3)


def classified_lines(scope: DataFrame, cfg: Config) -> DataFrame:
    """Scoped lines with merchant id, CAC treatment and cost category (line grain)."""
    return scope.withColumns({
        "merchant_id": merchant_id_expr(),
        "cac_treatment": cac_treatment_expr(),
        "unit_economics_l3": cost_category_expr(cfg),
    })


def ledger_merchant_resolution(scope: DataFrame) -> DataFrame:
    return scope.select("gl_line_id", "period", merchant_id_expr().alias("merchant_id"))


def ledger_employee_resolution(scope: DataFrame) -> DataFrame:
    return scope.select("gl_line_id", "period", employee_id_expr().alias("employee_id"))


def ledger_cac_exclusion(scope: DataFrame) -> DataFrame:
    return scope.select("gl_line_id", "period", cac_treatment_expr().alias("cac_treatment"))


def ledger_cost_categories(scope: DataFrame, cfg: Config) -> DataFrame:
    return scope.select("gl_line_id", "period", cost_category_expr(cfg).alias("unit_economics_l3"))


def ledger_monthly(lines: DataFrame) -> DataFrame:
    """Exact monthly sums over the ten reporting keys; NULL is its own key value."""
    return lines.groupBy(*MONTHLY_KEYS).agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))


def _department_split(cfg: Config, amount: str = "amount") -> list[F.Column]:
    dept = F.col("department_number")
    return [
        cond_sum(dept == cfg.installer_department, F.col(amount)).cast(SUM_TYPE).alias("installers_amount"),
        cond_sum(dept.isNotNull() & (dept != cfg.installer_department), F.col(amount))
        .cast(SUM_TYPE).alias("other_amount"),
    ]


def _implementation_lines(lines: DataFrame, cfg: Config) -> DataFrame:
    return lines.where((F.col("sub_function") == "Implementation")
                       & (F.col("period") >= F.lit(cfg.report_start)))


def implementation_pool(lines: DataFrame, cfg: Config) -> DataFrame:
    """Monthly implementation pool from all spend not classed Non CAC.

    ``lines`` may be line grain or ``ledger_monthly`` rows: both give the
    same exact sums.
    """
    return (_implementation_lines(lines, cfg).where(F.col("cac_class") != "Non CAC")
            .groupBy("period")
            .agg(*_department_split(cfg), F.sum("amount").cast(SUM_TYPE).alias("total_amount")))


def implementation_pool_untagged(lines: DataFrame, cfg: Config) -> DataFrame:
    """Monthly implementation pool from CAC-class spend that names no merchant."""
    return (_implementation_lines(lines, cfg)
            .where((F.col("cac_class") == "CAC") & F.col("merchant_id").isNull())
            .groupBy("period")
            .agg(*_department_split(cfg), F.sum("amount").cast(SUM_TYPE).alias("total_amount")))


def merchant_tagged_implementation(lines: DataFrame, cfg: Config) -> DataFrame:
    """CAC-class implementation spend booked against a merchant, per MID and month."""
    return (_implementation_lines(lines, cfg)
            .where((F.col("cac_class") == "CAC") & F.col("merchant_id").isNotNull())
            .groupBy("merchant_id", "period")
            .agg(*_department_split(cfg), F.sum("amount").cast(SUM_TYPE).alias("amount")))


# Sales functions with acquisition pools: (sub_function, column prefix).
POOL_FUNCTIONS = (
    ("BDR", "bdr"),
    ("Commission Only", "commission_only"),
    ("Salary", "salary"),
    ("Dealer Management", "dealer_mgmt"),
    ("Sales Management", "sales_mgmt"),
    ("Dealer", "dealer"),
    ("1099s", "agents_1099"),
)
BONUS_CATEGORY = "Bonuses Commissions"


def acquisition_cost_pools(lines: DataFrame) -> DataFrame:
    """Monthly acquisition pools: total, referral, and bonus vs other spend per sales function."""
    sub, cat, amount = F.col("sub_function"), F.col("unit_economics_l3"), F.col("amount")
    aggs = [F.sum(amount).cast(SUM_TYPE).alias("total_amount"),
            cond_sum(cat == "Merchant Referral", amount).cast(SUM_TYPE).alias("referral_pool")]
    for function, prefix in POOL_FUNCTIONS:
        aggs.append(cond_sum((sub == function) & (cat == BONUS_CATEGORY), amount)
                    .cast(SUM_TYPE).alias(f"{prefix}_bonus_pool"))
        aggs.append(cond_sum((sub == function) & (cat != BONUS_CATEGORY), amount)
                    .cast(SUM_TYPE).alias(f"{prefix}_non_commission_pool"))
    return lines.where(F.col("cac_class") != "Non CAC").groupBy("period").agg(*aggs)


def function_category_costs(lines: DataFrame, month: dt.date) -> DataFrame:
    """One month's spend outside Non CAC by category, sub-function and CAC class."""
    return (lines.where((F.col("period") == F.lit(month)) & (F.col("cac_class") != "Non CAC"))
            .groupBy("unit_economics_l3", "sub_function", "cac_class")
            .agg(F.sum("amount").cast(SUM_TYPE).alias("amount")))


def ledger_spend_review(lines: DataFrame, month: dt.date) -> DataFrame:
    """One month's scoped spend by category, department and account, in whole units."""
    return (lines.where(F.col("period") == F.lit(month))
            .groupBy("unit_economics_l3", "department_number", "account_number")
            .agg(F.round(F.sum("amount"), 0).alias("total_amount"))
            .orderBy(F.col("unit_economics_l3").asc_nulls_last(),
                     F.col("department_number").asc_nulls_last(),
                     F.col("total_amount").desc()))


def spend_review_sub_functions(lines: DataFrame, month: dt.date) -> DataFrame:
    """Companion list: distinct sub-functions of the month's lines outside Non CAC."""
    return (lines.where((F.col("period") == F.lit(month)) & (F.col("cac_class") != "Non CAC"))
            .select("sub_function").distinct())


def ledger_control_totals(gl_lines: DataFrame, pnl: DataFrame, cfg: Config) -> DataFrame:
    """Per period: raw lines and amount, scoped lines and amount, monthly-summary amount.

    One pass over the ledger: every line is kept, lines in scope are labelled,
    and all are summed over the monthly keys before the totals per period. A
    line whose department has several mappings counts once as a raw line.
    """
    order = Window.partitionBy("account_department_id").orderBy("pnl_l1", "pnl_l2", "pnl_l3")
    mapping = (_mapping_in_scope(pnl).withColumn("_mapping", F.row_number().over(order))
               .withColumnRenamed("account_department_id", "_mapped_id"))
    lines = (gl_lines.withColumn("_mapped_id", F.when(_line_in_scope(cfg), F.col("account_department_id")))
             .join(mapping, "_mapped_id", "left"))
    scoped, raw = F.col("_mapping").isNotNull(), F.coalesce("_mapping", F.lit(1)) == 1
    labels = {"merchant_id": merchant_id_expr(), "cac_treatment": cac_treatment_expr(),
              "unit_economics_l3": cost_category_expr(cfg), "department_number": F.col("department_number")}
    monthly = (lines.withColumns({"_scoped": scoped, "_raw": raw})
               .withColumns({name: F.when(F.col("_scoped"), label) for name, label in labels.items()})
               .groupBy(*MONTHLY_KEYS, "_scoped")
               .agg(F.count_if("_raw").alias("raw_lines"), cond_sum(F.col("_raw"), F.col("amount")).alias("raw_amount"),
                    F.count_if("_scoped").alias("scoped_lines"),
                    cond_sum(F.col("_scoped"), F.col("amount")).alias("scoped_amount"))
               .withColumn("monthly_amount", F.col("scoped_amount").cast(SUM_TYPE)))
    zero = F.lit(0).cast(SUM_TYPE)
    return monthly.groupBy("period").agg(
        F.sum("raw_lines").alias("raw_lines"), F.sum("raw_amount").cast(SUM_TYPE).alias("raw_amount"),
        F.sum("scoped_lines").alias("scoped_lines"),
        F.coalesce(F.sum("scoped_amount").cast(SUM_TYPE), zero).alias("scoped_amount"),
        F.coalesce(F.sum("monthly_amount").cast(SUM_TYPE), zero).alias("monthly_amount"))


def ledger_posting_lag(scope: DataFrame) -> DataFrame:
    """Per period, function and posting month, acquisition-relevant spend posted then and up to then.

    ``scope`` also has ``posted_at``. Lines are summed first, so the running sums go over months.
    """
    keys = ["period", "sub_function"]
    posted = (scope.where(F.col("cac_class") != "Non CAC")
              .groupBy(*keys, month_of(F.col("posted_at")).alias("posted_month"))
              .agg(F.sum("amount").cast(SUM_TYPE).alias("posted_amount")))
    whole = Window.partitionBy(*keys)
    return (posted.withColumns({
        "posted_to_date": F.sum("posted_amount").over(whole.orderBy("posted_month")).cast("decimal(38,2)"),
        "final_amount": F.sum("posted_amount").over(whole).cast("decimal(38,2)"),
    }).withColumn("complete_share", try_ratio(F.col("posted_to_date"), F.col("final_amount"))))


def payroll_function_check(scope: DataFrame, latest_census: DataFrame) -> DataFrame:
    """Payroll booked per employee and month, with the function of the ledger beside that of the census."""
    booked = (scope.withColumn("employee_id", employee_id_expr()).where(F.col("employee_id").isNotNull())
              .groupBy("period", "employee_id", F.col("sub_function").alias("ledger_function"))
              .agg(F.sum("amount").cast(SUM_TYPE).alias("amount"), F.count(F.lit(1)).alias("line_count")))
    census = (latest_census.groupBy(F.col("file_month").alias("period"), "employee_id")
              .agg(F.max(F.struct("synced_at", "sub_function"))["sub_function"].alias("census_function"))
              .withColumn("in_census", F.lit(True)))
    matches = F.when(F.col("in_census"), F.col("ledger_function").eqNullSafe(F.col("census_function")))
    return (booked.join(census, ["period", "employee_id"], "left")
            .withColumn("in_census", F.coalesce("in_census", F.lit(False)))
            .select("period", "employee_id", "ledger_function", "amount", "line_count", "census_function", "in_census",
                    matches.alias("function_matches")))


def ledger_activation_timing(lines: DataFrame, merchant_ids: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Ledger amounts per period and P&L line, by when the merchant they name was activated.

    Lines are summed per merchant id first, so the lookup joins one row per merchant and month.
    """
    keys = ["period", "pnl_l1", "pnl_l3", "sub_function"]
    sums = lines.groupBy(*keys, "merchant_id").agg(F.sum("amount").alias("amount"))
    months = merchant_ids.select("merchant_id", "original_merchant_id").join(
        lifecycle.select("original_merchant_id", "activation_month"), "original_merchant_id").select(
        "merchant_id", "activation_month", F.lit(True).alias("found"))
    period, activated, found = F.col("period"), F.col("activation_month"), F.col("found")
    parts = {"same_month": activated == period, "activated_earlier": activated < period,
             "activated_later": activated > period, "not_activated": found & activated.isNull(),
             "no_merchant": found.isNull()}
    return sums.join(months, "merchant_id", "left").groupBy(*keys).agg(
        *[F.coalesce(cond_sum(condition, F.col("amount")), F.lit(0)).cast("decimal(38,2)").alias(f"{name}_amount")
          for name, condition in parts.items()],
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"))
