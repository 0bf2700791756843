"""Agent compensation: residual payments and signed agent transactions in one ledger.

Both feeds are filtered at the scan, tied to their original merchant with an
equi-join, classified with ordered rule lists on the description, and
unioned by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.functions import contains_ci, first_match, in_list, month_of, starts_ci

AMOUNT_TYPE = "decimal(28,2)"
INVOICE_FUNDING_PREFIX = "Activation - Invoice Funding"
MONTHLY_RESIDUALS = "Monthly Residuals"
# A payout description of exactly this length is a plain monthly residual.
MONTHLY_RESIDUAL_LENGTH = 37

RESIDUAL_ENTRY_COLUMNS = (
    "payment_id", "agent_id", "transaction_id", "payroll_id", "completed_at", "accrual_at",
    "merchant_id", "original_merchant_id", "amount",
)
CLASSIFIED_COLUMNS = (
    "transaction_id", "agent_id", "payroll_id", "merchant_id", "original_merchant_id", "completed_at",
    "accrual_at", "type", "type_label", "description", "type_detail", "residual_detail", "amount",
)
SIGNED_COLUMNS = (
    "transaction_id", "agent_id", "payroll_id", "merchant_id", "original_merchant_id", "completed_at",
    "accrual_at", "type", "type_label", "description", "type_detail", "residual_detail", "debit_sign",
    "payroll_sign", "original_amount", "residual_multiplier", "signed_amount",
)
LEDGER_COLUMNS = (
    "source", "agent_id", "transaction_id", "payroll_id", "completed_at", "accrual_at", "merchant_id",
    "original_merchant_id", "related_to_merchant", "description", "type_label", "type", "type_detail",
    "residual_detail", "debit_sign", "payroll_sign", "original_amount", "residual_multiplier", "amount",
)


def known_merchants(merchant_ids: DataFrame) -> DataFrame:
    """MID to original merchant, for MIDs that have one. Grows with the merchants, so it is joined by shuffle."""
    return merchant_ids.where(F.col("original_merchant_id").isNotNull()).select(
        "merchant_id", "original_merchant_id").hint("merge")


def payout_lookup(transactions: DataFrame) -> DataFrame:
    """Payroll id and completion time per payout transaction; exact repeats count once."""
    return (transactions.select("transaction_id", "payroll_id", "completed_at")
            .dropDuplicates(["transaction_id"]))


def eligible_residuals(payments: DataFrame, merchant_ids: DataFrame, cfg: Config) -> DataFrame:
    """Residual payments that count as compensation, with their original merchant."""
    kept = payments.where(
        (F.col("agent_excluded") == F.lit(False)) & (F.col("merchant_excluded") == F.lit(False))
        & (F.col("residual") != 0) & (F.col("month") >= F.lit(cfg.compensation_start))
        & (F.col("is_deleted") == "false"))
    return (kept.join(known_merchants(merchant_ids), "merchant_id", "inner")
            .select("payment_id", "agent_id", "transaction_id",
                    F.col("month").cast("timestamp_ntz").alias("accrual_at"), "merchant_id",
                    "original_merchant_id", F.col("residual").alias("amount")))


def with_payouts(residuals: DataFrame, payouts: DataFrame) -> DataFrame:
    """Attach payroll id and completion time of each residual's payout transaction.

    Residuals without a payout id (a large share of them) cannot match, so
    they skip the join instead of hashing every NULL key into one task.
    """
    known = residuals.where(F.col("transaction_id").isNotNull())
    unpaid = (residuals.where(F.col("transaction_id").isNull())
              .withColumns({"payroll_id": F.lit(None).cast("string"),
                            "completed_at": F.lit(None).cast("timestamp_ntz")}))
    matched = known.join(payout_lookup(payouts), "transaction_id", "left")
    return matched.select(*RESIDUAL_ENTRY_COLUMNS).unionByName(unpaid.select(*RESIDUAL_ENTRY_COLUMNS))


def residual_entries(payments: DataFrame, merchant_ids: DataFrame, transactions: DataFrame,
                     cfg: Config) -> DataFrame:
    """Monthly residuals that count as compensation, tied to their original merchant."""
    return with_payouts(eligible_residuals(payments, merchant_ids, cfg), transactions)


def residual_detail_expr(cfg: Config) -> F.Column:
    desc = F.col("description")
    residual_rules = [
        (contains_ci(desc, "Referral Residual"), "Referral Residual"),
        (contains_ci(desc, "Qualified Account Executive"), "Qualified Account Executive"),
        (contains_ci(desc, "Area Manager Residual"), "Area Manager Residuals"),
        (contains_ci(desc, "silver"), "Silver Tier True Up"),
        (contains_ci(desc, "gold"), "Gold Tier True Up"),
        (contains_ci(desc, "Office Residuals"), "Office Residuals"),
        (contains_ci(desc, cfg.programme_code), cfg.programme_label),
        (contains_ci(desc, "Senior Sales Partner Residual"), "Senior Sales Partner Residual"),
        (contains_ci(desc, "Guaranteed"), "Residual Guaranteed True-Up"),
        (F.lower(desc).like("%40% / 20% residual%"), "40% / 20% Residual True Up"),
        (contains_ci(desc, "True Up"), "Residual True Up"),
        (starts_ci(desc, "Residual for")
         & ((F.length(desc) == MONTHLY_RESIDUAL_LENGTH) | contains_ci(desc, "part 2")), MONTHLY_RESIDUALS),
    ]
    return first_match([
        (F.col("type") == "residual", first_match(residual_rules, "Other Residuals")),
        ((F.col("type") == "miscellaneous") & contains_ci(desc, "Office Residuals"), "Office Residuals"),
    ], "Non Residual")


def transaction_classification(transactions: DataFrame, merchant_ids: DataFrame, cfg: Config) -> DataFrame:
    """Agent pay since the compensation start with accrual time and description-based details."""
    desc = F.col("description")
    start = F.lit(cfg.compensation_start).cast("timestamp_ntz")
    return (transactions.where(F.col("completed_at") >= start)
            .join(known_merchants(merchant_ids), "merchant_id", "inner")
            .withColumns({
                "accrual_at": F.when(F.col("type") == "residual",
                                     F.col("completed_at") - F.expr("INTERVAL 1 MONTH"))
                .otherwise(F.col("completed_at")),
                "type_detail": F.when(starts_ci(desc, INVOICE_FUNDING_PREFIX) & ~contains_ci(desc, "rue"),
                                      F.lit("invoice_funding")).otherwise(F.col("type")),
                "residual_detail": residual_detail_expr(cfg),
            })
            .select(*CLASSIFIED_COLUMNS))


def transaction_signed_amounts(classified: DataFrame) -> DataFrame:
    """Normalised signs; monthly residuals carried by the residual feed are zeroed, not dropped."""
    label, desc = F.col("type_label"), F.col("description")
    debit_sign = F.when(in_list("type_label", ("Debit", "Chargeback")) & (F.col("amount") > 0), F.lit(-1)).otherwise(F.lit(1))
    payroll_factor = first_match([
        (label == "Residual Buyout Debit", -1),
        (in_list("type_label", ("Advance Against Bonuses", "Advance Against Residuals")), 0),
        (label == "Merchant Fee Debit W2 (Post-tax)", 1),
        (desc == "Loan Settlement", -1),
        (desc == "Loan Payoff Settlement", 0),
    ], 1)
    multiplier = F.when((F.col("type") == "residual") & (F.col("residual_detail") == MONTHLY_RESIDUALS),
                        F.lit(0)).otherwise(F.lit(1))
    return (classified.withColumns({
        "debit_sign": debit_sign,
        "payroll_sign": payroll_factor * debit_sign,
        "original_amount": F.col("amount"),
        "residual_multiplier": multiplier,
    }).withColumn("signed_amount",
                  (F.col("original_amount") * F.col("payroll_sign") * F.col("residual_multiplier"))
                  .cast(AMOUNT_TYPE))
        .select(*SIGNED_COLUMNS))


def compensation_ledger(residuals: DataFrame, signed: DataFrame) -> DataFrame:
    """Residual entries and signed transactions in one table, tagged by feed, duplicates kept."""
    related = F.when(F.col("merchant_id").isNull(), F.lit("No Merchant")).otherwise(F.lit("Merchant"))
    residual_rows = residuals.select(
        F.lit("Residuals").alias("source"), "agent_id", "transaction_id", "payroll_id", "completed_at",
        "accrual_at", "merchant_id", "original_merchant_id", related.alias("related_to_merchant"),
        F.lit(MONTHLY_RESIDUALS).alias("description"), F.lit("Residual").alias("type_label"),
        F.lit("residual").alias("type"), F.lit("residual").alias("type_detail"),
        F.lit(MONTHLY_RESIDUALS).alias("residual_detail"), F.lit(1).alias("debit_sign"),
        F.lit(1).alias("payroll_sign"), F.col("amount").alias("original_amount"),
        F.lit(1).alias("residual_multiplier"), F.col("amount").cast(AMOUNT_TYPE).alias("amount"))
    transaction_rows = signed.select(
        F.lit("Agent Transactions").alias("source"), "agent_id", "transaction_id", "payroll_id",
        "completed_at", "accrual_at", "merchant_id", "original_merchant_id",
        related.alias("related_to_merchant"), "description", "type_label", "type", "type_detail",
        "residual_detail", "debit_sign", "payroll_sign", "original_amount", "residual_multiplier",
        F.col("signed_amount").alias("amount"))
    return residual_rows.unionByName(transaction_rows).select(*LEDGER_COLUMNS)


def merchant_direct_compensation(dimension: DataFrame, ledger: DataFrame, cfg: Config) -> DataFrame:
    """Per merchant activated since the report start: first-full-month residuals and other pay.

    The ledger is first reduced to one row per (merchant, residual or not,
    accrual time), which collapses a hot merchant's many entries before the
    join shuffle.
    """
    is_residual = F.col("type") == "residual"
    compact = (ledger.where(F.col("original_merchant_id").isNotNull())
               .groupBy("original_merchant_id", is_residual.alias("_residual"),
                        F.when(is_residual, F.col("accrual_at")).alias("_accrual"))
               .agg(F.sum("amount").alias("_amount")))
    cohort = (dimension.where(F.col("activation_month") >= F.lit(cfg.report_start))
              .select("original_merchant_id", "activation_month", "sales_channel", "first_full_month"))
    joined = cohort.join(compact, "original_merchant_id", "left")
    residual_match = F.col("_residual") & (F.col("_accrual") == F.col("first_full_month").cast("timestamp_ntz"))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return (joined.groupBy("original_merchant_id", "activation_month", "sales_channel")
            .agg(F.sum(F.when(residual_match, F.col("_amount"))).alias("residuals_direct"),
                 F.sum(F.when(~F.col("_residual"), F.col("_amount"))).alias("commissions_direct"))
            .select("original_merchant_id", "activation_month", "sales_channel",
                    F.coalesce(F.col("residuals_direct").cast(AMOUNT_TYPE), zero).alias("residuals_direct"),
                    F.coalesce(F.col("commissions_direct").cast(AMOUNT_TYPE), zero).alias("commissions_direct")))


def agent_compensation_monthly(ledger: DataFrame) -> DataFrame:
    """Compensation per agent, accrual month, feed, type and residual detail."""
    return (ledger.groupBy("agent_id", month_of(F.col("accrual_at")).alias("accrual_month"), "source",
                           "type", "residual_detail")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"),
                 F.count(F.lit(1)).alias("entries")))


def merchant_compensation_monthly(ledger: DataFrame) -> DataFrame:
    """Agent pay per original merchant and accrual month: residuals versus all other pay."""
    is_residual = F.col("type") == "residual"
    return (ledger.groupBy("original_merchant_id", month_of(F.col("accrual_at")).alias("accrual_month"))
            .agg(F.sum(F.when(is_residual, F.col("amount"))).cast("decimal(38,2)").alias("residual_amount"),
                 F.sum(F.when(~is_residual, F.col("amount"))).cast("decimal(38,2)").alias("other_amount"),
                 F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
                 F.count(F.lit(1)).alias("entries")))


def residual_payout_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per agent and month, residual payments against the payouts that the ledger zeroes because of them.

    Both sides are summed in one grouping, where a missing agent is an agent like any other.
    """
    month = month_of(F.col("accrual_at")).alias("accrual_month")
    paid_out = F.col("original_amount") * F.col("payroll_sign")
    payments = ledger.where(F.col("source") == "Residuals").select(
        "agent_id", month, F.col("amount").alias("payment"), F.lit(None).cast(AMOUNT_TYPE).alias("payout"),
        F.lit("payment").alias("side"))
    payouts = (ledger.where(F.col("residual_multiplier") == 0)
               .groupBy("transaction_id").agg(F.min(F.struct("agent_id", "accrual_at", paid_out.alias("payout"))).alias("row"))
               .select("row.*").select("agent_id", month, F.lit(None).cast(AMOUNT_TYPE).alias("payment"),
                                       F.col("payout").cast(AMOUNT_TYPE), F.lit("payout").alias("side")))
    zero = F.lit(0).cast("decimal(38,2)")
    sums = payments.unionByName(payouts).groupBy("agent_id", "accrual_month").agg(
        *[F.coalesce(F.sum(side).cast("decimal(38,2)"), zero).alias(f"{side}_amount") for side in ("payment", "payout")],
        F.min("side").alias("_first"), F.max("side").alias("_last"))
    gap = F.col("payment_amount") - F.col("payout_amount")
    return sums.select("agent_id", "accrual_month", "payment_amount", "payout_amount",
                       gap.cast("decimal(38,2)").alias("gap"), first_match([
                           (F.col("_first") == "payout", "payout only"),
                           (F.col("_last") == "payment", "payment only"),
                           (gap == 0, "balanced"),
                       ], "different").alias("status"))


def agent_monthly_scorecard(lifecycle: DataFrame, ledger: DataFrame, agent_days: DataFrame) -> DataFrame:
    """Per agent and month, activated merchants and revenue beside residuals and other pay.

    Activations and pay meet in one grouping, so an agent may have either or both, and merchants and pay
    without an agent share a row. The agent's type is that of its last day in the month.
    """
    activated = lifecycle.where((F.col("activated_arr") > 0) & F.col("activation_month").isNotNull()).select(
        "agent_id", F.col("activation_month").alias("month"), F.lit(1).alias("activated"), "activated_arr",
        F.lit(None).cast(AMOUNT_TYPE).alias("residual"), F.lit(None).cast(AMOUNT_TYPE).alias("other"))
    residual = F.col("type") == "residual"
    pay = ledger.select("agent_id", month_of(F.col("accrual_at")).alias("month"), F.lit(0).alias("activated"),
                        F.lit(None).cast("decimal(18,2)").alias("activated_arr"),
                        F.when(residual, F.col("amount")).alias("residual"), F.when(~residual, F.col("amount")).alias("other"))

    def total(name: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(name).cast(kind), F.lit(0).cast(kind))

    sums = activated.unionByName(pay).groupBy("agent_id", "month").agg(
        F.sum("activated").alias("activated_count"), total("activated_arr", AMOUNT_TYPE).alias("activated_arr"),
        total("residual", "decimal(38,2)").alias("residual_pay"), total("other", "decimal(38,2)").alias("other_pay"))
    status = agent_days.groupBy("agent_id", month_of(F.col("day")).alias("month")).agg(
        F.max(F.struct("day", "agent_type", "sales_channel")).alias("last"))
    return sums.join(status, ["agent_id", "month"], "left").select(
        "agent_id", "month", "last.agent_type", "last.sales_channel", "activated_count", "activated_arr", "residual_pay",
        "other_pay")
