"""Original-merchant dimension: lifecycle, agent at acceptance, segments, bands, lead source.

The dimension is built in one pass: the lifecycle rows take two equi-joins
(agent status on the exact acceptance day, and first-full-month revenue)
and every label is a column expression on the joined rows. The
single-purpose views below project that same frame, so they agree with the
dimension by construction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.config import Config
from unitecon.functions import contains_ci, first_match, in_list, month_of

LIFECYCLE_COLUMNS = (
    "original_merchant_id", "account_id", "agent_id", "payments_mid", "accepted_date",
    "accepted_month", "first_transaction_date", "activation_month", "first_full_month",
    "approved_arr", "activated_arr", "approved_vertical", "activated_vertical", "is_dealer",
    "pipeline_source", "acquisition_channel", "bdr_user_id", "residual_share",
)

# Residual-share bands: (inclusive upper edge, label); a larger or NULL share
# falls in the top band.
RESIDUAL_BANDS = (
    (Decimal("0.09"), "0% to 9%"),
    (Decimal("0.19"), "10% to 19%"),
    (Decimal("0.49"), "20% to 49%"),
    (Decimal("0.79"), "50% to 79%"),
)
TOP_RESIDUAL_BAND = "80% +"

SALARY_AGENT_TYPES = ("W2-FT Salary", "W2-Monthly Guarantee")

DIMENSION_COLUMNS = (
    "original_merchant_id", "account_id", "agent_id", "accepted_date", "accepted_month",
    "activation_month", "first_full_month", "approved_arr", "activated_arr", "approved_vertical",
    "activated_vertical", "is_dealer", "pipeline_source", "employee_id", "agent_type",
    "agent_is_dealer", "sales_channel", "first_full_month_gpv",
    "first_full_month_processing_revenue", "first_full_month_software_revenue", "dealer_group",
    "agent_class", "merchant_type", "residual_share", "residual_band", "lead_source", "bdr_id",
)


def merchant_lifecycle(orig_merchants: DataFrame) -> DataFrame:
    """Original merchants with a CRM account, plus acceptance and first full month."""
    return (orig_merchants.where(F.col("account_id").isNotNull())
            .withColumns({
                "accepted_month": month_of(F.col("accepted_date")),
                "first_full_month": F.add_months(F.col("activation_month"), 1),
                "approved_vertical": F.coalesce(F.col("approved_vertical"), F.lit("SMB")),
            })
            .select(*LIFECYCLE_COLUMNS))


def with_agent_at_acceptance(lifecycle: DataFrame, agent_days: DataFrame) -> DataFrame:
    """Agent status on the exact acceptance day; no row means four NULLs.

    Daily rows compress about a hundredfold, so their files look small enough
    to broadcast when their rows do not fit the driver. Both sides are shuffled.
    """
    status = agent_days.select(
        F.col("agent_id").alias("_agent"), F.col("day").alias("_day"), "employee_id",
        "agent_type", F.col("is_dealer").alias("agent_is_dealer"), "sales_channel").hint("merge")
    return (lifecycle.join(status, (lifecycle["agent_id"] == status["_agent"])
                           & (lifecycle["accepted_date"] == status["_day"]), "left")
            .drop("_agent", "_day"))


def with_first_full_month(lifecycle: DataFrame, rollforward: DataFrame) -> DataFrame:
    """GPV and revenue of the first full month, from monthly roll-forward rows."""
    monthly = (rollforward.where(F.col("lookback_period") == "Month")
               .dropDuplicates(["original_merchant_id", "month"])
               .select(F.col("original_merchant_id").alias("_omid"), F.col("month").alias("_month"),
                       F.col("gpv").alias("first_full_month_gpv"),
                       F.col("processing_revenue").alias("first_full_month_processing_revenue"),
                       F.col("software_revenue").alias("first_full_month_software_revenue")))
    return (lifecycle.join(monthly, (lifecycle["original_merchant_id"] == monthly["_omid"])
                           & (lifecycle["first_full_month"] == monthly["_month"]), "left")
            .drop("_omid", "_month"))


def agent_segment_columns(cfg: Config) -> dict[str, F.Column]:
    named = in_list("agent_id", cfg.named_dealers)
    agent_type = F.col("agent_type")
    label = cfg.named_dealer_label
    return {
        "dealer_group": first_match([(named, label), (contains_ci(agent_type, "inactive"), "Inactive")],
                                    "Other"),
        "agent_class": first_match([
            (named, label),
            (F.col("agent_is_dealer"), "Dealer"),
            (agent_type == "1099-Inactive Lifetime", "Inactive Lifetime"),
            (contains_ci(agent_type, "inactive"), "Inactive"),
            (contains_ci(agent_type, "1099"), "1099s"),
            (in_list("agent_type", SALARY_AGENT_TYPES), "W2 Salary"),
        ], "W2 Commission Only"),
        "merchant_type": first_match([(named, label)], F.col("sales_channel")),
    }


def residual_band_expr() -> F.Column:
    share = F.col("residual_share")
    return first_match([(share <= F.lit(edge), band) for edge, band in RESIDUAL_BANDS], TOP_RESIDUAL_BAND)


def lead_columns() -> dict[str, F.Column]:
    lead = first_match([
        (F.col("pipeline_source") == "BDR", "BDR"),
        (F.col("acquisition_channel") == "Merchant Referral", "Merchant Referral"),
    ], "Non BDR")
    return {
        "lead_source": lead,
        "bdr_id": F.when((lead == "BDR") & F.col("bdr_user_id").isNull(), F.lit("NA"))
        .otherwise(F.col("bdr_user_id")),
    }


def merchant_agent_at_acceptance(lifecycle: DataFrame, agent_days: DataFrame) -> DataFrame:
    return with_agent_at_acceptance(lifecycle, agent_days).select(
        "original_merchant_id", "agent_id", "employee_id", "agent_type", "agent_is_dealer",
        "sales_channel")


def merchant_first_full_month(lifecycle: DataFrame, rollforward: DataFrame) -> DataFrame:
    return with_first_full_month(lifecycle, rollforward).select(
        "original_merchant_id", "first_full_month", "first_full_month_gpv",
        "first_full_month_processing_revenue", "first_full_month_software_revenue")


def merchant_agent_segments(lifecycle: DataFrame, agent_days: DataFrame, cfg: Config) -> DataFrame:
    return (with_agent_at_acceptance(lifecycle, agent_days)
            .withColumns(agent_segment_columns(cfg))
            .select("original_merchant_id", "dealer_group", "agent_class", "merchant_type"))


def merchant_residual_buckets(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.select("original_merchant_id", "residual_share",
                            residual_band_expr().alias("residual_band"))


def merchant_lead_attribution(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.withColumns(lead_columns()).select(
        "original_merchant_id", "lead_source", "bdr_user_id", "bdr_id")


def merchant_dimension(orig_merchants: DataFrame, agent_days: DataFrame, rollforward: DataFrame,
                       cfg: Config) -> DataFrame:
    """One row per lifecycle merchant with every attribute the reports use."""
    lifecycle = merchant_lifecycle(orig_merchants)
    joined = with_first_full_month(with_agent_at_acceptance(lifecycle, agent_days), rollforward)
    return (joined.withColumns(agent_segment_columns(cfg))
            .withColumn("residual_band", residual_band_expr())
            .withColumns(lead_columns())
            .select(*DIMENSION_COLUMNS))
