"""Monthly activations and productive headcount of the activated cohort.

Distinct counts are taken by first reducing to distinct (month, kind, id)
rows, which Spark pre-aggregates on the map side, and then counting per
month; this avoids one ``Expand`` copy of every merchant row per distinct
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERTICALS = (("Restaurant", "restaurant"), ("Express", "express"), ("SMB", "smb"))
ACTIVATION_COLUMNS = (
    *[f"non_dealer_{v}" for _, v in VERTICALS], *[f"dealer_{v}" for _, v in VERTICALS], "activated_total",
)
PRODUCTIVE_COLUMNS = ("salary_productive", "commission_productive", "bdr_productive")


def activated(dimension: DataFrame) -> DataFrame:
    """Merchants with positive activated ARR (NULL excluded)."""
    return dimension.where(F.col("activated_arr") > 0)


def _on_spine(spine: DataFrame, monthly: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return (F.broadcast(spine).join(monthly, spine["base_month"] == monthly["activation_month"], "left")
            .select("base_month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]))


def monthly_activations(spine: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per spine month: activations by approved vertical and dealer channel, plus the distinct total."""
    channel, vertical = F.col("sales_channel"), F.col("approved_vertical")
    aggs = []
    for name, suffix in VERTICALS:
        aggs.append(F.count_if((vertical == name) & channel.isNotNull() & (channel != "Dealer"))
                    .alias(f"non_dealer_{suffix}"))
    for name, suffix in VERTICALS:
        aggs.append(F.count_if((vertical == name) & (channel == "Dealer")).alias(f"dealer_{suffix}"))
    aggs.append(F.count_distinct("original_merchant_id").alias("activated_total"))
    monthly = activated(dimension).groupBy("activation_month").agg(*aggs)
    return _on_spine(spine, monthly, ACTIVATION_COLUMNS)


def productive_ids(dimension: DataFrame) -> DataFrame:
    """Distinct (activation_month, kind, id) of productive salary agents, commission agents and BDRs."""
    kinds = F.array(
        F.struct(F.lit("salary_productive").alias("kind"),
                 F.when(F.col("sales_channel") == "Salary", F.col("agent_id")).alias("id")),
        F.struct(F.lit("commission_productive").alias("kind"),
                 F.when(F.col("sales_channel") == "Commission", F.col("agent_id")).alias("id")),
        F.struct(F.lit("bdr_productive").alias("kind"),
                 F.when(F.col("lead_source") == "BDR", F.col("bdr_id")).alias("id")),
    )
    return (activated(dimension).select("activation_month", F.inline(kinds))
            .where(F.col("id").isNotNull()).distinct())


def monthly_productive_headcount(spine: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per spine month: distinct salaried agents, commission agents and BDR reps with an activation."""
    monthly = (productive_ids(dimension).groupBy("activation_month")
               .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in PRODUCTIVE_COLUMNS]))
    return _on_spine(spine, monthly, PRODUCTIVE_COLUMNS)


def monthly_activations_approx(spine: DataFrame, dimension: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the activation total and the three productive headcounts."""
    rows = activated(dimension)
    monthly = rows.groupBy("activation_month").agg(
        F.approx_count_distinct("original_merchant_id", rsd).alias("activated_total"),
        F.approx_count_distinct(F.when(F.col("sales_channel") == "Salary", F.col("agent_id")), rsd)
        .alias("salary_productive"),
        F.approx_count_distinct(F.when(F.col("sales_channel") == "Commission", F.col("agent_id")), rsd)
        .alias("commission_productive"),
        F.approx_count_distinct(F.when(F.col("lead_source") == "BDR", F.col("bdr_id")), rsd)
        .alias("bdr_productive"))
    return _on_spine(spine, monthly, ("activated_total", *PRODUCTIVE_COLUMNS))
