"""Hardware fulfillment: item fulfillments, their originating sales orders and COGS lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions import cond_sum, in_list, month_of

LINEAGE_COLUMNS = (
    "fulfillment_id", "customer_id", "merchant_id", "document_number", "fulfillment_date",
    "fulfillment_month", "sales_order", "so_ship_date", "so_actual_ship_date", "order_type",
)
COGS_COLUMNS = (
    "fulfillment_id", "line_number", "fulfillment_month", "merchant_id", "original_merchant_id",
    "plan_category", "agent_id", "sales_order", "order_type", "item_id", "item_name", "item_display_name",
    "item_type", "quantity", "cogs_amount",
)


def fulfillment_order_lineage(erp_transactions: DataFrame) -> DataFrame:
    """Each item fulfillment with its originating sales order (one self-join hop)."""
    fulfillments = erp_transactions.where(F.col("record_type") == "itemfulfillment")
    origins = erp_transactions.select(
        F.col("transaction_id").alias("_origin_id"), F.col("document_number").alias("sales_order"),
        F.col("ship_date").alias("so_ship_date"), F.col("actual_ship_date").alias("so_actual_ship_date"),
        "order_type")
    return (fulfillments.drop("order_type")
            .join(origins, F.col("created_from_id") == F.col("_origin_id"), "left")
            .withColumns({"fulfillment_id": F.col("transaction_id"),
                          "fulfillment_date": F.col("created_at").cast("date"),
                          "fulfillment_month": month_of(F.col("created_at"))})
            .select(*LINEAGE_COLUMNS))


def fulfillment_cogs(lineage: DataFrame, erp_lines: DataFrame, merchant_ids: DataFrame) -> DataFrame:
    """COGS lines (quantity ≤ −1) of item fulfillments, with amount, item and merchant."""
    lines = erp_lines.where((F.col("is_cogs") == "T") & (F.col("quantity") <= -1))
    mids = merchant_ids.select(F.col("merchant_id").alias("_mid"), "original_merchant_id", "plan_category",
                               "agent_id")
    return (lines.join(lineage, lines["transaction_id"] == lineage["fulfillment_id"], "inner")
            .join(mids, F.col("merchant_id") == F.col("_mid"), "left")
            .withColumn("cogs_amount", F.col("quantity") * F.col("rate"))
            .select(*COGS_COLUMNS))


def merchant_hardware_cogs(cogs: DataFrame) -> DataFrame:
    """Monthly hardware COGS per original merchant (NULL merchant is its own group)."""
    return cogs.groupBy("original_merchant_id", "fulfillment_month").agg(
        F.sum("cogs_amount").alias("cogs_amount"), F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"))


def merchant_hardware_cogs_phases(monthly_cogs: DataFrame, merchant_months: DataFrame) -> DataFrame:
    """Per original merchant, hardware COGS shipped up to its first full month versus later.

    Reads the merchant-month COGS totals, so each merchant's lines are
    already collapsed before the join to the merchant dimension. A merchant
    without a first full month counts only in the totals.
    """
    months = merchant_months.select("original_merchant_id", "first_full_month")
    rows = (monthly_cogs.where(F.col("original_merchant_id").isNotNull())
            .join(months, "original_merchant_id", "left"))
    activation = F.col("fulfillment_month") <= F.col("first_full_month")
    replacement = F.col("fulfillment_month") > F.col("first_full_month")
    return rows.groupBy("original_merchant_id", "first_full_month").agg(
        F.sum(F.when(activation, F.col("cogs_amount"))).alias("activation_cogs"),
        F.sum(F.when(replacement, F.col("cogs_amount"))).alias("replacement_cogs"),
        F.sum("cogs_amount").alias("total_cogs"),
        F.sum(F.when(activation, F.col("units"))).alias("activation_units"),
        F.sum(F.when(replacement, F.col("units"))).alias("replacement_units"),
        F.sum("lines").alias("lines"))


def hardware_order_margin(erp_transactions: DataFrame, erp_lines: DataFrame) -> DataFrame:
    """Per hardware sales order: ordered, invoiced and shipped amounts, and the margin over the goods' cost.

    Lines are summed per document before documents are matched to their order, so each line counts once
    however many invoices and fulfillments an order has.
    """
    amount = F.coalesce(F.col("quantity") * F.col("rate"), F.lit(0))
    is_cogs = (F.col("is_cogs") == "T") & (F.col("quantity") <= -1)
    totals = erp_lines.groupBy("transaction_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(amount).alias("amount"),
        cond_sum(is_cogs, -F.col("quantity")).alias("cogs_quantity"), cond_sum(is_cogs, -amount).alias("cogs_amount"))
    kind = F.col("record_type")
    documents = erp_transactions.where(in_list("record_type", ("salesorder", "invoice", "itemfulfillment"))).select(
        "transaction_id", kind, F.when(kind == "salesorder", F.col("transaction_id")).otherwise(
            F.col("created_from_id")).alias("order_id"))

    def total(record_type: str, value: str, scale: int) -> F.Column:
        return F.coalesce(cond_sum(kind == record_type, F.col(value)), F.lit(0)).cast(f"decimal(38,{scale})")

    sums = documents.where(F.col("order_id").isNotNull()).join(totals, "transaction_id").groupBy("order_id").agg(
        total("salesorder", "quantity", 2).alias("ordered_quantity"), total("salesorder", "amount", 4).alias("ordered_amount"),
        total("invoice", "amount", 4).alias("invoiced_amount"),
        total("itemfulfillment", "cogs_quantity", 2).alias("shipped_quantity"),
        total("itemfulfillment", "cogs_amount", 4).alias("shipped_cost"))
    orders = erp_transactions.where(kind == "salesorder").select(
        F.col("transaction_id").alias("order_id"), month_of(F.col("created_at")).alias("order_month"), "merchant_id",
        "order_type")
    measures = [c for c in sums.columns if c != "order_id"]
    return orders.join(sums, "order_id", "left").fillna(0, measures).withColumns({
        "open_quantity": (F.col("ordered_quantity") - F.col("shipped_quantity")).cast("decimal(38,2)"),
        "margin": (F.col("invoiced_amount") - F.col("shipped_cost")).cast("decimal(38,4)")})
