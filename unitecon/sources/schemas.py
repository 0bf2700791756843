"""Declared schema of every raw source table.

Only the columns the jobs need, or that a source promises, are declared.
A load fails when a declared column is missing or stored with another type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
D = DateType()
TS = TimestampNTZType()
MONEY = DecimalType(18, 2)
B = BooleanType()
I = IntegerType()
L = LongType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "orig_merchants": _schema(
        ("original_merchant_id", S), ("account_id", S), ("agent_id", S), ("payments_mid", S),
        ("accepted_date", D), ("first_transaction_date", D), ("activation_month", D),
        ("approved_arr", MONEY), ("activated_arr", MONEY), ("approved_vertical", S),
        ("activated_vertical", S), ("is_dealer", B), ("pipeline_source", S),
        ("acquisition_channel", S), ("bdr_user_id", S), ("residual_share", DecimalType(5, 4))),
    "merchant_ids": _schema(
        ("merchant_id", S), ("original_merchant_id", S), ("account_id", S), ("agent_id", S),
        ("accepted_date", D), ("plan_category", S)),
    "agent_days": _schema(
        ("agent_id", S), ("day", D), ("employee_id", S), ("agent_type", S), ("is_dealer", B),
        ("sales_channel", S)),
    "worker_snapshots": _schema(
        ("file_id", S), ("employee_id", S), ("file_date", D), ("synced_at", TS),
        ("position_status", S), ("worker_category", S), ("department_code", I), ("agent_id", S),
        ("employee_name", S), ("job_title", S), ("hired_date", D), ("terminated_date", D)),
    "impl_cases": _schema(
        ("case_id", S), ("account_id", S), ("case_type", S), ("status", S), ("created_at", TS),
        ("welcome_call_date", D), ("onboarding_date", D), ("menu_build_date", D),
        ("menu_consult_date", D), ("follow_up_consult_date", D), ("final_consult_date", D),
        ("install_date", D), ("install_resource", S), ("extra_days", I), ("extra_person", B)),
    "revenue_rollforward": _schema(
        ("original_merchant_id", S), ("month", D), ("lookback_period", S), ("gpv", MONEY),
        ("processing_revenue", MONEY), ("software_revenue", MONEY)),
    "residual_payments": _schema(
        ("payment_id", S), ("agent_id", S), ("transaction_id", S), ("merchant_id", S),
        ("month", D), ("residual", MONEY), ("agent_excluded", B), ("merchant_excluded", B),
        ("is_deleted", S)),
    "agent_transactions": _schema(
        ("transaction_id", S), ("agent_id", S), ("payroll_id", S), ("merchant_id", S),
        ("completed_at", TS), ("type", S), ("type_label", S), ("description", S),
        ("amount", MONEY)),
    "gl_lines": _schema(
        ("gl_line_id", L), ("posted_at", TS), ("period", D), ("account_department_id", S),
        ("account_number", S), ("department_number", S), ("class_name", S), ("amount", MONEY),
        ("tagged_merchant_id", S), ("memo", S), ("line_memo", S)),
    "pnl_account_departments": _schema(
        ("account_department_id", S), ("account_number", S), ("department_number", S),
        ("pnl_l1", S), ("pnl_l2", S), ("pnl_l3", S), ("sub_function", S), ("cac_class", S),
        ("ebitda_presentation", S), ("net_revenue_presentation", S)),
    "erp_transactions": _schema(
        ("transaction_id", L), ("record_type", S), ("customer_id", L), ("merchant_id", S),
        ("created_at", TS), ("document_number", S), ("ship_date", D), ("actual_ship_date", D),
        ("order_type", S), ("created_from_id", L)),
    "erp_lines": _schema(
        ("transaction_id", L), ("line_number", I), ("item_id", L), ("item_name", S),
        ("item_display_name", S), ("location_id", L), ("item_type", S),
        ("quantity", MONEY), ("rate", MONEY), ("is_cogs", S)),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
