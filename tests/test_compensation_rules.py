"""Sign normalisation, residual details and first-full-month residual matching."""

import datetime as dt

import pytest

from tests.builders import d, mid, money, rows_frame, ts
from unitecon.config import Config
from unitecon.operators import compensation

CFG = Config()

# Made-up payouts: (type, type_label, description, raw amount, expected signed amount)
SIGN_CASES = [
    ("bonus", "Debit", "x", 100, -100),
    ("bonus", "Chargeback", "x", -100, -100),
    ("bonus", "Residual Buyout Debit", "x", 100, -100),
    ("bonus", "Advance Against Bonuses", "Loan Settlement", 100, 0),
    ("bonus", "Debit", "Loan Settlement", 100, 100),
    ("bonus", "Bonus", "Loan Payoff Settlement", 100, 0),
    ("residual", "Residual", "Residual for May part 2", 100, 0),
    ("residual", "Residual", "Residual for May gold part 2", 100, 100),
]


def merchants(spark):
    return rows_frame(spark, "merchant_ids", [
        {"merchant_id": mid("a"), "original_merchant_id": mid("a"), "accepted_date": d("2023-01-01")},
        {"merchant_id": mid("b"), "original_merchant_id": None, "accepted_date": d("2023-01-01")},
    ])


def test_signed_amounts(spark):
    rows = [{"transaction_id": f"t{i}", "merchant_id": mid("a"), "completed_at": ts("2023-05-01 00:00:00"),
             "type": kind, "type_label": label, "description": text, "amount": money(raw)}
            for i, (kind, label, text, raw, _) in enumerate(SIGN_CASES)]
    classified = compensation.transaction_classification(rows_frame(spark, "agent_transactions", rows),
                                                         merchants(spark), CFG)
    signed = {r["transaction_id"]: r for r in compensation.transaction_signed_amounts(classified).collect()}
    for i, (*_, expected) in enumerate(SIGN_CASES):
        assert signed[f"t{i}"]["signed_amount"] == money(expected)


@pytest.mark.parametrize("description, detail", [
    ("Referral residual for April", "Referral Residual"),
    ("SILVER tier", "Silver Tier True Up"),
    ("PSF share", "PSF Revenue Share"),
    ("40% x / 20% y Residual z", "40% / 20% Residual True Up"),
    ("Residual true up", "Residual True Up"),
    ("Residual for May 2024 ABCDEFGHIJKLMNO", "Monthly Residuals"),  # 37 characters
    ("Residual for May", "Other Residuals"),
    (None, "Other Residuals"),
])
def test_residual_details(spark, description, detail):
    rows = [{"transaction_id": "t", "merchant_id": mid("a"), "completed_at": ts("2023-05-01 00:00:00"),
             "type": "residual", "type_label": "Residual", "description": description, "amount": money(1)}]
    classified = compensation.transaction_classification(rows_frame(spark, "agent_transactions", rows),
                                                         merchants(spark), CFG).collect()
    assert classified[0]["residual_detail"] == detail
    assert classified[0]["accrual_at"] == ts("2023-04-01 00:00:00")


def test_unknown_merchants_and_old_transactions_are_dropped(spark):
    rows = [
        {"transaction_id": "keep", "merchant_id": mid("a"), "completed_at": ts("2021-01-01 00:00:00"), "type": "bonus"},
        {"transaction_id": "old", "merchant_id": mid("a"), "completed_at": ts("2020-12-31 23:59:59"), "type": "bonus"},
        {"transaction_id": "no-original", "merchant_id": mid("b"), "completed_at": ts("2022-01-01 00:00:00"),
         "type": "bonus"},
        {"transaction_id": "no-mid", "merchant_id": None, "completed_at": ts("2022-01-01 00:00:00"), "type": "bonus"},
    ]
    kept = compensation.transaction_classification(rows_frame(spark, "agent_transactions", rows),
                                                   merchants(spark), CFG).collect()
    assert [r["transaction_id"] for r in kept] == ["keep"]


def test_residual_entries_filters(spark):
    base = {"agent_id": "agent", "merchant_id": mid("a"), "month": d("2023-03-01"), "residual": money(5),
            "agent_excluded": False, "merchant_excluded": False, "is_deleted": "false", "transaction_id": "pay"}
    payments = rows_frame(spark, "residual_payments", [
        dict(base, payment_id="keep"),
        dict(base, payment_id="null-flag", agent_excluded=None),
        dict(base, payment_id="deleted", is_deleted="true"),
        dict(base, payment_id="zero", residual=money(0)),
        dict(base, payment_id="old", month=d("2020-12-01")),
    ])
    payouts = rows_frame(spark, "agent_transactions", [
        {"transaction_id": "pay", "payroll_id": "p1", "completed_at": ts("2023-04-05 00:00:00"), "type": "residual"},
        {"transaction_id": "pay", "payroll_id": "p1", "completed_at": ts("2023-04-05 00:00:00"), "type": "residual"},
    ])
    rows = compensation.residual_entries(payments, merchants(spark), payouts, CFG).collect()
    assert [r["payment_id"] for r in rows] == ["keep"]
    assert rows[0]["payroll_id"] == "p1" and rows[0]["accrual_at"] == ts("2023-03-01 00:00:00")


def test_first_full_month_residual_matches_midnight_only(spark):
    dimension = spark.createDataFrame(
        [(mid("a"), dt.date(2023, 2, 1), dt.date(2023, 3, 1), "Salary")],
        "original_merchant_id string, activation_month date, first_full_month date, sales_channel string")
    ledger = spark.createDataFrame([
        ("residual", ts("2023-03-01 00:00:00"), money(10)),
        ("residual", ts("2023-03-01 10:00:00"), money(20)),
        ("bonus", ts("2022-01-01 00:00:00"), money(7)),
    ], "type string, accrual_at timestamp_ntz, amount decimal(28,2)").selectExpr(
        f"'{mid('a')}' AS original_merchant_id", "*")
    cfg = Config(report_start=dt.date(2023, 1, 1))
    row = compensation.merchant_direct_compensation(dimension, ledger, cfg).collect()[0]
    assert row["residuals_direct"] == money(10)
    assert row["commissions_direct"] == money(7)
