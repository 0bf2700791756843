"""Worked examples of the posting lag, the payroll check, the payout reconciliation, the scorecard and the funnel."""

import datetime as dt

from tests.builders import d, money, rows_frame, ts
from unitecon.operators import compensation, implementation, ledger, merchants

MAY, JUNE, JULY = dt.date(2023, 5, 1), dt.date(2023, 6, 1), dt.date(2023, 7, 1)


def test_posting_lag(spark):
    scope = spark.createDataFrame([
        (MAY, "BDR", "CAC", money(80), ts("2023-05-31 23:59:59")), (MAY, "BDR", "CAC", money(40), ts("2023-07-01 00:00:00")),
        (MAY, "BDR", "CAC", money(-20), ts("2023-07-09 00:00:00")), (MAY, "BDR", "Non CAC", money(9), ts("2023-06-01 00:00:00")),
        (MAY, None, "CAC", money(5), ts("2023-05-02 00:00:00")), (MAY, None, "CAC", money(-5), ts("2023-06-02 00:00:00"))],
        "period date, sub_function string, cac_class string, amount decimal(18,2), posted_at timestamp_ntz")
    rows = {(r.sub_function, r.posted_month): tuple(r)[3:] for r in ledger.ledger_posting_lag(scope).collect()}
    assert rows == {("BDR", MAY): (money(80), money(80), money(100), 0.8), ("BDR", JULY): (money(20), money(100), money(100), 1.0),
                    (None, MAY): (money(5), money(5), money(0), None), (None, JUNE): (money(-5), money(0), money(0), None)}


def test_payroll_function_check(spark):
    scope = spark.createDataFrame([
        (MAY, "BDR", money(10), "pay ADPID#ABC123DEF"), (MAY, "BDR", money(10), "pay ADPID#ABC123DEF"),
        (MAY, None, money(4), "ADPAID#ABC123DEF"), (MAY, None, money(3), "ADPID#_NOFUNC001"), (JUNE, "BDR", money(1), "ADPID#ABC123DEF"),
        (MAY, "BDR", money(99), "no employee")], "period date, sub_function string, amount decimal(18,2), line_memo string")
    census = spark.createDataFrame([
        (MAY, "ABC123DEF", ts("2023-05-20 10:00:00"), "Salary"), (MAY, "ABC123DEF", ts("2023-05-21 10:00:00"), "BDR"),
        (MAY, "NOFUNC001", ts("2023-05-20 10:00:00"), None)],
        "file_month date, employee_id string, synced_at timestamp_ntz, sub_function string")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in ledger.payroll_function_check(scope, census).collect()}
    assert rows == {(MAY, "ABC123DEF", "BDR"): (money(20), 2, "BDR", True, True),
                    (MAY, "ABC123DEF", None): (money(4), 1, "BDR", True, False),
                    (MAY, "NOFUNC001", None): (money(3), 1, None, True, True),
                    (JUNE, "ABC123DEF", "BDR"): (money(1), 1, None, False, None)}


def pay_ledger(spark, rows):
    return spark.createDataFrame(
        rows, "source string, transaction_id string, agent_id string, accrual_at timestamp_ntz, type string, "
              "original_amount decimal(18,2), payroll_sign int, residual_multiplier int, amount decimal(28,2)")


def payment(agent, when, amount):
    return "Residuals", "p", agent, ts(when), "residual", money(amount), 1, 1, money(amount)


def payout(key, agent, when, amount, sign=1):
    return "Agent Transactions", key, agent, ts(when), "residual", money(amount), sign, 0, money(0)


def test_payout_reconciliation(spark):
    found = compensation.residual_payout_reconciliation(pay_ledger(spark, [
        payment("a", "2023-05-01", 30), payment("a", "2023-05-01", 12), payout("t1", "a", "2023-05-17", 42), payout("t1", "a", "2023-05-17", 42),
        payment(None, "2023-05-01", 5), payout("t2", None, "2023-05-02", 6, -1),
        payment("b", "2023-05-01", 0), payout("t3", "b", "2023-06-01", 7)])).collect()
    assert {(r.agent_id, r.accrual_month): tuple(r)[2:] for r in found} == {
        ("a", MAY): (money(42), money(42), money(0), "balanced"), (None, MAY): (money(5), money(-6), money(11), "different"),
        ("b", MAY): (money(0), money(0), money(0), "payment only"), ("b", JUNE): (money(0), money(7), money(-7), "payout only")}


def test_agent_scorecard(spark):
    lifecycle = spark.createDataFrame(
        [("a", MAY, money(100)), ("a", MAY, money(50)), ("a", MAY, money(0)), ("a", None, money(9)), (None, MAY, money(8))],
        "agent_id string, activation_month date, activated_arr decimal(18,2)")
    pay = pay_ledger(spark, [payment("a", "2023-05-01", 30), payout("t", "b", "2023-06-03", 4), payment(None, "2023-05-09", 2),
                             ("Agent Transactions", "u", "a", ts("2023-05-30"), "bonus", money(7), 1, 1, money(7))])
    days = rows_frame(spark, "agent_days", [
        {"agent_id": "a", "day": d("2023-05-03"), "agent_type": "old", "sales_channel": "Salary"},
        {"agent_id": "a", "day": d("2023-05-30"), "agent_type": "new", "sales_channel": None},
        {"agent_id": "b", "day": d("2023-05-30"), "agent_type": "other", "sales_channel": "Dealer"}])
    found = compensation.agent_monthly_scorecard(lifecycle, pay, days).collect()
    assert {(r.agent_id, r.month): tuple(r)[2:] for r in found} == {
        ("a", MAY): ("new", None, 2, money(150), money(30), money(7)), (None, MAY): (None, None, 1, money(8), money(2), money(0)),
        ("b", JUNE): (None, None, 0, money(0), money(0), money(0))}


def test_onboarding_funnel(spark):
    def merchant(key, account, first=None, arr=None, vertical="SMB"):
        return {"original_merchant_id": key, "account_id": account, "accepted_date": d("2023-05-10"), "approved_vertical": vertical,
                "first_transaction_date": first and d(first), "activation_month": MAY if arr else None, "activated_arr": arr}

    lifecycle = merchants.merchant_lifecycle(rows_frame(spark, "orig_merchants", [
        merchant("m1", "x", "2023-05-20", money(5)), merchant("m2", "x", "2023-05-25"), merchant("m3", "y"), merchant("m4", "z"),
        merchant("m5", "z", "2023-05-09", vertical="Express")]))
    cases = spark.createDataFrame(
        [("x", "Implementation Complete", *[d("2023-05-12")] * 6, d("2023-05-13")), ("y", "Open", d("2023-05-12"), *[None] * 5, d("2023-05-20"))],
        "account_id string, status string, " + ", ".join(f"{c} date" for c, _ in implementation.MILESTONES) + ", install_date date")
    found = {r.approved_vertical: tuple(r)[2:] for r in implementation.onboarding_funnel(lifecycle, cases).collect()}
    assert found == {"SMB": (4, 3, 3, 2, 3, 2, 1, 3.0, 12.5), "Express": (1, 0, 0, 0, 0, 0, 0, None, -1.0)}
