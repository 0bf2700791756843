"""Worked examples of margins, acquisition efficiency, revenue movements, activation timing, order margins and agent history."""

import datetime as dt

from tests.builders import d, money, rows_frame, ts
from unitecon.operators import acquisition, fulfillment, ledger, revenue, workforce

JAN, FEB, MAR, APR, MAY = (dt.date(2023, month, 1) for month in range(1, 6))
LINES = ("period date, merchant_id string, pnl_l1 string, pnl_l3 string, sub_function string, cac_treatment string, "
         "cac_class string, amount decimal(18,2)")
LIFECYCLE = "original_merchant_id string, activation_month date, activated_arr decimal(18,2)"


def line(period, amount, merchant=None, l1="Opex", function="BDR", treatment="keep as CAC", cac_class="CAC"):
    return period, merchant, l1, None, function, treatment, cac_class, money(amount)


def test_merchant_monthly_margin(spark):
    lines = spark.createDataFrame([
        line(JAN, -100, "a1", "Revenue"), line(JAN, -50, "a2", "Revenue"), line(JAN, 30, "a1", "Cost Of Revenue"),
        line(JAN, 999, "a1"), line(FEB, 0, "a1", "Revenue"), line(JAN, -7, "lost", "Revenue"), line(JAN, -7, None, "Revenue")], LINES)
    mids = rows_frame(spark, "merchant_ids", [
        {"merchant_id": "a1", "original_merchant_id": "a"}, {"merchant_id": "a2", "original_merchant_id": "a"}, {"merchant_id": "lost"}])
    pay = spark.createDataFrame([
        ("a", ts("2023-03-31 23:00:00"), "residual", money(200)), ("a", ts("2023-03-02 00:00:00"), "bonus", money(5)),
        ("a", ts("2023-03-02 00:00:00"), "bonus", money(5)), (None, ts("2023-03-02 00:00:00"), None, money(3))],
        "original_merchant_id string, accrual_at timestamp_ntz, type string, amount decimal(28,2)")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in revenue.merchant_monthly_margin(lines, mids, pay).collect()}
    assert rows == {("a", JAN): tuple(map(money, (150, 30, 0, 0, 120, 120))), ("a", FEB): tuple(map(money, (0, 0, 0, 0, 0, 120))),
                    ("a", MAR): tuple(map(money, (0, 0, 200, 10, -210, -90))),
                    (None, MAR): tuple(map(money, (0, 0, 0, 3, -3, -3)))}


def test_acquisition_efficiency_counts_months_before_the_first(spark):
    lines = spark.createDataFrame([
        line(JAN, 100), line(FEB, 50), line(MAR, 30), line(MAR, 9, cac_class="Non CAC"), line(MAR, 9, cac_class=None),
        line(MAR, 9, l1="Revenue"), line(MAR, 9, treatment="exclude")], LINES)
    merchants = spark.createDataFrame([
        ("a", JAN, money(10)), ("b", MAR, money(20)), ("c", MAR, money(10)), ("d", MAR, money(0)), ("e", None, money(5))], LIFECYCLE)
    spine = spark.createDataFrame([(MAR,), (APR,), (dt.date(2023, 8, 1),)], "base_month date")
    rows = {r[0]: tuple(r)[1:] for r in acquisition.acquisition_efficiency_monthly(spine, lines, merchants).collect()}
    assert rows == {MAR: (money(30), 2, money(30), 15.0, 1.0, 60.0, 4.5), APR: (money(0), 0, money(0), None, None, 40.0, 80 / 30),
                    dt.date(2023, 8, 1): (money(0), 0, money(0), None, None, None, None)}


def test_ledger_activation_timing(spark):
    lines = spark.createDataFrame([
        line(FEB, 1, "now"), line(FEB, 2, "before"), line(FEB, 4, "after"), line(FEB, 8, "never"), line(FEB, 16, "unknown"),
        line(FEB, 32), line(FEB, -1, "now"), line(FEB, 5, function=None)], LINES)
    mids = rows_frame(spark, "merchant_ids", [
        {"merchant_id": m, "original_merchant_id": m.upper()} for m in ("now", "before", "after", "never", "unknown")])
    merchants = spark.createDataFrame([("NOW", FEB, None), ("BEFORE", JAN, None), ("AFTER", MAR, None), ("NEVER", None, None)], LIFECYCLE)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in ledger.ledger_activation_timing(lines, mids, merchants).collect()}
    assert rows == {(FEB, "Opex", None, "BDR"): tuple(map(money, (0, 2, 4, 8, 48, 62))),
                    (FEB, "Opex", None, None): tuple(map(money, (0, 0, 0, 0, 5, 5)))}


def test_revenue_movements_across_gaps(spark):
    def row(merchant, month, amount, lookback="Month"):
        return {"original_merchant_id": merchant, "month": month, "lookback_period": lookback, "processing_revenue": money(amount)}

    table = rows_frame(spark, "revenue_rollforward", [
        row("a", JAN, 10), row("a", JAN, 10), row("a", FEB, 15), row("a", MAY, 7), row("b", JAN, 20), row("b", FEB, 5),
        row("c", FEB, 0), row("c", MAY, 1), row("a", MAR, 99, "Quarter")])
    rows = {r[0]: tuple(map(float, r[1:8])) + tuple(r)[8:] for r in revenue.revenue_movement_monthly(table).collect()}
    # opening, new, returned, expansion, contraction, lost, closing, new merchants, lost merchants, retention
    assert rows == {JAN: (0, 30, 0, 0, 0, 0, 30, 2, 0, None), FEB: (30, 0, 0, 5, -15, 0, 20, 0, 0, 20 / 30),
                    MAR: (20, 0, 0, 0, 0, -20, 0, 0, 2, 0.0), APR: (0, 0, 0, 0, 0, 0, 0, 0, 0, None),
                    MAY: (0, 1, 7, 0, 0, 0, 8, 1, 0, None)}
    assert revenue.revenue_movement_monthly(table.where("false")).count() == 0


def test_hardware_order_margin_counts_each_line_once(spark):
    def document(key, kind, origin=None):
        return {"transaction_id": key, "record_type": kind, "created_from_id": origin, "created_at": ts("2023-01-31 12:00:00"),
                "merchant_id": "m", "order_type": "New"}

    def item(key, number, quantity, rate, is_cogs="F"):
        return {"transaction_id": key, "line_number": number, "quantity": money(quantity), "is_cogs": is_cogs,
                "rate": None if rate is None else money(rate)}

    documents = rows_frame(spark, "erp_transactions", [
        document(1, "salesorder"), document(2, "invoice", 1), document(3, "invoice", 1), document(4, "itemfulfillment", 1),
        document(5, "itemfulfillment", 1), document(6, "salesorder"), document(7, "invoice"), document(8, "vendorbill", 1)])
    lines = rows_frame(spark, "erp_lines", [
        item(1, 1, 3, 100), item(1, 2, 1, None), item(2, 1, 2, 100), item(3, 1, 1, 90), item(4, 1, -2, 40, "T"), item(4, 2, 2, 40),
        item(5, 1, -1, 40.5, "T"), item(7, 1, 5, 5), item(8, 1, 5, 5)])
    rows = {r[0]: (r[1], *map(float, r[4:])) for r in fulfillment.hardware_order_margin(documents, lines).collect()}
    assert rows == {1: (JAN, 4, 300, 290, 3, 120.5, 1, 169.5), 6: (JAN, 0, 0, 0, 0, 0, 0, 0)}


def test_agent_status_history(spark):
    def day(date, channel, employee=None):
        return {"agent_id": "x", "day": d(date), "employee_id": employee, "agent_type": "W2", "sales_channel": channel}

    table = rows_frame(spark, "agent_days", [
        day("2023-01-01", "Salary"), day("2023-01-02", "Salary"), day("2023-01-05", "Salary"), day("2023-01-06", "salary"),
        day("2023-01-07", "Salary"), day("2023-01-08", None), day("2023-01-09", None), day("2023-01-10", None, "e")])
    rows = [(r.valid_from.day, r.valid_to.day, r.sales_channel, r.employee_id, r.snapshot_days, r.missing_days)
            for r in workforce.agent_status_history(table).orderBy("valid_from").collect()]
    assert rows == [(1, 5, "Salary", None, 3, 2), (6, 6, "salary", None, 1, 0), (7, 7, "Salary", None, 1, 0),
                    (8, 9, None, None, 2, 0), (10, 10, None, "e", 1, 0)]
