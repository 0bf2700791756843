"""Worked examples of the function cost allocation, the cost metrics and the cohorts' cost recovery."""

import datetime as dt

import pytest

from tests.builders import money
from unitecon.operators import function_costs

MONTH, LATER = dt.date(2023, 3, 1), dt.date(2023, 4, 1)


@pytest.fixture(scope="module")
def allocation(spark):
    cohort = spark.createDataFrame(
        [("m1", MONTH, "Salary"), ("m2", MONTH, "Salary"), ("m3", MONTH, "Commission"), ("m4", MONTH, "Dealer"),
         ("m5", MONTH, None), ("m6", LATER, "1099")],
        "original_merchant_id string, activation_month date, sales_channel string")
    bonus, other = "Bonuses Commissions", "Fringe Benefits"
    lines = spark.createDataFrame([
        (MONTH, "Salary", "CAC", "Opex", bonus, money(100)), (MONTH, "Salary", "CAC", "Opex", other, money(1000)),
        (MONTH, "Salary", "Non CAC", "Opex", other, money(7)), (MONTH, "Salary", None, "Opex", other, money(7)),
        (MONTH, "Sales Management", "CAC", "Revenue", other, money(90)),
        (MONTH, "Dealer Management", "CAC", "Opex", bonus, money(-5)),
        (MONTH, "Marketing", "CAC", None, other, money(50)), (MONTH, "Marketing", "CAC", "Revenue", other, money(7)),
        (MONTH, "Marketing", "CAC", "Opex", "Merchant Referral", money(7)), (MONTH, "Legal", "CAC", "Opex", other, money(7)),
    ], "period date, sub_function string, cac_class string, pnl_l1 string, unit_economics_l3 string, amount decimal(18,2)")
    heads = spark.createDataFrame([(MONTH, 4, 0)], "base_month date, salary_headcount long, commission_headcount long")
    productive = spark.createDataFrame([(MONTH, 1, 0)], "base_month date, salary_productive long, commission_productive long")
    return function_costs.function_cost_allocation(cohort, function_costs.function_pools(lines), heads, productive)


def test_each_function_is_spread_over_the_merchants_it_serves(allocation):
    rows = {(r.original_merchant_id, r.sub_function): tuple(r)[3:] for r in allocation.collect()}
    assert rows["m1", "Salary"] == rows["m2", "Salary"] == (2, 50.0, 500.0, 125.0, 375.0)
    assert rows["m3", "Commission Only"] == (1, None, None, None, None)
    assert rows["m3", "Sales Management"] == (3, None, 30.0, None, None)
    assert rows["m4", "Dealer Management"] == (1, -5.0, None, None, None)
    assert rows["m5", "Marketing"] == (5, None, 10.0, None, None)
    assert rows["m6", "Deployment"] == (1, None, None, None, None)
    assert {f for m, f in rows if m == "m5"} == {"Marketing", "Customer Success", "Deployment"}
    assert {f for m, f in rows if m == "m4"} == {"Dealer", "Dealer Management", "Marketing", "Customer Success", "Deployment"}
    assert sum(r[2] or 0 for (_, f), r in rows.items() if f == "Salary") == 1000.0


def test_cost_metrics(spark, allocation):
    phases = spark.createDataFrame([("m1", money(-12))], "original_merchant_id string, activation_hardware_cost decimal(28,2)")
    implementation = spark.createDataFrame([("m1", 80.5)], "original_merchant_id string, implementation_cost double")
    direct = spark.createDataFrame([("m4", money(33))], "original_merchant_id string, commissions_direct decimal(28,2)")
    found = {}
    for r in function_costs.merchant_cac_cost_metrics(allocation, phases, implementation, direct).collect():
        found.setdefault(r.original_merchant_id, {})[r.metric_index] = r.metric_value
    assert found["m1"] == {8: -12.0, 12: None, 14: 80.5, 16: 10.0, 17: None, 20: 125.0, 21: 375.0, 22: None, 23: None,
                           28: 30.0, 29: None, 30: None}
    assert found["m4"][30] == -5.0 and found["m4"][23] == 33.0 and found["m4"][28] is None
    assert set(found) == {"m1", "m2", "m3", "m4", "m5", "m6"}


def test_cost_recovery_follows_revenue_up_and_down(spark):
    costs = spark.createDataFrame(
        [("a", MONTH, "BDR", 100.0, False), ("b", MONTH, "BDR", 0.0, True), ("c", MONTH, "BDR", 10.0, False),
         ("d", MONTH, "Non BDR", 0.0, False), ("e", LATER, "BDR", 5.0, False)],
        "original_merchant_id string, activation_month date, lead_source string, cost double, uncosted boolean")

    def row(merchant, month, processing, software=None, lookback="Month"):
        return merchant, month, lookback, money(1), money(processing), None if software is None else money(software)

    revenue = spark.createDataFrame([
        row("a", MONTH, 60), row("a", MONTH, 60), row("a", dt.date(2023, 6, 1), 20, 20), row("a", dt.date(2023, 7, 1), -50),
        row("b", dt.date(2023, 6, 1), -1), row("a", dt.date(2023, 2, 1), 999), row("c", MONTH, 999, None, "Year"),
        row("d", dt.date(2024, 3, 1), 5)],
        "original_merchant_id string, month date, lookback_period string, gpv decimal(18,2), "
        "processing_revenue decimal(18,2), software_revenue decimal(18,2)")
    rows = sorted(map(tuple, function_costs.cohort_cost_recovery(costs, revenue).collect()))
    assert rows == [
        (MONTH, "BDR", 0, 3, 110.0, 1, money(60), pytest.approx(60 / 110), 1),  # only b, which cost nothing
        (MONTH, "BDR", 3, 3, 110.0, 1, money(99), pytest.approx(0.9), 1),  # a has recovered, b no longer
        (MONTH, "BDR", 4, 3, 110.0, 1, money(49), pytest.approx(49 / 110), 0),
        (MONTH, "Non BDR", 12, 1, 0.0, 0, money(5), None, 1)]
