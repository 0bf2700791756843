"""Worked example of the BDR, bonus and referral allocations and the statement values."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tests.builders import money
from unitecon.config import Config
from unitecon.operators import acquisition, activity, calendar

MONTH = dt.date(2023, 3, 1)
CFG = Config(report_start=dt.date(2023, 1, 1), as_of=dt.date(2023, 6, 15))

DIM_SCHEMA = T.StructType([
    T.StructField("original_merchant_id", T.StringType()), T.StructField("activation_month", T.DateType()),
    T.StructField("approved_vertical", T.StringType()), T.StructField("sales_channel", T.StringType()),
    T.StructField("lead_source", T.StringType()), T.StructField("activated_arr", T.DecimalType(18, 2)),
    T.StructField("agent_id", T.StringType()), T.StructField("bdr_id", T.StringType()),
    T.StructField("approved_arr", T.DecimalType(18, 2)), T.StructField("first_full_month_gpv", T.DecimalType(18, 2)),
    T.StructField("first_full_month_processing_revenue", T.DecimalType(18, 2)),
    T.StructField("first_full_month_software_revenue", T.DecimalType(18, 2)),
])


@pytest.fixture(scope="module")
def allocated(spark):
    dimension = spark.createDataFrame([
        ("m1", MONTH, "Restaurant", "Salary", "BDR", money(100), "agent-1", "r1", None, None, None, None),
        ("m2", MONTH, "Restaurant", "Salary", "BDR", money(200), "agent-1", "r1", None, None, None, None),
        ("m3", MONTH, "Restaurant", "Salary", "BDR", money(300), "agent-2", "NA", None, None, None, None),
        ("m4", MONTH, "Restaurant", "Salary", "Merchant Referral", money(50), "agent-2", None, None, None, None, None),
        ("m5", MONTH, "Express", "Salary", "Merchant Referral", money(70), "agent-2", None, None, None, None, None),
        ("m6", MONTH, "Express", None, "Non BDR", money(10), "agent-3", None, None, None, None, None),
    ], DIM_SCHEMA)
    spine = calendar.month_spine(spark, CFG)
    cohort = acquisition.acquisition_cohort(dimension, CFG)
    totals = acquisition.cohort_month_totals(acquisition.cohort_segment_stats(cohort))
    pools = spark.createDataFrame(
        [(MONTH, money(9000), money(3000), money(500))],
        "period date, bdr_non_commission_pool decimal(28,2), bdr_bonus_pool decimal(28,2), "
        "referral_pool decimal(28,2)")
    headcount = spine.selectExpr("base_month", "CAST(5 AS BIGINT) AS bdr_headcount")
    productive = activity.monthly_productive_headcount(spine, dimension)
    return acquisition.allocated_cohort(cohort, totals, pools, headcount, productive)


def by_id(df):
    return {r["original_merchant_id"]: r for r in df.collect()}


def test_bdr_equal_shares(allocated):
    rows = by_id(acquisition.bdr_cost_allocation(allocated))
    for key in ("m1", "m2", "m3"):
        row = rows[key]
        assert row["bdr_merchant_count"] == 3
        assert row["productive_pct"] == pytest.approx(0.4)
        assert row["productive_cost"] == pytest.approx(1200.0)
        assert row["non_productive_cost"] == pytest.approx(1800.0)
        assert row["bonus_cost"] == pytest.approx(1000.0)
        assert row["deal_cost"] == pytest.approx(4000.0)
    referred = rows["m4"]
    assert referred["bonus_cost"] == 0.0 and referred["productive_pct"] is None
    assert referred["deal_cost"] is None
    assert rows["m6"]["bdr_merchant_count"] is None  # a NULL channel misses its segment


def test_bonus_by_arr_and_referrals(allocated):
    bonus = by_id(acquisition.bdr_bonus_by_arr(allocated))
    assert [bonus[k]["bonus_cost_by_arr"] for k in ("m1", "m2", "m3")] == pytest.approx([500.0, 1000.0, 1500.0])
    referral = by_id(acquisition.referral_cost_allocation(allocated))
    assert referral["m4"]["referral_cost"] == pytest.approx(250.0)
    assert referral["m5"]["referral_cost"] == pytest.approx(250.0)
    assert referral["m1"]["referral_cost"] == 0.0


def test_statement_metrics(spark, allocated):
    phases = spark.createDataFrame([], "original_merchant_id string, services_revenue decimal(28,2), "
                                       "activation_hardware_revenue decimal(28,2), "
                                       "replacement_hardware_revenue decimal(28,2), "
                                       "activation_shipping_revenue decimal(28,2), refunds decimal(28,2)")
    statement = acquisition.merchant_cac_statement(allocated, phases)
    m1 = {r["metric_index"]: r for r in statement.where("original_merchant_id = 'm1'").collect()}
    assert sorted(m1) == list(range(1, 33))
    assert m1[18]["metric_value"] == pytest.approx(2200.0)
    assert m1[19]["metric_value"] == pytest.approx(1800.0)
    assert m1[3]["metric_value"] == 0.0 and m1[3]["is_defined"]
    assert m1[1]["metric_value"] is None and m1[1]["is_defined"]
    assert m1[20]["metric_value"] is None and not m1[20]["is_defined"]
    assert m1[18]["metric_label"] == "BDR Costs with Deal"


def test_monthly_summary(allocated):
    row = acquisition.cac_monthly_summary(allocated).collect()[0]
    assert row["deal_cost_median"] == pytest.approx(4000.0)
    assert row["deal_cost_total"] == pytest.approx(12000.0)
    assert row["referral_cost_total"] == pytest.approx(500.0)
    approx = acquisition.cac_monthly_summary_approx(allocated).collect()[0]
    assert approx["deal_cost_median"] == pytest.approx(4000.0)


def test_segments_keep_a_null_channel(spark):
    statement = spark.createDataFrame(
        [("a", MONTH, 18, "Cost", 1.5, True), ("b", MONTH, 18, "Cost", None, True), ("c", MONTH, 18, "Cost", None, True),
         ("a", MONTH, 20, "Label only", None, False)],
        "original_merchant_id string, activation_month date, metric_index int, metric_label string, "
        "metric_value double, is_defined boolean")
    dimension = spark.createDataFrame(
        [("a", "SMB", None, "BDR"), ("b", "SMB", None, "BDR"), ("c", "smb", None, "BDR")],
        "original_merchant_id string, approved_vertical string, sales_channel string, lead_source string")
    rows = {r["approved_vertical"]: r for r in acquisition.cac_statement_by_segment(statement, dimension).collect()}
    assert len(rows) == 2 and rows["SMB"]["sales_channel"] is None
    assert (rows["SMB"]["merchant_count"], rows["SMB"]["valued_count"], rows["SMB"]["metric_total"]) == (2, 1, 1.5)
    assert (rows["smb"]["merchant_count"], rows["smb"]["valued_count"], rows["smb"]["metric_total"]) == (1, 0, None)


def test_reconciliation_and_zero_headcount(spark, allocated):
    rows = by_id(acquisition.allocation_reconciliation(allocated))
    assert rows["m1"]["bdr_count_check"] == 0
    assert rows["m1"]["bdr_arr_check"] == 0
    assert rows["m4"]["bdr_arr_check"] == money(600)  # non-BDR rows show the month's whole figure
    assert rows["m6"]["bdr_arr_check"] is None and rows["m6"]["flagged"] is False


def test_exact_median_even_count(spark):
    from unitecon.functions.aggregates import exact_median_by
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 3.0), ("a", 10.0), ("a", None), ("b", 2.0)],
                               "g string, v double")
    result = {r["g"]: r["median"] for r in exact_median_by(df, "g", "v", "median").collect()}
    assert result == {"a": 3.0, "b": 2.0}
    df2 = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0)], "g string, v double")
    assert exact_median_by(df2, "g", "v", "median").collect()[0]["median"] == 3.0
