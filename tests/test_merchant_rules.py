"""Merchant dimension rules, case selection, census files and the month spine."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import d, mid, rows_frame, ts
from unitecon.config import Config
from unitecon.operators import calendar, implementation, merchants, workforce

CFG = Config()


def test_spine_bounds(spark):
    cfg = Config(report_start=dt.date(2023, 1, 1), as_of=dt.date(2023, 6, 15))
    months = [r["base_month"] for r in calendar.month_spine(spark, cfg).collect()]
    assert months == [d("2023-01-01"), d("2023-02-01"), d("2023-03-01"), d("2023-04-01")]
    assert calendar.month_spine(spark, Config(report_start=dt.date(2023, 1, 1), as_of=dt.date(2023, 2, 1))).count() == 0


def test_metric_catalog(spark):
    rows = calendar.metric_catalog(spark).collect()
    assert len(rows) == 32
    assert rows[0]["metric_unit"] == "count" and rows[3]["metric_unit"] == rows[3]["metric_label"]


@pytest.mark.parametrize("share, band", [
    ("0.0900", "0% to 9%"), ("0.0950", "10% to 19%"), ("0.7900", "50% to 79%"), ("0.7950", "80% +"), (None, "80% +"),
])
def test_residual_bands(spark, share, band):
    om = rows_frame(spark, "orig_merchants", [{"original_merchant_id": mid("a"), "account_id": "acc",
                                               "accepted_date": d("2023-01-01"),
                                               "residual_share": Decimal(share) if share else None}])
    row = merchants.merchant_residual_buckets(merchants.merchant_lifecycle(om)).collect()[0]
    assert row["residual_band"] == band


def test_lifecycle_lead_and_segments(spark):
    named = CFG.named_dealers[0]
    om = rows_frame(spark, "orig_merchants", [
        {"original_merchant_id": mid("a"), "account_id": "acc-a", "agent_id": "agent-1",
         "accepted_date": d("2023-01-10"), "activation_month": d("2023-02-01"), "pipeline_source": "BDR"},
        {"original_merchant_id": mid("b"), "account_id": "acc-b", "agent_id": "agent-2",
         "accepted_date": d("2023-01-10"), "pipeline_source": "bdr", "acquisition_channel": "Merchant Referral",
         "approved_vertical": "Retail "},
        {"original_merchant_id": mid("c"), "account_id": "acc-c", "agent_id": named, "accepted_date": d("2023-01-10")},
        {"original_merchant_id": mid("d"), "account_id": None, "accepted_date": d("2023-01-10")},
    ])
    days = rows_frame(spark, "agent_days", [
        {"agent_id": "agent-1", "day": d("2023-01-10"), "agent_type": "1099-inactive lifetime", "is_dealer": False,
         "sales_channel": "1099"},
        {"agent_id": "agent-2", "day": d("2023-01-11"), "agent_type": "W2-FT Salary", "sales_channel": "Salary"},
        {"agent_id": named, "day": d("2023-01-10"), "agent_type": "Dealer", "is_dealer": True, "sales_channel": "Dealer"},
    ])
    lifecycle = merchants.merchant_lifecycle(om)
    life = {r["original_merchant_id"]: r for r in lifecycle.collect()}
    assert sorted(life) == [mid("a"), mid("b"), mid("c")]
    assert life[mid("a")]["first_full_month"] == d("2023-03-01")
    assert life[mid("c")]["approved_vertical"] == "SMB"
    assert life[mid("b")]["approved_vertical"] == "Retail "
    lead = {r["original_merchant_id"]: r for r in merchants.merchant_lead_attribution(lifecycle).collect()}
    assert (lead[mid("a")]["lead_source"], lead[mid("a")]["bdr_id"]) == ("BDR", "NA")
    assert lead[mid("b")]["lead_source"] == "Merchant Referral"
    seg = {r["original_merchant_id"]: r for r in merchants.merchant_agent_segments(lifecycle, days, CFG).collect()}
    assert (seg[mid("a")]["agent_class"], seg[mid("a")]["dealer_group"]) == ("Inactive", "Inactive")
    assert seg[mid("b")]["agent_class"] == "W2 Commission Only"   # no row on the acceptance day
    assert seg[mid("b")]["merchant_type"] is None
    assert seg[mid("c")]["agent_class"] == "Named Dealer" and seg[mid("c")]["merchant_type"] == "Named Dealer"


def test_completed_case_wins_and_dealers_are_excluded(spark):
    case_type = CFG.implementation_case_type
    cases = rows_frame(spark, "impl_cases", [
        {"case_id": "old-open", "account_id": "acc-a", "case_type": case_type, "status": "In Progress",
         "created_at": ts("2023-01-01 00:00:00")},
        {"case_id": "new-done", "account_id": "acc-a", "case_type": case_type, "status": "Implementation Complete",
         "created_at": ts("2023-05-01 00:00:00"), "extra_days": 2, "extra_person": True},
        {"case_id": "lower-case", "account_id": "acc-b", "case_type": case_type, "status": "implementation complete",
         "created_at": ts("2023-05-01 00:00:00")},
        {"case_id": "first", "account_id": "acc-b", "case_type": case_type, "status": "New",
         "created_at": ts("2023-04-01 00:00:00")},
        {"case_id": "dealer", "account_id": "acc-c", "case_type": case_type, "status": "New",
         "created_at": ts("2023-04-01 00:00:00")},
        {"case_id": "other-type", "account_id": "acc-a", "case_type": "other", "status": "Implementation Complete",
         "created_at": ts("2022-01-01 00:00:00")},
    ])
    mids = rows_frame(spark, "merchant_ids", [
        {"merchant_id": mid(x), "account_id": f"acc-{x}", "agent_id": f"agent-{x}", "accepted_date": d("2023-01-01")}
        for x in "abc"])
    days = rows_frame(spark, "agent_days", [
        {"agent_id": "agent-a", "day": d("2023-01-01"), "is_dealer": False},
        {"agent_id": "agent-b", "day": d("2023-01-01"), "is_dealer": False},
        {"agent_id": "agent-c", "day": d("2023-01-01"), "is_dealer": True},
    ])
    won = {r["account_id"]: r for r in implementation.implementation_cases(cases, mids, days, CFG).collect()}
    assert sorted(won) == ["acc-a", "acc-b"]
    assert won["acc-a"]["case_id"] == "new-done" and won["acc-a"]["planned_units"] == 6
    assert won["acc-b"]["case_id"] == "first"


def test_latest_census_file_keeps_all_its_rows_only(spark):
    # Census files and employee ids are made up for the test.
    def row(file_id, employee, file_date, synced, department=100):
        return {"file_id": file_id, "employee_id": employee, "file_date": d(file_date), "synced_at": ts(synced),
                "position_status": "Active", "worker_category": "Employee", "department_code": department}
    workers = rows_frame(spark, "worker_snapshots", [
        row("f-15", "LEAVER001", "2023-03-15", "2023-03-16 00:00:00"),
        row("f-15", "STAYER001", "2023-03-15", "2023-03-16 00:00:00"),
        row("f-31", "STAYER001", "2023-03-31", "2023-04-01 00:00:00"),
        row("f-31", "STAYER001", "2023-03-31", "2023-04-01 00:00:00"),
        row("f-31b", "OTHER0001", "2023-03-31", "2023-04-02 00:00:00"),
    ])
    pnl = rows_frame(spark, "pnl_account_departments", [
        {"account_department_id": "58|100", "account_number": "58", "department_number": "100", "sub_function": "BDR",
         "pnl_l1": "x", "pnl_l2": "x", "pnl_l3": "x", "ebitda_presentation": "x", "net_revenue_presentation": "x"}])
    latest = workforce.employee_latest_snapshot(workforce.employee_functions(workers, pnl, CFG)).collect()
    assert [(r["file_id"], r["employee_id"], r["sub_function"]) for r in latest] == [("f-31b", "OTHER0001", "BDR")]
