"""Ledger scope, memo resolution and category rules on small hand-built lines."""

import datetime as dt

import pytest

from tests.builders import mid, money, rows_frame, ts
from unitecon.config import Config
from unitecon.operators import ledger

CFG = Config()
PERIOD = dt.date(2024, 4, 1)


def mapping(key, l2="Cost of Revenue", l3="Hardware Cost Of Revenue", sub="Implementation", cac="CAC",
            ebitda="EBITDA"):
    account, department = key.split("|")
    return {"account_department_id": key, "account_number": account, "department_number": department,
            "pnl_l1": "Cost Of Revenue", "pnl_l2": l2, "pnl_l3": l3, "sub_function": sub, "cac_class": cac,
            "ebitda_presentation": ebitda, "net_revenue_presentation": "Net Revenue"}


def line(line_id, key="700|1", amount=10, **extra):
    row = {"gl_line_id": line_id, "posted_at": ts("2024-04-30 00:00:00"), "period": PERIOD,
           "account_department_id": key, "account_number": key.split("|")[0], "department_number": key.split("|")[1],
           "amount": money(amount)}
    row.update(extra)
    return row


def scoped(spark, lines, mappings):
    return ledger.ledger_scope(rows_frame(spark, "gl_lines", lines),
                               rows_frame(spark, "pnl_account_departments", mappings), CFG)


def test_scope_filters(spark):
    mappings = [mapping("700|1"), mapping("701|1", l3=None), mapping("702|1", l2="G&A"),
                mapping("703|1", ebitda="Other"), mapping("6950|1")]
    lines = [
        line(1),                                   # kept
        line(2, class_name=None),                  # NULL class is kept
        line(3, class_name="Enterprise"),          # excluded class
        line(4, class_name="enterprise"),          # comparison is case-sensitive: kept
        line(5, amount=0),                         # zero amount
        line(6, key="701|1"),                      # NULL L3 drops the line
        line(7, key="702|1"),                      # G&A
        line(8, key="703|1"),                      # not EBITDA
        line(9, key="6950|1"),                     # excluded account prefix
        line(10, key="missing|1"),                 # no mapping
        line(11, account_number=None),             # NULL account drops the line
        line(1),                                   # a repeated line stays repeated
    ]
    kept = sorted(r["gl_line_id"] for r in scoped(spark, lines, mappings).collect())
    assert kept == [1, 1, 2, 4]


@pytest.mark.parametrize("memo, tagged, expected", [
    ("paid " + "a" * 23 + " x", None, None),              # 23 characters: no id
    ("paid " + "b" * 24 + " x", None, "b" * 24),
    ("paid " + "c" * 30, None, "c" * 24),                 # a longer run yields its first 24
    ("paid " + "D" * 24, None, None),                     # upper case is not an id
    (None, None, None),
    ("paid " + "e" * 24, mid("t"), mid("t")),             # the tag wins
])
def test_merchant_resolution(spark, memo, tagged, expected):
    rows = ledger.ledger_merchant_resolution(
        scoped(spark, [line(1, line_memo=memo, tagged_merchant_id=tagged)], [mapping("700|1")])).collect()
    assert rows[0]["merchant_id"] == expected


# Payroll memos and employee ids below are made up for the test.
@pytest.mark.parametrize("memo, expected", [
    ("payroll ADPID#_A1B2C3D4E trailing", "A1B2C3D4E"),
    ("ADPID#Z9Y8X7W6V", "Z9Y8X7W6V"),
    ("x ADPAID#QWERTY123", "QWERTY123"),
    ("EMP A1B2C3D4E", None),
    ("ADPID#_a1b2c3d4e", None),
    (None, None),
])
def test_employee_resolution(spark, memo, expected):
    rows = ledger.ledger_employee_resolution(
        scoped(spark, [line(1, line_memo=memo)], [mapping("700|1")])).collect()
    assert rows[0]["employee_id"] == expected


def test_cac_treatment_and_categories(spark):
    mappings = [
        mapping("700|1", l3="Hardware Cost Of Revenue", sub="Implementation"),
        mapping("701|1", l3="Cost of Revenue Allocation", sub="Marketing"),
        mapping("702|1", l3="Services Cost Of Revenu", sub=None),
        mapping("502020|1", l3="Payroll Taxes"),
        mapping("703|1", l3="Payroll Taxes"),
        mapping("704|1", l3="Bonuses"),
        mapping("705|1", l3="Merchant Capital Program"),
        mapping("706|1", l3="Commissions Amortization"),
    ]
    lines = [line(1, "700|1"), line(2, "701|1"), line(3, "702|1"), line(4, "502020|1"), line(5, "703|1"),
             line(6, "704|1"), line(7, "705|1", memo="REFERRED by x", line_memo="Client Referral Bonus"),
             line(8, "705|1", memo="Referred", line_memo="client referral bonus"), line(9, "706|1")]
    scope = scoped(spark, lines, mappings)
    treatment = {r["gl_line_id"]: r["cac_treatment"] for r in ledger.ledger_cac_exclusion(scope).collect()}
    assert treatment[1] == "exclude from CAC"
    assert treatment[2] == "the rest of allocations"
    assert treatment[3] == "keep as CAC"
    category = {r["gl_line_id"]: r["unit_economics_l3"] for r in ledger.ledger_cost_categories(scope, CFG).collect()}
    assert category[4] == "Shipping Cost of Revenue"
    assert category[5] == "Fringe Benefits"
    assert category[6] == "Bonuses Commissions"
    assert category[7] == "Merchant Referral"
    assert category[8] == "Other Referral"
    assert category[9] == "GAAP Commissions"
    assert category[1] == "Hardware Cost Of Revenue"


def test_monthly_summary_keeps_the_total_and_pools_keep_nulls(spark):
    mappings = [mapping("700|513000"), mapping("700|1")]
    lines = [line(1, "700|513000", 5), line(2, "700|513000", 7), line(3, "700|1", 3),
             line(4, "700|1", 2, department_number=None)]
    lines_df = ledger.classified_lines(scoped(spark, lines, mappings), CFG)
    monthly = ledger.ledger_monthly(lines_df)
    assert sum(r["amount"] for r in monthly.collect()) == money(17)
    cfg = Config(report_start=dt.date(2024, 1, 1))
    pool = ledger.implementation_pool(monthly, cfg).collect()[0]
    assert (pool["installers_amount"], pool["other_amount"], pool["total_amount"]) == (money(12), money(3), money(17))
    only_other = ledger.implementation_pool(ledger.ledger_monthly(lines_df.where("gl_line_id = 3")), cfg).collect()[0]
    assert only_other["installers_amount"] is None


def test_spend_review_rounds_half_away_from_zero(spark):
    mappings = [mapping("700|1"), mapping("701|1", cac="Non CAC", sub="Sales")]
    lines = [line(1, "700|1", 10.5), line(2, "701|1", -2.5)]
    lines_df = ledger.classified_lines(scoped(spark, lines, mappings), CFG)
    review = {r["account_number"]: r["total_amount"] for r in ledger.ledger_spend_review(lines_df, PERIOD).collect()}
    assert review == {"700": 11, "701": -3}
    functions = [r["sub_function"] for r in ledger.spend_review_sub_functions(lines_df, PERIOD).collect()]
    assert functions == ["Implementation"]
