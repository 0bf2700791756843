"""Approximate jobs stay within their stated error against the exact jobs."""

from tests.support import scale_dir
from unitecon.plans import acquisition_jobs, merchant_jobs

SOURCE = scale_dir("sf0.01")


def within(estimate, exact):
    if exact == 0:
        return estimate == 0
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def by_month(df, key="base_month"):
    return {r[key]: r for r in df.collect()}


def test_activation_counts(spark):
    approx = by_month(merchant_jobs.monthly_activations_approx(spark, SOURCE))
    exact = by_month(merchant_jobs.monthly_activations(spark, SOURCE))
    productive = by_month(merchant_jobs.monthly_productive_headcount(spark, SOURCE))
    assert sorted(approx) == sorted(exact)
    for month, row in approx.items():
        assert within(row["activated_total"], exact[month]["activated_total"])
        for column in ("salary_productive", "commission_productive", "bdr_productive"):
            assert within(row[column], productive[month][column])


def test_function_headcount(spark):
    approx = by_month(merchant_jobs.function_headcount_approx(spark, SOURCE))
    exact = by_month(merchant_jobs.function_headcount(spark, SOURCE))
    for month, row in approx.items():
        for column in row.asDict():
            if column != "base_month":
                assert within(row[column], exact[month][column])


def test_median_rank(spark):
    allocation = acquisition_jobs.bdr_cost_allocation(spark, SOURCE).collect()
    summary = acquisition_jobs.cac_monthly_summary_approx(spark, SOURCE).collect()
    exact = {r["activation_month"]: r for r in acquisition_jobs.cac_monthly_summary(spark, SOURCE).collect()}
    months = [r["activation_month"] for r in summary]
    assert months == sorted(months, reverse=True)
    for row in summary:
        values = sorted(r["deal_cost"] for r in allocation
                        if r["activation_month"] == row["activation_month"] and r["deal_cost"] is not None)
        if not values:
            assert row["deal_cost_median"] is None
            continue
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - row["deal_cost_median"]) <= 1e-9 * max(1, abs(v))]
        assert any(abs(rank - n / 2) <= 0.01 * n + 1 for rank in ranks)
        assert row["deal_cost_total"] == exact[row["activation_month"]]["deal_cost_total"]
