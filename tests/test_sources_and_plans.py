"""Typed loads fail on bad schemas; plans stay JVM-side and free of Cartesian products."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import scale_dir
from unitecon.plans import acquisition_jobs, ledger_jobs, merchant_jobs, source_jobs
from unitecon.sources import load_source, loader
from unitecon.sources.loader import SchemaMismatch

SOURCE = scale_dir("sf0.01")


def test_missing_or_mistyped_column_fails(spark, scratch_dir):
    # Deliberately broken copies of two sources, made for the test.
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    for name in os.listdir(SOURCE):
        shutil.copy(os.path.join(SOURCE, name), bad)
    os.remove(os.path.join(bad, "erp_lines.parquet"))
    (spark.read.parquet(os.path.join(SOURCE, "erp_lines.parquet"))
     .withColumn("quantity", F.col("quantity").cast("double"))
     .write.parquet(os.path.join(bad, "erp_lines.parquet")))
    os.remove(os.path.join(bad, "gl_lines.parquet"))
    spark.read.parquet(os.path.join(SOURCE, "gl_lines.parquet")).drop("memo").write.parquet(
        os.path.join(bad, "gl_lines.parquet"))
    with pytest.raises(SchemaMismatch, match="quantity"):
        load_source(spark, bad, "erp_lines")
    with pytest.raises(SchemaMismatch, match="missing column memo"):
        load_source(spark, bad, "gl_lines")
    with pytest.raises(SchemaMismatch):
        source_jobs.source_scan(spark, bad)


def test_quality_checks_cover_every_table(spark):
    rows = source_jobs.source_quality_checks(spark, scale_dir("odd")).collect()
    assert len(rows) == 12 * 3 + 5
    checks = {(r["table_name"], r["check_name"]): r["violating_rows"] for r in rows}
    assert checks[("orig_merchants", "null_first_column")] == 0
    assert checks[("gl_lines", "repeated_row")] > 0


@pytest.mark.parametrize("job", [
    merchant_jobs.monthly_drivers,
    acquisition_jobs.merchant_cac_statement,
    acquisition_jobs.cac_monthly_summary,
    acquisition_jobs.merchant_unit_economics,
])
def test_plan_has_no_python_and_no_cartesian_product(spark, job):
    plan = job(spark, SOURCE)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_prunes_columns(spark):
    plan = ledger_jobs.implementation_pool(spark, SOURCE)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "posted_at" not in plan


def test_statement_written_partitioned(spark, scratch_dir):
    out = os.path.join(scratch_dir, "statement")
    df = acquisition_jobs.merchant_cac_statement(spark, SOURCE, output_path=out)
    assert df.count() % 32 == 0
    assert any(name.startswith("activation_month=") for name in os.listdir(out))


def test_source_scan_checks_every_part_file(spark, scratch_dir):
    for name in os.listdir(scale_dir("sf0.001")):
        os.symlink(os.path.join(scale_dir("sf0.001"), name), os.path.join(scratch_dir, name))
    os.unlink(os.path.join(scratch_dir, "gl_lines.parquet"))
    lines = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "gl_lines.parquet")).limit(10)
    folder = os.path.join(scratch_dir, "gl_lines.parquet")
    lines.write.parquet(folder)
    lines.repartition(5).write.mode("append").parquet(folder)
    alike = [r.part for r in spark.createDataFrame([(p,) for p in spark.read.parquet(folder).inputFiles()], "part string")
             .mapInArrow(loader._unlike("gl_lines"), "part string").collect()]
    assert alike == []  # tasks settle these parts; none is opened one by one
    source_jobs.source_scan(spark, scratch_dir)
    lines.drop("class_name").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="class_name"):
        source_jobs.source_scan(spark, scratch_dir)


def ledger_scans(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("FileScan" in line and "gl_lines" in line for line in plan.splitlines())


@pytest.mark.parametrize("job", [
                                 acquisition_jobs.cac_monthly_summary,
                                 acquisition_jobs.cac_monthly_summary_approx,
                                 ledger_jobs.ledger_control_totals])
def test_the_ledger_is_read_once(spark, job):
    assert ledger_scans(job(spark, scale_dir("sf0.001"))) == 1


@pytest.mark.parametrize("job", [acquisition_jobs.merchant_cac_statement, acquisition_jobs.cac_metric_totals,
                                 acquisition_jobs.cac_statement_by_segment])
def test_reports_with_a_shared_summary_do_not_read_the_ledger_again(spark, job):
    assert ledger_scans(job(spark, scale_dir("sf0.001"))) == 0
