"""Streaming jobs: files arriving in several steps, restarts, and replayed micro-batches."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq

from tests.support import compare_rows, scale_dir, spark_rows
from unitecon.config import Config
from unitecon.plans import compensation_jobs, ledger_jobs
from unitecon.sources.schemas import SOURCE_NAMES
from unitecon.streaming import jobs

SOURCE = scale_dir("sf0.01")


def split(table: str, order: str, parts: int, landing: str) -> list[str]:
    """Write ``table`` sorted by ``order`` as ``parts`` files; return their paths (not yet in ``landing``)."""
    data = pq.read_table(os.path.join(SOURCE, f"{table}.parquet")).sort_by(order)
    size = -(-data.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(landing, "_staged", f"{table}-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(data.slice(i * size, size), path)
        staged.append(path)
    return staged


def landing_with(static_tables, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for table in static_tables:
        shutil.copy(os.path.join(SOURCE, f"{table}.parquet"), landing)
    return landing


def release(paths, landing):
    for path in paths:
        shutil.copy(path, landing)


def same(a, b):
    return compare_rows(spark_rows(b.select(*a.columns)), spark_rows(a)) is None


def test_ledger_stream_with_late_files_and_restart(spark, scratch_dir):
    landing = landing_with(["pnl_account_departments"], scratch_dir)
    files = split("gl_lines", "posted_at", 4, scratch_dir)
    state = os.path.join(scratch_dir, "state")
    release(files[:2], landing)
    first = jobs.ledger_monthly_stream(spark, landing, state_dir=state, max_files=1)
    assert first.count() > 0
    release(files[2:], landing)
    final = jobs.ledger_monthly_stream(spark, landing, state_dir=state, max_files=1)
    assert same(final, ledger_jobs.ledger_monthly(spark, SOURCE))
    again = jobs.ledger_monthly_stream(spark, landing, state_dir=state)
    assert same(again, final)


def test_compensation_stream_with_payouts_arriving_later(spark, scratch_dir):
    landing = landing_with(["merchant_ids"], scratch_dir)
    payments = split("residual_payments", "month", 2, scratch_dir)
    payouts = split("agent_transactions", "completed_at", 2, scratch_dir)
    state = os.path.join(scratch_dir, "state")
    release(payments, landing)
    jobs.compensation_ledger_stream(spark, landing, state_dir=state)
    release(payouts, landing)
    final = jobs.compensation_ledger_stream(spark, landing, state_dir=state)
    assert same(final, compensation_jobs.compensation_ledger(spark, SOURCE))


def test_sources_are_all_declared():
    assert len(SOURCE_NAMES) == 12


def test_streams_read_folders_of_part_files(spark, scratch_dir):
    """A table stored as a folder gains a part between runs, and only the run date changes."""
    landing = landing_with(["pnl_account_departments"], scratch_dir)
    files = split("gl_lines", "posted_at", 3, scratch_dir)
    folder = os.path.join(landing, "gl_lines.parquet")
    os.makedirs(folder)
    release(files[:2], folder)
    jobs.ledger_monthly_stream(spark, landing)
    release(files[2:], folder)
    final = jobs.ledger_monthly_stream(spark, landing, Config().with_dates(as_of=dt.date(2025, 2, 20)))
    assert same(final, ledger_jobs.ledger_monthly(spark, SOURCE))
