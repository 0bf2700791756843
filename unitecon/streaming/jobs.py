"""Streaming versions of the monthly ledger, the compensation ledger and the case table."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.config import DEFAULT, Config
from unitecon.operators import compensation, implementation, ledger
from unitecon.sources import SOURCE_SCHEMAS, Sources
from unitecon.streaming.batch_log import (
    append_batch,
    ensure_log,
    read_log,
    run_available,
    source_identity,
    source_stream,
    state_folder,
)


def _row_settings(cfg: Config) -> Config:
    """The settings that logged rows depend on; a later run date goes on from the same state."""
    return dataclasses.replace(cfg, as_of=DEFAULT.as_of)


def ledger_monthly_stream(spark: SparkSession, source_dir: str, cfg: Config | None = None,
                          state_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Monthly ledger summary maintained from a stream of ledger-line files.

    Every micro-batch is scoped, classified and summed to partial monthly
    rows, which are appended to the batch log; the summary is the sum of the
    partials. A late line simply adds to its period's row: no period is ever
    closed.
    """
    cfg = cfg or DEFAULT
    src = Sources(spark, source_dir)
    pnl = src.pnl_account_departments
    state = state_dir or state_folder(spark, "ledger_monthly", source_identity(source_dir), _row_settings(cfg))
    log_path = os.path.join(state, "partials")

    def summarise(lines: DataFrame) -> DataFrame:
        return ledger.ledger_monthly(ledger.classified_lines(ledger.ledger_scope(lines, pnl, cfg), cfg))

    empty = summarise(spark.createDataFrame([], SOURCE_SCHEMAS["gl_lines"]))
    ensure_log(spark, log_path, empty.schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(summarise(batch), log_path, batch_id)

    stream = source_stream(spark, source_dir, "gl_lines", max_files)
    run_available(stream.writeStream.foreachBatch(on_batch)
                  .option("checkpointLocation", os.path.join(state, "checkpoint")))
    partials = read_log(spark, log_path, empty.schema)
    return partials.groupBy(*ledger.MONTHLY_KEYS).agg(F.sum("amount").cast(ledger.SUM_TYPE).alias("amount"))


def compensation_ledger_stream(spark: SparkSession, source_dir: str, cfg: Config | None = None,
                               state_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Compensation ledger appended from streams of residual payments and agent transactions.

    Residual entries are logged without their payout details; payroll id and
    completion time are attached when the ledger is read, so a payout that
    arrives after its residual still fills them in.
    """
    cfg = cfg or DEFAULT
    src = Sources(spark, source_dir)
    merchant_ids = src.merchant_ids
    state = state_dir or state_folder(spark, "compensation_ledger", source_identity(source_dir), _row_settings(cfg))

    no_transactions = spark.createDataFrame([], SOURCE_SCHEMAS["agent_transactions"])

    def residual_rows(payments: DataFrame) -> DataFrame:
        return compensation.eligible_residuals(payments, merchant_ids, cfg)

    def transaction_rows(transactions: DataFrame) -> DataFrame:
        return compensation.transaction_signed_amounts(
            compensation.transaction_classification(transactions, merchant_ids, cfg))

    def payout_rows(transactions: DataFrame) -> DataFrame:
        return transactions.select("transaction_id", "payroll_id", "completed_at")

    logs = {
        "residuals": (residual_rows(spark.createDataFrame([], SOURCE_SCHEMAS["residual_payments"])).schema,
                      "residual_payments", residual_rows),
        "transactions": (transaction_rows(no_transactions).schema, "agent_transactions", transaction_rows),
        "payouts": (payout_rows(no_transactions).schema, "agent_transactions", payout_rows),
    }
    for name, (schema, table, build) in logs.items():
        path = os.path.join(state, name)
        ensure_log(spark, path, schema)

        def on_batch(batch: DataFrame, batch_id: int, build=build, path=path) -> None:
            append_batch(build(batch), path, batch_id)

        stream = source_stream(spark, source_dir, table, max_files)
        run_available(stream.writeStream.foreachBatch(on_batch)
                      .option("checkpointLocation", os.path.join(state, f"checkpoint-{name}")))

    residuals = read_log(spark, os.path.join(state, "residuals"), logs["residuals"][0])
    payouts = read_log(spark, os.path.join(state, "payouts"), logs["payouts"][0])
    entries = compensation.with_payouts(residuals, payouts)
    signed = read_log(spark, os.path.join(state, "transactions"), logs["transactions"][0])
    return compensation.compensation_ledger(entries, signed)


CASE_STREAM_COLUMNS = ("account_id", "case_id", "status", "created_at", "install_date", "install_resource",
                       "extra_days", "extra_person", "planned_units")


def implementation_cases_stream(spark: SparkSession, source_dir: str, cfg: Config | None = None,
                                state_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """One-case-per-account table kept current from a stream of CRM case files.

    Each micro-batch logs its per-account winners; the table is the winner
    over all logged winners, so a later case that ranks higher replaces the
    account's row and one that ranks lower changes nothing.
    """
    cfg = cfg or DEFAULT
    src = Sources(spark, source_dir)
    merchant_ids, agent_days = src.merchant_ids, src.agent_days
    state = state_dir or state_folder(spark, "implementation_cases", source_identity(source_dir), _row_settings(cfg))
    log_path = os.path.join(state, "winners")

    def winners(cases: DataFrame) -> DataFrame:
        return implementation.implementation_cases(cases, merchant_ids, agent_days, cfg)

    schema = winners(spark.createDataFrame([], SOURCE_SCHEMAS["impl_cases"])).schema
    ensure_log(spark, log_path, schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(winners(batch), log_path, batch_id)

    stream = source_stream(spark, source_dir, "impl_cases", max_files)
    run_available(stream.writeStream.foreachBatch(on_batch)
                  .option("checkpointLocation", os.path.join(state, "checkpoint")))
    logged = read_log(spark, log_path, schema)
    return implementation.pick_winning_cases(logged).select(*CASE_STREAM_COLUMNS)
