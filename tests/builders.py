"""Small hand-built source tables for golden and edge-case tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from unitecon.sources.schemas import SOURCE_SCHEMAS


def rows_frame(spark, table: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def write_sources(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every source table (empty unless given) as ``<folder>/<table>.parquet``."""
    for table in SOURCE_SCHEMAS:
        rows_frame(spark, table, tables.get(table, [])).coalesce(1).write.parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def mid(letter: str) -> str:
    """A 24-character lower-case merchant id."""
    return (letter * 24)[:24]
