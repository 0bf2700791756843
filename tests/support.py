"""Helpers shared by the tests: data folders, DuckDB reference runs, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(scale: str) -> str:
    return str(data_root() / scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet file of ``source_dir`` as a view named after it."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = result.fetchall()
    con.close()
    return columns, rows


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    # Floats are rounded only to order the rows; values are compared with a tolerance.
    return tuple((v is None, repr(round(v, 3) if isinstance(v, float) else v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_rows(expected: list[tuple], actual: list[tuple]) -> str | None:
    """None when both are the same multiset (floats within tolerance), else a short reason."""
    expected, actual = normalized(expected), normalized(actual)
    if len(expected) != len(actual):
        return f"row count {len(actual)} != expected {len(expected)}"
    for e, a in zip(expected, actual):
        if len(e) != len(a) or not all(close(x, y) for x, y in zip(e, a)):
            return f"first difference: expected {e} got {a}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]
