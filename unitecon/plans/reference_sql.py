"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file in ``sql/`` defines one relation over the raw source tables or
over other relations, referring to them by name. ``reference_sql(name)``
inlines the relation's dependencies as a ``WITH`` chain in dependency order
and fills in the run parameters, giving one self-contained statement that
tests run in DuckDB against the same Parquet files and compare with the
Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

from unitecon.config import DEFAULT, Config
from unitecon.operators.calendar import METRIC_LABELS, spine_months

SQL_DIR = Path(__file__).with_name("sql")

# Queries whose expected result is another query's relation.
EQUIVALENT = {
    "ledger_monthly_stream": "ledger_monthly",
    "compensation_ledger_stream": "compensation_ledger",
    "implementation_cases_stream": "implementation_cases_stream_columns",
}

# Relations that only serve other relations.
HELPERS = {
    "spine", "ledger_lines", "merchant_base", "implementation_costing", "implementation_costing_untagged",
    "implementation_allocation", "implementation_allocation_untagged", "payout_lookup", "acquisition_cohort",
    "cac_allocation", "revenue_rows", "implementation_cases_stream_columns",
}


def _relations() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}


def _parameters(cfg: Config) -> dict[str, str]:
    months = spine_months(cfg)
    first = months[0] if months else cfg.report_start.replace(day=1)
    last = months[-1] if months else first
    return {
        "report_start": cfg.report_start.isoformat(),
        "compensation_start": cfg.compensation_start.isoformat(),
        "revenue_cohort_start": cfg.revenue_cohort_start.isoformat(),
        "as_of": cfg.as_of.isoformat(),
        "as_of_month": cfg.as_of.replace(day=1).isoformat(),
        "spine_first": first.isoformat(),
        "spine_last": last.isoformat(),
        "spine_nonempty": "true" if months else "false",
        "case_type": cfg.implementation_case_type,
        "named_dealer_1": cfg.named_dealers[0],
        "named_dealer_2": cfg.named_dealers[1],
        "category_costs_month": cfg.category_costs_month.isoformat(),
        "spend_review_month": cfg.spend_review_month.isoformat(),
        "metric_labels": ", ".join("'" + label.replace("'", "''") + "'" for label in METRIC_LABELS),
    }


def _dependencies(body: str, names: set[str], own: str) -> list[str]:
    return [n for n in sorted(names) if n != own and re.search(rf"\b{re.escape(n)}\b", body)]


def reference_sql(name: str, cfg: Config | None = None) -> str:
    """One DuckDB statement computing query ``name``."""
    relations = _relations()
    target = EQUIVALENT.get(name, name)
    if target not in relations:
        raise KeyError(f"no reference SQL for {name}")
    names = set(relations)
    order: list[str] = []

    def visit(rel: str, path: tuple[str, ...]) -> None:
        if rel in order:
            return
        if rel in path:
            raise ValueError(f"cyclic reference through {rel}")
        for dep in _dependencies(relations[rel], names, rel):
            visit(dep, path + (rel,))
        order.append(rel)

    visit(target, ())
    ctes = [f"{rel} AS (\n{relations[rel].strip()}\n)" for rel in order[:-1]]
    statement = relations[target].strip()
    if ctes:
        if statement.startswith("WITH"):
            statement = f"SELECT * FROM (\n{statement}\n)"
        statement = "WITH " + ",\n".join(ctes) + "\n" + statement
    for key, value in _parameters(cfg or DEFAULT).items():
        statement = statement.replace(f"@{key}@", value)
    return statement


def reference_sql_queries(cfg: Config | None = None) -> dict[str, str]:
    """Reference statement of every query that has one."""
    names = [n for n in _relations() if n not in HELPERS] + list(EQUIVALENT)
    return {name: reference_sql(name, cfg) for name in sorted(names)}
