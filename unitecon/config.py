"""Run parameters shared by every job.

All business constants live here so that a job never hard-codes a date,
department or label. ``Config`` is frozen; derive variants with
``dataclasses.replace``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class Config:
    # First month of the reporting window; cohorts and pools start here.
    report_start: dt.date = dt.date(2023, 1, 1)
    # Agent compensation older than this is ignored.
    compensation_start: dt.date = dt.date(2021, 1, 1)
    # First activation month whose ledger revenue is estimated per merchant.
    revenue_cohort_start: dt.date = dt.date(2023, 4, 1)
    # The run date. Months up to two before its month count as closed.
    as_of: dt.date = dt.date(2025, 1, 15)

    # Department of the field installers.
    installer_department: str = "513000"
    # Payroll account used to map a worker's department to a sub-function.
    payroll_account: str = "58"
    # Accounts whose spend is shipping cost of revenue.
    shipping_accounts: tuple[str, ...] = ("502020", "570019")
    # Accounts starting with this prefix are out of scope.
    excluded_account_prefix: str = "6950"
    # Ledger classes out of scope (a NULL class is kept).
    excluded_classes: tuple[str, ...] = ("Enterprise", "Strategic Partner")
    # P&L line that carries merchant referral bonuses.
    referral_l3: str = "Merchant Capital Program"
    # Agents reported as one named dealer, and the label they get.
    named_dealers: tuple[str, ...] = ("5f00aa000000d0ffd0000000", "5f00aa000000d1ffd0000001")
    named_dealer_label: str = "Named Dealer"
    # CRM record type of implementation cases.
    implementation_case_type: str = "012Hq00000IMPLCAS1"
    # Placeholder unit rates for the still-open as_of month.
    open_month_milestone_rate: float = 750.0
    open_month_install_rate: float = 2000.0
    # Software cost as a share of software revenue (revenue is credit-negative).
    software_cost_ratio: float = 0.25
    # Residual programme code found in payout descriptions, and its label.
    programme_code: str = "PSF"
    programme_label: str = "PSF Revenue Share"
    # Default months of the two single-month ledger views.
    spend_review_month: dt.date = dt.date(2024, 4, 1)
    category_costs_month: dt.date = dt.date(2024, 8, 1)

    def with_dates(self, report_start: dt.date | None = None, as_of: dt.date | None = None) -> "Config":
        changes = {}
        if report_start is not None:
            changes["report_start"] = report_start
        if as_of is not None:
            changes["as_of"] = as_of
        return dataclasses.replace(self, **changes)


DEFAULT = Config()


def month_start(day: dt.date) -> dt.date:
    return dt.date(day.year, day.month, 1)


def add_months(day: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic on Python dates (used only for bounds)."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
