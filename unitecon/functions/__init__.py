"""Reusable column expressions."""

from unitecon.functions.columns import (
    as_double,
    contains_ci,
    cond_sum,
    div0,
    exact_sum,
    first_match,
    flag,
    in_list,
    month_of,
    starts_ci,
    try_ratio,
)

__all__ = ["as_double", "contains_ci", "cond_sum", "div0", "exact_sum", "first_match", "flag", "in_list", "month_of",
           "starts_ci", "try_ratio"]
