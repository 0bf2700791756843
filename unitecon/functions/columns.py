"""Column-level building blocks shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], otherwise: object) -> Column:
    """Ordered rule list: the first true condition wins, NULL falls through."""
    expr = None
    for condition, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    otherwise = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return otherwise if expr is None else expr.otherwise(otherwise)


def sql_literal(value: object) -> str:
    """A Spark SQL literal for a Python string or number."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise TypeError(f"unsupported literal {value!r}")
    return repr(value)


def in_list(operand: str, values: Sequence[object]) -> Column:
    """``operand IN (values...)`` as one SQL expression.

    ``operand`` is a SQL expression over the row, usually a column name.
    Building the list as one expression keeps long literal lists to a
    single call into the JVM instead of one per value.
    """
    return F.expr(f"{operand} IN ({', '.join(sql_literal(v) for v in values)})")


def contains_ci(col: Column, text: str) -> Column:
    """Case-insensitive substring test; NULL input gives NULL."""
    return F.lower(col).contains(F.lit(text.lower()))


def starts_ci(col: Column, text: str) -> Column:
    """Case-insensitive prefix test; NULL input gives NULL."""
    return F.lower(col).startswith(F.lit(text.lower()))


def flag(condition: Column) -> Column:
    """1 when the condition is true, else 0 (NULL counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def cond_sum(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; NULL when none do."""
    return F.sum(F.when(condition, value))


def month_of(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col.cast("date"), "month")


def as_double(col: Column) -> Column:
    return col.cast("double")


def try_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def div0(numerator: Column, denominator: Column) -> Column:
    """Guarded division: NULL if either side is NULL, 0 for a zero divisor, else the quotient."""
    return (F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
            .when(denominator == 0, F.lit(0.0))
            .otherwise(F.try_divide(as_double(numerator), as_double(denominator))))


def exact_sum(col: Column) -> Column:
    """Sum of a double column that does not depend on row order.

    Each value is taken as a decimal with 12 fractional digits and summed
    exactly, then returned as a double; a plain double sum can differ in its
    last bits between runs because partitions are added in varying order.
    """
    return F.sum(col.cast("decimal(38,12)")).cast("double")
