"""Ratios and aggregates using exact arithmetic.

Every published ratio is computed from integers or decimals and rounded once, half away from zero (HALF_UP).
There are no floating-point sums, so results are deterministic regardless of partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    expr,
    lit,
    percentile,
    when,
)

from tillhouse.functions.values import ColumnOrName, column

MONEY_TOTAL_TYPE = "decimal(22,2)"

Number = ColumnOrName | int


def truncated_quotient(numerator: Number, denominator: Number) -> Column:
    """Return the quotient truncated toward zero, as a bigint."""
    return call_function("div", column(numerator), column(denominator))


def rounded_quotient(numerator: Number, denominator: Number) -> Column:
    """Return the quotient rounded to the nearest integer, as a bigint."""
    doubled_quotient = truncated_quotient(column(numerator) * 2, denominator)
    return doubled_quotient - truncated_quotient(doubled_quotient, 2)


def ratio(numerator: Number, denominator: Number, scale: int) -> Column:
    """Return the quotient rounded to ``scale`` decimal places as a double, or null if the denominator is 0."""
    scaled_numerator = column(numerator) * lit(Decimal(10**scale))
    if not isinstance(denominator, int):
        denominator = when(column(denominator) != 0, column(denominator))
    return rounded_quotient(scaled_numerator, denominator) / 10**scale


def share(part: Number, total: Number) -> Column:
    """Return a fraction rounded to four decimal places."""
    return ratio(part, total, 4)


def percent(part: Number, total: Number) -> Column:
    """Return a percentage rounded to one decimal place."""
    return ratio(column(part) * 100, total, 1)


def to_millions(amount: Number, scale: int) -> Column:
    return ratio(amount, 1_000_000, scale)


def mean(value: ColumnOrName, scale: int, unit: int = 1) -> Column:
    """Aggregate: return the mean of the non-null values, divided by ``unit``."""
    return ratio(F.sum(value), count(value) * unit, scale)


def cast_money_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type of all published totals, regardless of precision widening from sums."""
    return column(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate: return the sum over rows that match the condition, or null if none match."""
    return F.sum(when(column(condition), column(value)))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a ``sum`` aggregate for each column, aliased to its original name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in col_names]


def max_columns(*col_names: str) -> list[Column]:
    """Return a ``max`` aggregate for each column, aliased to its original name."""
    return [expr(f"max(`{name}`) AS `{name}`") for name in col_names]


def decile_from_histogram(
    value: ColumnOrName, decile: int, frequency: Number
) -> Column:
    """Aggregate: return the exact interpolated decile of one-decimal values, truncated toward zero to one decimal.

    The input is a histogram (each value with its ``frequency``), so memory scales with distinct values, not rows.
    A decile of integers has at most one decimal place, so rounding to that place removes floating-point error.
    """
    decile_tenths = percentile(
        (column(value) * 10).cast("bigint"), decile / 10, column(frequency)
    )
    return truncated_quotient(F.round(decile_tenths * 10).cast("bigint"), 10) / 10
