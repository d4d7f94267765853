"""Numeric helpers for exact integer arithmetic and safe handling of NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, floor, lit, pmod, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and greater than zero."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a non-negative amount to integer cents, rounding half up."""
    return floor(as_column(amount) * 100 + 0.5)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the finite amounts and round to two decimal places; return null if there are none."""
    return F.round(F.sum(finite_or_null(amount)), 2)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; return 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
