"""Exact arithmetic for money, percentages and volumes. Results are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

from starmart.functions import ColumnOrName, as_column

AMOUNT_TYPE = DecimalType(18, 2)
PERCENTAGE_TYPE = DecimalType(5, 2)

HUNDREDTH = Decimal("0.01")
LITRES_PER_ML = Decimal("0.001")


def to_amount(value: ColumnOrName) -> Column:
    """Cast to ``AMOUNT_TYPE``, rounding to two decimal places."""
    return as_column(value).cast(AMOUNT_TYPE)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def add_ignoring_nulls(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two values, ignoring nulls as ``sum`` does. Return null if both are null."""
    return coalesce(as_column(left) + as_column(right), left, right)


def percent_of(value: ColumnOrName, percentage: ColumnOrName) -> Column:
    """Return an unrounded percentage of a value. Multiplying by 0.01 avoids decimal division's precision loss."""
    return as_column(value) * as_column(percentage) * lit(HUNDREDTH)


def to_litres(units: ColumnOrName, capacity_ml: ColumnOrName) -> Column:
    return to_amount(as_column(units) * as_column(capacity_ml) * lit(LITRES_PER_ML))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_to_cents(amount: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide an amount by a positive integer and round to cents.

    Integer division avoids double rounding: decimal division rounds to six places first and can be off by a cent.
    """
    amount = as_column(amount)
    divisor = as_column(divisor)
    cents = call_function("div", F.abs(amount) * 200 + divisor, divisor * 2)
    return to_amount(when(amount < 0, -cents).otherwise(cents) * lit(HUNDREDTH))
