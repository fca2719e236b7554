"""Calendar arithmetic on dates and timezone-naive timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    month,
    quarter,
    sequence,
    transform,
    trunc,
    when,
    year,
)

from starmart.functions import ColumnOrName, as_column

SUNDAY, SATURDAY = 1, 7

# Inclusive lower bound of each age band after the first.
AGE_BAND_STARTS = (30, 40, 50)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Passing the datetime directly to ``lit`` would apply a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(as_date(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by 1."""
    return year(timestamp) * 12 + month(timestamp) - 1


def end_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of the last microsecond of the day."""
    return date_add(day, 1).cast("timestamp_ntz") - expr("interval 1 microsecond")


def semester(day: ColumnOrName) -> Column:
    return when(month(day) <= 6, 1).when(month(day) > 6, 2)


def is_weekend(day: ColumnOrName) -> Column:
    return dayofweek(day).isin(SUNDAY, SATURDAY)


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return date parts and English names, keyed by column name. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    return {
        "day": dayofmonth(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "quarter": quarter(day),
        "semester": semester(day),
        "year": year(day),
        "weekday": dayofweek(day),
        "weekday_name": date_format(day, "EEEE"),
        "is_weekend": is_weekend(day),
    }


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``end`` is earlier."""
    day_diff = datediff(end, start)
    return when(
        day_diff >= 0,
        transform(sequence(lit(0), day_diff), lambda n: date_add(start, n)),
    )


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return month start dates from ``start`` to ``end`` inclusive, or null if ``end`` is in an earlier month."""
    month_diff = month_index(end) - month_index(start)
    month_starts = transform(
        sequence(lit(0), month_diff), lambda n: add_months(month_start(start), n)
    )
    return when(month_diff >= 0, month_starts)


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full years between two dates, or null if ``start`` is after ``end``.

    In non-leap years, the anniversary of 29 February is 1 March.
    """

    def to_month_day(day: ColumnOrName) -> Column:
        return month(day) * 100 + dayofmonth(day)

    before_anniversary = (to_month_day(end) < to_month_day(start)).cast("int")
    return when(
        as_column(start) <= as_column(end), year(end) - year(start) - before_anniversary
    )


def age_band(age: ColumnOrName, boundaries: Sequence[int] = AGE_BAND_STARTS) -> Column:
    """Bucket ages into ``Under 30``, ``30-39``, ``40-49`` or ``50+`` by default. Null ages return null."""
    age = as_column(age)
    band = when(age < boundaries[0], f"Under {boundaries[0]}")
    for lower, upper in pairwise(boundaries):
        band = band.when(age < upper, f"{lower}-{upper - 1}")
    return band.when(age >= boundaries[-1], f"{boundaries[-1]}+")
