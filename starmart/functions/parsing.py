"""Parse staged string columns into numbers, dates and timestamps.

Each parser trims surrounding spaces, accepts exactly one format, and returns null for anything else.
A plain cast is more permissive: it accepts ``2009`` as a date and ``1e3`` as a price.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import DataType

from starmart.functions import ColumnOrName
from starmart.functions.numbers import AMOUNT_TYPE, PERCENTAGE_TYPE

ColumnParser = Callable[[ColumnOrName], Column]

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_MONTH_DAY_YEAR_PATTERN = r"^\d\d/\d\d/\d{4}"


def _read(text: ColumnOrName, pattern: str, data_type: DataType | str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def read_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 64-bit integer; ``007`` becomes 7."""
    return _read(text, _INTEGER_PATTERN, "bigint")


def read_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount, rounded to cents."""
    return _read(text, _DECIMAL_PATTERN, AMOUNT_TYPE)


def read_percentage(text: ColumnOrName) -> Column:
    """Parse a percentage below 1000, rounded to two decimal places."""
    return _read(text, _DECIMAL_PATTERN, PERCENTAGE_TYPE)


def read_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``. Date-only values default to midnight."""
    return _read(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def read_date(text: ColumnOrName) -> Column:
    """Parse a date from any value that :func:`read_time` accepts."""
    return read_time(text).cast("date")


def read_movement_day(text: ColumnOrName) -> Column:
    """Parse the ``MM/dd/yyyy`` prefix of a stock timestamp. The time part may be missing or malformed."""
    trimmed = trim(text)
    month = trimmed.substr(1, 2)
    day = trimmed.substr(4, 2)
    year = trimmed.substr(7, 4)
    return when(
        trimmed.rlike(_MONTH_DAY_YEAR_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_strict(parser: ColumnParser, column: str) -> Column:
    """Parse a column, failing the job on invalid values regardless of ANSI mode. Nulls pass through."""
    text = col(column)
    error_message = concat(lit(f"Unreadable {column}: '"), text, lit("'"))
    return coalesce(parser(text), when(text.isNotNull(), raise_error(error_message)))


def lenient_cast(df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Cast string columns to their target types, replacing invalid values with null."""
    return df.withColumns(
        {column: parser(column) for column, parser in parsers.items()}
    )


def strict_cast(df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Cast string columns to their target types, failing the job on invalid values."""
    return df.withColumns(
        {column: parse_strict(parser, column) for column, parser in parsers.items()}
    )
