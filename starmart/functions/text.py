"""String cleaning and normalization. Trimming removes spaces only, not tabs or line breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    trim,
    upper,
)

from starmart.functions import ColumnOrName

NOT_AVAILABLE = "N/A"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim a string, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_key(text: ColumnOrName) -> Column:
    """Build a comparison key that ignores case and trailing spaces."""
    return upper(rtrim(text))


def label(text: ColumnOrName) -> Column:
    """Return a trimmed, uppercase grouping label for reports, or ``N/A`` if null or blank."""
    return coalesce(upper(trim_to_null(text)), lit(NOT_AVAILABLE))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and uppercase a person's name and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(upper(trim_to_null(name)), " +", " ")


def clean_string_columns(df: DataFrame) -> DataFrame:
    """Trim all string columns and replace empty strings with null."""
    return df.withColumns(
        {name: trim_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )
