"""Table constraint checks. Parquet does not enforce constraints, so violations are queried and returned as rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class ColumnRule:
    """Nullability and maximum length constraints for a column."""

    name: str
    required: bool
    width: int | None = None

    def is_missing(self) -> Column:
        return isnull(self.name) if self.required else lit(False)

    def is_too_long(self) -> Column:
        return length(self.name) > self.width if self.width else lit(False)


def required(name: str, max_length: int | None = None) -> ColumnRule:
    return ColumnRule(name, True, max_length)


def optional(name: str, max_length: int | None = None) -> ColumnRule:
    return ColumnRule(name, False, max_length)


def first_violation(rules: Sequence[ColumnRule]) -> Column:
    """Return a message for the first rule a row violates, or null if the row is valid."""
    reasons = []
    for rule in rules:
        if rule.required:
            reasons.append(when(rule.is_missing(), f"{rule.name} is missing"))
        if rule.width:
            reasons.append(
                when(rule.is_too_long(), f"{rule.name} is over {rule.width} characters")
            )
    return coalesce(*reasons, lit(None).cast("string"))


def count_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``too_long_count`` in a single scan, one row per rule."""
    counts = [
        struct(
            lit(rule.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(rule.is_missing()).alias("missing_count"),
            count_if(rule.is_too_long()).alias("too_long_count"),
        )
        for rule in rules
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, each with its ``row_count``."""
    return (
        df.groupBy(*key_cols).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def find_unmatched_values(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the non-null values of ``df`` missing from ``reference_df``, as ``value`` and ``row_count``.

    Both inputs have a single column. Values are cast to the type of ``reference_df``, which should have no
    duplicates. They are counted map-side, so a frequent value is shuffled as one row per partition.
    """
    value_counts = (
        df.toDF("value").dropna().groupBy("value").agg(count("*").alias("row_count"))
    )
    typed_counts = value_counts.withColumn(
        "value", col("value").cast(reference_df.schema[0].dataType)
    )
    return typed_counts.join(reference_df.toDF("value"), "value", "left_anti")
