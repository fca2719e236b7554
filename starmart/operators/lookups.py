"""Equi-joins against lookup tables with at most one row per key.

No join strategy is forced. Spark broadcasts tables below its broadcast threshold and uses a shuffle join
for larger ones, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

UNKNOWN_KEY = -1


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) join in which null keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame that was just aggregated by the join key.

    Spark would reuse the aggregate's partitioning for the join, which prevents adaptive execution from
    splitting a hot key. Rebalancing the aggregate, which is the smaller side, removes that restriction.
    """
    return df.join(aggregated_df.hint("rebalance"), list(on), how)


def lookup_key(
    df: DataFrame, dimension: DataFrame, on: str, surrogate_key: str
) -> DataFrame:
    """Add the dimension's ``surrogate_key`` by joining on the natural key ``on``. Unmatched rows get null."""
    return df.join(dimension.select(on, surrogate_key), on, "left")


def lookup_or_unknown(
    df: DataFrame, dimension: DataFrame, on: str, surrogate_key: str
) -> DataFrame:
    """Like :func:`lookup_key`, but unmatched rows get the unknown member's key."""
    return lookup_key(df, dimension, on, surrogate_key).withColumn(
        surrogate_key, coalesce(surrogate_key, lit(UNKNOWN_KEY))
    )


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the fact table to each dimension. ``dimensions`` maps join keys to dimension tables."""
    for join_key, dimension in dimensions.items():
        fact = fact.join(dimension, join_key, "left")
    return fact


def update_from(
    target: DataFrame, source: DataFrame, on: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in target rows that match a source row, leaving other rows unchanged.

    The DataFrames must not share column names, and each target row must match at most one source row.
    """
    is_matched = col("_matched")
    return (
        target.join(source.withColumn("_matched", lit(True)), on, "left")
        .withColumns(
            {
                name: when(is_matched, new_value).otherwise(col(name))
                for name, new_value in assignments.items()
            }
        )
        .select(*target.columns)
    )
