"""Helpers to create, union and deduplicate DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, isnull, lit, struct
from pyspark.sql.types import StructType


def union_by_name(*dfs: DataFrame, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``pad``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str, pad: bool = False
) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union_by_name(
        *(df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()),
        pad=pad,
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so it needs no Python worker and has a known size."""
    if not rows:
        return create_literal_df(spark, [[None] * len(schema)], schema).limit(0)
    records = [
        struct(
            *(
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, nulls last. Other columns are dropped.

    Uses an aggregate instead of a window so that rows are partially deduplicated before the shuffle.
    """
    sort_fields = [
        field
        for name in order_by
        for field in (isnull(name).alias(f"_no_{name}"), name)
    ]
    first_rows = df.groupBy(*key_cols).agg(F.min(struct(*sort_fields)).alias("_first"))
    return first_rows.select(*key_cols, *(f"_first.{name}" for name in order_by))
