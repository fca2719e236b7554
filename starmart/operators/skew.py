"""Operators for handling data skew caused by hot keys.

Most groups are small, so the cheapest plan shuffles by key once and does all further work within partitions.
That plan would send all rows of a hot key to a single task, so hot keys use a separate path with partial
aggregation, salting and additional shuffles. Both paths produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from starmart.functions import ColumnOrName
from starmart.operators.lookups import join_null_safe
from starmart.operators.ordering import with_running_totals
from starmart.operators.rows import union_by_name
from starmart.operators.totals import MergeableAggregate
from starmart.scratch import materialize
from starmart.session import HOT_KEY_ROWS, TASK_ROWS

Transform = Callable[[DataFrame], DataFrame]

# Any key excluded by this limit accounts for less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 2_000
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 20

_GROUP_SALTS = 4_096
_JOIN_SALTS = 256
# Target rows per bucket (strip) and maximum buckets per key on each side of a tiled join.
_STRIP_ROWS, _MAX_STRIPS = 100, 4_096


@dataclass(frozen=True)
class HotKeys:
    """Column values with too many rows for one task, and the estimated total row count of the remaining keys."""

    column: str
    values: tuple[Any, ...]
    usual_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    def keep(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col(self.column).isin(list(self.values)))

    def leave_out(self, rows: DataFrame) -> DataFrame:
        key = col(self.column)
        return (
            rows.filter(key.isNull() | ~key.isin(list(self.values))) if self else rows
        )


def find_hot_keys(column: str, *dfs: DataFrame) -> HotKeys:
    """Detect non-null hot keys by sampling, reading only the key column and shuffling very little data.

    The estimate only affects execution paths and task counts. Every row is processed regardless of its accuracy.
    """
    threshold = HOT_KEY_ROWS.of(dfs[0].sparkSession)
    min_samples = min(_SAMPLES_PER_HOT_KEY, threshold)
    keys = union_by_name(*(rows.select(column) for rows in dfs)).dropna()
    # The rollup adds the grand total under a null key.
    sample_counts = keys.sample(min_samples / threshold, seed=0).rollup(column).count()
    top_counts = (
        sample_counts.filter(col("count") >= min_samples)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    non_hot_samples = sum(count if key is None else -count for key, count in top_counts)
    return HotKeys(
        column,
        tuple(key for key, _ in top_counts if key is not None),
        non_hot_samples * threshold // min_samples,
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by key into enough partitions for ``row_count`` rows, rounded up to a multiple of the core count.

    Adaptive execution sizes tasks by compressed bytes. That can put millions of narrow rows in one task, where
    every sort and aggregate before the next shuffle holds another uncompressed copy.
    """
    spark = rows.sparkSession
    num_tasks = ceil(row_count / TASK_ROWS.of(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(ceil(num_tasks / num_cores) * num_cores, *keys)
        if num_tasks > 1
        else rows.repartition(*keys)
    )


def _with_salt(rows: DataFrame, num_salts: int) -> DataFrame:
    """Add a salt hashed from the row's values, so partitioning is deterministic across task retries."""
    return rows.withColumn("_salt", pmod(xxhash64(*rows.columns), lit(num_salts)))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Add each group's totals to its rows without shuffling the whole group to one task.

    Only the per-salt subtotals are combined in one task. Identical rows get the same salt, so aggregate
    duplicates first.
    """
    salted = _with_salt(rows, _GROUP_SALTS)
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, "_salt")
        .agg(*(agg.aggregate().alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.combine(name).over(group_window)
                for name, agg in aggregates.items()
            }
        )
    )
    return join_null_safe(salted, group_totals, [*keys, "_salt"], "left").drop("_salt")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of an operation that multiplies rows.

    Adaptive execution sizes tasks by their input and would otherwise coalesce these into very few partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that distributes each key's output across tasks.

    ``left`` is salted, and ``right`` is replicated only for the salts present for each key. Identical rows
    get the same salt, so aggregate duplicates first or use :func:`tiled_join`.
    """
    salted = _with_salt(left, _JOIN_SALTS)
    join_keys = [*on, "_salt"]
    replicated = right.join(salted.select(*join_keys).distinct(), list(on))
    return (
        repartition_for_fanout(salted, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .drop("_salt")
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like :func:`salted_join`, for materialized tables with mostly small keys and possible duplicates on either side.

    Rows are counted per key on both sides. A large key's rows are bucketed by position, which also spreads
    duplicates, and each pair of left and right buckets is joined independently. Small keys are not replicated.
    """

    def count_buckets(rows: DataFrame, bucket_col: str) -> DataFrame:
        num_buckets = least(F.ceil(F.count("*") / _STRIP_ROWS), lit(_MAX_STRIPS))
        return rows.groupBy(*on).agg(num_buckets.alias(f"{bucket_col}s"))

    def assign_tiles(
        rows: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        # Sort first so that bucket assignment is deterministic across task retries.
        hashed = rows.sortWithinPartitions(*rows.columns).withColumn(
            bucket_col, xxhash64(monotonically_increasing_id())
        )
        return (
            hashed.join(large_keys, list(on), "left")
            .fillna(1, [f"{bucket_col}s", f"{other_bucket_col}s"])
            .withColumn(
                other_bucket_col,
                explode(sequence(lit(0), col(f"{other_bucket_col}s") - 1)),
            )
            .select(
                *rows.columns,
                pmod(bucket_col, f"{bucket_col}s").alias(bucket_col),
                other_bucket_col,
            )
        )

    bucket_cols = "_left_strip", "_right_strip"
    bucket_counts = count_buckets(left, bucket_cols[0]).join(
        count_buckets(right, bucket_cols[1]), list(on)
    )
    large_keys = materialize(bucket_counts.filter("_left_strips * _right_strips > 1"))
    if large_keys.isEmpty():
        return left.join(right, list(on))
    join_keys = [*on, *bucket_cols]
    return (
        repartition_for_fanout(assign_tiles(left, *bucket_cols), *join_keys)
        .join(assign_tiles(right, *bucket_cols[::-1]).hint("merge"), join_keys)
        .drop(*bucket_cols)
    )


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into rows with non-skewed keys (``usual``) and rows with ``hot`` keys, if any.

    Grouping columns passed to the methods must include the split key, so that no group spans both parts.
    """

    usual: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def by(cls, column: str, rows: DataFrame) -> SkewSplit:
        hot_keys = find_hot_keys(column, rows)
        return cls(hot_keys.leave_out(rows), hot_keys.keep(rows) if hot_keys else None)

    def rows(self) -> DataFrame:
        """Return the union of both parts."""
        return self.usual if self.hot is None else union_by_name(self.usual, self.hot)

    def map(self, transform: Transform) -> SkewSplit:
        """Apply a transform to both parts. It must process each key independently."""
        return self._route(transform, transform)

    def with_totals(
        self, keys: Sequence[str], **aggregates: MergeableAggregate
    ) -> SkewSplit:
        """Add each group's totals to its rows."""
        group_window = Window.partitionBy(*keys)
        window_exprs = {
            name: agg.aggregate().over(group_window) for name, agg in aggregates.items()
        }
        return self._route(
            lambda df: df.withColumns(window_exprs),
            lambda hot_df: with_group_totals(hot_df, keys, **aggregates),
        )

    def with_running_totals(
        self,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        **aggregates: MergeableAggregate,
    ) -> SkewSplit:
        """Add running totals per group, including the current row."""
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        window_exprs = {
            name: agg.aggregate().over(running_window)
            for name, agg in aggregates.items()
        }
        return self._route(
            lambda df: df.withColumns(window_exprs),
            lambda hot_df: with_running_totals(hot_df, keys, order_by, **aggregates),
        )

    def _route(
        self, default_transform: Transform, hot_transform: Transform
    ) -> SkewSplit:
        return SkewSplit(
            default_transform(self.usual),
            None if self.hot is None else hot_transform(self.hot),
        )
