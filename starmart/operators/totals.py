"""Aggregates with mergeable partial results, so that a single group can be split across tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results merge with the same function."""

    combine: Callable[[ColumnOrName], Column]
    value: Column

    def aggregate(self) -> Column:
        return self.combine(self.value)


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.sum, as_column(value))


def min_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.min, as_column(value))


def max_of(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.max, as_column(value))


def row_count() -> MergeableAggregate:
    return sum_of(lit(1))
