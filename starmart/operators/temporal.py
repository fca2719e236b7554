"""As-of joins and range joins on time.

Spark has neither an as-of join nor a range join, and would compare each row with every period. Here time
is bucketed into a fixed grid of cells and each period is exploded into the cells it overlaps, which turns
the lookup into an equi-join with few candidates per row.

The two sides of a join must not share column names, apart from the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lead,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    unix_date,
    width_bucket,
)

from starmart.functions import ColumnOrName
from starmart.functions.dates import as_date
from starmart.operators.ordering import with_adjacent_rows, with_running_totals
from starmart.operators.rows import union_by_name
from starmart.operators.totals import max_of
from starmart.scratch import materialize
from starmart.session import BROADCAST_ROWS

_INNER_CELLS = 128
# Two open-ended cells hold the times before and after the grid's range.
_CELLS = _INNER_CELLS + 2
# With more changes than this for one key, sorting is cheaper than a lookup by cell.
_MAX_SEARCHED_HISTORY = 100 * _INNER_CELLS
_SALTS_PER_CELL = 16


@dataclass(frozen=True)
class _TimeGrid:
    """Time buckets (cells) fitted to a table of periods, with statistics that bound its exploded size."""

    first_day: int
    last_day: int
    key_count: int
    period_count: int
    longest_history: int

    @classmethod
    def fit(cls, periods: DataFrame, on: Sequence[str], start_col: str) -> _TimeGrid:
        """Fit the grid to the start dates of the key with the most periods, ignoring outliers at either end."""
        span = percentile_approx(unix_date(as_date(start_col)), [0.02, 0.98], 100)
        day_range, *counts = (
            periods.groupBy(*on)
            .agg(F.count("*").alias("periods"), span.alias("span"))
            .selectExpr(
                "max_by(span, periods)", "count(*)", "sum(periods)", "max(periods)"
            )
            .first()
        )
        return cls(*(day_range or (0, 0)), *(count or 0 for count in counts))

    def cell(self, timestamp: ColumnOrName) -> Column:
        day = unix_date(as_date(timestamp))
        return width_bucket(
            day, lit(self.first_day), lit(self.last_day + 1), _INNER_CELLS
        )

    def last_cell(self, end_col: str) -> Column:
        return coalesce(self.cell(end_col), lit(_CELLS - 1))

    def list_by_cell(
        self, periods: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        return periods.withColumn(
            "_cell", explode(sequence(self.cell(start_col), self.last_cell(end_col)))
        )


def _in_range(value: str, low: str, high: str) -> Column:
    """Test ``low <= value < high``, treating a null ``high`` as unbounded."""
    return (col(low) <= col(value)) & (isnull(high) | (col(value) < col(high)))


def asof_join(
    df: DataFrame, changes: DataFrame, on: Sequence[str], at: str, since: str
) -> DataFrame:
    """Add the columns of the latest change with the same key and ``since <= at``; nulls if there is none.

    ``changes`` must hold one row per key and time. Its size is measured first: if small, it is broadcast
    and ``df`` is not shuffled. Otherwise both sides are sorted together, in range partitions that split
    hot keys. A stream cannot be sorted, so it uses a shuffle join on key and cell instead.
    """
    changes = changes.dropna(subset=[*on, since])
    grid = _TimeGrid.fit(changes, on, since)
    can_broadcast = grid.period_count + grid.key_count * _CELLS <= BROADCAST_ROWS.of(
        df.sparkSession
    )
    use_cell_lookup = can_broadcast and grid.longest_history <= _MAX_SEARCHED_HISTORY
    if use_cell_lookup:
        ranges = changes.withColumn(
            "_until", lead(since).over(Window.partitionBy(*on).orderBy(since))
        )
    elif df.isStreaming:
        with_adjacent = with_adjacent_rows(changes, on, since, block=as_date(since))
        ranges = with_adjacent.select(
            *changes.columns, col(f"next.{since}").alias("_until")
        )
    else:
        return sorted_asof_join(df, changes, on, at, since)

    exploded = grid.list_by_cell(ranges, since, "_until").withColumnsRenamed(
        {name: f"_{name}" for name in on}
    )
    same_key = [col(name) == col(f"_{name}") for name in on]
    join_conditions = [
        *same_key,
        grid.cell(at) == col("_cell"),
        _in_range(at, since, "_until"),
    ]
    joined = df.join(
        exploded.hint("broadcast" if can_broadcast else "merge"),
        join_conditions,
        "left",
    )
    return joined.select(*df.columns, *changes.drop(*on).columns)


def sorted_asof_join(
    df: DataFrame, changes: DataFrame, on: Sequence[str], at: str, since: str
) -> DataFrame:
    """Sort-based :func:`asof_join` for two large inputs: union them and forward-fill each change."""
    value_cols = changes.drop(*on).columns
    change = struct(since, *(name for name in value_cols if name != since)).alias(
        "_change"
    )
    events = changes.dropna(subset=[*on, since]).select(
        *on, col(since).alias(at), change
    )
    timeline = union_by_name(
        df.withColumn("_asks", lit(True)),
        events.withColumn("_asks", lit(False)),
        pad=True,
    )
    filled = with_running_totals(timeline, on, [at, "_asks"], _latest=max_of("_change"))
    return filled.filter("_asks").select(
        *df.columns, *(f"_latest.{name}" for name in value_cols)
    )


@dataclass(frozen=True)
class Periods:
    """Rows valid from ``start`` to ``end``, both inclusive. Periods may overlap; a null end is unbounded."""

    rows: DataFrame
    start: str
    end: str

    def covers(self, at: str) -> Column:
        timestamp, end = col(at), col(self.end)
        return (col(self.start) <= timestamp) & (end.isNull() | (timestamp <= end))


class _PeriodIndex:
    """Periods indexed by the grid cells they overlap."""

    def __init__(self, periods: Periods) -> None:
        valid_periods = periods.rows.dropna(subset=[periods.start])
        self.periods = periods
        self.grid = _TimeGrid.fit(valid_periods, [], periods.start)
        self.listed = self.grid.list_by_cell(valid_periods, periods.start, periods.end)

    def join(self, df: DataFrame, at: str, condition: Column, how: str) -> DataFrame:
        join_conditions = [
            self.grid.cell(at) == col("_cell"),
            self.periods.covers(at),
            condition,
        ]
        if self.grid.period_count * _CELLS <= BROADCAST_ROWS.of(df.sparkSession):
            return df.join(broadcast(self.listed), join_conditions, how).drop("_cell")
        salted = self.listed.withColumn(
            "_salt", explode(sequence(lit(0), lit(_SALTS_PER_CELL - 1)))
        )
        same_salt = pmod(F.hash(*df.columns), lit(_SALTS_PER_CELL)) == col("_salt")
        return df.join(salted.hint("merge"), [*join_conditions, same_salt], how).drop(
            "_cell", "_salt"
        )

    def most_tiers(self) -> int:
        """Return an upper bound on the tier count.

        Every start, end and cell boundary begins an interval, which has at most one tier per period.
        """
        return (2 * self.grid.period_count + _CELLS) * self.grid.period_count

    def tiers(self, value: str, minimum: str) -> DataFrame:
        """Compute the highest value per time interval and threshold range. Tiers within a cell never overlap."""
        exploded = self.listed.repartition("_cell")
        boundaries = array(
            self.periods.start, col(self.periods.end) + expr("interval 1 microsecond")
        )
        intervals = (
            exploded.select("_cell", explode(array_compact(boundaries)).alias("_since"))
            .distinct()
            .withColumn(
                "_until",
                lead("_since").over(Window.partitionBy("_cell").orderBy("_since")),
            )
            .filter(
                col("_cell").between(
                    self.grid.cell("_since"), self.grid.last_cell("_until")
                )
            )
        )
        tier_window = Window.partitionBy("_cell", "_since").orderBy(minimum)
        return (
            intervals.join(exploded.hint("merge"), "_cell")
            .filter(self.periods.covers("_since"))
            .select(
                "_cell",
                "_since",
                "_until",
                col(minimum).alias("_floor"),
                lead(minimum).over(tier_window).alias("_ceiling"),
                F.max(value).over(tier_window).alias(value),
            )
        )


def period_join(
    df: DataFrame,
    periods: Periods,
    at: str,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every period that covers its time ``at`` and satisfies ``condition``.

    ``how`` is ``inner`` or ``left``. Falls back to a salted shuffle join if ``periods`` is too large to broadcast.
    """
    return _PeriodIndex(periods).join(
        df, at, lit(True) if condition is None else condition, how
    )


def with_max_effective_value(
    df: DataFrame, periods: Periods, at: str, value: str, measure: str, minimum: str
) -> DataFrame:
    """Add the highest ``value`` among the periods that cover ``at`` and satisfy ``minimum <= measure``.

    The value is null if no period qualifies. A small set of periods is precomputed into tiers and broadcast,
    which avoids both join fan-out and shuffling ``df``. Otherwise the value is computed for each distinct
    combination of time and measure, then joined back.
    """
    index = _PeriodIndex(
        replace(periods, rows=periods.rows.dropna(subset=[minimum, value]))
    )
    if index.most_tiers() <= BROADCAST_ROWS.of(df.sparkSession):
        in_tier = [
            index.grid.cell(at) == col("_cell"),
            _in_range(at, "_since", "_until"),
            _in_range(measure, "_floor", "_ceiling"),
        ]
        return df.join(broadcast(index.tiers(value, minimum)), in_tier, "left").select(
            *df.columns, value
        )

    matches = index.join(
        df.select(at, measure).distinct(), at, col(minimum) <= col(measure), "inner"
    )
    max_values = materialize(
        matches.groupBy(at, measure).agg(F.max(value).alias(value))
    )
    return df.join(max_values, [at, measure], "left").select(*df.columns, value)
