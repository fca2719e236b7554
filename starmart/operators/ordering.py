"""Ordered calculations over groups too large for a window function, which sorts each group in one task.

Rows are split into ordered blocks, and each block is aggregated to one summary row. The summaries supply
the values needed across block boundaries, so each block can then be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from starmart.functions import ColumnOrName
from starmart.operators.rows import union_by_name
from starmart.operators.totals import MergeableAggregate, row_count
from starmart.scratch import materialize


def with_running_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add running totals per group, including the current row. Tied rows are accumulated one at a time.

    Blocks are range partitions of similar size, so one group, or duplicates of one row, may span many blocks.
    They are materialized because Spark resamples the range boundaries on every evaluation.
    """
    blocks = materialize(
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(*partition_by, *order_by, "_source")
        .drop("_source")
        .withColumn("_block", spark_partition_id())
    ).withColumns({name: agg.value for name, agg in aggregates.items()})

    preceding_blocks_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy(*partition_by, "_block")
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {
                name: agg.combine(name).over(preceding_blocks_window)
                for name, agg in aggregates.items()
            }
        )
        .withColumn("_is_row", lit(False))
    )
    running_window = (
        Window.partitionBy(*partition_by, "_block")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(blocks.withColumn("_is_row", lit(True)), block_offsets, pad=True)
        .withColumns(
            {
                name: agg.combine(name).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def assign_surrogate_keys(
    rows: DataFrame, order_by: Sequence[ColumnOrName], key_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive surrogate keys in sort order, starting at ``after + 1``.

    If ``order_by`` uniquely identifies a row, the keys are independent of input order and cluster configuration.
    """
    numbered = with_running_totals(rows, [], order_by, _position=row_count())
    return numbered.select((col("_position") + after).alias(key_col), *rows.columns)


def with_adjacent_rows(
    rows: DataFrame, partition_by: Sequence[str], order_by: str, block: Column
) -> DataFrame:
    """Add the ``previous`` and ``next`` row of the same group as structs, like ``lag`` and ``lead``.

    ``order_by`` must be unique within a group, and ``block`` must be a coarser form of it, such as its month.
    """
    value_cols = [
        name for name in rows.columns if name != order_by and name not in partition_by
    ]
    row_structs = rows.select(
        *partition_by,
        block.alias("_block"),
        struct(order_by, *value_cols).alias("_row"),
    )

    cross_block_window = Window.partitionBy(*partition_by).orderBy("_block")
    boundary_rows = (
        row_structs.groupBy(*partition_by, "_block")
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
        .withColumn(
            "_borders",
            array(
                lag("_last").over(cross_block_window),
                lead("_first").over(cross_block_window),
            ),
        )
        .select(
            *partition_by, "_block", explode(array_compact("_borders")).alias("_row")
        )
    )
    block_window = Window.partitionBy(*partition_by, "_block").orderBy(
        f"_row.{order_by}"
    )
    return (
        union_by_name(
            row_structs.withColumn("_is_row", lit(True)), boundary_rows, pad=True
        )
        .withColumns(
            {
                "previous": lag("_row").over(block_window),
                "next": lead("_row").over(block_window),
            }
        )
        .filter("_is_row")
        .select(*partition_by, "_row.*", "previous", "next")
    )
