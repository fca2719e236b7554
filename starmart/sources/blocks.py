"""Partition layout for stored tables that are looked up by invoice.

Tables are range-partitioned into *blocks* of consecutive invoice numbers. Since invoices are numbered
sequentially, a batch reads and rewrites only a few blocks, regardless of table size. The block size is
stored in the table's schema metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from starmart.session import BLOCK_INVOICES
from starmart.sources.store import Snapshot

BLOCK_COLUMN = "invoice_block"

# Approximate limit on the number of blocks in a full write, since each block adds a partition directory to track.
MAX_BLOCKS = 10_000


def block_size(snapshot: Snapshot, name: str) -> int:
    """Return a stored table's block size, or the configured size if the table does not exist yet."""
    if name not in snapshot:
        return BLOCK_INVOICES.of(snapshot.spark)
    schema = snapshot.schema(name)
    if BLOCK_COLUMN not in schema.names or "size" not in schema[BLOCK_COLUMN].metadata:
        raise ValueError(f"Table {name} is not stored in blocks; load it again")
    return schema[BLOCK_COLUMN].metadata["size"]


def fitting_block_size(invoices: DataFrame, max_blocks: int = MAX_BLOCKS) -> int:
    """Return the configured block size, doubled until the estimated block count is at most ``max_blocks``."""
    block_size = BLOCK_INVOICES.of(invoices.sparkSession)
    (doublings,) = (
        with_block(invoices, block_size)
        .select(BLOCK_COLUMN)
        .distinct()
        .withColumn("doublings", explode(sequence(lit(0), lit(62))))
        .groupBy("doublings")
        .agg(
            approx_count_distinct(
                expr(f"shiftright({BLOCK_COLUMN}, doublings)"), 0.1
            ).alias("blocks")
        )
        .agg(F.min(when(col("blocks") <= max_blocks, col("doublings"))))
        .first()
    )
    return block_size << (doublings or 0)


def with_block(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn(
        BLOCK_COLUMN, expr(f"billing_id div {block_size}")
    ).withMetadata(BLOCK_COLUMN, {"size": block_size})


def cluster_by_block(df: DataFrame, block_size: int) -> DataFrame:
    """Add the block column and rebalance by it to reduce the number of files written per block."""
    return with_block(df, block_size).hint("rebalance", BLOCK_COLUMN)


def read_matching_blocks(snapshot: Snapshot, name: str, df: DataFrame) -> DataFrame:
    """Read the rows of a table that may share an invoice with ``df``, pruning other blocks before file listing."""
    lookup_df = with_block(df, block_size(snapshot, name))
    blocks, min_id, max_id = lookup_df.agg(
        collect_set(BLOCK_COLUMN), F.min("billing_id"), F.max("billing_id")
    ).first()
    return snapshot.read_partitions(name, BLOCK_COLUMN, blocks).filter(
        col("billing_id").between(min_id, max_id)
    )
