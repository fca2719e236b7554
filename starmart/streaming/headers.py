"""Streaming jobs for invoice headers and lines from the current sales system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, upper
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import as_date
from starmart.functions.text import label
from starmart.operators.lookups import join_null_safe
from starmart.operators.rows import union_by_name
from starmart.operators.skew import tiled_join
from starmart.plans.sales_lines import (
    RETAIL_BRANCH,
    WHOLESALE_BRANCH,
    dated,
    filter_identifiable_lines,
    recode_region,
)
from starmart.scratch import materialize
from starmart.sources.blocks import (
    BLOCK_COLUMN,
    block_size,
    cluster_by_block,
    read_matching_blocks,
    with_block,
)
from starmart.sources.store import Transaction, Snapshot
from starmart.streaming.endpoints import Target

DISTINCT_HEADERS = "distinct_headers"
ASSEMBLED_LINES = "assembled_lines"
DAILY_HEADERS = "daily_headers"
SEEN_HEADERS = "seen_headers"
SEEN_LINES = "seen_lines"


def _drop_null_billing_ids(headers: DataFrame) -> DataFrame:
    return headers.filter("billing_id is not null")


def _append(txn: Transaction, table: str, df: DataFrame) -> DataFrame:
    return txn.append(
        table, cluster_by_block(df, block_size(txn, table)), BLOCK_COLUMN
    ).drop(BLOCK_COLUMN)


def drop_resent_headers(headers: DataFrame, target: Target) -> StreamingQuery:
    """Deduplicate headers into ``distinct_headers``, regardless of how late the duplicates arrive.

    The output table serves as the deduplication state. Duplicates within a batch are reduced before the shuffle.
    """

    def append_new_headers(txn: Transaction, batch_df: DataFrame) -> None:
        new_headers_df = batch_df.distinct()
        if DISTINCT_HEADERS in txn:
            incoming_df = materialize(new_headers_df)
            existing_df = read_matching_blocks(txn, DISTINCT_HEADERS, incoming_df)
            duplicates_df = join_null_safe(
                existing_df, incoming_df, batch_df.columns, "left_semi"
            )
            new_headers_df = join_null_safe(
                incoming_df, duplicates_df, batch_df.columns, "left_anti"
            )
        _append(txn, DISTINCT_HEADERS, new_headers_df)

    return target.apply(
        DISTINCT_HEADERS, _drop_null_billing_ids(headers), append_new_headers
    )


def assemble_invoices(
    headers: DataFrame, details: DataFrame, target: Target
) -> StreamingQuery:
    """Join invoice headers to their lines, in any arrival order, and append the result to ``assembled_lines``.

    A match can arrive at any time, so both sides are retained indefinitely. A stream-stream join would hold
    every row in the state store, with each invoice in a single partition. Instead, both sides are stored as
    tables, each batch is joined to its matching blocks, and large invoices are spread across many tasks.
    """
    streams_by_side = {
        SEEN_HEADERS: _drop_null_billing_ids(headers).withColumn(
            "region", recode_region("region")
        ),
        SEEN_LINES: filter_identifiable_lines(details),
    }

    def join_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_by_side = {
            side: batch_df.filter(col("side") == side).select(*df.columns)
            for side, df in streams_by_side.items()
        }
        new_headers_df, new_lines_df = (
            _append(txn, side, df) for side, df in incoming_by_side.items()
        )
        joined_dfs = [_join_stored_rows(new_headers_df, txn, SEEN_LINES)]
        if SEEN_HEADERS in txn.before:
            joined_dfs.append(_join_stored_rows(new_lines_df, txn.before, SEEN_HEADERS))
        txn.append(
            ASSEMBLED_LINES,
            with_block(union_by_name(*joined_dfs), block_size(txn, ASSEMBLED_LINES)),
            BLOCK_COLUMN,
        )

    combined_df = union_by_name(
        *(df.withColumn("side", lit(side)) for side, df in streams_by_side.items()),
        pad=True,
    )
    return target.apply(ASSEMBLED_LINES, combined_df, join_batch)


def _join_stored_rows(
    incoming_df: DataFrame, snapshot: Snapshot, table: str
) -> DataFrame:
    return tiled_join(
        incoming_df,
        read_matching_blocks(snapshot, table, incoming_df).drop(BLOCK_COLUMN),
        ["billing_id"],
    )


def count_daily_headers(headers: DataFrame, target: Target) -> StreamingQuery:
    """Upsert total and per-channel header counts by day and region into ``daily_headers``."""
    branch_id = col("branch_id")
    counts_df = (
        dated(_drop_null_billing_ids(headers))
        .groupBy(
            as_date("sold_at").alias("sale_date"),
            upper(recode_region(label("region"))).alias("region"),
        )
        .agg(
            count("*").alias("header_count"),
            count_if(branch_id == RETAIL_BRANCH).alias("retail_count"),
            count_if(branch_id == WHOLESALE_BRANCH).alias("wholesale_count"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    return target.upsert(DAILY_HEADERS, counts_df, ["sale_date", "region"])
