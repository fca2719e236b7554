"""Merge the legacy and current sales systems into one set of invoice lines.

The grain is one row per invoice, customer, employee and product. Quantities with the same line key are
summed, even when the rows are exact duplicates or come from both systems.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from starmart.functions import ColumnOrName, as_column
from starmart.functions.text import NOT_AVAILABLE, normalize_key
from starmart.operators.rows import union_by_name
from starmart.operators.skew import (
    SkewSplit,
    find_hot_keys,
    repartition_by_row_count,
    salted_join,
)
from starmart.sources.staging import read_staging
from starmart.sources.store import Tables

LINE_KEY = ("billing_id", "customer_id", "employee_id", "product_id")
LINE_COLUMNS = (*LINE_KEY, "sold_at", "quantity", "branch_id", "region")
_HEADER_COLUMNS = ("customer_id", "employee_id", "sold_at", "branch_id", "region")

# The legacy system recorded neither a sales channel nor a region.
NO_BRANCH = -1
RETAIL_BRANCH = 1
WHOLESALE_BRANCH = 2
BRANCH_TYPES = {
    NO_BRANCH: NOT_AVAILABLE,
    RETAIL_BRANCH: "Retail",
    WHOLESALE_BRANCH: "Wholesale",
}


def branch_type(branch_id: ColumnOrName) -> Column:
    """Map a branch id to its sales channel name; ``N/A`` for null and unknown ids."""
    channel_map = map_from_arrays(
        lit(list(BRANCH_TYPES)), lit(list(BRANCH_TYPES.values()))
    )
    return coalesce(
        try_element_at(channel_map, as_column(branch_id)), lit(NOT_AVAILABLE)
    )


def recode_region(region: ColumnOrName) -> Column:
    """Map North to Central, leaving other regions unchanged."""
    return when(normalize_key(region) == "NORTH", "Central").otherwise(
        as_column(region)
    )


def _min_region(region: ColumnOrName) -> Column:
    """Return the alphabetically first region as originally spelled; case and trailing spaces only break ties."""
    region = as_column(region)
    return F.min(
        when(region.isNotNull(), struct(normalize_key(region), region.alias("region")))
    )["region"]


def filter_identifiable_lines(lines: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``billing_id`` and ``product_id``."""
    return lines.filter("billing_id is not null and product_id is not null")


def dated(lines: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``sold_at``."""
    return lines.filter("sold_at is not null")


def normalize_history_lines(
    history: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Conform legacy rows to the common line schema."""
    return filter_identifiable_lines(history).select(
        *LINE_KEY,
        "sold_at",
        col("quantity").cast("bigint"),
        lit(NO_BRANCH).alias("branch_id"),
        lit(NOT_AVAILABLE).alias("region"),
        *carried,
    )


def aggregate_invoice_headers(
    headers: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the current system's headers to one row per invoice, customer and employee.

    A detail row counts once for every header of its invoice. Multiplying by ``header_count`` gives the same
    quantities as joining the raw headers, without the many-to-many fan-out.
    """
    return headers.groupBy("billing_id", "customer_id", "employee_id", *carried).agg(
        count("*").alias("header_count"),
        F.min("sold_at").alias("sold_at"),
        F.min("branch_id").alias("branch_id"),
        _min_region(recode_region("region")).alias("region"),
    )


def combine_lines(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Aggregate by line key, summing quantities and taking the minimum non-null timestamp, branch and region.

    The aggregation is associative, so stored lines can be combined with a later batch.
    """
    combined = lines.groupBy(
        "billing_id", "product_id", "customer_id", "employee_id", *carried
    ).agg(
        F.min("sold_at").alias("sold_at"),
        F.sum("quantity").alias("quantity"),
        F.min("branch_id").alias("branch_id"),
        _min_region("region").alias("region"),
    )
    return combined.select(*LINE_COLUMNS, *carried)


def _union_feeds_by_invoice(
    history: DataFrame,
    headers: DataFrame,
    details: DataFrame,
    carried: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Union both feeds in the line schema, partitioned by invoice. Every input row is shuffled exactly once."""
    detail_lines = filter_identifiable_lines(details).withColumn(
        "needs_header", lit(True)
    )
    unioned = union_by_name(
        normalize_history_lines(history, carried), detail_lines, pad=True
    )
    lines = repartition_by_row_count(unioned, row_count, "billing_id").alias("line")
    aggregated_headers = aggregate_invoice_headers(
        repartition_by_row_count(headers, row_count, "billing_id"), carried
    ).alias("header")
    return (
        lines.join(
            aggregated_headers,
            expr("needs_header and line.billing_id = header.billing_id"),
            "left",
        )
        .filter("needs_header is null or header_count is not null")
        .selectExpr(
            "line.billing_id",
            "product_id",
            "quantity * coalesce(header_count, 1) as quantity",
            *(
                f"coalesce(header.{name}, line.{name}) as {name}"
                for name in (*_HEADER_COLUMNS, *carried)
            ),
        )
    )


def _union_skewed_feeds(
    history: DataFrame, headers: DataFrame, details: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """Union both feeds in the line schema, without shuffling an invoice's rows into a single partition."""
    product_quantities = (
        filter_identifiable_lines(details)
        .groupBy("billing_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    joined = salted_join(
        aggregate_invoice_headers(headers, carried), product_quantities, ["billing_id"]
    )
    current_lines = joined.withColumn("quantity", expr("quantity * header_count")).drop(
        "header_count"
    )
    return union_by_name(normalize_history_lines(history, carried), current_lines)


def merge_feeds(
    history: DataFrame,
    headers: DataFrame,
    details: DataFrame,
    customers: DataFrame | None = None,
) -> SkewSplit:
    """Merge the lines of both systems, split into regular and skewed invoices.

    Regular invoices are partitioned by ``billing_id``, so pricing, aggregating and discounting them needs
    no further shuffle. The partition count scales with the row count to keep partition sizes stable. Skewed
    invoices stay distributed across the cluster.

    ``customers``, with one row per ``customer_id``, enriches the lines with its other columns. These are
    joined to the raw headers and passed through, since a later join by customer would lose the partitioning
    by invoice.
    """
    hot_keys = find_hot_keys("billing_id", history, headers, details)
    carried = [] if customers is None else customers.drop("customer_id").columns
    if carried:
        history, headers = (
            df.join(customers, "customer_id", "left") for df in (history, headers)
        )

    feeds = (history, headers, details)
    regular_lines = _union_feeds_by_invoice(
        *map(hot_keys.leave_out, feeds), carried, hot_keys.usual_rows
    )
    skewed_lines = (
        _union_skewed_feeds(*map(hot_keys.keep, feeds), carried) if hot_keys else None
    )
    return SkewSplit(regular_lines, skewed_lines).map(
        lambda df: combine_lines(df, carried)
    )


def get_staged_invoice_ids(staging: Tables) -> DataFrame:
    """Return the ``billing_id`` of every header and historical row, keeping duplicates."""
    return union_by_name(
        *(staging[name].select("billing_id") for name in ("billing", "billing_history"))
    )


def get_staged_lines(staging: Tables, customers: DataFrame | None = None) -> SkewSplit:
    return merge_feeds(
        staging["billing_history"],
        staging["billing"],
        staging["billing_detail"],
        customers,
    )


def merged_sales_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return one row per invoice, customer, employee and product across both systems, including undated lines."""
    return get_staged_lines(read_staging(spark, staging_dir)).rows()
