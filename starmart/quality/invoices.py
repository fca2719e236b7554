"""Invoice data quality checks: conflicting headers and gaps in invoice numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    struct,
    try_add,
    when,
)

from starmart.functions.text import normalize_key
from starmart.operators.ordering import with_running_totals
from starmart.operators.rows import union_by_name
from starmart.operators.totals import max_of
from starmart.plans.sales_lines import recode_region
from starmart.sources.staging import read_staging
from starmart.sources.store import Tables

_HEADER_FIELDS = ("sold_at", "customer_id", "employee_id", "branch_id", "region")


def _union_headers(staging: Tables) -> DataFrame:
    """Union the current headers with the historical rows, which include their own header fields."""
    return union_by_name(
        staging["billing"], staging["billing_history"], pad=True
    ).filter("billing_id is not null")


def find_header_conflicts(headers: DataFrame) -> DataFrame:
    """Return invoices with conflicting header values, listing the affected columns in ``fields``. Nulls are ignored."""
    conflicting_fields = [
        when(F.min(name) != F.max(name), name) for name in _HEADER_FIELDS
    ]
    return (
        headers.withColumn("region", normalize_key(recode_region("region")))
        .groupBy("billing_id")
        .agg(
            count("*").alias("row_count"),
            concat_ws(",", *conflicting_fields).alias("fields"),
        )
        .filter("fields != ''")
    )


def find_numbering_gaps(*source_dfs: DataFrame) -> DataFrame:
    """Return each range of missing numbers between two invoices, across the given source systems.

    ``between_systems`` is true if no single system contains both bounding invoices. Such a gap marks the
    boundary between two numbering sequences and does not indicate data loss.

    A number is a gap boundary if it is used and its predecessor is not, or vice versa. Boundaries are found
    by aggregation, so only those rows need to be sorted.
    """
    invoices = union_by_name(
        *(
            df.select("billing_id", lit(1 << bit).alias("system"))
            for bit, df in enumerate(source_dfs)
        )
    )
    with_successor = posexplode(
        array("billing_id", try_add("billing_id", lit(1)))
    ).alias("step", "number")
    boundaries = (
        invoices.select("system", with_successor)
        .filter("number is not null")
        .groupBy("number")
        .agg(
            expr("bit_or(if(step = 0, system, 0)) as used_in"),
            expr("bit_or(step * system) as follows_in"),
        )
        .filter("used_in = 0 or follows_in = 0")
    )
    gap_start = max_of(when(col("used_in") == 0, struct("number", "follows_in")))
    return (
        with_running_totals(boundaries, [], ["number"], opening=gap_start)
        .filter("used_in != 0 and opening is not null")
        .selectExpr(
            "opening.number as first_missing",
            "number - 1 as last_missing",
            "try_subtract(number, opening.number) as gap_size",
            "(used_in & opening.follows_in) = 0 as between_systems",
        )
    )


def conflicting_invoices(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return invoices recorded with more than one timestamp, customer, employee, channel or region."""
    return find_header_conflicts(_union_headers(read_staging(spark, staging_dir)))


def invoice_number_gaps(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return invoice number ranges missing from both systems, which may indicate data loss."""
    staging = read_staging(spark, staging_dir)
    return find_numbering_gaps(staging["billing"], staging["billing_history"])
