"""Surrogate key lookups and row validation for the fact tables.

Validation never adds or drops rows. It adds a rejection ``reason``, which is null for accepted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when, year

from starmart.functions.text import normalize_key
from starmart.operators.lookups import lookup_key, lookup_or_unknown
from starmart.operators.skew import SkewSplit
from starmart.operators.totals import sum_of
from starmart.plans.sales import (
    select_sales_columns,
    build_discounted_lines,
    with_distinct_litres,
)
from starmart.plans.stock import compute_daily_closing_stock, parse_movements_strict
from starmart.sources.blocks import BLOCK_COLUMN
from starmart.sources.store import Tables
from starmart.warehouse.model import FACT_SALES, YEAR_COLUMN, Table

DUPLICATE_KEY = "duplicate_key"

# Enables partition pruning by year for reports and by invoice block for deliveries.
SALES_PARTITIONS = (YEAR_COLUMN, BLOCK_COLUMN)


def _first_null_reason(**column_by_reason: str) -> Column:
    return coalesce(
        *(when(isnull(column), reason) for reason, column in column_by_reason.items())
    )


def _with_date_and_product_keys(
    df: DataFrame, date_col: str, dimensions: Tables
) -> DataFrame:
    calendar_df = dimensions["dim_date"].withColumnRenamed("calendar_date", date_col)
    keyed_df = lookup_key(df, calendar_df, date_col, "date_sk")
    return lookup_key(keyed_df, dimensions["dim_product"], "product_id", "product_sk")


def _with_validation_result(df: DataFrame, reason: Column, date_col: str) -> DataFrame:
    """Add ``reason`` and, for accepted rows only, the year. Rejected rows are too few to partition by year."""
    return df.withColumn("reason", reason).withColumn(
        YEAR_COLUMN, when(isnull("reason"), year(date_col))
    )


def build_candidate_sales(staging: Tables, dimensions: Tables) -> SkewSplit:
    """Build the processed sales without exact duplicates, adding ``customer_sk`` where the dimension has a match."""
    numeric_id = col("customer_id").try_cast("bigint")
    # IDs are compared as strings, so dimension member "007" does not match customer 7.
    customers_df = dimensions["dim_customer"].filter(
        numeric_id.cast("string") == col("customer_id")
    )
    lines = build_discounted_lines(
        staging, customers_df.select(numeric_id.alias("customer_id"), "customer_sk")
    )
    return lines.map(
        lambda df: select_sales_columns(
            with_distinct_litres(df, staging["products"]), "customer_sk"
        )
    )


def validate_sales(sales: SkewSplit, dimensions: Tables) -> DataFrame:
    """Add the date and product keys and the first rejection ``reason`` to candidate sales.

    Otherwise valid rows that share an invoice and product are all rejected as duplicates, since there is
    no way to tell which one is correct.
    """

    def add_keys_and_reason(df: DataFrame) -> DataFrame:
        null_reason = _first_null_reason(
            date="date_sk",
            product="product_sk",
            customer="customer_sk",
            quantity="quantity",
        )
        return _with_date_and_product_keys(df, "sale_date", dimensions).withColumn(
            "reason", null_reason
        )

    valid_row_count = sum_of(isnull("reason").cast("int"))
    counted_df = (
        sales.map(add_keys_and_reason)
        .with_totals(["billing_id", "product_id"], claims=valid_row_count)
        .rows()
    )
    reason = coalesce("reason", when(col("claims") > 1, DUPLICATE_KEY))
    return _with_validation_result(counted_df, reason, "sale_date").drop("claims")


def lookup_geography(df: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Add ``geography_sk``. Sales record only a region, so the lowest key in that region is used.

    The city and state of the matched member therefore do not describe the sale.
    """
    region_key = normalize_key("region").alias("region_key")
    region_lookup_df = dim_geography.groupBy(region_key).agg(
        F.min("geography_sk").alias("geography_sk")
    )
    return lookup_or_unknown(
        df.select("*", region_key), region_lookup_df, "region_key", "geography_sk"
    ).drop("region_key")


def with_optional_keys(sales: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the employee, geography and branch keys, which fall back to the unknown member."""
    keyed_df = lookup_or_unknown(
        sales, dimensions["dim_employee"], "employee_id", "employee_sk"
    )
    keyed_df = lookup_or_unknown(
        keyed_df, dimensions["dim_branch"], "branch_id", "branch_sk"
    )
    return lookup_geography(keyed_df, dimensions["dim_geography"])


def validate_stock(daily_stock: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the date and product keys and the first rejection ``reason`` to daily stock."""
    reason = _first_null_reason(
        date="date_sk",
        product="product_sk",
        movement="max_movement",
        balance="closing_stock",
    )
    return _with_validation_result(
        _with_date_and_product_keys(daily_stock, "movement_date", dimensions),
        reason,
        "movement_date",
    )


def screened_rows(fact: Table, staging: Tables, dimensions: Tables) -> DataFrame:
    """Build all candidate fact rows from staging, with natural keys, surrogate keys, year and ``reason``."""
    if fact == FACT_SALES:
        return with_optional_keys(
            validate_sales(build_candidate_sales(staging, dimensions), dimensions),
            dimensions,
        )
    return validate_stock(
        compute_daily_closing_stock(parse_movements_strict(staging["stock"])),
        dimensions,
    )


def select_accepted_rows(validated_df: DataFrame, fact: Table) -> DataFrame:
    """Return the accepted rows with the fact table's columns and any partition columns present."""
    partition_cols = [name for name in SALES_PARTITIONS if name in validated_df.columns]
    return validated_df.filter("reason is null").select(*fact.columns, *partition_cols)


def select_rejected_rows(validated_df: DataFrame, fact: Table) -> DataFrame:
    """Return the rows to quarantine, keeping their natural keys so that they can be reprocessed."""
    return validated_df.filter("reason is not null").drop(
        *(dimension.key for dimension in fact.dimensions)
    )
