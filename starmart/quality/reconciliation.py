"""Reconciliation checks for raw sales that are double-counted, dropped or unpriced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmart.functions.numbers import zero_if_null, sum_or_zero
from starmart.operators.rows import union_by_name
from starmart.plans.prices import with_effective_price, parse_prices
from starmart.plans.sales_lines import (
    dated,
    filter_identifiable_lines,
    get_staged_lines,
)
from starmart.scratch import materialize
from starmart.sources.staging import read_staging


def compare_feeds(history: DataFrame, details: DataFrame) -> DataFrame:
    """Compare quantities per invoice and product for the invoices present in both systems.

    Shared invoices are identified by ID only. If the IDs are few enough to broadcast, Spark pushes the semi
    join below the aggregation, so the lines of all other invoices are never shuffled.
    """
    history_lines = filter_identifiable_lines(history).select(
        "billing_id", "product_id", zero_if_null("quantity").alias("history_quantity")
    )
    current_lines = filter_identifiable_lines(details).select(
        "billing_id", "product_id", zero_if_null("quantity").alias("current_quantity")
    )
    shared_ids = materialize(
        history_lines.select("billing_id")
        .distinct()
        .join(current_lines.select("billing_id").distinct(), "billing_id")
    )

    history_quantity = col("history_quantity")
    current_quantity = col("current_quantity")
    status = (
        when(current_quantity.isNull(), "history_only")
        .when(history_quantity.isNull(), "current_only")
        .when(history_quantity == current_quantity, "equal")
        .otherwise("different")
    )
    return (
        union_by_name(history_lines, current_lines, pad=True)
        .groupBy("billing_id", "product_id")
        .agg(
            F.sum(history_quantity).alias("history_quantity"),
            F.sum(current_quantity).alias("current_quantity"),
        )
        .join(shared_ids, "billing_id", "left_semi")
        .withColumn("status", status)
    )


def reconcile_row_counts(
    history: DataFrame, headers: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the raw row count, raw quantity and quantity counted in the merged sales, per feed and outcome."""
    has_product = isnotnull("product_id").alias("has_product")
    has_invoice = isnotnull("billing_id").alias("has_invoice")
    aggregations = [
        count("*").alias("row_count"),
        sum_or_zero("quantity").alias("quantity"),
    ]

    # Historical rows are denormalized, so each has exactly one header.
    history_totals = (
        history.groupBy(has_invoice, has_product)
        .agg(*aggregations)
        .selectExpr("'history' as feed", "*", "1L as headers")
    )
    header_counts = headers.groupBy("billing_id").agg(count("*").alias("headers"))
    current_totals = (
        details.groupBy("billing_id", has_product)
        .agg(*aggregations)
        .join(header_counts, "billing_id", "left")
        .select(
            lit("current").alias("feed"),
            has_invoice,
            "has_product",
            "row_count",
            "quantity",
            "headers",
        )
    )
    outcome = (
        when(~col("has_invoice"), "no_invoice_id")
        .when(~col("has_product"), "no_product")
        .when(isnull("headers"), "no_header")
        .when(col("headers") > 1, "repeated_header")
        .otherwise("kept")
    )
    return (
        union_by_name(history_totals, current_totals)
        .groupBy("feed", outcome.alias("fate"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("quantity").alias("raw_quantity"),
            sum_or_zero(
                expr("if(has_invoice and has_product, quantity * headers, 0)")
            ).alias("counted_quantity"),
        )
    )


def summarise_unpriced_sales(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarise dated lines with no valid price, by product and cause. Zero is a valid price."""
    unpriced = (
        with_effective_price(dated(lines), prices)
        .filter("price is null")
        .groupBy("product_id", isnotnull("price_from").alias("under_a_change"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("billing_id").alias("invoice_count"),
            sum_or_zero("quantity").alias("quantity"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    price_list_products = (
        parse_prices(prices)
        .select("product_id", lit(True).alias("is_listed"))
        .distinct()
    )
    cause = (
        when(col("under_a_change"), "unreadable_price")
        .when(col("is_listed"), "before_first_price")
        .otherwise("no_price")
    )
    return unpriced.join(price_list_products, "product_id", "left").select(
        "product_id",
        cause.alias("cause"),
        "line_count",
        "invoice_count",
        "quantity",
        "first_sold_at",
        "last_sold_at",
    )


def reconcile_sales_feeds(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compare the invoices present in both sales systems, which the merge double-counts."""
    staging = read_staging(spark, staging_dir)
    return compare_feeds(staging["billing_history"], staging["billing_detail"])


def reconcile_sales_quantities(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count raw sales rows by outcome: dropped (with the reason), kept, or fanned out by duplicate headers."""
    staging = read_staging(spark, staging_dir)
    return reconcile_row_counts(
        staging["billing_history"], staging["billing"], staging["billing_detail"]
    )


def price_coverage_gaps(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report sales valued at zero because they have no valid price."""
    staging = read_staging(spark, staging_dir)
    return summarise_unpriced_sales(get_staged_lines(staging).rows(), staging["prices"])
