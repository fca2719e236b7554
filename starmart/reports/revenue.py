"""Revenue and volume reports by calendar period, channel and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lag,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    posexplode,
    quarter,
    when,
    year,
)

from starmart.functions.dates import as_date, month_index, month_start, semester
from starmart.functions.numbers import to_amount, safe_divide, sum_or_zero
from starmart.plans.invoices import discounted_invoices, invoice_totals
from starmart.plans.prices import priced_sales_lines
from starmart.plans.sales_lines import branch_type, dated, get_staged_lines
from starmart.sources.staging import read_staging
from starmart.sources.store import Store, Tables
from starmart.warehouse.calendar import date_spine, with_day_type
from starmart.warehouse.jobs import read_or_build_star
from starmart.warehouse.model import FACT_SALES, YEAR_COLUMN
from starmart.warehouse.star import with_attributes

# Number of months per period at each calendar level.
LEVEL_MONTHS = {"month": 1, "quarter": 3, "semester": 6, "year": 12, "all": None}

INVOICE_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def build_calendar_rollup(priced_lines: DataFrame) -> DataFrame:
    """Aggregate sales by month, quarter, semester, year and overall, with exact invoice and customer counts.

    Distinct counts are not additive, and a plain rollup would expand every line fifteen times to compute them.
    Instead, this sums first appearances, which are additive: an invoice or customer is new to a period if and
    only if their previous active month is not in that period.
    """
    measures = ["line_count", "quantity", "gross_amount"]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    sales = (
        dated(priced_lines)
        .withColumn("line_count", lit(1))
        .groupBy(
            "billing_id", "customer_id", month_start("sold_at").alias("month_start")
        )
        .agg(*sum_exprs)
    )
    # Explode each sale into an invoice row and a customer row. Only the invoice row contributes to the measures.
    is_invoice = col("kind") == 0
    active_months = (
        sales.select(
            "*", posexplode(array("billing_id", "customer_id")).alias("kind", "party")
        )
        .filter("party is not null")
        .groupBy("kind", "party", "month_start")
        .agg(*(F.sum(when(is_invoice, col(name))).alias(name) for name in measures))
    )
    previous_active_month = lag("month_start").over(
        Window.partitionBy("kind", "party").orderBy("month_start")
    )
    month_transitions = (
        active_months.withColumn("previous", previous_active_month)
        .groupBy("kind", "previous", "month_start")
        .agg(count("*").alias("parties"), *sum_exprs)
    )

    levels = map_from_arrays(lit(list(LEVEL_MONTHS)), lit(list(LEVEL_MONTHS.values())))
    period_months = col("months")
    period, previous_period = (
        floor(month_index(column) / period_months)
        for column in ("month_start", "previous")
    )
    first_appearances = when(
        isnull("previous") | (period != previous_period), col("parties")
    )
    date_parts = {
        "year": year,
        "semester": semester,
        "quarter": quarter,
        "month": month,
    }
    period_columns = [
        when(period_months <= LEVEL_MONTHS[name], extract("month_start")).alias(name)
        for name, extract in date_parts.items()
    ]
    return (
        month_transitions.select("*", explode(levels).alias("level", "months"))
        .groupBy("level", *period_columns)
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero(when(is_invoice, first_appearances)).alias("invoice_count"),
            sum_or_zero(when(~is_invoice, first_appearances)).alias("customer_count"),
            sum_or_zero("quantity").alias("quantity"),
            to_amount(sum_or_zero("gross_amount")).alias("gross_amount"),
        )
    )


def build_volume_cube(warehouse: Tables) -> DataFrame:
    """Cube the sales fact table by year, region, channel and category; null means "all".

    The fact table is pre-aggregated by its keys, so the sixteen grouping sets run on a small input.
    """
    measures = [
        F.sum("quantity").alias("quantity"),
        to_amount(F.sum("litres")).alias("litres"),
        to_amount(F.sum("gross_amount")).alias("gross_amount"),
    ]
    grouped_sales = warehouse["fact_sales"].groupBy(
        YEAR_COLUMN, "geography_sk", "branch_sk", "product_sk"
    )
    enriched_sales = with_attributes(
        grouped_sales.agg(count("*").alias("line_count"), *measures),
        warehouse,
        dim_geography=["upper(region) as region"],
        dim_branch=["branch_type"],
        dim_product=["category"],
    )
    sales_cube = enriched_sales.cube(YEAR_COLUMN, "region", "branch_type", "category")
    return sales_cube.agg(F.sum("line_count").alias("line_count"), *measures)


def compute_monthly_net_revenue(invoices: DataFrame) -> DataFrame:
    """Sum gross, discount and net amounts per month and channel, using invoice grain to avoid double counting."""
    return (
        invoices.filter("sold_at is not null and invoice_total is not null")
        .groupBy(
            month_start("sold_at").alias("month_start"),
            branch_type("branch_id").alias("branch_type"),
        )
        .agg(
            count("*").alias("invoice_count"),
            count_if(col("discount_pct") > 0).alias("discounted_count"),
            to_amount(F.sum("invoice_total")).alias("gross_revenue"),
            to_amount(F.sum("invoice_discount")).alias("discount_amount"),
            to_amount(F.sum("invoice_net")).alias("net_revenue"),
        )
        .withColumn("average_net", safe_divide("net_revenue", "invoice_count"))
    )


def sales_by_day_type(lines: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute average daily units on holidays, holiday eves, weekends and working days for each year with sales."""
    daily_totals = lines.groupBy(as_date("sold_at").alias("calendar_date")).agg(
        count("*").alias("line_count"), F.sum("quantity").alias("quantity")
    )
    return (
        with_day_type(date_spine(lines.sparkSession), holidays)
        .join(daily_totals, "calendar_date", "left")
        .groupBy(year("calendar_date").alias("year"), "day_type")
        .agg(
            count("*").cast("int").alias("day_count"),
            sum_or_zero("line_count").alias("line_count"),
            sum_or_zero("quantity").alias("quantity"),
        )
        .withColumn(
            "lines_in_year", F.sum("line_count").over(Window.partitionBy("year"))
        )
        .filter("lines_in_year > 0")
        .drop("lines_in_year")
        .withColumn("quantity_per_day", safe_divide("quantity", "day_count"))
    )


def compute_invoice_quantiles(
    invoices: DataFrame, percentiles: Sequence[int] = INVOICE_PERCENTILES
) -> DataFrame:
    """Estimate invoice total percentiles per year and channel, using mergeable sketches to avoid a sort."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("invoice_total", fractions, _QUANTILE_ACCURACY)
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        invoices.filter("sold_at is not null and invoice_total is not null")
        .groupBy(
            year("sold_at").alias("year"), branch_type("branch_id").alias("branch_type")
        )
        .agg(
            count("*").alias("invoice_count"),
            estimates_by_percentile.alias("estimates"),
        )
        .select("*", explode("estimates").alias("percent", "total_estimate"))
        .select("year", "branch_type", "percent", "invoice_count", "total_estimate")
    )


def sales_calendar_rollup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return sales totals at each level of the calendar hierarchy, from month to grand total."""
    return build_calendar_rollup(priced_sales_lines(spark, staging_dir))


def litres_cube(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard summary of litres and revenue as the table ``litres_cube``."""
    star = read_or_build_star(spark, staging_dir, warehouse_dir, FACT_SALES)
    return Store(spark, warehouse_dir).replace("litres_cube", build_volume_cube(star))


def net_revenue_by_branch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return monthly gross revenue, discounts and net revenue per sales channel."""
    return compute_monthly_net_revenue(discounted_invoices(spark, staging_dir))


def holiday_weekend_effect(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compare daily sales across holidays, holiday eves, weekends and working days."""
    staging = read_staging(spark, staging_dir)
    return sales_by_day_type(get_staged_lines(staging).rows(), staging["holidays"])


def approx_invoice_quantiles(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimate the distribution of invoice totals per year and channel to help set discount thresholds."""
    return compute_invoice_quantiles(invoice_totals(spark, staging_dir))
