"""Product sales reports: regional rankings, product mix, growth and demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_from_unix_date,
    desc,
    expr,
    first,
    isnull,
    lead,
    least,
    posexplode,
    quarter,
    row_number,
    unix_date,
    when,
    year,
)

from starmart.functions.dates import as_date, month_index, month_start
from starmart.functions.numbers import (
    to_amount,
    divide_to_cents,
    safe_divide,
    sum_or_zero,
)
from starmart.functions.text import label
from starmart.operators.skew import with_group_totals
from starmart.operators.totals import sum_of
from starmart.plans.prices import priced_sales_lines
from starmart.plans.sales_lines import dated, merged_sales_lines, get_staged_lines
from starmart.sources.staging import read_staging
from starmart.warehouse.dimensions import build_product_members

WEEK, FOUR_WEEKS = 7, 28


def _lag_by_periods(column: str, window: WindowSpec, periods: int) -> Column:
    """Return the value exactly ``periods`` periods earlier. Unlike ``lag``, return null if that period has no row."""
    return first(column).over(window.rangeBetween(-periods, -periods))


def rank_best_sellers(priced_lines: DataFrame, top: int = 5) -> DataFrame:
    """Return the top products by revenue per year and region, with their revenue share.

    Spark pushes the rank limit down to each task, so only each task's top rows for a region are shuffled.
    """
    market_keys = ["year", "region"]
    product_sales = (
        dated(priced_lines)
        .groupBy(
            year("sold_at").alias("year"), label("region").alias("region"), "product_id"
        )
        .agg(
            sum_or_zero("quantity").alias("quantity"),
            to_amount(sum_or_zero("gross_amount")).alias("gross_amount"),
        )
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(
        desc("gross_amount"), "product_id"
    )
    share = safe_divide("gross_amount", "market_total").alias("share")
    return (
        with_group_totals(
            product_sales, market_keys, market_total=sum_of("gross_amount")
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select(
            *market_keys, "position", "product_id", "quantity", "gross_amount", share
        )
    )


def compute_quarterly_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the share of diet drinks and cans per quarter and category, along with the prior-year shares."""

    def sum_quantity_where(condition: str) -> Column:
        return sum_or_zero(when(expr(condition), col("quantity")))

    same_quarter_window = Window.partitionBy("category", "quarter").orderBy("year")
    return (
        dated(lines)
        .groupBy(
            year("sold_at").alias("year"),
            quarter("sold_at").alias("quarter"),
            "product_id",
        )
        .agg(F.sum("quantity").alias("quantity"))
        .join(products, "product_id")
        .groupBy("year", "quarter", "category")
        .agg(
            sum_or_zero("quantity").alias("quantity"),
            sum_quantity_where("is_diet").alias("diet_quantity"),
            sum_quantity_where("container_type = 'Can'").alias("can_quantity"),
            sum_quantity_where("container_type = 'Bottle'").alias("bottle_quantity"),
        )
        .withColumns(
            {
                "diet_share": safe_divide("diet_quantity", "quantity"),
                "can_share": safe_divide("can_quantity", "quantity"),
            }
        )
        .withColumns(
            {
                f"prior_{share}": _lag_by_periods(share, same_quarter_window, 1)
                for share in ("diet_share", "can_share")
            }
        )
    )


def compute_monthly_growth(priced_lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per product with year-to-date, prior-month and prior-year values and yearly growth."""
    monthly_window = Window.partitionBy("product_id").orderBy(
        month_index("month_start")
    )
    ytd_window = Window.partitionBy("product_id", year("month_start")).orderBy(
        "month_start"
    )
    growth = when(
        col("prior_year") > 0,
        safe_divide(expr("gross_amount - prior_year"), "prior_year"),
    )
    return (
        dated(priced_lines)
        .groupBy("product_id", month_start("sold_at").alias("month_start"))
        .agg(to_amount(sum_or_zero("gross_amount")).alias("gross_amount"))
        .withColumn("prior_month", _lag_by_periods("gross_amount", monthly_window, 1))
        .withColumn("prior_year", _lag_by_periods("gross_amount", monthly_window, 12))
        .select(
            "product_id",
            "month_start",
            "gross_amount",
            to_amount(F.sum("gross_amount").over(ytd_window)).alias("year_to_date"),
            "prior_month",
            "prior_year",
            growth.alias("yearly_growth"),
        )
    )


def compute_trailing_demand(lines: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day units and 28-day distinct customers per product and day with sales.

    A customer is active from a purchase until their next one, for at most 28 days. A customer's intervals
    never overlap, so the distinct count is a running sum of +1 at each interval start and -1 at each end.
    """
    purchases = (
        dated(lines)
        .groupBy(
            "product_id", "customer_id", unix_date(as_date("sold_at")).alias("day")
        )
        .agg(F.sum("quantity").alias("quantity"))
    )
    next_purchase = lead("day").over(
        Window.partitionBy("product_id", "customer_id").orderBy("day")
    )
    intervals = purchases.withColumn(
        "until", least(next_purchase, col("day") + FOUR_WEEKS)
    )

    is_start = col("end") == 0
    daily_totals = (
        intervals.select(
            "product_id",
            "customer_id",
            "quantity",
            posexplode(array("day", "until")).alias("end", "day"),
        )
        .groupBy("product_id", "day")
        .agg(
            bool_or(is_start).alias("has_sales"),
            sum_or_zero(when(is_start, col("quantity"))).alias("quantity"),
            F.sum(when(isnull("customer_id"), 0).when(is_start, 1).otherwise(-1)).alias(
                "customer_change"
            ),
        )
    )
    daily_window = Window.partitionBy("product_id").orderBy("day")
    trailing_totals = daily_totals.select(
        "product_id",
        date_from_unix_date("day").alias("sale_date"),
        "quantity",
        F.sum("quantity")
        .over(daily_window.rangeBetween(1 - WEEK, 0))
        .alias("quantity_7d"),
        F.sum("quantity")
        .over(daily_window.rangeBetween(1 - FOUR_WEEKS, 0))
        .alias("quantity_28d"),
        F.sum("customer_change").over(daily_window).alias("customers_28d"),
        "has_sales",
    )
    return trailing_totals.filter("has_sales").drop("has_sales")


def compute_revenue_variance(priced_lines: DataFrame) -> DataFrame:
    """Split each product's year-over-year revenue change into volume and price effects.

    The volume effect is the change in units at the prior year's average price; the price effect is the remainder.
    Only lines with a positive quantity and price are included.
    """
    yearly_window = Window.partitionBy("product_id").orderBy("year")
    volume_effect_numerator = expr("(quantity - prior_quantity) * prior_gross")
    return (
        priced_lines.filter("quantity > 0 and unit_price > 0")
        .groupBy("product_id", year("sold_at").alias("year"))
        .agg(
            F.sum("quantity").alias("quantity"),
            to_amount(F.sum("gross_amount")).alias("gross_amount"),
        )
        .withColumn("prior_quantity", _lag_by_periods("quantity", yearly_window, 1))
        .withColumn("prior_gross", _lag_by_periods("gross_amount", yearly_window, 1))
        .filter("prior_quantity is not null")
        .withColumn(
            "volume_effect", divide_to_cents(volume_effect_numerator, "prior_quantity")
        )
        .withColumn(
            "price_effect",
            to_amount(expr("gross_amount - prior_gross - volume_effect")),
        )
    )


def top_products_by_region(
    spark: SparkSession, staging_dir: str, top: int = 5
) -> DataFrame:
    """Return the best-selling products for each region and year."""
    return rank_best_sellers(priced_sales_lines(spark, staging_dir), top)


def product_mix_trend(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the quarterly trend in the share of diet drinks and cans within each drink category."""
    staging = read_staging(spark, staging_dir)
    return compute_quarterly_mix(
        get_staged_lines(staging).rows(),
        build_product_members(staging["products"]).members,
    )


def monthly_product_growth(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each product's monthly revenue with its year-to-date total and year-over-year growth."""
    return compute_monthly_growth(priced_sales_lines(spark, staging_dir))


def moving_product_demand(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each product's daily units with rolling 7-day and 28-day demand and 28-day distinct customers."""
    return compute_trailing_demand(merged_sales_lines(spark, staging_dir))


def price_volume_variance(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each product's year-over-year revenue change, split into a volume effect and a price effect."""
    return compute_revenue_variance(priced_sales_lines(spark, staging_dir))
