"""Product demand forecasting and price elasticity estimation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    log,
    make_date,
    month,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from starmart.functions.numbers import zero_if_null
from starmart.plans.prices import priced_sales_lines
from starmart.plans.purchases import LAST_TRADING_DAY
from starmart.plans.sales_lines import dated, merged_sales_lines
from starmart.scratch import materialize

# Prior strength: at this line count, a product's own seasonality has the same weight as the overall seasonality.
_SEASON_PRIOR_LINES = 1_000


def forecast_year(lines: DataFrame, year: int) -> DataFrame:
    """Forecast monthly units in ``year`` for each product sold in the previous year, using only earlier lines.

    The previous year's units are allocated to months by a seasonal profile. The profile counts lines instead of
    units to be robust to mistyped quantities, and shrinks toward the overall profile for products with few lines.
    """
    sale_year = F.year("sold_at")
    quantity = col("quantity")
    monthly_sales = materialize(
        dated(lines)
        .groupBy("product_id", month("sold_at").alias("month"))
        .agg(
            count_if(sale_year < year).alias("known_lines"),
            count_if(sale_year == year - 1).alias("last_year_lines"),
            F.sum(when(sale_year == year - 1, quantity)).alias("last_year_quantity"),
            F.sum(when(sale_year == year, quantity)).alias("actual_quantity"),
        )
    )
    total_lines = monthly_sales.agg(F.sum("known_lines")).scalar()
    overall_profile = monthly_sales.groupBy("month").agg(
        F.sum("known_lines").alias("lines")
    )
    overall_profile = overall_profile.select(
        "month", try_divide("lines", total_lines).alias("market_share")
    )

    def sum_over_product(column: str) -> Column:
        return zero_if_null(F.sum(column).over(Window.partitionBy("product_id")))

    smoothed_count = (
        zero_if_null("known_lines") + zero_if_null("market_share") * _SEASON_PRIOR_LINES
    )
    seasonal_share = smoothed_count / (
        sum_over_product("known_lines") + _SEASON_PRIOR_LINES
    )
    return (
        monthly_sales.filter("last_year_lines > 0")
        .select("product_id")
        .distinct()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(monthly_sales, ["product_id", "month"], "left")
        .join(overall_profile, "month", "left")
        .select(
            "product_id",
            make_date(lit(year), "month", lit(1)).alias("month_start"),
            zero_if_null("actual_quantity").alias("actual_quantity"),
            zero_if_null("last_year_quantity").alias("last_year_quantity"),
            (
                greatest(sum_over_product("last_year_quantity"), lit(0))
                * seasonal_share
            ).alias("forecast_quantity"),
        )
    )


def fit_elasticities(priced_lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a log-log least-squares regression of quantity on price per product, using lines where both are positive.

    The fit aggregates moments, so a product's lines never need to be collected in a single task.
    """
    log_quantity = log("quantity")
    log_price = log("unit_price")
    return (
        priced_lines.filter("quantity > 0 and unit_price > 0")
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("unit_price").alias("price_count"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            regr_r2(log_quantity, log_price).alias("r_squared"),
            (F.min("quantity") < F.max("quantity")).alias("quantity_varies"),
        )
        .filter(
            (col("line_count") >= min_lines)
            & (col("price_count") > 1)
            & col("quantity_varies")
        )
        .drop("quantity_varies")
    )


def demand_forecast(
    spark: SparkSession, staging_dir: str, year: int = LAST_TRADING_DAY.year
) -> DataFrame:
    """Return each product's monthly forecast for a year, with actual and prior-year quantities."""
    return forecast_year(merged_sales_lines(spark, staging_dir), year)


def price_elasticity(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimate each product's price elasticity: the percent change in quantity per line for a 1% price increase."""
    return fit_elasticities(priced_sales_lines(spark, staging_dir))
