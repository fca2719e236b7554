"""Estimate the incremental revenue of each discount campaign.

A campaign is a validity period shared by discount rules; open-ended rules are treated as part of the baseline.
Daily revenue is net of returns and valued at each product's average price, so a price change alone does not
affect it. A Poisson regression on trend, seasonality, weekday, holidays and price level is fitted to
non-campaign days, and revenue above that baseline is attributed to the campaign.

Only active trading periods are used for fitting, so a mistyped date cannot add years of zero-sales days.
Revenue outside those periods is reported alongside the estimates.

The estimate is observational: any other effect that coincides with a campaign is also attributed to it.
"""

from __future__ import annotations

from math import tau

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    datediff,
    dayofweek,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    log,
    sin,
    sqrt,
    stddev_pop,
    when,
)

from starmart.functions.dates import SATURDAY, SUNDAY, as_date, date_sequence
from starmart.functions.numbers import zero_if_null, safe_divide
from starmart.models.fitting import as_vector, linear_score
from starmart.operators.temporal import Periods, period_join
from starmart.plans.discounts import parse_discount_rules
from starmart.plans.prices import get_staged_priced_lines
from starmart.scratch import materialize
from starmart.sources.staging import read_staging
from starmart.warehouse.calendar import with_day_type

_DAYS_PER_YEAR = 365.25
_FOURIER_ORDER = 2
# Ridge penalty in equivalent days of data: it stabilizes a short history and has little effect on a long one.
_REGULARIZATION_DAYS = 0.2
# A longer gap between sales days starts a new trading period.
MAX_GAP_DAYS = 60
# Periods with less than this fraction of the longest period's sales days are treated as outliers.
_MIN_PERIOD_SHARE = 0.05


def get_campaign_periods(discounts: DataFrame) -> Periods:
    """Return the date ranges of discount rules that have an end date and a positive percentage."""
    rules = parse_discount_rules(discounts).rows.filter(
        "percentage > 0 and valid_until >= valid_from"
    )
    periods = rules.groupBy(
        as_date("valid_from").alias("first_day"),
        as_date("valid_until").alias("last_day"),
    )
    return Periods(
        periods.agg(F.max("percentage").alias("best_percentage")),
        "first_day",
        "last_day",
    )


def compute_daily_revenue(priced_lines: DataFrame) -> DataFrame:
    """Compute gross sales (``sold``) and ``revenue`` net of returns per ``calendar_date``, at constant prices.

    ``price_level`` is the log ratio of paid prices to average prices. Undated lines are grouped under a null date.
    """
    is_priced_sale = (col("quantity") > 0) & (col("unit_price") > 0)
    product_window = Window.partitionBy("product_id")
    average_price = safe_divide(
        F.sum("paid").over(product_window), F.sum("priced_units").over(product_window)
    )

    def sum_at_average_price(units_col: str) -> Column:
        return zero_if_null(F.sum(col(units_col) * col("average_price")))

    return (
        priced_lines.groupBy("product_id", as_date("sold_at").alias("calendar_date"))
        .agg(
            F.sum("quantity").alias("net_units"),
            F.sum(greatest("quantity", lit(0))).alias("sold_units"),
            F.sum(when(is_priced_sale, col("quantity"))).alias("priced_units"),
            F.sum(when(is_priced_sale, col("gross_amount"))).alias("paid"),
        )
        .withColumn("average_price", average_price)
        .groupBy("calendar_date")
        .agg(
            sum_at_average_price("sold_units").alias("sold"),
            sum_at_average_price("net_units").alias("revenue"),
            log(safe_divide(F.sum("paid"), sum_at_average_price("priced_units"))).alias(
                "price_level"
            ),
        )
    )


def get_trading_days(daily_revenue: DataFrame, max_pause_days: int) -> DataFrame:
    """Return each trading-period ``calendar_date`` and the ``years`` since the first. Windows use daily rows only."""
    date_window = Window.partitionBy(lit(0)).orderBy("calendar_date")
    global_window = Window.partitionBy(lit(0))
    gap_days = datediff("calendar_date", lag("calendar_date").over(date_window))
    return (
        daily_revenue.filter("calendar_date is not null and sold > 0")
        .withColumn("period", count_if(gap_days > max_pause_days).over(date_window))
        .groupBy("period")
        .agg(
            F.min("calendar_date").alias("opened"),
            F.max("calendar_date").alias("closed"),
            count("*").alias("days"),
        )
        .withColumn("longest", F.max("days").over(global_window))
        .filter(col("days") >= col("longest") * _MIN_PERIOD_SHARE)
        .withColumn("founded", F.min("opened").over(global_window))
        .withColumn("calendar_date", explode(date_sequence("opened", "closed")))
        .select(
            "calendar_date",
            (datediff("calendar_date", "founded") / _DAYS_PER_YEAR).alias("years"),
        )
    )


def _fit_baseline_revenue(baseline_days: DataFrame) -> Column:
    """Fit the model and return a baseline revenue expression: expected sales net of the average return rate."""
    years = col("years")
    features = [
        years,
        col("price_level"),
        *(
            trig_fn(years * tau * harmonic)
            for harmonic in range(1, _FOURIER_ORDER + 1)
            for trig_fn in (sin, cos)
        ),
        *(
            (dayofweek("calendar_date") == weekday).cast("int")
            for weekday in range(SUNDAY, SATURDAY)
        ),
        *((col("day_type") == day_type).cast("int") for day_type in ("holiday", "eve")),
    ]
    day_count, mean_sold, mean_revenue = baseline_days.agg(
        count("*"), avg("sold"), avg("revenue")
    ).first()
    if not mean_sold:
        raise ValueError(
            "Nothing was sold on any day without a campaign, so there is no baseline to compare with"
        )
    train_df = baseline_days.select(
        as_vector(features).alias("features"), (col("sold") / mean_sold).alias("label")
    )
    model = GeneralizedLinearRegression(
        family="poisson", regParam=_REGULARIZATION_DAYS / day_count, tol=1e-4
    ).fit(train_df)
    return (
        exp(linear_score(features, model.coefficients, model.intercept)) * mean_revenue
    )


def estimate_uplift(
    priced_lines: DataFrame,
    discounts: DataFrame,
    holidays: DataFrame,
    max_pause_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Return revenue, baseline revenue, uplift and its standard error for each campaign with trading days.

    Shared days are split equally between overlapping campaigns. ``unplaced_revenue`` is the revenue with missing or
    outlier dates and is the same in every row. Raises ``ValueError`` if every sales day falls within a campaign.
    """
    daily_revenue = materialize(compute_daily_revenue(priced_lines))
    trading_days = with_day_type(
        get_trading_days(daily_revenue, max_pause_days), holidays
    ).join(daily_revenue, "calendar_date", "left")
    days = materialize(
        period_join(
            trading_days.fillna(0),
            get_campaign_periods(discounts),
            "calendar_date",
            how="left",
        )
    )
    excluded_revenue = (
        daily_revenue.join(days, "calendar_date", "left_anti")
        .agg(zero_if_null(F.sum("revenue")))
        .scalar()
    )

    is_baseline_day = isnull("first_day")
    has_campaigns = not days.filter(~is_baseline_day).isEmpty()
    days = days.withColumn(
        "baseline",
        (
            _fit_baseline_revenue(days.filter(is_baseline_day))
            if has_campaigns
            else col("revenue")
        ),
    )
    relative_stddev = (
        days.filter(is_baseline_day)
        .agg(stddev_pop(safe_divide("revenue", "baseline")))
        .scalar()
    )

    share = col("share")
    campaign_totals = (
        days.filter(~is_baseline_day)
        .withColumn("share", 1 / count("*").over(Window.partitionBy("calendar_date")))
        .groupBy("first_day", "last_day", "best_percentage")
        .agg(
            count("*").cast("int").alias("day_count"),
            F.sum(share * col("revenue")).alias("revenue"),
            F.sum(share * col("baseline")).alias("baseline_revenue"),
            sqrt(F.sum((share * col("baseline")) ** 2)).alias("exposure"),
        )
        .withColumn("uplift", expr("revenue - baseline_revenue"))
    )
    return campaign_totals.withColumns(
        {
            "uplift_share": safe_divide("uplift", "baseline_revenue"),
            "standard_error": col("exposure") * relative_stddev,
            "unplaced_revenue": excluded_revenue,
        }
    ).drop("exposure")


def discount_campaign_uplift(
    spark: SparkSession, staging_dir: str, max_pause_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Estimate each discount campaign's uplift, adjusted for returns, seasonality, holidays and price changes."""
    staging = read_staging(spark, staging_dir)
    priced_lines = get_staged_priced_lines(staging).rows()
    return estimate_uplift(
        priced_lines, staging["discounts"], staging["holidays"], max_pause_days
    )
