"""Inventory reports: stock levels, valuation, stockouts, days of cover, shelf time and reorder points.

Movements without a parseable date count as opening stock. Balances are forward-filled over days with no movements.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    dayofmonth,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    when,
)

from starmart.functions.dates import (
    date_sequence,
    end_of_day,
    month_start,
    month_sequence,
)
from starmart.functions.numbers import to_amount, zero_if_null, safe_divide, sum_or_zero
from starmart.operators.rows import union_by_name
from starmart.plans.prices import with_effective_price
from starmart.plans.purchases import LAST_TRADING_DAY, LAST_YEAR_START
from starmart.plans.sales_lines import dated, get_staged_lines
from starmart.plans.stock import (
    compute_daily_balances,
    product_time_window,
    sum_received_and_issued,
    parse_movements_lenient,
)
from starmart.scratch import materialize
from starmart.sources.staging import read_staging


def _balance_valid_until(end_date: Column) -> Column:
    """Return the last date a balance is valid: the day before the next movement, or ``end_date`` if there is none."""
    return coalesce(
        date_sub(lead("movement_date").over(product_time_window()), 1), end_date
    )


def _build_balance_intervals(movements: DataFrame) -> DataFrame:
    """Return dated balances with their end date (``held_until``) and the latest overall movement date (``horizon``)."""
    balances = materialize(
        compute_daily_balances(movements).filter("movement_date is not null")
    )
    balances_with_horizon = balances.withColumn(
        "horizon", balances.agg(F.max("movement_date")).scalar()
    )
    return balances_with_horizon.withColumn(
        "held_until", _balance_valid_until(col("horizon"))
    )


def forward_fill_balances(
    movements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forward-fill each product's daily balance over the date range, starting from its first movement."""
    movement_date = col("movement_date")
    # Movements before the date range are aggregated into one opening stock row per product.
    movements_to_date = movements.filter(
        movement_date.isNull() | (movement_date <= lit(last_day))
    )
    balances = compute_daily_balances(
        movements_to_date.withColumn(
            "movement_date", when(movement_date >= lit(first_day), movement_date)
        )
    )
    daily_balances = balances.withColumn(
        "held_until", _balance_valid_until(lit(last_day))
    ).withColumn(
        "calendar_date",
        explode(date_sequence(coalesce(movement_date, lit(first_day)), "held_until")),
    )
    is_movement_date = movement_date == col("calendar_date")
    flows = [
        to_amount(zero_if_null(when(is_movement_date, col(name)))).alias(name)
        for name in ("received", "issued")
    ]
    return daily_balances.select("product_id", "calendar_date", *flows, "closing_stock")


def compute_month_end_valuation(movements: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each product's month-end balances at the effective price. The value is null if there is no price."""
    monthly_balances = _build_balance_intervals(
        movements.withColumn("movement_date", month_start("movement_date"))
    )
    month_ends = (
        monthly_balances.withColumn(
            "month_start", explode(month_sequence("movement_date", "held_until"))
        )
        .select(
            "product_id", F.last_day("month_start").alias("month_end"), "closing_stock"
        )
        .withColumn("valued_at", end_of_day("month_end"))
    )
    return with_effective_price(month_ends, prices, at="valued_at").select(
        "product_id",
        "month_end",
        "closing_stock",
        col("price").alias("unit_price"),
        to_amount(expr("closing_stock * price")).alias("stock_value"),
    )


def find_stockout_periods(movements: DataFrame) -> DataFrame:
    """Return each product's maximal periods of consecutive days with a zero or negative balance.

    Uses gaps-and-islands grouping: the running count of in-stock rows is constant within a stockout period.
    """
    in_stock = col("closing_stock") > 0
    first_day = F.min("movement_date")
    last_day = F.max("held_until")
    return (
        _build_balance_intervals(movements)
        .withColumn("spell", count_if(in_stock).over(product_time_window()))
        .filter(~in_stock)
        .groupBy("product_id", "spell")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            (datediff(last_day, first_day) + 1).alias("day_count"),
            F.min("closing_stock").alias("lowest_stock"),
            (last_day == F.max("horizon")).alias("ongoing"),
        )
        .drop("spell")
    )


def compute_monthly_stock_cover(movements: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare units sold with units issued and compute the closing stock's days of cover, per product and month."""
    stock_changes = movements.select(
        "product_id", month_start("movement_date").alias("month_start"), "variation"
    )
    sales = dated(lines).select(
        "product_id", month_start("sold_at").alias("month_start"), "quantity"
    )
    monthly_totals = (
        union_by_name(stock_changes, sales, pad=True)
        .groupBy("product_id", "month_start")
        .agg(sum_or_zero("quantity").alias("sold"), *sum_received_and_issued())
        .withColumn(
            "closing_stock",
            to_amount(
                expr("sum(received - issued)").over(product_time_window("month_start"))
            ),
        )
        .filter("month_start is not null")
    )
    stock_days = greatest("closing_stock", lit(0)) * dayofmonth(
        F.last_day("month_start")
    )
    return monthly_totals.drop("received").withColumns(
        {
            "unexplained": to_amount(expr("issued - sold")),
            "days_of_cover": when(col("sold") > 0, safe_divide(stock_days, "sold")),
        }
    )


def match_issues_fifo(movements: DataFrame) -> DataFrame:
    """Match each product's issues to its receipts in FIFO order, at daily granularity.

    Cumulative received and issued quantities form one sorted set of breakpoints. Units between two adjacent
    breakpoints take their dates from the next receipt breakpoint and the next issue breakpoint, which
    avoids a range join between receipts and issues.
    """
    daily_balances = compute_daily_balances(
        movements.filter("movement_date is not null")
    )
    date_columns = {"received": "received_on", "issued": "issued_on"}
    running_totals = daily_balances.withColumns(
        {
            flow: when(col(flow) > 0, F.sum(flow).over(product_time_window()))
            for flow in date_columns
        }
    )
    breakpoints = (
        running_totals.unpivot(
            ["product_id", "movement_date"], list(date_columns), "flow", "mark"
        )
        .filter("mark is not null")
        .groupBy("product_id", "mark")
        .agg(
            *(
                F.min(when(col("flow") == flow, col("movement_date"))).alias(name)
                for flow, name in date_columns.items()
            )
        )
    )
    descending_window = Window.partitionBy("product_id").orderBy(desc("mark"))
    matched = breakpoints.select(
        "product_id",
        *(
            F.min(name).over(descending_window).alias(name)
            for name in date_columns.values()
        ),
        to_amount(
            col("mark") - zero_if_null(lead("mark").over(descending_window))
        ).alias("units"),
    )
    return matched.withColumn("shelf_days", datediff("issued_on", "received_on"))


def compute_reorder_points(
    movements: DataFrame,
    as_of: date,
    lead_days: int,
    service_level: float,
    history_days: int,
) -> DataFrame:
    """Compute each product's reorder point as the ``service_level`` quantile of rolling ``lead_days``-day demand.

    Windows cover the ``history_days`` ending on ``as_of``, so later movements are ignored. The quantile also
    excludes outlier issues that affect few windows. Products with less than one full window of history use their
    average daily demand. Products with no issues in the period are not reordered.
    """
    lead_time_window = product_time_window("calendar_date").rowsBetween(
        1 - lead_days, Window.currentRow
    )
    window_days = count("*").over(lead_time_window)
    is_eligible_window = (window_days == lead_days) | (
        col("calendar_date") == lit(as_of)
    )
    lead_time_demand = to_amount(
        F.sum("issued").over(lead_time_window) * lead_days / window_days
    )
    return (
        forward_fill_balances(movements, as_of - timedelta(history_days - 1), as_of)
        .withColumn("demand", when(is_eligible_window, lead_time_demand))
        .groupBy("product_id")
        .agg(
            avg(col("issued").cast("double")).alias("daily_issues"),
            max_by("closing_stock", "calendar_date").alias("on_hand"),
            to_amount(
                expr(f"percentile_disc({service_level}) within group (order by demand)")
            ).alias("reorder_point"),
        )
        .withColumn(
            "reorder_now", expr("daily_issues > 0 and on_hand <= reorder_point")
        )
    )


def daily_stock_snapshot(
    spark: SparkSession,
    staging_dir: str,
    first_day: date = LAST_YEAR_START,
    last_day: date = LAST_TRADING_DAY,
) -> DataFrame:
    """Report each product's receipts, issues and closing balance for every day in the date range."""
    return forward_fill_balances(
        parse_movements_lenient(read_staging(spark, staging_dir)["stock"]),
        first_day,
        last_day,
    )


def month_end_stock_value(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report each product's stock value at every month end."""
    staging = read_staging(spark, staging_dir)
    return compute_month_end_valuation(
        parse_movements_lenient(staging["stock"]), staging["prices"]
    )


def stockout_spells(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report the periods in which each product was out of stock."""
    return find_stockout_periods(
        parse_movements_lenient(read_staging(spark, staging_dir)["stock"])
    )


def stock_days_of_cover(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compare monthly sales with stock issues and report days of cover for the closing stock."""
    staging = read_staging(spark, staging_dir)
    return compute_monthly_stock_cover(
        parse_movements_lenient(staging["stock"]), get_staged_lines(staging).rows()
    )


def stock_shelf_time(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report days in stock on a FIFO basis, along with the units still on hand."""
    return match_issues_fifo(
        parse_movements_lenient(read_staging(spark, staging_dir)["stock"])
    )


def reorder_points(
    spark: SparkSession,
    staging_dir: str,
    as_of: date = LAST_TRADING_DAY,
    lead_days: int = 7,
    service_level: float = 0.95,
    history_days: int = 365,
) -> DataFrame:
    """Report each product's reorder point and whether it is due for reorder on ``as_of``."""
    movements = parse_movements_lenient(read_staging(spark, staging_dir)["stock"])
    return compute_reorder_points(
        movements, as_of, lead_days, service_level, history_days
    )
