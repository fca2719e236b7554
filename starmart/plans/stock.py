"""Compute stock balances from stock movements.

Movements are pre-aggregated by product and day before any window function runs, so each window partition
holds at most one row per calendar day, however many movements the product has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from starmart.functions.numbers import to_amount, sum_or_zero
from starmart.functions.parsing import (
    lenient_cast,
    read_integer,
    read_movement_day,
    strict_cast,
)
from starmart.operators.ordering import with_running_totals
from starmart.operators.totals import row_count, sum_of
from starmart.sources.staging import register_view, read_staging

DAY_KEY = ("product_id", "movement_date")

STOCK_PARSERS = {"product_code": read_integer, "moved_at": read_movement_day}
_PARSED_COLUMN_NAMES = {"product_code": "product_id", "moved_at": "movement_date"}


def parse_movements_strict(stock: DataFrame) -> DataFrame:
    """Parse all movements for accounting. An unparseable product code or date fails the job."""
    return strict_cast(stock, STOCK_PARSERS).withColumnsRenamed(_PARSED_COLUMN_NAMES)


def parse_movements_lenient(stock: DataFrame) -> DataFrame:
    """Parse movements for analysis, keeping those with a valid product and amount. Unparseable dates become null."""
    movements = lenient_cast(stock, STOCK_PARSERS).withColumnsRenamed(
        _PARSED_COLUMN_NAMES
    )
    return movements.dropna(subset=["product_id", "variation"])


def product_time_window(order_by: str = "movement_date") -> WindowSpec:
    """Return a per-product window ordered by period. The null period holds opening stock and sorts first."""
    return Window.partitionBy("product_id").orderBy(order_by)


def sum_received_and_issued() -> list[Column]:
    """Return aggregate expressions for the units received and issued, both as absolute values."""
    variation = col("variation")
    return [
        to_amount(sum_or_zero(when(variation > 0, variation))).alias("received"),
        to_amount(sum_or_zero(when(variation < 0, -variation))).alias("issued"),
    ]


def aggregate_daily_movements(movements: DataFrame) -> DataFrame:
    """Compute the maximum signed movement and the net movement per product and day."""
    return movements.groupBy(*DAY_KEY).agg(
        F.max("variation").alias("max_movement"),
        to_amount(F.sum("variation")).alias("net_movement"),
    )


def compute_daily_closing_stock(movements: DataFrame) -> DataFrame:
    """Compute the maximum movement and the closing balance for each product and day with movements."""
    closing_stock = to_amount(F.sum("net_movement").over(product_time_window()))
    return aggregate_daily_movements(movements).select(
        "movement_date",
        "product_id",
        "max_movement",
        closing_stock.alias("closing_stock"),
    )


def compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Compute ``received``, ``issued`` and ``closing_stock`` for each product and day with movements."""
    daily_totals = movements.groupBy(*DAY_KEY).agg(*sum_received_and_issued())
    return daily_totals.withColumn(
        "closing_stock",
        to_amount(expr("sum(received - issued)").over(product_time_window())),
    )


def build_stock_ledger(movements: DataFrame) -> DataFrame:
    """Return every movement with its per-product sequence number and running balance.

    The time of day is unreliable, so movements within a day are sorted by ascending ``variation``.
    """
    ledger = with_running_totals(
        movements,
        ["product_id"],
        ["movement_date", "variation"],
        movement_no=row_count(),
        balance=sum_of("variation"),
    )
    return ledger.select(
        "product_id",
        "movement_no",
        "movement_date",
        "variation",
        to_amount("balance").alias("balance"),
    )


def processed_stock(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return daily closing stock per product, and register the view ``processed_stock``."""
    return register_view(
        compute_daily_closing_stock(
            parse_movements_strict(read_staging(spark, staging_dir)["stock"])
        ),
        "processed_stock",
    )


def running_stock(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the stock ledger: every movement with its product's running balance."""
    return build_stock_ledger(
        parse_movements_strict(read_staging(spark, staging_dir)["stock"])
    )


def top_daily_movement(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return both the maximum signed and the net movement per product and day, as they are easily confused."""
    return aggregate_daily_movements(
        parse_movements_strict(read_staging(spark, staging_dir)["stock"])
    )
