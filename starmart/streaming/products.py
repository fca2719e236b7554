"""Streaming jobs that maintain each product's stock on hand and latest price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, row_number
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.numbers import to_amount
from starmart.operators.rows import union_by_name
from starmart.plans.prices import deduplicate_prices, parse_prices
from starmart.plans.stock import sum_received_and_issued, parse_movements_lenient
from starmart.sources.store import Transaction
from starmart.streaming.endpoints import Target

STOCK_BALANCES = "stock_balances"
PRICE_LIST = "price_list"


def keep_stock_balances(stock: DataFrame, target: Target) -> StreamingQuery:
    """Upsert product balances into ``stock_balances``. Movements are partially aggregated before the shuffle."""
    totals_df = (
        parse_movements_lenient(stock)
        .groupBy("product_id")
        .agg(
            count("*").alias("movement_count"),
            *sum_received_and_issued(),
            F.max("movement_date").alias("last_day"),
        )
    )
    on_hand = to_amount(F.expr("received - issued"))
    balances_df = totals_df.withColumns(
        {
            "on_hand": on_hand,
            "out_of_stock": on_hand <= 0,
            "last_movement_date": col("last_day"),
        }
    )
    return target.upsert(STOCK_BALANCES, balances_df.drop("last_day"), ["product_id"])


def keep_price_list(prices: DataFrame, target: Target) -> StreamingQuery:
    """Upsert each product's latest and previous price into ``price_list``."""
    return target.apply(PRICE_LIST, parse_prices(prices), _merge_prices)


def _merge_prices(change: Transaction, arrived: DataFrame) -> None:
    """Merge in new price changes. Only the latest two per product matter, so the table is the only state needed."""
    candidates_df = arrived
    if PRICE_LIST in change:
        existing_df = change[PRICE_LIST].join(
            arrived.select("product_id").distinct(), "product_id", "left_semi"
        )
        previous_df = existing_df.filter("previous_from is not null").select(
            "product_id", "previous_from", "previous_price"
        )
        candidates_df = union_by_name(
            existing_df.select(*arrived.columns),
            previous_df.toDF(*arrived.columns),
            arrived,
        )
    change.upsert(
        PRICE_LIST,
        _get_latest_two_changes(deduplicate_prices(candidates_df)),
        ["product_id"],
    )


def _get_latest_two_changes(price_changes: DataFrame) -> DataFrame:
    """Return one row per product with its latest and previous price.

    Spark applies the rank limit within each task before shuffling by product.
    """
    product_window = Window.partitionBy("product_id").orderBy(desc("valid_from"))
    previous_cols = {
        "previous_from": lead("valid_from"),
        "previous_price": lead("price"),
    }
    return (
        price_changes.withColumn("age", row_number().over(product_window))
        .filter("age <= 2")
        .withColumns(
            {name: expr.over(product_window) for name, expr in previous_cols.items()}
        )
        .filter("age = 1")
        .drop("age")
    )
