"""Incrementally update the daily stock table from numbered deliveries, without rereading earlier movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    isnull,
    last,
    lit,
    raise_error,
    struct,
    when,
    year,
)

from starmart.functions.numbers import add_ignoring_nulls, to_amount
from starmart.operators.lookups import join_null_safe
from starmart.operators.rows import union_by_name
from starmart.plans.stock import (
    DAY_KEY,
    compute_daily_closing_stock,
    product_time_window,
    parse_movements_strict,
    aggregate_daily_movements,
)
from starmart.scratch import materialize
from starmart.sources.store import Store
from starmart.warehouse.model import YEAR_COLUMN

DAILY_STOCK = "daily_stock"
CHANGE_LOG = "stock_changes"

_COLUMNS = (*DAY_KEY, "max_movement", "closing_stock", "delivery")


def _delivery_name(delivery: int) -> str:
    return f"stock-{delivery}"


def _with_year_partition(daily_stock: DataFrame) -> DataFrame:
    return daily_stock.select(*_COLUMNS, year("movement_date").alias(YEAR_COLUMN))


def read_stored_stock(store: Store) -> DataFrame:
    """Read the daily stock table. The ``delivery`` column identifies the delivery that inserted each row."""
    return store.read(DAILY_STOCK).drop(YEAR_COLUMN)


def append_days(store: Store, stock: DataFrame, delivery: int) -> DataFrame:
    """Append a delivery's daily stock, carrying forward each product's stored balance, and return the full table.

    Existing rows are never updated. A movement on or before its product's latest stored date fails the job;
    use :func:`merge_late_movements` for late-arriving data.
    """
    if not store.has_applied(_delivery_name(delivery)):
        with store.change(_delivery_name(delivery)) as txn:
            daily_stock = compute_daily_closing_stock(parse_movements_strict(stock))
            if DAILY_STOCK in txn:
                daily_stock = _add_opening_balances(daily_stock, txn[DAILY_STOCK])
            txn.append(
                DAILY_STOCK,
                _with_year_partition(daily_stock.withColumn("delivery", lit(delivery))),
                YEAR_COLUMN,
            )
    return read_stored_stock(store)


def _add_opening_balances(daily_stock: DataFrame, stored_stock: DataFrame) -> DataFrame:
    opening_balances = stored_stock.groupBy("product_id").agg(
        F.max(struct("movement_date", "closing_stock")).alias("opening")
    )
    movement_date = col("movement_date")
    last_stored_date = col("opening.movement_date")
    is_new = (
        isnull("opening")
        | (movement_date > last_stored_date)
        | (movement_date.isNotNull() & last_stored_date.isNull())
    )
    error_message = format_string(
        "Stock of product %s is already closed for %s",
        "product_id",
        movement_date.cast("string"),
    )
    closing_stock = when(
        is_new, add_ignoring_nulls("opening.closing_stock", "closing_stock")
    ).otherwise(raise_error(error_message))
    return join_null_safe(
        daily_stock, opening_balances, ["product_id"], "left"
    ).withColumn("closing_stock", to_amount(closing_stock))


def merge_late_movements(store: Store, stock: DataFrame, delivery: int) -> DataFrame:
    """Merge movements of any date into the daily stock table and return the inserted or updated rows."""
    if not store.has_applied(_delivery_name(delivery)):
        with store.change(_delivery_name(delivery)) as txn:
            restated = _restate_daily_balances(
                txn[DAILY_STOCK],
                materialize(aggregate_daily_movements(parse_movements_strict(stock))),
            )
            logged_changes = txn.append(
                CHANGE_LOG, restated.withColumn("changed_by", lit(delivery))
            )
            updates = logged_changes.withColumn(
                "delivery", coalesce("added_by", "changed_by")
            )
            txn.upsert(DAILY_STOCK, _with_year_partition(updates), DAY_KEY)

    logged_changes = store.read(CHANGE_LOG).filter(col("changed_by") == delivery)
    return logged_changes.selectExpr(
        *DAY_KEY,
        "max_movement",
        "closing_stock",
        "previous_closing",
        "nvl2(added_by, 'updated', 'inserted') as change",
    )


def _restate_daily_balances(
    stored_stock: DataFrame, late_movements: DataFrame
) -> DataFrame:
    """Add the running total of late movements to the forward-filled stored balances and return new or changed rows."""
    affected_stock = join_null_safe(
        stored_stock,
        late_movements.select("product_id").distinct(),
        ["product_id"],
        "left_semi",
    )
    previous_stock = affected_stock.withColumnsRenamed(
        {"max_movement": "previous_max", "closing_stock": "previous_closing"}
    )
    daily_stock = (
        union_by_name(previous_stock, late_movements, pad=True)
        .groupBy(*DAY_KEY)
        .agg(
            F.max(greatest("previous_max", "max_movement")).alias("max_movement"),
            F.max("net_movement").alias("late_net"),
            F.max("previous_max").alias("previous_max"),
            F.max("previous_closing").alias("previous_closing"),
            F.max("delivery").alias("added_by"),
        )
    )
    stored_balance = last("previous_closing", ignorenulls=True).over(
        product_time_window()
    )
    closing_stock = to_amount(
        add_ignoring_nulls(
            stored_balance, F.sum("late_net").over(product_time_window())
        )
    )
    return (
        daily_stock.withColumn("closing_stock", closing_stock)
        .filter(
            "added_by is null or not (max_movement <=> previous_max and closing_stock <=> previous_closing)"
        )
        .select(
            *DAY_KEY, "max_movement", "closing_stock", "previous_closing", "added_by"
        )
    )
