"""Incrementally maintain the invoice ledger as new sales lines and backdated prices arrive.

A late-arriving line can change an invoice's timestamp, prices and discount eligibility, so totals cannot be
updated with deltas. The ledger also stores the lines and recomputes each affected invoice in full.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, struct, when

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.numbers import to_amount
from starmart.operators.rows import union_by_name
from starmart.operators.skew import SkewSplit, find_hot_keys, repartition_by_row_count
from starmart.plans.discounts import apply_discounts
from starmart.plans.invoices import total_invoices
from starmart.plans.prices import with_effective_price, price_lines, parse_prices
from starmart.plans.sales_lines import combine_lines
from starmart.scratch import materialize
from starmart.sources.blocks import (
    BLOCK_COLUMN,
    block_size,
    cluster_by_block,
    read_matching_blocks,
)
from starmart.sources.store import Transaction, Store

LINES = "invoice_lines"
INVOICES = "invoices"
CHANGE_LOG = "invoice_changes"

_COMPARED_COLUMNS = (
    "sold_at",
    "line_count",
    "invoice_total",
    "discount_pct",
    "invoice_net",
)


def _upsert_invoice_totals(
    txn: Transaction, lines: SkewSplit, prices: DataFrame, discounts: DataFrame
) -> DataFrame:
    totals = lines.map(lambda df: total_invoices(price_lines(df, prices))).rows()
    invoices = cluster_by_block(
        apply_discounts(totals, discounts), block_size(txn, INVOICES)
    )
    return txn.upsert(INVOICES, invoices, ["billing_id"], BLOCK_COLUMN)


def _get_invoice_lines(invoice_ids: DataFrame, stored_lines: DataFrame) -> SkewSplit:
    """Return the stored lines of the given invoices, combined across all deliveries."""
    hot_keys = find_hot_keys("billing_id", stored_lines)
    matched_lines = hot_keys.leave_out(stored_lines).join(
        invoice_ids, "billing_id", "left_semi"
    )
    regular_lines = repartition_by_row_count(
        matched_lines, hot_keys.usual_rows, "billing_id"
    )
    # Safe to broadcast because the number of hot keys is bounded.
    hot_lines = hot_keys.keep(stored_lines).join(
        broadcast(hot_keys.keep(invoice_ids)), "billing_id", "left_semi"
    )
    return SkewSplit(regular_lines, hot_lines if hot_keys else None).map(combine_lines)


def _recompute_invoices(
    txn: Transaction, lines: DataFrame, prices: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Recompute the invoices of the given stored lines and return the changed ones with ``before`` and ``after`` values."""
    affected_ids = materialize(lines.select("billing_id").distinct())
    before = read_matching_blocks(txn, INVOICES, affected_ids).join(
        affected_ids, "billing_id", "left_semi"
    )
    after = _upsert_invoice_totals(
        txn,
        _get_invoice_lines(
            affected_ids, read_matching_blocks(txn, LINES, affected_ids)
        ),
        prices,
        discounts,
    )
    return _diff_invoices(before, after)


def _diff_invoices(before: DataFrame, after: DataFrame) -> DataFrame:
    values = struct(*_COMPARED_COLUMNS)
    previous = before.select("billing_id", values.alias("before"))
    joined = after.select("billing_id", values.alias("after")).join(
        previous, "billing_id", "left"
    )
    return joined.filter("not before <=> after")


def add_lines(
    txn: Transaction, lines: DataFrame, prices: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Append merged sales lines to the ledger, creating it if needed, and return the changed invoices."""
    is_initial_load = LINES not in txn
    new_lines = txn.append(
        LINES, cluster_by_block(lines, block_size(txn, LINES)), BLOCK_COLUMN
    )
    if is_initial_load:
        invoices = _upsert_invoice_totals(txn, SkewSplit(new_lines), prices, discounts)
        return _diff_invoices(invoices.limit(0), invoices)
    return _recompute_invoices(txn, new_lines, prices, discounts)


def initialize_ledger(
    ledger: Store, lines: DataFrame, prices: DataFrame, discounts: DataFrame
) -> None:
    """Load the initial lines and invoices without writing to the change log. No-op if the ledger exists."""
    if LINES not in ledger.snapshot():
        with ledger.change() as txn:
            add_lines(txn, lines, prices, discounts)


def read_stored_invoices(ledger: Store) -> DataFrame:
    return ledger.read(INVOICES).drop(BLOCK_COLUMN)


def _read_change_log(ledger: Store, delivery: str) -> DataFrame:
    return ledger.read(CHANGE_LOG).filter(col("delivery") == delivery)


def merge_sales(
    ledger: Store,
    lines: DataFrame,
    prices: DataFrame,
    discounts: DataFrame,
    delivery: str,
) -> DataFrame:
    """Merge a delivery of sales lines and return all stored invoices with their change type.

    The input lines are already merged, so each delivery must include the headers for its detail rows.
    """
    if not ledger.has_applied(delivery):
        with ledger.change(delivery) as txn:
            changed_invoices = add_lines(txn, lines, prices, discounts)
            txn.append(
                CHANGE_LOG, changed_invoices.withColumn("delivery", lit(delivery))
            )

    is_unchanged = isnull("after")
    return (
        read_stored_invoices(ledger)
        .join(_read_change_log(ledger, delivery), "billing_id", "left")
        .select(
            "billing_id",
            *_COMPARED_COLUMNS,
            when(is_unchanged, col("invoice_net"))
            .otherwise(col("before.invoice_net"))
            .alias("previous_net"),
            when(is_unchanged, "unchanged")
            .when(isnull("before"), "inserted")
            .otherwise("restated")
            .alias("change"),
        )
    )


def _find_repriced_lines(
    late: DataFrame, lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the lines whose effective price is a late-arriving one. Predicate pushdown skips older sales."""
    (min_price_from,) = late.agg(F.min("price_from")).first()
    candidate_lines = lines.filter(
        col("sold_at") >= timestamp_ntz_literal(min_price_from or datetime.max)
    )
    return with_effective_price(candidate_lines, prices).join(
        late, ["product_id", "price_from"], "left_semi"
    )


def restate_prices(
    ledger: Store,
    existing_prices: DataFrame,
    late_prices: DataFrame,
    discounts: DataFrame,
    delivery: str,
) -> DataFrame:
    """Apply backdated prices and return the invoices whose total or discount percentage changed.

    Only invoices with a line affected by a late-arriving price are recomputed.
    """
    if not ledger.has_applied(delivery):
        prices = union_by_name(existing_prices, late_prices)
        late_price_keys = parse_prices(late_prices).selectExpr(
            "product_id", "valid_from as price_from"
        )
        with ledger.change(delivery) as txn:
            repriced_lines = _find_repriced_lines(late_price_keys, txn[LINES], prices)
            changed_invoices = _recompute_invoices(
                txn, repriced_lines, prices, discounts
            )
            txn.append(
                CHANGE_LOG, changed_invoices.withColumn("delivery", lit(delivery))
            )

    restated = _read_change_log(ledger, delivery).selectExpr(
        "billing_id",
        "before.invoice_total as old_total",
        "after.invoice_total as new_total",
        "before.discount_pct as old_pct",
        "after.discount_pct as new_pct",
        "before.invoice_net as old_net",
        "after.invoice_net as new_net",
    )
    return restated.withColumn("net_difference", to_amount(expr("new_net - old_net")))
