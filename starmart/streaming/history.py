"""Streaming jobs that price denormalized invoice lines (header fields included) against a static price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.maintenance.invoices import INVOICES, add_lines
from starmart.plans.prices import price_lines
from starmart.plans.sales_lines import (
    combine_lines,
    dated,
    normalize_history_lines,
    filter_identifiable_lines,
)
from starmart.sources.store import Transaction
from starmart.streaming.endpoints import Target

PRICED_HISTORY = "priced_history"


def price_arriving_lines(
    history: DataFrame, prices: DataFrame, target: Target
) -> StreamingQuery:
    """Append each dated line to ``priced_history`` with the price effective at sale time. The job is stateless."""
    lines_df = dated(filter_identifiable_lines(history)).select(
        "id", "billing_id", "product_id", "sold_at", "quantity"
    )
    return target.append(
        PRICED_HISTORY, price_lines(lines_df, prices).drop("price_from")
    )


def keep_invoice_totals(
    history: DataFrame, prices: DataFrame, discounts: DataFrame, target: Target
) -> StreamingQuery:
    """Add each micro-batch to the target's invoice ledger and recompute totals for the affected invoices."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        add_lines(txn, combine_lines(batch_df), prices, discounts)

    return target.apply(INVOICES, normalize_history_lines(history), process_batch)
