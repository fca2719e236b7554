"""Incremental loads of the sales fact table: upsert invoices and reprocess quarantined sales."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.operators.lookups import lookup_key
from starmart.operators.rows import union_by_name
from starmart.operators.skew import SkewSplit
from starmart.plans.sales_lines import get_staged_invoice_ids
from starmart.scratch import materialize
from starmart.sources.blocks import (
    BLOCK_COLUMN,
    block_size,
    read_matching_blocks,
    with_block,
)
from starmart.sources.store import MAX_FOLDERS, Transaction, Store, Tables
from starmart.warehouse.facts import (
    DUPLICATE_KEY,
    SALES_PARTITIONS,
    select_accepted_rows,
    select_rejected_rows,
    validate_sales,
    screened_rows,
    with_optional_keys,
)
from starmart.warehouse.integrity import require_integrity
from starmart.warehouse.model import FACT_SALES
from starmart.warehouse.star import sales_with_natural_keys, with_attributes


def upsert_invoices(warehouse: Store, staging: Tables) -> DataFrame:
    """Upsert whole invoices, replacing their existing rows, and return the fact table.

    ``staging`` must contain all sales rows of those invoices. The resulting fact and quarantine tables match
    a full load. Only the blocks of those invoices are read and validated, and a partition is rewritten only
    if it already contained one of them.
    """
    invoice_ids = materialize(get_staged_invoice_ids(staging).distinct())
    with warehouse.change() as txn:
        validated = materialize(screened_rows(FACT_SALES, staging, txn))
        _replace_invoices(
            txn,
            FACT_SALES.name,
            invoice_ids,
            select_accepted_rows(validated, FACT_SALES),
        )
        _replace_invoices(
            txn,
            FACT_SALES.quarantine,
            invoice_ids,
            select_rejected_rows(validated, FACT_SALES),
        )
        _validate_affected_blocks(txn, invoice_ids)
    return sales_with_natural_keys(txn)


def _replace_invoices(
    txn: Transaction, table: str, invoice_ids: DataFrame, new_rows: DataFrame
) -> None:
    replaced_rows = read_matching_blocks(txn, table, invoice_ids).join(
        invoice_ids, "billing_id", "left_semi"
    )
    partition_rows = txn.take_out_partitions(
        table, replaced_rows.select(*SALES_PARTITIONS).distinct().collect()
    )
    _append_rows(
        txn,
        table,
        union_by_name(
            new_rows,
            partition_rows.drop(BLOCK_COLUMN).join(
                invoice_ids, "billing_id", "left_anti"
            ),
        ),
    )


def _rebalance_for_write(txn: Transaction, table: str, df: DataFrame) -> DataFrame:
    return with_block(df, block_size(txn, table)).hint("rebalance", *SALES_PARTITIONS)


def _append_rows(txn: Transaction, table: str, df: DataFrame) -> DataFrame:
    appended = txn.append(table, _rebalance_for_write(txn, table, df))
    txn.compact(table, MAX_FOLDERS)
    return appended


def _validate_affected_blocks(txn: Transaction, invoices: DataFrame) -> None:
    """Run integrity checks on the fact table blocks that contain the given invoices.

    The primary key includes the invoice ID, so rows in other blocks cannot conflict with these.
    """
    affected_rows = read_matching_blocks(txn, FACT_SALES.name, invoices)
    require_integrity(ChainMap({FACT_SALES.name: affected_rows}, txn), [FACT_SALES])


def replay_sales(warehouse: Store) -> DataFrame:
    """Move quarantined sales that now pass validation into the fact table and return them.

    Existing fact rows are never updated, so a row whose key already exists stays in quarantine. Both tables
    are committed atomically, so each row is always in exactly one of them.
    """
    with warehouse.change() as txn:
        quarantined = SkewSplit.by(
            "billing_id", txn[FACT_SALES.quarantine].drop("reason", *SALES_PARTITIONS)
        )
        candidates = quarantined.map(
            lambda df: lookup_key(df, txn["dim_customer"], "customer_id", "customer_sk")
        )
        validated = materialize(
            with_optional_keys(validate_sales(candidates, txn), txn)
        )
        validated = _reject_key_conflicts(validated, txn)
        recovered = _append_rows(
            txn, FACT_SALES.name, select_accepted_rows(validated, FACT_SALES)
        )
        rejected = _rebalance_for_write(
            txn, FACT_SALES.quarantine, select_rejected_rows(validated, FACT_SALES)
        )
        txn.replace(FACT_SALES.quarantine, rejected, SALES_PARTITIONS)
        _validate_affected_blocks(txn, recovered)

    enriched = with_attributes(
        recovered,
        txn,
        dim_customer=["customer_id"],
        dim_product=["product_id"],
        dim_date=["calendar_date as sale_date"],
    )
    return enriched.select(
        "billing_id",
        "product_id",
        "sale_date",
        "customer_id",
        "quantity",
        "gross_amount",
        "invoice_net",
    )


def _reject_key_conflicts(validated: DataFrame, txn: Transaction) -> DataFrame:
    """Reject otherwise valid rows whose primary key already exists in the fact table.

    Only the candidate rows' blocks are scanned, and a small replay avoids shuffling them.
    """
    primary_key = list(FACT_SALES.primary_key)
    valid_rows = validated.filter("reason is null").drop("reason")
    fact = read_matching_blocks(txn, FACT_SALES.name, valid_rows)
    conflicting_keys = materialize(
        fact.select(*primary_key).join(valid_rows, primary_key, "left_semi")
    ).withColumn("reason", lit(DUPLICATE_KEY))
    return union_by_name(
        validated.filter("reason is not null"),
        valid_rows.join(conflicting_keys, primary_key, "left"),
    )
