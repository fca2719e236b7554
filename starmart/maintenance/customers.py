"""Upsert an incoming customer file into the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.operators.ordering import assign_surrogate_keys
from starmart.operators.rows import union_by_name
from starmart.scratch import materialize
from starmart.sources.store import Transaction, Store
from starmart.warehouse.dimensions import (
    RETAIL,
    WHOLESALE,
    build_customer_members,
    with_customer_type,
)
from starmart.warehouse.integrity import report_overlong_values, require_integrity
from starmart.warehouse.model import DIM_CUSTOMER

CHANGE_LOG = "customer_changes"


def merge_customers(
    warehouse: Store,
    customers: DataFrame,
    customer_type: str,
    regions: DataFrame,
    delivery_id: str,
) -> DataFrame:
    """Upsert one customer file, and return the dimension with each member's change type for this delivery.

    Existing customers have all attributes overwritten (SCD Type 1) and keep their surrogate keys, so stored facts
    stay valid. New customers get the next available keys. As in a full load, wholesale never overrides retail.
    """
    if not warehouse.has_applied(delivery_id):
        validated = build_customer_members(
            with_customer_type(customers, customer_type), regions
        )
        with warehouse.change(delivery_id) as txn:
            merged = _assign_surrogate_keys(
                validated.members, _read_stored_members(txn, validated.members)
            )
            change_log = txn.append(
                CHANGE_LOG, merged.withColumn("delivery", lit(delivery_id))
            )
            txn.upsert(
                DIM_CUSTOMER.name,
                change_log.select(*DIM_CUSTOMER.columns),
                ["customer_id"],
            )
            txn.append(DIM_CUSTOMER.quarantine, validated.rejected)
            require_integrity(txn, [DIM_CUSTOMER])
            report_overlong_values(txn)
    return _report_delivery_changes(warehouse, delivery_id)


def _read_stored_members(txn: Transaction, incoming: DataFrame) -> DataFrame:
    if DIM_CUSTOMER.name in txn:
        return txn[DIM_CUSTOMER.name]
    return incoming.limit(0).withColumn("customer_sk", lit(None).cast("bigint"))


def _assign_surrogate_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming members to upsert, with ``customer_sk`` and, for existing customers, ``previous_sk``."""
    existing = stored.selectExpr(
        "customer_id", "customer_sk as previous_sk", "customer_type as stored_type"
    )
    is_lower_priority = col("stored_type").eqNullSafe(RETAIL) & (
        col("customer_type") == WHOLESALE
    )
    joined = materialize(
        incoming.join(existing, "customer_id", "left")
        .filter(~is_lower_priority)
        .drop("stored_type")
    )
    (max_key,) = stored.agg(F.max("customer_sk")).first()
    return union_by_name(
        assign_surrogate_keys(
            joined.filter("previous_sk is null"),
            ["customer_id"],
            "customer_sk",
            after=max_key or 0,
        ),
        joined.filter("previous_sk is not null").withColumn(
            "customer_sk", col("previous_sk")
        ),
    )


def _report_delivery_changes(warehouse: Store, delivery_id: str) -> DataFrame:
    tables = warehouse.snapshot()
    change_log = tables[CHANGE_LOG].filter(col("delivery") == delivery_id)
    changes = change_log.selectExpr(
        "customer_id",
        "previous_sk",
        "nvl2(previous_sk, 'updated', 'inserted') as change",
    )
    attributes = [
        name
        for name in DIM_CUSTOMER.columns
        if name not in ("customer_id", "customer_sk")
    ]
    return (
        tables[DIM_CUSTOMER.name]
        .join(changes, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "customer_sk",
            "if(change is null, customer_sk, previous_sk) as previous_sk",
            *attributes,
            "coalesce(change, 'kept') as change",
        )
    )
