"""Refresh stored dimensions from new master data without modifying fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, struct, when

from starmart.operators.rows import union_by_name, union_with_source
from starmart.session import run_concurrently
from starmart.sources.store import Store, Tables
from starmart.warehouse.dimensions import ValidatedMembers
from starmart.warehouse.integrity import (
    report_overlong_values,
    require_integrity,
    require_referential_integrity,
)
from starmart.warehouse.keys import absent_members, carry_keys
from starmart.warehouse.loading import (
    DEFAULT_SETTINGS,
    LoadSettings,
    build_dimension,
    write_dimension,
)
from starmart.warehouse.model import (
    DIM_BRANCH,
    DIM_GEOGRAPHY,
    DIMENSIONS,
    FACT_SALES,
    FACTS,
    Table,
)

# The sales channels are fixed, and have no master data.
REFRESHABLE_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension != DIM_BRANCH
)


def refresh_dimensions(
    warehouse: Store, masters: Tables, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the staged master tables into the dimensions, and return every member with its change type.

    Existing members are overwritten (SCD Type 1) and keep their surrogate keys, new members get the next available
    keys, and members missing from staging are retained. All dimensions are committed atomically once the fact
    tables pass referential integrity checks.
    """
    spark = warehouse.spark
    before = warehouse.snapshot()
    with warehouse.change() as txn:

        def refresh_dimension(dimension: Table) -> None:
            validated = build_dimension(
                spark, dimension, masters, settings, mark_holidays=True
            )
            stored = before.get(dimension.name, validated.members.limit(0))
            current = carry_keys(validated.members, stored, dimension)
            members = union_by_name(current, absent_members(stored, current, dimension))
            write_dimension(
                txn, dimension, ValidatedMembers(members, validated.rejected)
            )

        run_concurrently(spark, refresh_dimension, REFRESHABLE_DIMENSIONS)
        require_integrity(txn, REFRESHABLE_DIMENSIONS)
        require_referential_integrity(txn, [fact for fact in FACTS if fact.name in txn])
        report_overlong_values(txn)

    diffs = {
        dimension.name: _diff_members(before, txn, dimension)
        for dimension in REFRESHABLE_DIMENSIONS
    }
    return union_with_source(diffs, "table_name", pad=True).select(
        "table_name",
        "member_id",
        "state",
        "city",
        "zip_code",
        "member_sk",
        "previous_sk",
        "change",
        "sales_rows",
    )


def _diff_members(before: Tables, after: Tables, dimension: Table) -> DataFrame:
    key, (member_id, *location_cols) = dimension.key, dimension.natural_key
    members = after[dimension.name]
    attributes = struct(*dimension.columns)
    previous = before.get(dimension.name, members.limit(0)).select(
        key, attributes.alias("earlier")
    )
    change_type = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == attributes, "kept")
        .otherwise("updated")
    )
    diff = members.join(previous, key, "left").select(
        col(member_id).cast("string").alias("member_id"),
        *location_cols,
        col(key).cast("bigint").alias("member_sk"),
        col("earlier")[key].cast("bigint").alias("previous_sk"),
        change_type.alias("change"),
    )
    # Sales reference geography only at the region grain, so counts per location would be meaningless.
    if dimension == DIM_GEOGRAPHY:
        return diff
    sales = after.get(FACT_SALES.name, members.limit(0))
    sales_counts = sales.groupBy(col(key).alias("member_sk")).agg(
        count("*").alias("sales_rows")
    )
    return diff.join(sales_counts, "member_sk", "left").fillna(0, ["sales_rows"])
