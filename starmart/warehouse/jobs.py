"""Warehouse job entry points.

Each job takes a staging directory and an optional warehouse directory. If the latter is omitted, the job
performs a dry run in a temporary location under the shared directory.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from starmart.catalog import open_catalog
from starmart.plans.purchases import LAST_TRADING_DAY
from starmart.plans.sales import LINE_MEASURES
from starmart.plans.sales_lines import get_staged_invoice_ids
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.blocks import fitting_block_size, cluster_by_block
from starmart.sources.staging import read_staging
from starmart.sources.store import Store, Tables
from starmart.warehouse import model
from starmart.warehouse.audit import fact_differences
from starmart.warehouse.calendar import FIRST_DAY, LAST_DAY, with_holidays
from starmart.warehouse.facts import (
    SALES_PARTITIONS,
    select_accepted_rows,
    build_candidate_sales,
    select_rejected_rows,
    validate_sales,
    screened_rows,
)
from starmart.warehouse.integrity import load_checks, table_sizes, unknown_members
from starmart.warehouse.keys import borrow_keys
from starmart.warehouse.loading import (
    DEFAULT_SETTINGS,
    LoadSettings,
    build_dimension,
    resolve_load_scope,
    load_tables,
)
from starmart.warehouse.model import Table
from starmart.warehouse.star import (
    sales_with_natural_keys,
    stock_with_natural_keys,
    wide_sales,
    wide_stock,
)


def _load(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None,
    table: Table,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> Tables:
    staging = read_staging(spark, staging_dir)
    return load_tables(staging, Store(spark, warehouse_dir), [table], settings)


def load_dim_date(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Rebuild the date dimension and flag holidays."""
    return _load(
        spark,
        staging_dir,
        warehouse_dir,
        model.DIM_DATE,
        LoadSettings(first_day, last_day),
    )["dim_date"]


def load_dim_product(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, with category, diet flag, capacity and container."""
    return _load(spark, staging_dir, warehouse_dir, model.DIM_PRODUCT)["dim_product"]


def load_dim_customer(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from the retail and wholesale files."""
    return _load(spark, staging_dir, warehouse_dir, model.DIM_CUSTOMER)["dim_customer"]


def load_dim_employee(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = LAST_TRADING_DAY,
) -> DataFrame:
    """Rebuild the employee dimension, with age and tenure as of the given date."""
    return _load(
        spark, staging_dir, warehouse_dir, model.DIM_EMPLOYEE, LoadSettings(as_of=as_of)
    )["dim_employee"]


def load_dim_geography(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the geography dimension."""
    return _load(spark, staging_dir, warehouse_dir, model.DIM_GEOGRAPHY)[
        "dim_geography"
    ]


def load_fact_sales(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact and quarantine tables, and return the fact rows with their natural keys."""
    return sales_with_natural_keys(
        _load(spark, staging_dir, warehouse_dir, model.FACT_SALES)
    )


def load_fact_stock(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stock fact and quarantine tables, and return the fact rows with their natural keys."""
    return stock_with_natural_keys(
        _load(spark, staging_dir, warehouse_dir, model.FACT_STOCK)
    )


def load_warehouse(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    as_of: date = LAST_TRADING_DAY,
) -> DataFrame:
    """Rebuild the full star schema and return row counts. Reuse a ``load_id`` to resume an interrupted load."""
    staging = read_staging(spark, staging_dir)
    warehouse = Store(spark, warehouse_dir)
    return table_sizes(
        load_tables(
            staging, warehouse, model.TABLES, LoadSettings(as_of=as_of), load_id
        ),
        model.TABLES,
    )


def verify_warehouse(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the post-load checks on an existing warehouse (read-only) or on a dry-run load."""
    warehouse = Store(spark, warehouse_dir)
    if warehouse_dir is None:
        load_tables(read_staging(spark, staging_dir), warehouse)
    return load_checks(warehouse.snapshot())


def _build_dry_run_dimensions(
    spark: SparkSession,
    staging: Tables,
    tables: tuple[Table, ...],
    mark_holidays: bool = False,
) -> Tables:
    def materialize_dimension(table: Table) -> DataFrame:
        return materialize(
            build_dimension(
                spark, table, staging, DEFAULT_SETTINGS, mark_holidays
            ).members
        )

    return {
        table.name: df
        for table, df in zip(
            tables, run_concurrently(spark, materialize_dimension, tables)
        )
    }


def _build_dry_run_star(
    staging: Tables, dimensions: Tables, facts: list[Table]
) -> Tables:
    return {
        **dimensions,
        **{
            fact.name: select_accepted_rows(
                screened_rows(fact, staging, dimensions), fact
            )
            for fact in facts
        },
    }


def read_or_build_star(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None,
    fact: Table,
    mark_holidays: bool = False,
) -> Tables:
    """Read a fact table and its dimensions for reporting, or build them from staging if no warehouse is given.

    With ``mark_holidays``, the date dimension flags the staged holidays in addition to those already stored.
    """
    staging = read_staging(spark, staging_dir)
    if warehouse_dir is None:
        dimensions = _build_dry_run_dimensions(
            spark, staging, tuple(resolve_load_scope([fact])[0]), mark_holidays
        )
        return _build_dry_run_star(staging, dimensions, [fact])
    snapshot = Store(spark, warehouse_dir).snapshot()
    if mark_holidays:
        return ChainMap(
            {"dim_date": with_holidays(snapshot["dim_date"], staging["holidays"])},
            snapshot,
        )
    return snapshot


def reconcile_warehouse(
    spark: SparkSession, staging_dir: str, warehouse_dir: str
) -> DataFrame:
    """Return the fact rows that are missing, extra or stale compared with staging, without modifying any table.

    Also registers the staging tables, warehouse tables and both views so that differences can be investigated in SQL.
    """
    open_catalog(spark, staging_dir, warehouse_dir)
    staging = read_staging(spark, staging_dir)
    snapshot = Store(spark, warehouse_dir).snapshot()
    dimensions = _build_dry_run_dimensions(spark, staging, tuple(model.DIMENSIONS))
    # Comparing sales is cheaper when both sides use the same customer surrogate keys.
    customers_df = materialize(
        borrow_keys(
            dimensions["dim_customer"], snapshot["dim_customer"], model.DIM_CUSTOMER
        )
    )
    return fact_differences(
        snapshot,
        _build_dry_run_star(
            staging, {**dimensions, "dim_customer": customers_df}, list(model.FACTS)
        ),
    )


def check_unknown_members(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the three unknown members with the sales attributed to each."""
    return unknown_members(
        read_or_build_star(spark, staging_dir, warehouse_dir, model.FACT_SALES)
    )


def rejected_sales(
    spark: SparkSession, staging_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid sales lines with their rejection reasons, without loading the fact table."""
    staging = read_staging(spark, staging_dir)
    dimensions = _build_dry_run_dimensions(
        spark, staging, (model.DIM_DATE, model.DIM_PRODUCT, model.DIM_CUSTOMER)
    )
    rejected_df = select_rejected_rows(
        validate_sales(build_candidate_sales(staging, dimensions), dimensions),
        model.FACT_SALES,
    )
    clustered_df = cluster_by_block(
        rejected_df, fitting_block_size(get_staged_invoice_ids(staging))
    )
    quarantine_df = Store(spark, quarantine_dir).replace(
        model.FACT_SALES.quarantine, clustered_df, SALES_PARTITIONS
    )
    return quarantine_df.select(
        "billing_id",
        "product_id",
        "customer_id",
        "employee_id",
        "sale_date",
        *LINE_MEASURES,
        "reason",
    )


def star_join_sales(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the sales fact table to its six dimensions and publish the result as ``wide_sales``."""
    star = read_or_build_star(
        spark, staging_dir, warehouse_dir, model.FACT_SALES, mark_holidays=True
    )
    wide_df = wide_sales(star).withColumn(model.YEAR_COLUMN, year("calendar_date"))
    return _publish_by_year(Store(spark, warehouse_dir), "wide_sales", wide_df).drop(
        model.YEAR_COLUMN
    )


def star_join_stock(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the stock fact table to its date and product dimensions and publish the result as ``wide_stock``."""
    star = read_or_build_star(
        spark, staging_dir, warehouse_dir, model.FACT_STOCK, mark_holidays=True
    )
    return _publish_by_year(Store(spark, warehouse_dir), "wide_stock", wide_stock(star))


def _publish_by_year(warehouse: Store, table_name: str, df: DataFrame) -> DataFrame:
    return warehouse.replace(
        table_name, df.hint("rebalance", model.YEAR_COLUMN), model.YEAR_COLUMN
    )
