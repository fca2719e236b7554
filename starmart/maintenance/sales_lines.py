"""Maintain stored sales lines: reload a year partition and backfill missing historical regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, month

from starmart.functions.numbers import to_amount
from starmart.functions.text import NOT_AVAILABLE
from starmart.operators.lookups import update_from
from starmart.operators.rows import union_by_name
from starmart.plans.prices import price_lines
from starmart.plans.sales_lines import dated, merge_feeds, get_staged_lines
from starmart.scratch import materialize
from starmart.sources.staging import read_staging
from starmart.sources.store import Store, Tables
from starmart.warehouse.dimensions import build_customer_members, union_customers
from starmart.warehouse.model import YEAR_COLUMN

PRICED_LINES = "priced_lines"
MERGED_LINES = "merged_lines"
_AWAITS_REGION = "awaits_region"


def _with_year_partition(lines: DataFrame) -> DataFrame:
    return dated(lines).withColumn(YEAR_COLUMN, F.year("sold_at"))


def store_priced_lines(store: Store, lines: DataFrame) -> None:
    """Write the lines that have a sale date, partitioned by year."""
    store.replace(PRICED_LINES, _with_year_partition(lines), YEAR_COLUMN)


def get_priced_lines_covering_year(staging: Tables, year: int) -> DataFrame:
    """Return the priced lines for the invoice ID range that covers the given year.

    A line uses the earliest timestamp of its source rows, which may span years, so the feeds cannot be filtered
    by time. Filtering by ID range keeps each invoice complete and still allows predicate pushdown.
    """
    headers = union_by_name(
        *(
            staging[name].select("billing_id", "sold_at")
            for name in ("billing", "billing_history")
        )
    )
    min_id, max_id = (
        headers.filter(F.year("sold_at") == year)
        .agg(F.min("billing_id"), F.max("billing_id"))
        .first()
    )
    in_range = col("billing_id").between(min_id, max_id)
    feeds = (
        staging[name].filter(in_range)
        for name in ("billing_history", "billing", "billing_detail")
    )
    return price_lines(merge_feeds(*feeds).rows(), staging["prices"])


def refresh_year(store: Store, lines: DataFrame, year: int) -> DataFrame:
    """Overwrite one year's partition with that year's lines and return monthly totals for the whole table.

    Other partitions are not rewritten. If the input has no lines for the year, its partition ends up empty.
    """
    with store.change() as txn:
        if PRICED_LINES in txn:
            txn.take_out_partition(PRICED_LINES, year)
        txn.append(
            PRICED_LINES,
            _with_year_partition(lines).filter(col(YEAR_COLUMN) == year),
            YEAR_COLUMN,
        )
    return (
        txn[PRICED_LINES]
        .groupBy(YEAR_COLUMN, month("sold_at").alias("month"))
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            to_amount(F.sum("gross_amount")).alias("gross_amount"),
        )
        .withColumn("refreshed", col(YEAR_COLUMN) == year)
    )


def _with_backfill_partition(lines: DataFrame) -> DataFrame:
    needs_backfill = col("region").eqNullSafe(NOT_AVAILABLE) & isnotnull("customer_id")
    return lines.withColumn(_AWAITS_REGION, needs_backfill.cast("int"))


def store_merged_lines(store: Store, lines: DataFrame) -> None:
    """Write the merged lines, partitioned by whether they need a region backfill."""
    store.replace(
        MERGED_LINES,
        _with_backfill_partition(lines.withColumn("backfilled", lit(False))),
        _AWAITS_REGION,
    )


def backfill_regions(store: Store, customers: DataFrame) -> DataFrame:
    """Backfill ``N/A`` regions in the stored lines with the customer's home region and return the table.

    ``customers`` must have one row per ``customer_id``. The update reads and rewrites only the backfill partition.
    """
    home_regions = materialize(
        customers.selectExpr(
            "customer_id as member_id", "region as home_region"
        ).dropna()
    )
    with store.change() as txn:
        updated = update_from(
            txn.take_out_partition(MERGED_LINES, 1),
            home_regions,
            on=col("customer_id").cast("string") == col("member_id"),
            assignments={"region": col("home_region"), "backfilled": lit(True)},
        )
        txn.append(MERGED_LINES, _with_backfill_partition(updated))
    return txn[MERGED_LINES].drop(_AWAITS_REGION)


def backfill_history_region(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill missing regions from the customer files, first creating the merged lines table if needed."""
    staging = read_staging(spark, staging_dir)
    store = Store(spark, store_dir)
    if MERGED_LINES not in store.snapshot():
        store_merged_lines(store, get_staged_lines(staging).rows())
    return backfill_regions(
        store,
        build_customer_members(union_customers(staging), staging["regions"]).members,
    )
