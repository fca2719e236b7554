"""Price history and point-in-time pricing of sales lines.

A price is valid until the product's next price change. A change with an unparseable price still closes the
previous interval: the product then has no price, and never falls back to an older one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from starmart.functions.dates import month_start, timestamp_ntz_literal
from starmart.functions.numbers import to_amount, zero_if_null
from starmart.functions.parsing import (
    lenient_cast,
    read_amount,
    read_integer,
    read_time,
)
from starmart.operators.ordering import with_adjacent_rows
from starmart.operators.skew import SkewSplit
from starmart.operators.temporal import asof_join
from starmart.plans.sales_lines import get_staged_lines
from starmart.sources.staging import read_staging
from starmart.sources.store import Tables

PRICE_PARSERS = {
    "product_id": read_integer,
    "valid_from": read_time,
    "price": read_amount,
}

NEW_SYSTEM_START = datetime(2009, 1, 1)


def parse_prices(prices: DataFrame) -> DataFrame:
    """Parse staged prices, dropping rows without a valid product id and timestamp."""
    return lenient_cast(prices, PRICE_PARSERS).dropna(
        subset=["product_id", "valid_from"]
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the highest price for each product and timestamp."""
    return prices.groupBy("product_id", "valid_from").agg(F.max("price").alias("price"))


def get_price_changes(prices: DataFrame) -> DataFrame:
    """Parse and deduplicate staged prices, returning ``product_id``, ``valid_from`` and ``price``."""
    return deduplicate_prices(parse_prices(prices))


def get_prices_as_of(prices: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each product's latest price change at or before the cutoff."""
    return (
        parse_prices(prices)
        .filter(col("valid_from") <= timestamp_ntz_literal(cutoff))
        .groupBy("product_id")
        .agg(F.max(struct("valid_from", "price")).alias("latest"))
        .select("product_id", "latest.*")
    )


def build_price_intervals(prices: DataFrame) -> DataFrame:
    """Return each price change with its exclusive ``valid_to`` and the previous price."""
    with_adjacent = with_adjacent_rows(
        get_price_changes(prices),
        ["product_id"],
        "valid_from",
        month_start("valid_from"),
    )
    return with_adjacent.selectExpr(
        "product_id",
        "valid_from",
        "next.valid_from as valid_to",
        "price",
        "previous.price as previous_price",
    )


def with_effective_price(
    df: DataFrame, prices: DataFrame, at: str = "sold_at"
) -> DataFrame:
    """Add the ``price`` effective at time ``at`` and its start time ``price_from``; each is null if missing."""
    changes = get_price_changes(prices).withColumnRenamed("valid_from", "price_from")
    return asof_join(df, changes, on=["product_id"], at=at, since="price_from")


def price_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price_from``, ``unit_price`` and ``gross_amount``. A missing price defaults to 0."""
    return (
        with_effective_price(lines, prices)
        .withColumn("unit_price", to_amount(zero_if_null("price")))
        .withColumn("gross_amount", to_amount(expr("quantity * unit_price")))
        .drop("price")
    )


def get_staged_priced_lines(
    staging: Tables, customers: DataFrame | None = None
) -> SkewSplit:
    prices = staging["prices"]
    return get_staged_lines(staging, customers).map(
        lambda lines: price_lines(lines, prices)
    )


def priced_sales_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return every merged sales line with the price effective at its time of sale."""
    return get_staged_priced_lines(read_staging(spark, staging_dir)).rows()


def latest_price(
    spark: SparkSession, staging_dir: str, cutoff: datetime = NEW_SYSTEM_START
) -> DataFrame:
    """Return a snapshot of the price list as of ``cutoff``."""
    return get_prices_as_of(read_staging(spark, staging_dir)["prices"], cutoff)


def price_validity_ranges(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the price history as contiguous, non-overlapping validity intervals."""
    return build_price_intervals(read_staging(spark, staging_dir)["prices"])
