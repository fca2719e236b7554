"""Build a staging area from scratch and register the processed sales and stock views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.sales import processed_sales
from starmart.plans.stock import processed_stock
from starmart.session import run_concurrently
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.staging import profile_tables, stage_tables
from starmart.sources.store import Store


def build_staging_area(
    spark: SparkSession, source_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Load the twelve ``<table>.parquet`` inputs into a staging area and return counts for the staged tables.

    Every input is validated against its declared schema before anything is written. The views
    ``processed_sales`` and ``processed_stock`` are then registered over the new staging area.
    """
    store = Store(spark, staging_dir)
    inputs = run_concurrently(
        spark,
        lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet"),
        STAGING_SCHEMAS,
    )
    staged = stage_tables(store, dict(zip(STAGING_SCHEMAS, inputs)))
    processed_sales(spark, store.location)
    processed_stock(spark, store.location)
    return profile_tables(staged)
