"""End-to-end load from the source systems, through staging, to a validated star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starmart.catalog import VIEWS
from starmart.functions.numbers import to_amount
from starmart.operators.rows import union_by_name
from starmart.sources.staging import read_staging
from starmart.sources.store import Store
from starmart.sources.systems import Source, stage_sources
from starmart.warehouse.integrity import IntegrityError, get_failed_checks, load_checks
from starmart.warehouse.loading import DEFAULT_SETTINGS, LoadSettings, load_tables
from starmart.warehouse.model import TABLES

# Measures summed as control totals to reconcile each view with its fact table.
_CONTROL_MEASURES = {
    "processed_sales": "gross_amount",
    "fact_sales": "gross_amount",
    "processed_stock": "max_movement",
    "fact_stock": "max_movement",
}


def load_from_sources(
    spark: SparkSession,
    sources: Mapping[str, Source],
    staging_dir: str,
    warehouse_dir: str,
    load_id: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage every source, load and validate the warehouse, and return control totals for each table and view.

    Rerun with the same ``load_id`` to resume an interrupted load without re-extracting or rewriting completed tables.
    """
    stage_sources(Store(spark, staging_dir), sources, load_id and f"sources-{load_id}")
    staging = read_staging(spark, staging_dir)
    warehouse = load_tables(
        staging, Store(spark, warehouse_dir), TABLES, settings, load_id
    )
    if failed_checks := get_failed_checks(dict(load_checks(warehouse).collect())):
        raise IntegrityError(f"Failed checks: {', '.join(failed_checks)}")

    layers = {
        "staging": staging,
        "view": {view.__name__: view(spark, staging_dir) for view in VIEWS},
        "warehouse": {table.name: warehouse[table.name] for table in TABLES},
    }
    totals = (
        _compute_control_totals(name, layer, df)
        for layer, tables in layers.items()
        for name, df in tables.items()
    )
    return union_by_name(*totals, pad=True)


def _compute_control_totals(name: str, layer: str, df: DataFrame) -> DataFrame:
    agg_exprs = [
        lit(name).alias("table_name"),
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
    ]
    if name in _CONTROL_MEASURES:
        agg_exprs.append(
            to_amount(F.sum(_CONTROL_MEASURES[name])).alias("control_total")
        )
    if "discount_pct" in df.columns:
        agg_exprs.append(count_if(col("discount_pct") > 0).alias("discounted_count"))
    return df.agg(*agg_exprs)
