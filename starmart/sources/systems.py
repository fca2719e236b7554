"""Source definitions and atomic ingestion for the twelve staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.session import run_concurrently
from starmart.sources import files
from starmart.sources.databases import Database, read_table
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.staging import cast_to_staging_schema, resolve_source_columns
from starmart.sources.store import Store, Tables


@dataclass(frozen=True)
class XmlFiles:
    path: str
    row_tag: str = files.CUSTOMER_ROW_TAG


@dataclass(frozen=True)
class TextFiles:
    path: str
    delimiter: str = "|"
    multiline: bool = False
    encoding: str = "UTF-8"
    record_end: str | None = None


@dataclass(frozen=True)
class SheetExport:
    path: str
    encoding: str = "UTF-8"


@dataclass(frozen=True)
class TableExport:
    """A database table exported as Parquet. ``column_names`` maps staging to source names where they differ."""

    path: str
    column_names: Mapping[str, str] = field(default_factory=dict)


Source = Database | TableExport | XmlFiles | TextFiles | SheetExport


def read_source(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a staging table's source in the format expected by :func:`~starmart.sources.files.stage_records`."""
    match source:
        case XmlFiles(path, row_tag):
            return files.read_customer_xml(spark, path, row_tag)
        case TextFiles(path, delimiter, multiline, encoding, record_end):
            return files.read_delimited(
                spark, path, table, delimiter, multiline, encoding, record_end
            )
        case SheetExport(path, encoding):
            return files.read_sheet_export(spark, path, table, encoding)
        case TableExport(path, column_names):
            export_df = spark.read.parquet(path)
            df = cast_to_staging_schema(
                export_df,
                table,
                resolve_source_columns(table, export_df.columns, column_names),
            )
        case _:
            df = read_table(spark, source, table)
    return df.withColumns(
        dict.fromkeys(("file", "malformed"), lit(None).cast("string"))
    )


def stage_sources(
    store: Store, sources: Mapping[str, Source], delivery_id: str | None = None
) -> Tables:
    """Atomically overwrite all staging tables from their sources. Idempotent when ``delivery_id`` is given.

    The delivery fails if every record from a source is malformed, for example because a column is missing.
    """
    if sources.keys() != STAGING_SCHEMAS.keys():
        raise ValueError(
            f"Sources and staging tables differ in {sorted(sources.keys() ^ STAGING_SCHEMAS.keys())}"
        )
    if delivery_id is None or not store.has_applied(delivery_id):
        source_dfs = run_concurrently(
            store.spark,
            lambda table: read_source(store.spark, sources[table], table),
            sources,
        )
        files.stage_records(store, dict(zip(sources, source_dfs)), delivery_id)
    return store.snapshot()
