"""Read and write staging tables, and compute control totals to verify that a load is complete."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starmart.filesystem import HadoopDirectory
from starmart.functions.numbers import sum_or_zero
from starmart.operators.rows import union_with_source
from starmart.session import prepare_session, run_concurrently
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.store import Store, Tables


class SchemaMismatch(ValueError):
    """Raised when an input does not have the columns and types declared for its staging table."""


class _StagingTables(Mapping[str, DataFrame]):
    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._area = Store(spark, location).snapshot()
        self._checked: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        schema = STAGING_SCHEMAS[name]
        path = f"{self._location}/{name}.parquet"
        if name not in self._checked:
            resolve_source_columns(
                name,
                (
                    self._area[name] if self._area else self._spark.read.parquet(path)
                ).columns,
            )
            self._checked.add(name)
        return (
            self._area[name]
            if self._area
            else self._spark.read.schema(schema).parquet(path)
        )

    def __iter__(self) -> Iterator[str]:
        files = (
            []
            if self._area
            else HadoopDirectory(self._spark, self._location).names("*.parquet")
        )
        return (
            name
            for name in STAGING_SCHEMAS
            if name in self._area or f"{name}.parquet" in files
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)


def read_staging(spark: SparkSession, staging_dir: str) -> Tables:
    """Return a lazily loaded mapping of staging tables by name, using their declared schemas.

    ``staging_dir`` is a store written by :func:`stage_tables`, or a directory with one ``<table>.parquet`` per table.
    Accessing a table that lacks a declared column raises :class:`SchemaMismatch` instead of silently reading nulls.
    """
    return _StagingTables(prepare_session(spark), staging_dir)


def resolve_source_columns(
    table: str,
    source_columns: Iterable[str],
    column_mapping: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each column of a staging table to its source column, matching names case-insensitively."""
    columns_by_lower_name = {column.lower(): column for column in source_columns}
    expected = {
        name: (column_mapping or {}).get(name, name).lower()
        for name in STAGING_SCHEMAS[table].names
    }
    if missing := sorted(set(expected.values()) - columns_by_lower_name.keys()):
        raise SchemaMismatch(f"{table} lacks {missing}")
    return {name: columns_by_lower_name[column] for name, column in expected.items()}


def cast_to_staging_schema(
    df: DataFrame, table: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename and cast source columns to a staging schema, using a mapping from :func:`resolve_source_columns`."""
    schema = STAGING_SCHEMAS[table]
    return df.select(
        *(
            col(f"`{column_mapping[field.name]}`")
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def enforce_schema(name: str, df: DataFrame) -> DataFrame:
    """Select columns in schema order without casting. Raise :class:`SchemaMismatch` if names or types differ."""
    expected = {
        (field.name, field.dataType.simpleString()) for field in STAGING_SCHEMAS[name]
    }
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaMismatch(
            f"{name} lacks {sorted(expected - actual)} and has extra {sorted(actual - expected)}"
        )
    return df.select(*STAGING_SCHEMAS[name].names)


def stage_tables(store: Store, tables: Tables) -> Tables:
    """Atomically replace staging tables with the given rows, unmodified, and return the stored tables."""
    validated = {name: enforce_schema(name, df) for name, df in tables.items()}
    with store.change() as transaction:
        staged = run_concurrently(
            store.spark,
            lambda name: transaction.replace(name, validated[name]),
            validated,
        )
    return dict(zip(validated, staged))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view, replacing any existing view with that name."""
    df.createOrReplaceTempView(name)
    return df


def profile_tables(tables: Tables) -> DataFrame:
    """Count the total rows, distinct rows and rows containing a null in each table."""

    def compute_table_stats(df: DataFrame) -> DataFrame:
        has_null = array_contains(array(*map(isnull, df.columns)), True)
        row_counts = df.groupBy(*df.columns).count()
        return row_counts.agg(
            sum_or_zero("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            sum_or_zero(when(has_null, col("count"))).alias("rows_with_null"),
        )

    return union_with_source(
        {name: compute_table_stats(df) for name, df in tables.items()}, "table_name"
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Count the rows, nulls and distinct values in each column of each table."""

    def compute_column_stats(df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                count_distinct(column).alias("distinct_count"),
            )
            for column in df.columns
        ]
        return df.agg(array(*column_stats).alias("totals")).select(inline("totals"))

    return union_with_source(
        {name: compute_column_stats(df) for name, df in tables.items()}, "table_name"
    )
