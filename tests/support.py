"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.store import Snapshot

Rows = Iterable[Sequence[Any]] | str


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or CSV text. Empty CSV fields are null, and values are cast from strings."""
    if isinstance(rows, str):
        lines = (line.strip() for line in rows.strip().splitlines())
        rows = [[field or None for field in fields] for fields in csv.reader(lines)]
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    string_arrays = [
        pa.array(
            [None if value is None else str(value) for value in column], pa.string()
        )
        for column in columns
    ]
    return pa.table(string_arrays, schema.names).cast(
        to_arrow_schema(schema.toNullable())
    )


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of a staging table."""
    spark_schema = STAGING_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, STAGING_SCHEMAS[table_name]), path)


def write_staging(staging_dir: Path, **tables: Rows) -> str:
    """Write all staging tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name in STAGING_SCHEMAS:
        write_table(staging_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(staging_dir)


def run_sql(sql: str, staging_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in STAGING_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{staging_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple[Any, ...]]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )

    def mask_floats(row: tuple[Any, ...]) -> tuple[Any, ...]:
        return tuple("float" if isinstance(value, float) else value for value in row)

    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    count_diff = Counter(map(mask_floats, actual_rows))
    count_diff.subtract(map(mask_floats, expected_rows))
    assert not any(
        count_diff.values()
    ), f"unexpected {list(+count_diff)[:5]}, missing {list(-count_diff)[:5]}"

    if pa.float64() in actual.schema.types:
        for actual_row, expected_row in zip(
            *(
                sorted(rows, key=lambda row: repr(mask_floats(row)))
                for rows in (actual_rows, expected_rows)
            )
        ):
            float_pairs = [
                (value, target)
                for value, target in zip(actual_row, expected_row)
                if isinstance(value, float)
            ]
            assert all(
                math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-9) for pair in float_pairs
            ), f"{actual_row} != {expected_row}"


def assert_rows(actual: DataFrame, expected: Rows) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_table(actual, _to_arrow_table(expected, actual.schema))


def count_rows_written(before: Snapshot, after: Snapshot, table_name: str) -> int:
    """Count the table's rows in data directories added between the two snapshots."""
    new_dirs = set(after.folders(table_name)) - set(before.folders(table_name))
    return sum(
        pq.read_metadata(path).num_rows
        for data_dir in new_dirs
        for path in Path(data_dir).glob("*.parquet")
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
