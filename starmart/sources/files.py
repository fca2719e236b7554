"""Load XML files, delimited text files and spreadsheet exports into staging.

Schemas are never inferred, because inference turns the postal code ``02134`` into 2134. Each reader returns
*records*: the staging columns, the source ``file``, and ``malformed``, which holds the raw text of a record
that failed to parse. :func:`stage_records` quarantines malformed records in a separate table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    decode,
    from_csv,
    isnull,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starmart.functions.numbers import AMOUNT_TYPE
from starmart.functions.parsing import read_amount, read_integer, read_time
from starmart.functions.text import trim_to_null
from starmart.session import run_concurrently
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.staging import SchemaMismatch, enforce_schema
from starmart.sources.store import Store, Tables

log = logging.getLogger(__name__)

CUSTOMER_ROW_TAG = "CUSTOMER"
# Maps each staging column to its child element in the customer XML.
CUSTOMER_ELEMENTS = {
    "customer_id": "CUSTOMER_ID",
    "full_name": "FULL_NAME",
    "birth_date": "BIRTH_DATE",
    "city": "CITY",
    "state": "STATE",
    "zip_code": "ZIPCODE",
}

_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}
_CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
_PARSERS_BY_TYPE = {
    LongType(): read_integer,
    IntegerType(): read_integer,
    AMOUNT_TYPE: read_amount,
    TimestampNTZType(): read_time,
}


def _build_raw_schema(names: Iterable[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in [*names, "malformed"]]
    )


def read_customer_xml(
    spark: SparkSession, path: str, row_tag: str = CUSTOMER_ROW_TAG
) -> DataFrame:
    """Read customer records from XML files, trimming values and treating empty or missing elements as null.

    A file that is not well-formed is read as far as possible, and its text is reported as malformed.
    """
    reader = spark.read.schema(_build_raw_schema(CUSTOMER_ELEMENTS.values()))
    raw_df = reader.options(
        rowTag=row_tag, ignoreSurroundingSpaces=False, **_PERMISSIVE_OPTIONS
    ).xml(path)
    return raw_df.select(
        *(
            trim_to_null(element).alias(name)
            for name, element in CUSTOMER_ELEMENTS.items()
        ),
        col("_metadata.file_path").alias("file"),
        "malformed",
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    table: str,
    delimiter: str = "|",
    multiline: bool = False,
    encoding: str = "UTF-8",
    record_end: str | None = None,
) -> DataFrame:
    """Read staging records from headerless delimited files whose fields are in schema order.

    Strings are not trimmed and empty fields become null. Large files are split across tasks, unless
    ``multiline`` is set to allow line breaks inside quoted values. In that mode, the record separator is
    ``record_end`` if given, and is otherwise detected from each file's first line.
    """
    if multiline:
        return _read_whole_files(
            spark, path, table, sep=delimiter, encoding=encoding, lineSep=record_end
        )

    # Spark's CSV source skips whitespace-only lines, which would drop all-null tab-separated records.
    lines = spark.read.text(path).filter("value != ''")
    line = decode(col("value").cast("binary"), encoding)
    schema = lit(_build_raw_schema(STAGING_SCHEMAS[table].names).simpleString())
    record = from_csv(
        line, schema, {"sep": delimiter, **_CSV_QUOTE_OPTIONS, **_PERMISSIVE_OPTIONS}
    )
    raw_df = lines.select(
        record.alias("record"), col("_metadata.file_path").alias("file")
    )
    return _parse_fields(raw_df.select("record.*", "file"), table, delimiter)


def read_sheet_export(
    spark: SparkSession, path: str, table: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read staging records from spreadsheet CSV exports, each with a header row."""
    return _read_whole_files(
        spark, path, table, sep=",", header="true", encoding=encoding
    )


def _read_whole_files(
    spark: SparkSession, path: str, table: str, sep: str, **options: str | None
) -> DataFrame:
    schema = _build_raw_schema(STAGING_SCHEMAS[table].names)
    raw_df = spark.read.csv(
        path,
        schema,
        sep,
        multiLine=True,
        **options,
        **_CSV_QUOTE_OPTIONS,
        **_PERMISSIVE_OPTIONS,
    )
    return _parse_fields(
        raw_df.withColumn("file", col("_metadata.file_path")), table, sep
    )


def _parse_fields(raw_df: DataFrame, table: str, delimiter: str) -> DataFrame:
    """Parse non-string staging columns, marking a record as malformed if any value fails to parse."""
    schema = STAGING_SCHEMAS[table]
    columns, has_parse_error = [], lit(False)
    for field in schema:
        value = text = nullif(field.name, lit(""))
        if field.dataType in _PARSERS_BY_TYPE:
            value = _PARSERS_BY_TYPE[field.dataType](text).try_cast(field.dataType)
            has_parse_error |= trim_to_null(text).isNotNull() & value.isNull()
        columns.append(value.alias(field.name))
    raw_record = array_join(array(*schema.names), delimiter, "")
    return raw_df.select(
        *columns,
        "file",
        coalesce("malformed", when(has_parse_error, raw_record)).alias("malformed"),
    )


def malformed_table_name(table: str) -> str:
    return f"{table}_malformed"


def stage_records(store: Store, records: Tables, batch_id: str | None = None) -> Tables:
    """Atomically replace staging tables with the given records and return the stored tables.

    Files are parsed once. Malformed records are quarantined in ``<table>_malformed``, and their count is logged.
    If a table has only malformed records, :class:`SchemaMismatch` is raised and no table is replaced.
    """
    for table, df in records.items():
        enforce_schema(table, df.drop("file", "malformed"))

    with store.change(batch_id) as transaction:

        def stage_table(table: str) -> None:
            malformed_table = malformed_table_name(table)
            target_table = when(isnull("malformed"), table).otherwise(malformed_table)
            columns_by_table = {
                table: STAGING_SCHEMAS[table].names,
                malformed_table: ["file", "malformed"],
            }
            transaction.replace_several(records[table], target_table, columns_by_table)
            if transaction.folders(malformed_table) and not transaction.folders(table):
                raise SchemaMismatch(
                    f"No record fits {table}; the first is in {transaction[malformed_table].first().file}"
                )
            if transaction.folders(malformed_table):
                log.warning(
                    "%d records do not fit %s; see %s",
                    transaction[malformed_table].count(),
                    table,
                    malformed_table,
                )
            if not transaction.folders(table):
                log.warning("No records were found for %s, which is now empty", table)

        run_concurrently(store.spark, stage_table, records)
    return {table: transaction[table] for table in records}
