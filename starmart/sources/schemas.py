"""Schemas for the twelve staging tables.

Staging has no constraints: all columns are nullable and duplicate rows are allowed. Master data is loaded as
strings, which preserves leading zeros and unparseable values for downstream jobs to handle.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starmart.functions.numbers import AMOUNT_TYPE

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_string_schema(*names: str) -> StructType:
    return _build_schema(**dict.fromkeys(names, _TEXT))


_CUSTOMER_SCHEMA = _build_string_schema(
    "customer_id", "full_name", "birth_date", "city", "state", "zip_code"
)

STAGING_SCHEMAS: dict[str, StructType] = {
    "billing_history": _build_schema(
        id=_ID,
        billing_id=_ID,
        sold_at=_TIME,
        customer_id=_ID,
        employee_id=_ID,
        product_id=_ID,
        quantity=_INT,
    ),
    "billing": _build_schema(
        billing_id=_ID,
        sold_at=_TIME,
        customer_id=_ID,
        employee_id=_ID,
        branch_id=_INT,
        region=_TEXT,
    ),
    "billing_detail": _build_schema(billing_id=_ID, product_id=_ID, quantity=_INT),
    "prices": _build_string_schema("product_id", "valid_from", "price"),
    "discounts": _build_string_schema(
        "discount_id", "valid_from", "valid_until", "min_total", "percentage"
    ),
    "products": _build_string_schema("product_code", "description", "packaging"),
    "customers_retail": _CUSTOMER_SCHEMA,
    "customers_wholesale": _CUSTOMER_SCHEMA,
    "employees": _build_string_schema(
        "employee_id",
        "full_name",
        "category",
        "employment_date",
        "birth_date",
        "education_level",
        "gender",
    ),
    "regions": _build_string_schema("region", "state", "city", "zip_code"),
    "holidays": _build_string_schema("holiday_date", "holiday_name"),
    "stock": _build_schema(product_code=_TEXT, moved_at=_TEXT, variation=AMOUNT_TYPE),
}
