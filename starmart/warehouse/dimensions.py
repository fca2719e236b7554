"""Build dimension members from staged master data.

Every source goes through the same steps: clean the string columns, reject rows that violate the dimension's
constraints with a reason, deduplicate by natural key, and assign surrogate keys in natural key order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, lower, upper, when
from pyspark.sql.types import IntegerType, StringType, StructType

from starmart.functions.dates import AGE_BAND_STARTS, age_band, completed_years
from starmart.functions.parsing import lenient_cast, read_date, read_integer
from starmart.functions.text import NOT_AVAILABLE, clean_string_columns
from starmart.operators.constraints import first_violation, optional
from starmart.operators.lookups import UNKNOWN_KEY, join_aggregate
from starmart.operators.ordering import assign_surrogate_keys
from starmart.operators.rows import first_per_key, create_literal_df, union_by_name
from starmart.plans.products import capacity_ml
from starmart.plans.sales_lines import BRANCH_TYPES
from starmart.sources.staging import read_staging
from starmart.sources.store import Tables
from starmart.warehouse.model import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    Table,
)

# Drink categories in order of precedence. A description that matches several gets the first one listed.
DRINK_CATEGORIES = ("Energy Drink", "Beer", "Cola", "Soda", "Juice")
OTHER_CATEGORY = "Other"

RETAIL, WHOLESALE = "Retail", "Wholesale"

CUSTOMER_PARSERS = {"birth_date": read_date}
EMPLOYEE_PARSERS = {"employment_date": read_date, "birth_date": read_date}

# The legacy sales system assigns sales to this employee ID, which is not in the employee master data.
UNKNOWN_EMPLOYEE_ID = "536871149"


@dataclass(frozen=True)
class ValidatedMembers:
    """The dimension ``members`` built from a source, and its ``rejected`` rows with a ``reason``."""

    members: DataFrame
    rejected: DataFrame | None = None


def _split_valid_and_rejected(
    df: DataFrame, reason: Column
) -> tuple[DataFrame, DataFrame]:
    validated_df = df.withColumn("reason", reason)
    return validated_df.filter("reason is null").drop("reason"), validated_df.filter(
        "reason is not null"
    )


def _with_surrogate_keys(members_df: DataFrame, table: Table) -> DataFrame:
    return assign_surrogate_keys(members_df, table.natural_key, table.key).select(
        *table.columns
    )


def with_unknown_member(members_df: DataFrame, **overrides: Any) -> DataFrame:
    """Add the unknown member for unmatched facts. Columns not in ``overrides`` are ``N/A`` if strings, else null."""
    unknown_row = [
        overrides.get(name, NOT_AVAILABLE if dtype == "string" else None)
        for name, dtype in members_df.dtypes
    ]
    return union_by_name(
        members_df,
        create_literal_df(members_df.sparkSession, [unknown_row], members_df.schema),
    )


def build_product_members(
    products: DataFrame, categories: Sequence[str] = DRINK_CATEGORIES
) -> ValidatedMembers:
    """Build one row per product with category, diet flag, capacity and container type, but no surrogate key."""
    typed_df = clean_string_columns(products).withColumn(
        "product_id", read_integer("product_code")
    )
    rules = [*DIM_PRODUCT.rules_for(*typed_df.columns), optional("product_code", 100)]
    valid_df, rejected_df = _split_valid_and_rejected(typed_df, first_violation(rules))

    description = lower("description")
    capacity = capacity_ml("packaging")
    category_matches = [
        when(description.contains(category.lower()), category)
        for category in categories
    ]
    is_can = upper("packaging").endswith("CAN")
    members_df = first_per_key(
        valid_df, ["product_id"], ["description", "packaging"]
    ).withColumns(
        {
            "category": coalesce(*category_matches, lit(OTHER_CATEGORY)),
            "is_diet": description.contains("diet"),
            "capacity_ml": capacity,
            "container_type": when(capacity == 0, NOT_AVAILABLE)
            .when(is_can, "Can")
            .otherwise("Bottle"),
        }
    )
    return ValidatedMembers(members_df, rejected_df)


def dim_product(
    products: DataFrame, categories: Sequence[str] = DRINK_CATEGORIES
) -> ValidatedMembers:
    validated = build_product_members(products, categories)
    return ValidatedMembers(
        _with_surrogate_keys(validated.members, DIM_PRODUCT), validated.rejected
    )


def with_customer_type(customers: DataFrame, customer_type: str) -> DataFrame:
    """Add ``customer_type``, which is determined by the source file rather than stored in the record."""
    return customers.withColumn("customer_type", lit(customer_type))


def union_customers(staging: Tables) -> DataFrame:
    """Union the retail and wholesale customers, tagging each row with its ``customer_type``."""
    return union_by_name(
        with_customer_type(staging["customers_retail"], RETAIL),
        with_customer_type(staging["customers_wholesale"], WHOLESALE),
    )


def build_customer_members(
    customers: DataFrame, regions: DataFrame
) -> ValidatedMembers:
    """Build one row per customer with the region looked up by postal code, but no surrogate key.

    A customer in both files is treated as retail, which sorts first. All attributes come from the retained row.
    """
    valid_df, rejected_df = _split_valid_and_rejected(
        clean_string_columns(customers),
        first_violation(DIM_CUSTOMER.rules_for(*customers.columns)),
    )
    deduplicated_df = first_per_key(
        lenient_cast(valid_df, CUSTOMER_PARSERS),
        ["customer_id"],
        ["customer_type", "full_name", "birth_date", "city", "state", "zip_code"],
    )
    region_by_zip_df = (
        clean_string_columns(regions)
        .groupBy("zip_code")
        .agg(F.min("region").alias("region"))
    )
    return ValidatedMembers(
        join_aggregate(deduplicated_df, region_by_zip_df, ["zip_code"], "left"),
        rejected_df,
    )


def dim_customer(customers: DataFrame, regions: DataFrame) -> ValidatedMembers:
    validated = build_customer_members(customers, regions)
    return ValidatedMembers(
        _with_surrogate_keys(validated.members, DIM_CUSTOMER), validated.rejected
    )


def build_employee_members(
    employees: DataFrame, as_of: date, band_starts: Sequence[int] = AGE_BAND_STARTS
) -> ValidatedMembers:
    """Build one row per employee with age, tenure and age band on the ``as_of`` date, but no surrogate key."""
    reserved_key_violation = when(
        col("employee_id") == UNKNOWN_EMPLOYEE_ID,
        "employee_id belongs to the unknown member",
    )
    rule_violation = first_violation(DIM_EMPLOYEE.rules_for(*employees.columns))
    valid_df, rejected_df = _split_valid_and_rejected(
        clean_string_columns(employees),
        coalesce(rule_violation, reserved_key_violation),
    )
    deduplicated_df = first_per_key(
        lenient_cast(valid_df, EMPLOYEE_PARSERS),
        ["employee_id"],
        [
            "full_name",
            "category",
            "employment_date",
            "birth_date",
            "education_level",
            "gender",
        ],
    )
    enriched_df = deduplicated_df.withColumns(
        {
            "age": completed_years("birth_date", lit(as_of)),
            "tenure_years": completed_years("employment_date", lit(as_of)),
        }
    )
    return ValidatedMembers(
        enriched_df.withColumn("age_band", age_band("age", band_starts)), rejected_df
    )


def dim_employee(
    employees: DataFrame, as_of: date, band_starts: Sequence[int] = AGE_BAND_STARTS
) -> ValidatedMembers:
    validated = build_employee_members(employees, as_of, band_starts)
    keyed_df = _with_surrogate_keys(validated.members, DIM_EMPLOYEE)
    dimension_df = with_unknown_member(
        keyed_df, employee_sk=UNKNOWN_KEY, employee_id=UNKNOWN_EMPLOYEE_ID
    )
    return ValidatedMembers(dimension_df, validated.rejected)


def build_geography_dimension(regions: DataFrame) -> ValidatedMembers:
    """Build one member per distinct region, state, city and postal code, plus the unknown member."""
    key_cols = DIM_GEOGRAPHY.natural_key
    reserved_key_violation = when(
        array(*key_cols) == lit([NOT_AVAILABLE] * len(key_cols)),
        "repeats the unknown member",
    )
    rule_violation = first_violation(DIM_GEOGRAPHY.rules_for(*key_cols))
    valid_df, rejected_df = _split_valid_and_rejected(
        clean_string_columns(regions), coalesce(rule_violation, reserved_key_violation)
    )
    keyed_df = _with_surrogate_keys(valid_df.distinct(), DIM_GEOGRAPHY)
    return ValidatedMembers(
        with_unknown_member(keyed_df, geography_sk=UNKNOWN_KEY), rejected_df
    )


def dim_branch(spark: SparkSession) -> ValidatedMembers:
    """Build one member per sales channel, using the branch code as the surrogate key."""
    schema = (
        StructType().add("branch_sk", IntegerType()).add("branch_id", IntegerType())
    )
    rows = [(code, code, name) for code, name in BRANCH_TYPES.items()]
    return ValidatedMembers(
        create_literal_df(spark, rows, schema.add("branch_type", StringType()))
    )


def assign_customer_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Assign dense, deterministic surrogate keys to all customer IDs in parallel, in lexicographic order."""
    customer_ids_df = (
        clean_string_columns(
            union_customers(read_staging(spark, staging_dir)).select("customer_id")
        )
        .dropna()
        .distinct()
    )
    return assign_surrogate_keys(
        customer_ids_df, ["customer_id"], "customer_sk"
    ).select("customer_id", "customer_sk")
