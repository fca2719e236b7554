"""Check staged columns for warehouse constraint violations and parse failures. Each table is scanned once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starmart.functions.parsing import ColumnParser, read_date, read_integer
from starmart.functions.text import clean_string_columns
from starmart.operators.constraints import count_violations, required
from starmart.operators.rows import union_with_source
from starmart.plans.discounts import DISCOUNT_PARSERS
from starmart.plans.prices import PRICE_PARSERS
from starmart.plans.stock import STOCK_PARSERS
from starmart.sources.staging import read_staging
from starmart.warehouse.dimensions import CUSTOMER_PARSERS, EMPLOYEE_PARSERS
from starmart.warehouse.model import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
)

_CUSTOMER_RULES = DIM_CUSTOMER.rules_for(
    "customer_id", "full_name", "city", "state", "zip_code"
)
_HEADER_RULES = [required("billing_id"), required("sold_at"), required("customer_id")]
_LINE_RULES = [required("product_id"), required("quantity")]

STAGING_RULES = {
    "customers_retail": _CUSTOMER_RULES,
    "customers_wholesale": _CUSTOMER_RULES,
    "employees": DIM_EMPLOYEE.rules_for(
        "employee_id", "full_name", "gender", "category", "education_level"
    ),
    "products": [
        required("product_code"),
        *DIM_PRODUCT.rules_for("description", "packaging"),
    ],
    "regions": DIM_GEOGRAPHY.rules_for("region", "state", "city", "zip_code"),
    "billing_history": [*_HEADER_RULES, *_LINE_RULES],
    "billing": _HEADER_RULES,
    "billing_detail": [required("billing_id"), *_LINE_RULES],
    "stock": [required("product_code"), required("moved_at"), required("variation")],
}

TEXT_PARSERS: dict[str, Mapping[str, ColumnParser]] = {
    "stock": STOCK_PARSERS,
    "products": {"product_code": read_integer},
    "prices": PRICE_PARSERS,
    "discounts": DISCOUNT_PARSERS,
    "holidays": {"holiday_date": read_date},
    "employees": EMPLOYEE_PARSERS,
    "customers_retail": CUSTOMER_PARSERS,
    "customers_wholesale": CUSTOMER_PARSERS,
}


def count_conversions(df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Count null, parseable and unparseable values per string column, and report the minimum unparseable value."""

    def build_column_stats(name: str) -> Column:
        is_parseable = col(f"_{name}_is_readable")
        unparseable_value = when(~is_parseable, col(name))
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("null_count"),
            count_if(is_parseable).alias("readable_count"),
            count(unparseable_value).alias("unreadable_count"),
            F.min(unparseable_value).alias("least_unreadable"),
        )

    flagged = df.withColumns(
        {
            f"_{name}_is_readable": parser(name).isNotNull()
            for name, parser in parsers.items()
        }
    )
    return flagged.agg(array(*map(build_column_stats, parsers)).alias("counts")).select(
        inline("counts")
    )


def check_columns(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count not-null and maximum-length constraint violations per staged column."""
    staging = read_staging(spark, staging_dir)
    counts = {
        name: count_violations(clean_string_columns(staging[name]), rules)
        for name, rules in STAGING_RULES.items()
    }
    return union_with_source(counts, "table_name")


def check_text_conversions(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count values that would become null or fail a load, per staged column parsed as a number or date."""
    staging = read_staging(spark, staging_dir)
    counts = {
        name: count_conversions(staging[name], parsers)
        for name, parsers in TEXT_PARSERS.items()
    }
    return union_with_source(counts, "table_name")
