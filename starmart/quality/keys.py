"""Primary key uniqueness and referential integrity checks for the staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from starmart.functions.parsing import read_integer
from starmart.functions.text import trim_to_null
from starmart.operators.constraints import find_unmatched_values
from starmart.operators.rows import union_with_source
from starmart.plans.sales_lines import LINE_KEY, dated, get_staged_lines
from starmart.sources.staging import read_staging
from starmart.warehouse.dimensions import dim_branch, union_customers


def key_clashes(df: DataFrame, *key_exprs: Column) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its ``row_count`` and ``distinct_rows``.

    One distinct row means exact duplicates; more mean a conflict. Both steps pre-aggregate before the shuffle.
    """
    key_columns = {f"_key_{index}": expr for index, expr in enumerate(key_exprs)}
    distinct_rows = (
        df.groupBy(*df.columns)
        .count()
        .withColumns(key_columns)
        .dropna(subset=list(key_columns))
    )
    return (
        distinct_rows.groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .select(
            concat_ws("|", *key_columns).alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def _find_orphan_values(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    return find_unmatched_values(foreign_keys, parent_keys.distinct()).selectExpr(
        "string(value) as missing_value", "row_count"
    )


def check_primary_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report duplicate keys in staging, and sales lines that would violate the fact table's primary key."""
    staging = read_staging(spark, staging_dir)
    sales = dated(get_staged_lines(staging).rows()).select(*LINE_KEY)
    duplicates_by_table = {
        "billing": key_clashes(staging["billing"], col("billing_id")),
        "billing_history": key_clashes(staging["billing_history"], col("id")),
        "products": key_clashes(staging["products"], read_integer("product_code")),
        "employees": key_clashes(staging["employees"], trim_to_null("employee_id")),
        "customers": key_clashes(
            union_customers(staging).drop("customer_type"), trim_to_null("customer_id")
        ),
        "sales": key_clashes(sales, col("billing_id"), col("product_id")),
    }
    return union_with_source(duplicates_by_table, "table_name")


def check_foreign_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report orphaned foreign key values in sales and stock, with the row count for each."""
    staging = read_staging(spark, staging_dir)
    history = staging["billing_history"]
    headers = staging["billing"]
    details = staging["billing_detail"]
    products = staging["products"].select(read_integer("product_code"))
    customers = union_customers(staging).select(trim_to_null("customer_id"))
    employees = staging["employees"].select(trim_to_null("employee_id"))
    references = {
        "billing_detail.billing_id": (
            details.select("billing_id"),
            headers.select("billing_id"),
        ),
        "billing_detail.product_id": (details.select("product_id"), products),
        "billing_history.product_id": (history.select("product_id"), products),
        "billing_history.customer_id": (history.select("customer_id"), customers),
        "billing_history.employee_id": (history.select("employee_id"), employees),
        "billing.customer_id": (headers.select("customer_id"), customers),
        "billing.employee_id": (headers.select("employee_id"), employees),
        "billing.branch_id": (
            headers.select("branch_id"),
            dim_branch(spark).members.select("branch_id"),
        ),
        "stock.product_code": (
            staging["stock"].select(read_integer("product_code")),
            products,
        ),
    }
    return union_with_source(
        {
            name: _find_orphan_values(child, parent)
            for name, (child, parent) in references.items()
        },
        "reference",
    )
