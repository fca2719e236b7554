"""Employee sales performance reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, lit, rank, year

from starmart.functions.numbers import to_amount, sum_or_zero
from starmart.operators.lookups import join_aggregate
from starmart.plans.prices import get_staged_priced_lines
from starmart.plans.purchases import LAST_TRADING_DAY
from starmart.plans.sales_lines import dated
from starmart.sources.staging import read_staging
from starmart.warehouse.dimensions import (
    UNKNOWN_EMPLOYEE_ID,
    build_employee_members,
    with_unknown_member,
)


def rank_employees(priced_lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank employees by yearly sales within each job category. Unmatched employee IDs map to the unknown member."""
    attributes = ["category", "gender", "age_band", "tenure_years"]
    members = with_unknown_member(
        employees.select("employee_id", *attributes), employee_id=UNKNOWN_EMPLOYEE_ID
    )
    # Pre-aggregating by invoice is cheap and greatly reduces the input to the two distinct counts.
    sales = (
        dated(priced_lines)
        .groupBy(
            "billing_id", "customer_id", "employee_id", year("sold_at").alias("year")
        )
        .agg(F.sum("gross_amount").alias("gross_amount"))
        .withColumn("employee_id", col("employee_id").cast("string"))
    )
    yearly_sales = (
        join_aggregate(
            sales,
            employees.selectExpr("employee_id", "employee_id as listed_id"),
            ["employee_id"],
            "left",
        )
        .groupBy(
            "year", coalesce("listed_id", lit(UNKNOWN_EMPLOYEE_ID)).alias("employee_id")
        )
        .agg(
            count_distinct("billing_id").alias("invoice_count"),
            count_distinct("customer_id").alias("customer_count"),
            to_amount(sum_or_zero("gross_amount")).alias("gross_amount"),
        )
    )
    rank_window = Window.partitionBy("year", "category").orderBy(desc("gross_amount"))
    return (
        yearly_sales.join(members, "employee_id")
        .select(
            "year",
            "employee_id",
            *attributes,
            "invoice_count",
            "customer_count",
            "gross_amount",
        )
        .withColumn("category_rank", rank().over(rank_window))
    )


def employee_performance(
    spark: SparkSession, staging_dir: str, as_of: date = LAST_TRADING_DAY
) -> DataFrame:
    """Report employees ranked by yearly sales within their job category, with gender, age band and tenure."""
    staging = read_staging(spark, staging_dir)
    return rank_employees(
        get_staged_priced_lines(staging).rows(),
        build_employee_members(staging["employees"], as_of).members,
    )
