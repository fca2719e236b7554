"""Outlier detection for stock issues and heavy-hitter detection for sales keys."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from starmart.operators.ordering import with_running_totals
from starmart.operators.skew import with_group_totals
from starmart.operators.totals import sum_of
from starmart.plans.stock import parse_movements_lenient
from starmart.scratch import materialize
from starmart.sources.staging import read_staging

_SKETCH_GROUPS = 256


def compute_issue_quartiles(issues: DataFrame) -> DataFrame:
    """Compute the exact lower and upper quartiles of ``units`` from each product's frequency distribution."""
    frequencies = issues.groupBy("product_id", "units").count()
    ranked = with_running_totals(
        frequencies, ["product_id"], ["units"], position=sum_of("count")
    )
    ranked = with_group_totals(ranked, ["product_id"], issue_count=sum_of("count"))

    def quartile(n: int) -> Column:
        return F.min(when(col("position") * 4 >= col("issue_count") * n, col("units")))

    return ranked.groupBy("product_id").agg(
        quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile")
    )


def find_outlier_issues(movements: DataFrame, factor: Decimal | int) -> DataFrame:
    """Return stock issues more than ``factor`` interquartile ranges above their product's upper quartile."""
    issues = movements.filter("variation < 0").selectExpr(
        "product_id", "movement_date", "-variation as units"
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    issues_with_quartiles = issues.join(
        materialize(compute_issue_quartiles(issues)), "product_id"
    )
    return issues_with_quartiles.filter(col("units") > q3 + (q3 - q1) * lit(factor))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return all values found in at least ``share`` of a column's non-null rows, and none below ``share / 2``.

    Each task builds one fixed-size frequent-items sketch per column, and only sketches are shuffled. The
    frequency error is below ``share / 10``, so a threshold of ``0.75 * share`` satisfies both bounds.
    All columns must have the same data type.
    """
    top_k = ceil(2 / share)
    max_tracked = ceil(40 / share)
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    sketches = (
        values.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("column_name", "group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked}) as sketch"),
            count("*").alias("row_count"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) as sketch"),
            F.sum("row_count").alias("total_rows"),
        )
    )
    frequent_items = sketches.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {top_k})) as (key_value, row_estimate)",
        "total_rows",
    )
    return frequent_items.filter(
        col("row_estimate") >= col("total_rows") * share * 0.75
    )


def stock_issue_outliers(
    spark: SparkSession, staging_dir: str, factor: Decimal | int = 10
) -> DataFrame:
    """Return stock issues that are unusually large for their product and may be data entry errors."""
    return find_outlier_issues(
        parse_movements_lenient(read_staging(spark, staging_dir)["stock"]), factor
    )


def approx_dominant_keys(
    spark: SparkSession, staging_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent product, customer and employee IDs in the historical sales rows."""
    history = read_staging(spark, staging_dir)["billing_history"]
    return find_heavy_hitters(
        history, ["product_id", "customer_id", "employee_id"], share
    )
