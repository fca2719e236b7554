"""Infer the sales channel of historical invoices, which were recorded without one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log1p, when

from starmart.functions.dates import as_date
from starmart.functions.numbers import sum_or_zero
from starmart.models.fitting import fit_logistic_regression
from starmart.plans.purchases import LAST_YEAR_START
from starmart.plans.sales_lines import (
    NO_BRANCH,
    RETAIL_BRANCH,
    WHOLESALE_BRANCH,
    merged_sales_lines,
)
from starmart.scratch import materialize


def infer_channels(lines: DataFrame, holdout_from: date) -> DataFrame:
    """Predict the probability that each historical or holdout invoice is wholesale from its line and unit counts.

    The model trains on invoices with a known channel before ``holdout_from``. Later ones form the holdout
    set and keep their true ``branch_id`` in the result for evaluation.
    """
    has_channel = col("branch_id").isin(RETAIL_BRANCH, WHOLESALE_BRANCH)
    is_before_holdout = as_date("sold_at") < lit(holdout_from)
    dataset_split = (
        when(col("branch_id") == NO_BRANCH, "history")
        .when(has_channel & is_before_holdout, "training")
        .when(has_channel & ~is_before_holdout, "holdout")
    )
    invoices = materialize(
        lines.groupBy("billing_id")
        .agg(
            F.min("sold_at").alias("sold_at"),
            F.min("branch_id").alias("branch_id"),
            count("*").alias("line_count"),
            sum_or_zero(F.abs("quantity")).alias("units"),
        )
        .select(
            "billing_id",
            dataset_split.alias("usage"),
            "branch_id",
            "line_count",
            "units",
        )
    )
    probability = fit_logistic_regression(
        invoices.filter("usage = 'training'"),
        [log1p("line_count"), log1p("units")],
        col("branch_id") == WHOLESALE_BRANCH,
    )
    predicted_branch = when(
        col("wholesale_probability") >= 0.5, WHOLESALE_BRANCH
    ).otherwise(RETAIL_BRANCH)
    scored = invoices.filter("usage != 'training'").withColumn(
        "wholesale_probability", probability
    )
    return scored.withColumn("predicted_branch", predicted_branch)


def infer_invoice_branch(
    spark: SparkSession, staging_dir: str, holdout_from: date = LAST_YEAR_START
) -> DataFrame:
    """Predict the sales channel for all historical invoices and a holdout set of recent invoices."""
    return infer_channels(merged_sales_lines(spark, staging_dir), holdout_from)
