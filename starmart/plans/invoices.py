"""Invoice totals, applied discounts and matching discount rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from starmart.functions.numbers import to_amount
from starmart.operators.skew import SkewSplit
from starmart.operators.totals import min_of, sum_of
from starmart.plans.discounts import apply_discounts, join_matching_rules
from starmart.plans.prices import get_staged_priced_lines
from starmart.sources.staging import read_staging
from starmart.sources.store import Tables


def total_invoices(priced_lines: DataFrame) -> DataFrame:
    """Aggregate lines per invoice: line count, gross total, and minimum timestamp, customer id and branch id."""
    return priced_lines.groupBy("billing_id").agg(
        F.min("sold_at").alias("sold_at"),
        F.min("customer_id").alias("customer_id"),
        F.min("branch_id").alias("branch_id"),
        count("*").alias("line_count"),
        to_amount(F.sum("gross_amount")).alias("invoice_total"),
    )


def with_invoice_measures(priced_lines: SkewSplit, discounts: DataFrame) -> SkewSplit:
    """Add the invoice's total, percentage, discount and net amount to each of its lines.

    Totals are computed on the existing partitions, so the lines are read and priced only once.
    """

    def apply_invoice_discounts(lines: DataFrame) -> DataFrame:
        with_total = lines.withColumn("invoice_total", to_amount("invoice_total"))
        return apply_discounts(with_total, discounts, at="invoiced_at").drop(
            "invoiced_at"
        )

    aggregates = {
        "invoice_total": sum_of("gross_amount"),
        "invoiced_at": min_of("sold_at"),
    }
    return priced_lines.with_totals(["billing_id"], **aggregates).map(
        apply_invoice_discounts
    )


def explain_discounts(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Return one row per invoice and matching rule, or one unmatched row if no rule applies."""
    max_percentage = F.max("percentage").over(Window.partitionBy("billing_id"))
    return join_matching_rules(invoices, discounts, "left").select(
        "billing_id",
        "sold_at",
        "invoice_total",
        "discount_id",
        "percentage",
        isnotnull("valid_from").alias("matched"),
        coalesce(col("percentage") == max_percentage, lit(False)).alias("is_best"),
    )


def get_staged_invoice_totals(staging: Tables) -> DataFrame:
    return get_staged_priced_lines(staging).map(total_invoices).rows()


def invoice_totals(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return every invoice with its gross total, before any discount."""
    return get_staged_invoice_totals(read_staging(spark, staging_dir))


def discounted_invoices(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return every invoice with its total, the best discount it qualifies for and its net amount."""
    staging = read_staging(spark, staging_dir)
    return apply_discounts(get_staged_invoice_totals(staging), staging["discounts"])


def eligible_discounts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return all rules that each invoice qualifies for, flagging those with the highest percentage."""
    staging = read_staging(spark, staging_dir)
    return explain_discounts(get_staged_invoice_totals(staging), staging["discounts"])
