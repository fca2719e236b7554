"""Discount reports: line-level allocation, cost per rule, and invoices just below a discount threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from starmart.functions.numbers import HUNDREDTH, to_amount, percent_of, sum_or_zero
from starmart.functions.text import trim_to_null
from starmart.operators.rows import union_by_name
from starmart.operators.skew import SkewSplit
from starmart.operators.temporal import period_join
from starmart.operators.totals import row_count, sum_of
from starmart.plans.discounts import (
    apply_discounts,
    parse_discount_rules,
    join_matching_rules,
)
from starmart.plans.invoices import get_staged_invoice_totals
from starmart.plans.sales import build_discounted_lines
from starmart.plans.sales_lines import LINE_KEY
from starmart.sources.staging import read_staging


def allocate_discounts(lines: SkewSplit) -> DataFrame:
    """Allocate each invoice's discount to its lines by the largest remainder method, preserving the exact total.

    Each line's share is rounded down to the cent. Leftover cents go to the lines with the largest remainders.
    """
    exact_share = percent_of("gross_amount", "discount_pct")
    floored_share = to_amount(floor(exact_share, lit(2)))

    def compute_shares(df: DataFrame) -> DataFrame:
        return df.filter("gross_amount is not null").select(
            *LINE_KEY,
            "gross_amount",
            "invoice_discount",
            floored_share.alias("share"),
            (exact_share - floored_share).alias("remainder"),
        )

    allocation_order = [
        desc("remainder"),
        *map(asc_nulls_last, ("product_id", "customer_id", "employee_id")),
    ]
    ranked = (
        lines.map(compute_shares)
        .with_running_totals(["billing_id"], allocation_order, turn=row_count())
        .with_totals(["billing_id"], handed_out=sum_of("share"))
        .rows()
    )
    gets_extra_cent = expr("turn <= (invoice_discount - handed_out) * 100")
    line_discount = to_amount(
        col("share") + when(gets_extra_cent, lit(HUNDREDTH)).otherwise(0)
    )
    allocated = ranked.select(
        *LINE_KEY, "gross_amount", line_discount.alias("line_discount")
    )
    return allocated.withColumn(
        "line_net", to_amount(expr("gross_amount - line_discount"))
    )


def summarise_rule_usage(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Summarise the invoices where each discount was eligible and where it was applied. The lowest ID breaks ties."""
    discount_id = trim_to_null("discount_id").alias("discount_id")
    eligible_rules = (
        join_matching_rules(invoices, discounts)
        .groupBy("billing_id", "invoice_total", discount_id)
        .agg(F.max("percentage").alias("percentage"))
    )
    rank_window = Window.partitionBy("billing_id").orderBy(
        desc("percentage"), asc_nulls_last("discount_id")
    )
    is_applied = (row_number().over(rank_window) == 1) & isnotnull("percentage")
    rule_usage = eligible_rules.withColumn(
        "won_total", when(is_applied, col("invoice_total"))
    )
    return (
        union_by_name(rule_usage, discounts.select(discount_id), pad=True)
        .groupBy("discount_id")
        .agg(
            count("billing_id").alias("eligible_count"),
            count("won_total").alias("won_count"),
            to_amount(sum_or_zero("won_total")).alias("gross_revenue"),
            to_amount(
                sum_or_zero(to_amount(percent_of("won_total", "percentage")))
            ).alias("discount_amount"),
        )
    )


def find_near_misses(
    invoices: DataFrame, discounts: DataFrame, within_pct: int
) -> DataFrame:
    """Return discounted invoices at most ``within_pct`` percent short of a higher discount, with the nearest rule."""
    total = col("invoice_total")
    min_total = col("min_total")
    is_near_miss = (min_total * 100 <= total * (100 + within_pct)) & (
        col("percentage") > col("discount_pct")
    )
    nearest_rule = min_by(
        struct("min_total", "percentage"), struct("min_total", -col("percentage"))
    )
    net_at_minimum = to_amount(min_total - percent_of(min_total, "percentage"))
    return (
        period_join(invoices, parse_discount_rules(discounts), "sold_at", is_near_miss)
        .groupBy("billing_id", "invoice_total", "discount_pct", "invoice_net")
        .agg(nearest_rule.alias("rule"))
        .select("*", "rule.*")
        .select(
            "billing_id",
            "invoice_total",
            "discount_pct",
            to_amount(min_total - total).alias("shortfall"),
            col("percentage").alias("better_pct"),
            (net_at_minimum < col("invoice_net")).alias("more_costs_less"),
        )
    )


def allocate_invoice_discount(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Allocate invoice discounts to dated lines so that net revenue can be aggregated by product."""
    return allocate_discounts(build_discounted_lines(read_staging(spark, staging_dir)))


def discount_rule_usage(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report how often each discount rule was eligible and applied, and its total cost."""
    staging = read_staging(spark, staging_dir)
    return summarise_rule_usage(
        get_staged_invoice_totals(staging), staging["discounts"]
    )


def discount_near_misses(
    spark: SparkSession, staging_dir: str, within_pct: int = 10
) -> DataFrame:
    """Report invoices just below a higher discount's threshold, and whether reaching it would lower the net total."""
    staging = read_staging(spark, staging_dir)
    discounts = staging["discounts"]
    return find_near_misses(
        apply_discounts(get_staged_invoice_totals(staging), discounts),
        discounts,
        within_pct,
    )
