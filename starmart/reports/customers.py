"""Customer segmentation, retention and consumption reports. Global rankings are range-partitioned for parallelism."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    month,
    trunc,
    when,
    year,
)

from starmart.functions.dates import age_band, completed_years, as_date, month_index
from starmart.functions.numbers import to_amount, safe_divide, sum_or_zero
from starmart.functions.text import NOT_AVAILABLE
from starmart.operators.ordering import with_running_totals
from starmart.operators.totals import row_count, sum_of
from starmart.plans.invoices import discounted_invoices
from starmart.plans.prices import priced_sales_lines
from starmart.plans.purchases import LAST_TRADING_DAY, get_customer_visits
from starmart.plans.sales_lines import dated
from starmart.scratch import materialize
from starmart.sources.staging import read_staging
from starmart.sources.store import Store, Tables
from starmart.warehouse.jobs import read_or_build_star
from starmart.warehouse.model import FACT_SALES, YEAR_COLUMN
from starmart.warehouse.star import with_attributes

# A customer qualifies for a class if higher-ranked customers account for less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
NUM_SCORE_BUCKETS = 5

# Sketches have 2 ** 14 registers: at most 16 KiB a month, and a standard error of 0.8%.
_HLL_PRECISION = 14


def assign_abc_classes(priced_lines: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, highest first, and assign ABC classes by preceding cumulative share."""
    revenue = (
        dated(priced_lines)
        .filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(to_amount(F.sum("gross_amount")).alias("gross_amount"))
        .filter("gross_amount > 0")
    )
    ranked = with_running_totals(
        revenue,
        [],
        [desc("gross_amount"), "customer_id"],
        position=row_count(),
        cumulative=sum_of("gross_amount"),
    ).select(
        "customer_id",
        "gross_amount",
        "position",
        to_amount("cumulative").alias("cumulative_amount"),
    )

    total = ranked.agg(F.sum("gross_amount")).scalar()
    preceding_x100 = expr("(cumulative_amount - gross_amount) * 100")
    abc_class = (
        when(preceding_x100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_x100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def with_rank_scores(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Add a score from 1 to 5 for each metric, based on the fraction of rows with a strictly lower value.

    Only the minimum metric value of each score is collected to the driver. Comparing rows with these few
    thresholds avoids a skewed join on metric values that most rows share.
    """
    total_rows = df.count()
    unpivoted = df.withColumns(dict(metrics)).unpivot(
        [], list(metrics), "score", "merit"
    )
    value_counts = unpivoted.groupBy("score", "merit").count()
    thresholds = (
        with_running_totals(value_counts, ["score"], ["merit"], through=sum_of("count"))
        .groupBy(
            "score",
            expr(
                f"1 + {NUM_SCORE_BUCKETS} * (through - count) div {max(total_rows, 1)} as points"
            ),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            when(metrics[name] >= min_value, score)
            for metric, score, min_value in thresholds
            if metric == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return df.withColumns({name: compute_score(name) for name in metrics})


def compute_rfm_scores(invoices: DataFrame, as_of: date) -> DataFrame:
    """Compute and score each customer's recency, frequency and net spend through ``as_of``."""
    sale_date = as_date("sold_at")
    customers = (
        invoices.filter(isnotnull("customer_id") & (sale_date <= lit(as_of)))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max(sale_date)).alias("recency_days"),
            count("*").alias("frequency"),
            to_amount(sum_or_zero("invoice_net")).alias("monetary"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }
    return with_rank_scores(materialize(customers), metrics)


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by quarter of first purchase."""
    active_quarters = visits.select(
        "customer_id", trunc("day", "quarter").alias("quarter_start")
    ).distinct()
    quarters_since = (
        (month_index("quarter_start") - month_index("cohort_start")) / 3
    ).cast("int")
    return (
        active_quarters.withColumn(
            "cohort_start",
            F.min("quarter_start").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(count("*").alias("active_count"))
        .withColumn(
            "cohort_size",
            F.max("active_count").over(Window.partitionBy("cohort_start")),
        )
        .withColumn("retention", safe_divide("active_count", "cohort_size"))
    )


def consumption_by_age(warehouse: Tables) -> DataFrame:
    """Aggregate litres and revenue by year, customer type, drink category and age band on the sale date."""
    sales = with_attributes(
        warehouse["fact_sales"],
        warehouse,
        dim_customer=["customer_type", "birth_date"],
        dim_date=["calendar_date"],
        dim_product=["category"],
    ).withColumn("age", completed_years("birth_date", "calendar_date"))
    band = coalesce(age_band("age"), lit(NOT_AVAILABLE))
    return (
        sales.groupBy(YEAR_COLUMN, "customer_type", band.alias("age_band"), "category")
        .agg(
            count_distinct("customer_sk").alias("customer_count"),
            to_amount(F.sum("litres")).alias("litres"),
            to_amount(F.sum("gross_amount")).alias("gross_amount"),
        )
        .withColumn("litres_per_customer", safe_divide("litres", "customer_count"))
    )


def build_monthly_customer_sketches(visits: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of customer IDs for each month."""
    return visits.groupBy(year("day").alias("year"), month("day").alias("month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall by merging the monthly sketches."""
    level = (
        when(isnotnull("month"), "month")
        .when(isnotnull("year"), "year")
        .otherwise("all")
    )
    totals = sketches.rollup("year", "month").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )
    return totals.select(level.alias("level"), "*")


def customer_abc_classes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rank customers by revenue and classify them as A, B or C by cumulative revenue share."""
    return assign_abc_classes(priced_sales_lines(spark, staging_dir))


def customer_rfm_scores(
    spark: SparkSession, staging_dir: str, as_of: date = LAST_TRADING_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and net spend."""
    return compute_rfm_scores(discounted_invoices(spark, staging_dir), as_of)


def customer_cohort_retention(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report customer retention by quarter of first purchase, across the sales system migration."""
    return compute_cohort_retention(
        get_customer_visits(read_staging(spark, staging_dir))
    )


def consumption_by_customer_age(
    spark: SparkSession, staging_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report litres bought per drink category, by customer type and age at the time of sale."""
    return consumption_by_age(
        read_or_build_star(spark, staging_dir, warehouse_dir, FACT_SALES)
    )


def approx_distinct_customers(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches to the ``customer_sketches`` table and estimate distinct active customers from it."""
    sketches = build_monthly_customer_sketches(
        get_customer_visits(read_staging(spark, staging_dir))
    )
    return estimate_distinct_customers(
        Store(spark, store_dir).replace("customer_sketches", sketches)
    )
