"""Market basket analysis. A basket is the set of products on one invoice, in either source system."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from starmart.functions.numbers import safe_divide
from starmart.operators.baskets import Baskets
from starmart.operators.rows import union_by_name
from starmart.scratch import materialize
from starmart.sources.staging import read_staging
from starmart.sources.store import Tables


def build_invoice_baskets(staging: Tables) -> Baskets:
    feeds = (
        staging[name].select("billing_id", "product_id")
        for name in ("billing_history", "billing_detail")
    )
    return Baskets.of(union_by_name(*feeds), "billing_id", "product_id")


def compute_pair_affinity(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least ``min_baskets`` baskets."""
    item_counts = materialize(baskets.item_counts())
    pair_count = col("pair_count").cast("double")
    return (
        baskets.frequent_pairs(min_baskets)
        .toDF("product_a", "product_b", "pair_count")
        .join(item_counts.toDF("product_a", "count_a"), "product_a")
        .join(item_counts.toDF("product_b", "count_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_count",
            "count_a",
            "count_b",
            safe_divide(pair_count, "count_a").alias("confidence_ab"),
            safe_divide(pair_count, "count_b").alias("confidence_ba"),
            safe_divide(
                pair_count * baskets.count,
                col("count_a").cast("double") * col("count_b"),
            ).alias("lift"),
        )
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, min_share: float
) -> DataFrame:
    """Return itemsets that occur in at least ``min_baskets`` baskets and have support of at least ``min_share``."""
    min_count = max(min_baskets, ceil(Fraction(str(min_share)) * baskets.count))
    return baskets.frequent_sets(min_count).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("product_ids"),
        size("itemset").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", lit(baskets.count)).alias("support"),
    )


def product_pair_affinity(
    spark: SparkSession, staging_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Report association metrics for pairs of products bought together."""
    return compute_pair_affinity(
        build_invoice_baskets(read_staging(spark, staging_dir)), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession,
    staging_dir: str,
    min_baskets: int = 10,
    min_share: float = 0.002,
) -> DataFrame:
    """Return all product sets, of any size, that frequently appear on the same invoice."""
    return find_frequent_itemsets(
        build_invoice_baskets(read_staging(spark, staging_dir)), min_baskets, min_share
    )
