"""Recommend products that are popular among customers with similar preferences."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    log2,
    row_number,
    sequence,
    sort_array,
)

from starmart.functions.dates import as_date
from starmart.functions.numbers import zero_if_null
from starmart.models.fitting import repartition_deterministically, build_kmeans
from starmart.plans.purchases import LAST_YEAR_START
from starmart.plans.sales_lines import dated, merged_sales_lines
from starmart.scratch import materialize

NUM_PREFERENCE_CLUSTERS = 12

# Smoothing prior: pseudo-purchases added to each cluster, distributed by overall product popularity.
_PRIOR_PURCHASES = 500


def _build_purchase_profiles(purchase_history: DataFrame) -> DataFrame:
    """Build a bag of ``products`` per customer, repeating each product by its log-scaled purchase count.

    The catalogue size limits the bag size, even for very frequent buyers.
    """
    product_tokens = array_repeat(
        col("product_id").cast("string"), (1 + 2 * log2("times_bought")).cast("int")
    )
    return purchase_history.groupBy("customer_id").agg(
        sort_array(flatten(collect_list(product_tokens))).alias("products"),
        count("*").alias("owned_count"),
    )


def cluster_by_preference(purchase_history: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster customers by purchase history with k-means and return their ``taste_group`` and ``owned_count``.

    TF-IDF gives more weight to products that few others buy or that the customer buys repeatedly.
    """
    profiles = materialize(_build_purchase_profiles(purchase_history))
    if profiles.isEmpty():
        return profiles.select(
            "customer_id", "owned_count", lit(0).alias("taste_group")
        )

    stages = [
        CountVectorizer(
            inputCol="products",
            outputCol="owns",
            vocabSize=purchase_history.select("product_id").distinct().count(),
        ),
        IDF(inputCol="owns", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        build_kmeans(num_clusters, maxIter=15, predictionCol="taste_group"),
    ]
    model = Pipeline(stages=stages).fit(
        repartition_deterministically(profiles, ["customer_id"])
    )
    return materialize(
        model.transform(profiles).select("customer_id", "owned_count", "taste_group")
    )


def rank_products(
    purchase_history: DataFrame, customer_clusters: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each product's ``score`` and ``rank`` in every cluster, based on its smoothed share of purchases."""
    buyer_counts = materialize(
        purchase_history.join(customer_clusters, "customer_id")
        .groupBy("taste_group", "product_id")
        .count()
    )
    cluster_window = Window.partitionBy("taste_group")
    overall_share = col("all_buyers") / F.sum("all_buyers").over(cluster_window)
    smoothed_count = zero_if_null("count") + overall_share * _PRIOR_PURCHASES
    return (
        buyer_counts.groupBy("product_id")
        .agg(F.sum("count").alias("all_buyers"))
        .withColumn("taste_group", explode(sequence(lit(0), lit(num_clusters - 1))))
        .join(buyer_counts, ["taste_group", "product_id"], "left")
        .withColumn(
            "score",
            smoothed_count
            / (zero_if_null(F.sum("count").over(cluster_window)) + _PRIOR_PURCHASES),
        )
        .withColumn(
            "rank",
            row_number().over(cluster_window.orderBy(desc("score"), "product_id")),
        )
        .select("taste_group", "rank", "product_id", "score")
    )


def recommend(
    lines: DataFrame,
    cutoff: date,
    top_k: int = 5,
    num_clusters: int = NUM_PREFERENCE_CLUSTERS,
) -> DataFrame:
    """Recommend the top-ranked products in each customer's cluster, excluding those they bought before the cutoff.

    For a customer who has bought n products, only the top n + ``top_k`` ranks are candidates, so the cost
    scales with purchases instead of with the cross join of customers and products.
    """
    is_before_cutoff = as_date("sold_at") < lit(cutoff)
    purchases = materialize(
        dated(lines)
        .filter("customer_id is not null and quantity > 0")
        .groupBy("customer_id", "product_id")
        .agg(
            count_if(is_before_cutoff).alias("times_bought"),
            bool_or(~is_before_cutoff).alias("bought_later"),
        )
    )
    purchase_history = purchases.filter("times_bought > 0").drop("bought_later")
    customer_clusters = cluster_by_preference(purchase_history, num_clusters)
    return (
        customer_clusters.withColumn(
            "rank", explode(sequence(lit(1), col("owned_count").cast("int") + top_k))
        )
        .join(
            materialize(
                rank_products(purchase_history, customer_clusters, num_clusters)
            ),
            ["taste_group", "rank"],
        )
        .join(purchases, ["customer_id", "product_id"], "left")
        .filter(zero_if_null("times_bought") == 0)
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("customer_id").orderBy("rank")),
        )
        .filter(col("position") <= top_k)
        .selectExpr(
            "customer_id",
            "position",
            "product_id",
            "score",
            "bought_later is true as bought_later",
        )
    )


def product_recommendations(
    spark: SparkSession, staging_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Recommend five new products per customer and flag those the customer later bought."""
    return recommend(merged_sales_lines(spark, staging_dir), cutoff)
