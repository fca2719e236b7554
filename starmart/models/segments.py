"""Customer segmentation by purchase frequency, active span and recency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from starmart.models.fitting import (
    as_vector,
    repartition_deterministically,
    build_kmeans,
)
from starmart.plans.purchases import purchase_days
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.staging import read_staging

_FEATURE_COLUMNS = ("purchase_days", "span_days", "idle_days")
_KMEANS_RUNS = 3


def compute_purchase_features(purchase_days: DataFrame) -> DataFrame:
    """Compute each customer's purchase day count, days from first to last purchase, and days since the last."""
    customers = materialize(
        purchase_days.groupBy("customer_id").agg(
            count("*").cast("int").alias("purchase_days"),
            datediff(F.max("day"), F.min("day")).alias("span_days"),
            F.max("day").alias("last_day"),
        )
    )
    as_of_date = customers.agg(F.max("last_day")).scalar()
    return customers.withColumn("idle_days", datediff(as_of_date, "last_day")).drop(
        "last_day"
    )


def segment_customers(purchase_days: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each customer a ``segment`` using k-means on log-transformed, standardized purchase features.

    Segment 1 has the highest purchase frequency. The lowest-cost model from several initializations is used.
    """
    customers = compute_purchase_features(purchase_days)
    log_features = [log1p(column) for column in _FEATURE_COLUMNS]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(1))

    distances = array(
        *(
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(scaled_features, centroid)
            )
            for centroid in _fit_centroids(customers, scaled_features, num_segments)
        )
    )
    return customers.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int")
    )


def _fit_centroids(
    customers: DataFrame, features: Sequence[Column], num_segments: int
) -> list[list[float]]:
    """Fit k-means centroids on deduplicated feature vectors, weighted by customer count."""
    weighted_points = materialize(customers.groupBy(*_FEATURE_COLUMNS).count())
    training = repartition_deterministically(
        weighted_points, _FEATURE_COLUMNS
    ).withColumn("features", as_vector(features))

    def fit(seed_offset: int) -> KMeansModel:
        return build_kmeans(
            num_segments, seed_offset, weightCol="count", maxIter=100
        ).fit(training)

    best_model = min(
        run_concurrently(customers.sparkSession, fit, range(_KMEANS_RUNS)),
        key=lambda m: m.summary.trainingCost,
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )


def customer_segments(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each purchasing customer with their purchase features and one of five segments."""
    return segment_customers(purchase_days(read_staging(spark, staging_dir)))
