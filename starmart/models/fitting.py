"""Helpers for using MLlib with column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

_SEED = 7
# Minimal regularization to keep the coefficients finite when the classes are perfectly separable.
_PENALTY = 1e-3
_ROWS_PER_PARTITION = 20_000


def as_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*features).cast("array<double>"))


def repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Repartition and sort by key so that a seeded fit is reproducible regardless of input partitioning."""
    num_partitions = df.count() // _ROWS_PER_PARTITION + 1
    return df.repartition(num_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )


def build_kmeans(num_clusters: int, seed_offset: int = 0, **options: Any) -> KMeans:
    """Build a seeded k-means estimator. Only the row solver handles having fewer points than clusters."""
    return KMeans(
        k=num_clusters, seed=_SEED + seed_offset, solver="row", tol=0.01, **options
    )


def linear_score(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        lit(float(intercept)),
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its probability as a column expression, so scoring is a projection.

    Falls back to the Laplace-smoothed positive rate if the examples do not contain both classes.
    """
    training = examples.select(
        as_vector(features).alias("features"), label.cast("double").alias("label")
    )
    total, positives = training.agg(count("*"), count_if(col("label") == 1)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=_PENALTY, tol=1e-4).fit(training)
    return 1 / (1 + exp(-linear_score(features, model.coefficients, model.intercept)))
