"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over transformed text statistics. Spark aggregates the
moments of all labelled documents, the two small covariance matrices are regularised and factorised once, and
scoring is a native Spark expression with the factors inlined as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, avg, col, exp, lit, log1p, sqrt

from starmart.llm.corpus import (
    is_label_held_out,
    read_table,
    read_training_labels,
    clean_labels,
)
from starmart.llm.text_statistics import RATIOS, compute_text_statistics
from starmart.operators.lookups import join_aggregate
from starmart.scratch import materialize

QUALITY_THRESHOLD = 0.3
POOLING = 0.1
SHRINKAGE = 0.1

# Minimum feature variance, to handle features that are constant in the training data.
_VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: Sequence[Column]) -> Column:
        """Return the log density, up to a constant that depends only on the number of features."""
        centred = [
            feature - mean for feature, mean in zip(features, self.mean.tolist())
        ]
        whitened = [
            sum(value * weight for value, weight in zip(centred[: row + 1], weights))
            for row, weights in enumerate(np.linalg.inv(self.cholesky).tolist())
        ]
        squared_mahalanobis = sum(F.pow(value, 2) for value in whitened)
        return -squared_mahalanobis / 2 - float(np.log(self.cholesky.diagonal()).sum())


@dataclass(frozen=True)
class DiscriminantModel:
    """Prior log-odds of a good document, plus the (bad, good) Gaussians if both classes had training examples."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None = None

    def log_odds(self, features: Sequence[Column]) -> Column:
        if self.classes is None:
            return lit(self.prior_log_odds)
        bad, good = self.classes
        return (
            good.log_density(features) - bad.log_density(features) + self.prior_log_odds
        )


def build_quality_features(statistics: DataFrame) -> DataFrame:
    """Return ``doc_id`` and features transformed towards normality: arcsine-sqrt for proportions, else log1p."""
    features = [
        (asin(sqrt(name)) if name.endswith("share") else log1p(name)).alias(name)
        for name in ("n_words", *RATIOS)
    ]
    return statistics.select("doc_id", *features)


def fit_discriminant(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> DiscriminantModel:
    """Fit the model on the rows from ``compute_text_statistics`` that have a ``label`` (1 means good).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the pooled diagonal
    by ``shrinkage``, which keeps it invertible at any sample size. Null and conflicting labels are ignored.
    If either class has no examples, every document is scored with the smoothed prior.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling must lie in [0, 1] and shrinkage in (0, 1]")
    examples = join_aggregate(
        build_quality_features(statistics), clean_labels(labels), ["doc_id"]
    )
    counts, gaussians = _compute_class_moments(examples)
    prior_log_odds = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    if len(gaussians) < 2:
        return DiscriminantModel(prior_log_odds)

    pooled = sum(
        counts[label] * gaussian.covariance for label, gaussian in gaussians.items()
    ) / sum(counts.values())
    diagonal = np.diag(np.maximum(pooled.diagonal(), _VARIANCE_FLOOR))

    def regularize(gaussian: Gaussian) -> Gaussian:
        blended = (1 - pooling) * gaussian.covariance + pooling * pooled
        return Gaussian(gaussian.mean, (1 - shrinkage) * blended + shrinkage * diagonal)

    return DiscriminantModel(
        prior_log_odds, (regularize(gaussians[0]), regularize(gaussians[1]))
    )


def score_quality(statistics: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Return each row's ``doc_id``, its ``log_odds`` of being good, and the equivalent probability as ``score``.

    Null and empty texts are scored normally, using all-zero statistics. Rows are scored independently, so
    duplicate rows and null ids pass through, and empty input gives an empty result.
    """
    features = build_quality_features(statistics)
    log_odds = model.log_odds([col(name) for name in features.columns[1:]])
    scored = features.select("doc_id", log_odds.alias("log_odds"))
    return scored.withColumn("score", 1 / (1 + exp(-col("log_odds"))))


def _compute_class_moments(
    examples: DataFrame,
) -> tuple[dict[int, int], dict[int, Gaussian]]:
    feature_cols = examples.drop("doc_id", "label").columns
    tril_idx = np.tril_indices(len(feature_cols))
    moments = examples.groupBy("label").agg(
        F.count("*"),
        array(*(avg(name) for name in feature_cols)),
        array(
            *(
                avg(col(feature_cols[i]) * col(feature_cols[j]))
                for i, j in zip(*tril_idx)
            )
        ),
    )
    counts, gaussians = {}, {}
    for label, count, mean, products in moments.collect():
        second_moment = np.zeros((len(feature_cols), len(feature_cols)))
        second_moment[tril_idx] = second_moment.T[tril_idx] = products
        counts[label], gaussians[label] = count, Gaussian(
            np.array(mean), second_moment - np.outer(mean, mean)
        )
    return counts, gaussians


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being good, and flag whether its label was held out from training."""
    statistics = materialize(
        compute_text_statistics(read_table(spark, corpus_dir, "documents"))
    )
    scored = score_quality(
        statistics,
        fit_discriminant(
            statistics, read_training_labels(spark, corpus_dir, "quality")
        ),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_label_held_out().alias("held_out"), "score", predicted, "log_odds"
    )
