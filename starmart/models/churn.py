"""Churn prediction for recently active customers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from starmart.models.fitting import fit_logistic_regression
from starmart.plans.purchases import LAST_TRADING_DAY, purchase_days
from starmart.scratch import materialize
from starmart.sources.staging import read_staging

LAST_HALF_YEAR_START = LAST_TRADING_DAY.replace(month=7, day=1)
RECENT_DAYS = 365

# Smoothing term added to a customer's active span, so one or two purchases do not inflate the purchase rate.
_PACE_PRIOR_DAYS = 90


def _build_churn_examples(
    purchase_days: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a churn label for each recently active customer at each cutoff."""
    days_before_cutoff = datediff("cutoff", "day")
    return (
        purchase_days.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            count_if(days_before_cutoff.between(1, RECENT_DAYS))
            .cast("int")
            .alias("recent_days"),
            count_if(days_before_cutoff > 0).alias("earlier_days"),
            F.min(when(days_before_cutoff > 0, days_before_cutoff)).alias("idle_days"),
            F.max(days_before_cutoff).alias("days_known"),
            (count_if(days_before_cutoff.between(1 - horizon_days, 0)) == 0).alias(
                "churned"
            ),
        )
        .filter("recent_days > 0")
    )


def score_churn(purchase_days: DataFrame, cutoff: date, last_day: date) -> DataFrame:
    """Predict the probability that each recent customer makes no purchase from ``cutoff`` through ``last_day``.

    The model trains on examples from one horizon earlier, whose labels were fully observed by the cutoff.
    The main feature is the number of purchases a customer has missed, given their historical purchase rate.
    """
    horizon_days = (last_day - cutoff).days + 1
    if horizon_days < 1:
        raise ValueError(f"The last day {last_day} lies before the cutoff {cutoff}")
    examples = materialize(
        _build_churn_examples(
            purchase_days, [cutoff - timedelta(horizon_days), cutoff], horizon_days
        )
    )

    idle_days = col("idle_days")
    purchase_rate = col("earlier_days") / (
        col("days_known") - idle_days + _PACE_PRIOR_DAYS
    )
    features = [
        log1p(idle_days),
        log1p("recent_days"),
        log1p("earlier_days"),
        log(purchase_rate),
        log1p(purchase_rate * idle_days),
    ]
    is_current = col("cutoff") == lit(cutoff)
    probability = fit_logistic_regression(
        examples.filter(~is_current), features, col("churned")
    )
    return examples.filter(is_current).select(
        "customer_id",
        "recent_days",
        "idle_days",
        "churned",
        probability.alias("churn_probability"),
    )


def customer_churn_scores(
    spark: SparkSession,
    staging_dir: str,
    cutoff: date = LAST_HALF_YEAR_START,
    last_day: date = LAST_TRADING_DAY,
) -> DataFrame:
    """Return churn probabilities for customers active in the year before the cutoff, over six months by default."""
    return score_churn(
        purchase_days(read_staging(spark, staging_dir)), cutoff, last_day
    )
