"""Validate sketches against exact counts and models against holdout data."""

from __future__ import annotations

from datetime import date, timedelta
from math import sin, tau

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, unix_date, when

from starmart.definitions import load_definition
from starmart.models.channel import infer_channels
from starmart.models.churn import score_churn
from starmart.models.demand import fit_elasticities, forecast_year
from starmart.models.recommendations import recommend
from starmart.models.segments import customer_segments, segment_customers
from starmart.models.uplift import estimate_uplift
from starmart.plans.purchases import purchase_days
from starmart.plans.sales_lines import merged_sales_lines
from starmart.quality.outliers import find_heavy_hitters
from starmart.reports.customers import (
    estimate_distinct_customers,
    build_monthly_customer_sketches,
)
from starmart.reports.revenue import approx_invoice_quantiles
from starmart.scratch import materialize
from starmart.sources.staging import read_staging
from tests.support import assert_rows, assert_same_table, create_df, run_sql

NEW_YEAR = date(2011, 1, 1)
MIDYEAR = date(2011, 7, 1)
YEAR_END = date(2011, 12, 31)
PRICED_LINES_SCHEMA = (
    "product_id int, sold_at timestamp_ntz, quantity bigint, unit_price decimal(18,2)"
)


@pytest.fixture(scope="module")
def lines(spark, sample_dir):
    return materialize(merged_sales_lines(spark, sample_dir))


@pytest.fixture(scope="module")
def days(spark, sample_dir):
    return materialize(purchase_days(read_staging(spark, sample_dir)))


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_monthly_sketches_merge_with_overlapping_customers(spark):
    first_ids = {
        date(2009, 1, 1): 0,
        date(2009, 2, 1): 30_000,
        date(2010, 1, 1): 40_000,
    }
    visits_df = create_df(
        spark, "day date, first bigint", [*first_ids.items()] * 2
    ).select(
        "day", explode(sequence("first", col("first") + 59_999)).alias("customer_id")
    )
    estimates = {
        row[:3]: row[3:]
        for row in estimate_distinct_customers(
            build_monthly_customer_sketches(visits_df)
        ).collect()
    }
    exact_counts = {
        **{("month", day.year, day.month): (120_000, 60_000) for day in first_ids},
        ("year", 2009, None): (240_000, 90_000),
        ("year", 2010, None): (120_000, 60_000),
        ("all", None, None): (360_000, 100_000),
    }
    assert estimates == {
        level: (row_count, pytest.approx(distinct_count, rel=0.03))
        for level, (row_count, distinct_count) in exact_counts.items()
    }


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    value_expr = "case when id % 3 = 0 then -1 when id <= 4500 then -2 when id % 300 = 1 then -3 else id end"
    df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        f"{value_expr} as a", "if(id < 10, 5L, null) as b"
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in find_heavy_hitters(df, ["a", "b"], share=0.01).collect()
    }
    assert heavy_hitters == {
        ("a", -1): (pytest.approx(100_000, abs=300), 300_000),
        ("a", -2): (pytest.approx(3_000, abs=300), 300_000),
        ("b", 5): (10, 10),
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_approx_quantiles_are_invoice_totals_within_rank_tolerance(
    request, spark, tables
):
    staging_dir = request.getfixturevalue(tables)
    invoices_pdf = run_sql(load_definition("invoice_totals"), staging_dir).to_pandas()
    invoices_pdf = invoices_pdf.dropna(subset=["sold_at", "invoice_total"])
    channel = invoices_pdf.branch_id.map({1: "Retail", 2: "Wholesale"}).fillna("N/A")
    groups = invoices_pdf.groupby([invoices_pdf.sold_at.dt.year, channel]).invoice_total
    estimates = approx_invoice_quantiles(spark, staging_dir).collect()
    assert len(estimates) == 5 * groups.ngroups
    for year, branch_type, percentile, count, estimate in estimates:
        totals = groups.get_group((year, branch_type))
        tolerance = 0.002 * count + 1
        assert count == len(totals) and (totals == estimate).any()
        assert (
            (totals < estimate).sum() + 1 - tolerance
            <= count * percentile / 100
            <= (totals <= estimate).sum() + tolerance
        )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(lines):
    forecast_df = forecast_year(lines, 2011)
    forecast_pdf = forecast_df.toPandas()
    sales_pdf = lines.toPandas()
    product_ids = sales_pdf[sales_pdf.sold_at.dt.year == 2010].product_id.unique()
    yearly_totals = (
        sales_pdf[sales_pdf.product_id.isin(product_ids)]
        .groupby(sales_pdf.sold_at.dt.year)
        .quantity.sum()
    )
    assert (
        len(forecast_pdf) == 12 * len(product_ids)
        and (forecast_pdf.forecast_quantity >= 0).all()
    )
    assert (
        forecast_pdf.last_year_quantity.sum(),
        forecast_pdf.actual_quantity.sum(),
    ) == (yearly_totals[2010], yearly_totals[2011])

    errors = (
        forecast_pdf[["forecast_quantity", "last_year_quantity"]]
        .sub(forecast_pdf.actual_quantity, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_quantity < 0.9 * errors.last_year_quantity
    no_holdout_df = forecast_year(lines.where("year(sold_at) < 2011"), 2011)
    assert_same_table(
        no_holdout_df.drop("actual_quantity"), forecast_df.drop("actual_quantity")
    )


def test_forecast_recovers_known_seasonality_despite_dirty_rows(spark):
    rows = [
        (1, f"{year}-{month:02}-15", 10, 1)
        for year in (2009, 2010)
        for month in (1, 7, 7, 7)
    ]
    rows += [(1, None, 99, 1), (1, "2011-07-01", None, 1), (3, "2011-01-01", 5, 1)]
    rows += [(2, f"2010-{month:02}-15", -1, 1) for month in (1, 7, 7, 7)]
    forecast_df = forecast_year(create_df(spark, PRICED_LINES_SCHEMA, rows), 2011)
    assert forecast_df.count() == 24
    assert_rows(
        forecast_df.where("forecast_quantity != 0"),
        "1,2011-01-01,0,10,10\n1,2011-07-01,0,30,30",
    )


def test_recovers_known_price_elasticity(spark):
    rows = [(1, None, 400 // price**2, price) for price in (1, 2, 5)] + [
        (2, None, 4, price) for price in (1, 2, 5)
    ]
    elasticities_df = fit_elasticities(
        create_df(
            spark, PRICED_LINES_SCHEMA, rows * 10 + [(1, None, -5, 1), (1, None, 5, 0)]
        )
    )
    assert_rows(elasticities_df, [(1, 30, 3, -2, np.log(400), 1)])


def test_segmentation_converges_to_compact_clusters(spark, sample_dir, days):
    customers_pdf = (
        customer_segments(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    purchase_days = (
        days.select("customer_id", unix_date("day").alias("day"))
        .toPandas()
        .groupby("customer_id")
        .day
    )
    features = np.column_stack(
        [
            purchase_days.count(),
            purchase_days.max() - purchase_days.min(),
            purchase_days.max().max() - purchase_days.max(),
        ]
    )
    assert (
        customers_pdf[["purchase_days", "span_days", "idle_days"]].to_numpy()
        == features
    ).all()

    log_features = np.log1p(features)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = customers_pdf.segment.to_numpy() - 1
    centroids_pdf = pd.DataFrame(scaled_features).groupby(labels).mean()
    assert (
        list(centroids_pdf.index) == [0, 1, 2, 3, 4] and centroids_pdf[0].idxmax() == 0
    )
    squared_distances = (
        (scaled_features[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.25 * (scaled_features**2).sum()
    )


def test_segmentation_recovers_known_clusters(spark):
    profiles = [(40, 10, 0), (12, 2, 900), (5, 300, 5), (2, 1, 30), (1, 1, 2_000)]
    rows = [
        (
            100 * segment + member,
            YEAR_END
            - timedelta(idle_days + member * idle_days // 50 + interval_days * visit),
        )
        for segment, (num_visits, interval_days, idle_days) in enumerate(
            profiles, start=1
        )
        for member in range(8)
        for visit in range(num_visits)
    ]
    segments_df = segment_customers(create_df(spark, "customer_id int, day date", rows))
    assert_rows(
        segments_df.groupBy(expr("segment = customer_id div 100")).count(), "true,40"
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [("", "1,1\n2,1"), ("3,2009-01-01\n3,2009-01-05", "1,2\n2,2\n3,1")],
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, rows, expected
):
    purchases_df = create_df(
        spark, "customer_id int, day date", f"1,2009-01-01\n2,2009-01-01\n{rows}"
    )
    assert_rows(
        segment_customers(purchases_df).select("customer_id", "segment"), expected
    )


def test_churn_scores_beat_recency_baseline_without_leakage(days):
    scores_df = score_churn(days, MIDYEAR, YEAR_END)
    customers_pdf = scores_df.toPandas().set_index("customer_id").sort_index()
    purchases_pdf = days.toPandas()
    recent_days = (
        purchases_pdf[
            purchases_pdf.day.between(MIDYEAR - timedelta(365), MIDYEAR - timedelta(1))
        ]
        .groupby("customer_id")
        .day
    )
    assert customers_pdf.recent_days.to_dict() == recent_days.count().to_dict()
    assert list(customers_pdf.idle_days) == [
        (MIDYEAR - day).days for day in recent_days.max()
    ]
    assert (
        customers_pdf.churned
        != customers_pdf.index.isin(
            purchases_pdf[purchases_pdf.day.between(MIDYEAR, YEAR_END)].customer_id
        )
    ).all()

    churned = customers_pdf.churned
    probability = customers_pdf.churn_probability
    assert area_under_curve(probability, churned) > area_under_curve(
        customers_pdf.idle_days, churned
    )
    assert ((probability - churned) ** 2).mean() < 0.8 * churned.var(ddof=0)
    no_holdout_df = score_churn(days.where(col("day") < MIDYEAR), MIDYEAR, YEAR_END)
    assert_same_table(no_holdout_df.drop("churned"), scores_df.drop("churned"))


def test_predicts_churn_for_one_time_buyers_but_not_repeat_buyers(spark):
    repeat_purchases = [
        (customer, YEAR_END - timedelta(customer + 40 * visit))
        for customer, visit in np.ndindex(20, 20)
    ]
    one_time_purchases = [
        (100 + customer, MIDYEAR - timedelta(1 + 9 * customer))
        for customer in range(60)
    ]
    purchases_df = create_df(
        spark,
        "customer_id int, day date",
        [
            *repeat_purchases,
            *one_time_purchases,
            (0, "1970-01-01"),
            (999, "2012-01-01"),
        ],
    )
    scores_df = score_churn(purchases_df, MIDYEAR, YEAR_END)
    assert_rows(
        scores_df.groupBy("churned", expr("churn_probability > 0.5")).count(),
        "false,false,20\ntrue,true,41",
    )


def test_large_orders_are_classified_as_wholesale(spark):
    rows = [
        (size, "2009-01-01", 1 + (size > 50), size)
        for size in (*range(1, 20), *range(200, 220))
    ]
    rows += [
        (901, None, -1, -300),
        (902, "2008-01-01", -1, None),
        (902, "2009-01-01", 2, 1),
        (903, NEW_YEAR, 1, 500),
    ]
    rows += [(904, None, 1, 5), (905, NEW_YEAR, 3, 5), (906, NEW_YEAR, None, 5)]
    sales_df = create_df(
        spark,
        "billing_id int, sold_at timestamp_ntz, branch_id int, quantity int",
        rows,
    )
    predictions_df = infer_channels(sales_df, NEW_YEAR).drop("wholesale_probability")
    assert_rows(
        predictions_df,
        "901,history,-1,1,300,2\n902,history,-1,2,1,1\n903,holdout,1,1,500,2",
    )


def test_channel_inference_beats_always_retail_baseline_without_leakage(lines):
    predictions_df = infer_channels(lines, NEW_YEAR)
    invoices_pdf = predictions_df.toPandas()
    holdout_pdf = invoices_pdf[invoices_pdf.usage == "holdout"]
    assert (invoices_pdf.usage == "history").sum() == lines.where(
        "branch_id = -1"
    ).select("billing_id").distinct().count()
    baseline_error_rate = (holdout_pdf.branch_id != 1).mean()
    assert (
        holdout_pdf.predicted_branch != holdout_pdf.branch_id
    ).mean() < baseline_error_rate / 3

    is_holdout = (
        F.min("sold_at").over(Window.partitionBy("billing_id")).cast("date") >= NEW_YEAR
    )
    masked_branch_id = when(is_holdout & col("branch_id").isin(1, 2), 1).otherwise(
        col("branch_id")
    )
    masked_predictions_df = infer_channels(
        lines.withColumn("branch_id", masked_branch_id), NEW_YEAR
    )
    assert_same_table(
        masked_predictions_df.drop("branch_id"), predictions_df.drop("branch_id")
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(lines):
    purchases_pdf = lines.where(
        "customer_id is not null and sold_at is not null and quantity > 0"
    ).toPandas()
    is_train = purchases_pdf.sold_at.dt.date < NEW_YEAR
    train_products = purchases_pdf[is_train].groupby("customer_id").product_id.agg(set)
    holdout_products = (
        purchases_pdf[~is_train].groupby("customer_id").product_id.agg(set)
    )
    buyer_counts = (
        purchases_pdf[is_train]
        .groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
    )

    recommendations_df = recommend(lines, NEW_YEAR)
    recommendations_pdf = recommendations_df.toPandas().sort_values("position")
    assert set(recommendations_pdf.customer_id) == set(train_products.index)
    baseline_hits = 0
    for customer, customer_pdf in recommendations_pdf.groupby("customer_id"):
        relevant_products = holdout_products.get(customer, set())
        assert (
            list(customer_pdf.position) == [1, 2, 3, 4, 5]
            and customer_pdf.score.is_monotonic_decreasing
        )
        assert len(set(customer_pdf.product_id) - train_products[customer]) == 5
        assert list(customer_pdf.bought_later) == [
            product in relevant_products for product in customer_pdf.product_id
        ]
        baseline_hits += len(
            relevant_products.intersection(
                buyer_counts.index[~buyer_counts.index.isin(train_products[customer])][
                    :5
                ]
            )
        )
    assert recommendations_pdf.bought_later.sum() > 1.1 * baseline_hits

    no_holdout_df = recommend(
        lines.where("year(sold_at) < 2011").repartition(3), NEW_YEAR
    )
    assert_same_table(
        no_holdout_df.drop("bought_later"), recommendations_df.drop("bought_later")
    )


def test_recommends_only_remaining_unpurchased_product(spark):
    rows = [(1, product, "2010-01-01", 1) for product in range(1, 9)]
    rows += [(2, 9, "2010-01-01", 1), (1, 9, "2011-01-01", 1)]
    sales_df = create_df(
        spark,
        "customer_id int, product_id int, sold_at timestamp_ntz, quantity int",
        rows,
    )
    assert_rows(
        recommend(sales_df, NEW_YEAR).where("customer_id = 1").drop("score"),
        "1,1,9,true",
    )


def test_single_customer_input_yields_no_recommendations(spark):
    sales_df = create_df(
        spark,
        "customer_id int, product_id int, sold_at timestamp_ntz, quantity int",
        "1,1,2010-01-01,1",
    )
    assert_rows(recommend(sales_df, NEW_YEAR), [])


def collect_uplift(spark, lines, discounts, holidays=()):
    priced_df = create_df(spark, PRICED_LINES_SCHEMA, lines).withColumn(
        "gross_amount", expr("quantity * unit_price")
    )
    return estimate_uplift(
        priced_df,
        create_df(spark, "discounts", discounts),
        create_df(spark, "holidays", holidays),
    ).collect()


@pytest.mark.parametrize(
    "stray_days",
    [["1970-01-01"], ["1970-01-01", "2001-05-05", "2031-05-05", "9999-12-31"]],
)
def test_recovers_known_uplift_despite_seasonality_holidays_price_changes_and_outlier_dates(
    spark, stray_days
):
    def make_sale_row(day):
        seasonal_factor = 1 + 0.3 * sin(tau * day.toordinal() / 365.25)
        weekend_factor = 1.4 if day.weekday() > 4 else 1
        holiday_factor = 3 if day.day == 15 else 1
        campaign_factor = 1.2 if (day.year, day.month) == (2009, 6) else 1
        return (
            1,
            day,
            round(
                1_000
                * seasonal_factor
                * weekend_factor
                * holiday_factor
                * campaign_factor
            ),
            3 if day >= date(2010, 3, 1) else 2,
        )

    trading_days = [date(2008, 1, 1) + timedelta(offset) for offset in range(3 * 365)]
    estimates = collect_uplift(
        spark,
        [
            *map(make_sale_row, trading_days),
            *((1, day, 5, 2) for day in stray_days),
            (1, None, 5, 0),
        ],
        "1,2009-06-01,2009-06-30,0,5\n2,2010-03-01,2010-03-31,0,5\n3,2008-01-01,,0,1",
        [(day, None) for day in trading_days if day.day == 15],
    )
    uplift_shares = {row.first_day: row.uplift_share for row in estimates}
    assert uplift_shares == pytest.approx(
        {date(2009, 6, 1): 0.2, date(2010, 3, 1): 0}, abs=0.01
    )


def test_uplift_handles_short_history_and_is_net_of_returns(spark):
    baseline_rows = [(1, date(2009, 1, day), 10, 2) for day in range(1, 11)]
    campaign_rows = [(1, "2009-01-05", 8, 2), (1, "2009-01-06", -3, 2)]
    [row] = collect_uplift(
        spark,
        [*baseline_rows, *campaign_rows, (1, None, 4, 0)],
        "1,2009-01-05,2009-01-06,0,5",
    )
    assert (
        row.revenue,
        row.baseline_revenue,
        row.uplift,
        row.unplaced_revenue,
    ) == pytest.approx((50, 40, 10, 8))


def test_uplift_raises_without_baseline_period(spark):
    with pytest.raises(ValueError, match="no baseline"):
        collect_uplift(spark, [(1, "2009-01-05", 8, 2)], "1,2009-01-01,2009-12-31,0,5")
