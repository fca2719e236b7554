"""Test easily missed edge cases in report logic against hand-calculated results. All personal data is synthetic."""

from __future__ import annotations

from datetime import date

from starmart.operators.skew import SkewSplit
from starmart.plans.stock import parse_movements_lenient
from starmart.quality.duplicates import cluster_identities, find_similar_pairs
from starmart.quality.outliers import find_outlier_issues
from starmart.quality.reconciliation import reconcile_row_counts
from starmart.reports.customers import assign_abc_classes, compute_rfm_scores
from starmart.reports.discounts import allocate_discounts
from starmart.reports.products import compute_monthly_growth, compute_trailing_demand
from starmart.reports.revenue import build_calendar_rollup
from tests.support import assert_rows, create_df

LINES_SCHEMA = "billing_id bigint, customer_id bigint, product_id bigint, sold_at timestamp_ntz, quantity bigint"
PRICED_LINES_SCHEMA = f"{LINES_SCHEMA}, gross_amount decimal(18,2)"


def test_rollup_recomputes_distinct_counts_at_each_level(spark):
    rows = "1,7,1,2009-03-31,1,2\n1,7,2,2009-04-01,1,2\n2,,1,2009-04-02,,\n3,7,1,2010-04-01,1,2"
    lines = create_df(spark, PRICED_LINES_SCHEMA, rows)
    rollup = build_calendar_rollup(lines).filter(
        "level in ('semester', 'all') or level = 'quarter' and year = 2009"
    )
    assert_rows(
        rollup.drop("month"),
        """
        quarter,2009,1,1,1,1,1,1,2
        quarter,2009,1,2,2,2,1,1,2
        semester,2009,1,,3,2,1,2,4
        semester,2010,1,,1,1,1,1,2
        all,,,,4,3,1,3,6
        """,
    )


def test_discount_allocation_uses_largest_remainder_for_regular_and_hot_keys(spark):
    schema = (
        "billing_id int, customer_id int, employee_id int, product_id int, sold_at timestamp_ntz, "
        "gross_amount decimal(18,2), discount_pct decimal(5,2), invoice_discount decimal(18,2)"
    )
    amounts = {1: "0.15", 2: "0.15", 3: "0.18", 4: "-0.11"}
    lines = create_df(
        spark,
        schema,
        [
            (1, 1, 1, product_id, "2009-01-01", gross, 10, "0.04")
            for product_id, gross in amounts.items()
        ],
    )
    for split in (SkewSplit(lines), SkewSplit(lines.limit(0), lines)):
        assert_rows(
            allocate_discounts(split).select("product_id", "line_discount"),
            "1,0.02\n2,0.01\n3,0.02\n4,-0.01",
        )


def test_monthly_growth_is_null_when_comparison_month_is_missing(spark):
    lines = create_df(
        spark,
        PRICED_LINES_SCHEMA,
        "1,1,1,2009-01-05,1,10\n2,1,1,2009-03-05,1,20\n3,1,1,2010-03-05,1,30",
    )
    assert_rows(
        compute_monthly_growth(lines),
        "1,2009-01-01,10,10,,,\n1,2009-03-01,20,30,,,\n1,2010-03-01,30,30,,20,0.5",
    )


def test_trailing_window_excludes_customer_after_28_days(spark):
    lines = create_df(
        spark,
        LINES_SCHEMA,
        "1,7,1,2009-01-01,1\n2,8,1,2009-01-22,2\n3,8,1,2009-01-28,4\n4,,1,2009-01-29,8",
    )
    assert_rows(
        compute_trailing_demand(lines),
        "1,2009-01-01,1,1,1,1\n1,2009-01-22,2,2,3,2\n1,2009-01-28,4,6,7,2\n1,2009-01-29,8,12,14,1",
    )


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_customers(strained):
    revenues = {1: 80, 2: 10, 3: 5, 4: 5, 5: 0, None: 50}
    rows = [
        (1, customer_id, 1, "2009-01-01", 1, revenue)
        for customer_id, revenue in revenues.items()
    ]
    lines = create_df(strained, PRICED_LINES_SCHEMA, rows)
    assert_rows(
        assign_abc_classes(lines), "1,80,1,80,A\n2,10,2,90,B\n3,5,3,95,B\n4,5,4,100,C"
    )


def test_tied_customers_get_equal_rfm_scores(strained):
    rows = "1,2009-01-10 23:00:00,5\n2,2009-01-09,5\n3,2009-01-08,5\n4,2009-01-07,\n4,2009-01-01,-1\n4,2009-01-11,99"
    invoices = create_df(
        strained,
        "customer_id bigint, sold_at timestamp_ntz, invoice_net decimal(18,2)",
        rows,
    )
    assert_rows(
        compute_rfm_scores(invoices, date(2009, 1, 10)),
        "1,0,1,5,4,1,2\n2,1,1,5,3,1,2\n3,2,1,5,2,1,2\n4,3,2,-1,1,4,1",
    )


def test_stock_issue_at_iqr_threshold_is_not_an_outlier(spark):
    stock = create_df(
        spark,
        "stock",
        [(1, None, -units) for units in (1, 2, 2, 2, 3, 3, 3, 3, 3, 5, 6, 6)],
    )
    assert_rows(
        find_outlier_issues(parse_movements_lenient(stock), factor=2),
        "1,,6,2,3\n1,,6,2,3",
    )


def test_reconciliation_assigns_one_outcome_per_source_row(spark):
    reconciliation = reconcile_row_counts(
        create_df(spark, "billing_history", "1,,,,,,1\n2,1,,,,,2\n3,1,,,,5,"),
        create_df(spark, "billing", "1,,,,,\n2,,,,,\n2,,,,,\n,,,,,"),
        create_df(spark, "billing_detail", "1,5,1\n2,5,2\n3,5,4\n,5,8"),
    )
    assert_rows(
        reconciliation,
        """
        history,no_invoice_id,1,1,0
        history,no_product,1,2,0
        history,kept,1,0,0
        current,kept,1,1,1
        current,repeated_header,1,2,4
        current,no_header,1,4,0
        current,no_invoice_id,1,8,0
        """,
    )


def test_fuzzy_name_match_requires_same_birth_date_and_postal_code(spark):
    rows = """
        9,Ana Test,1980-01-01,,,01001
        10,ANA  TEST,1980-01-01 08:00:00,,," 01001"
        11,Aná Tes,1980-01-01,,,01001
        12,Anna Tests I,1980-01-01,,,01001
        13,Ana Test,1980-01-02,,,01001
        14,Ana Test,1980-01-01,,,
    """
    assert_rows(
        find_similar_pairs(create_df(spark, "customers_retail", rows)),
        "10,9,0\n10,11,2\n11,9,2",
    )


def test_identity_clustering_is_transitive_across_rows_with_same_id(spark):
    rows = """
        4,Ana Test,1980-01-01,,,
        3,ana test,1980-01-01,,,01001
        2,Ana Test,,,,01001
        2,Ana Sample,,,,02002
        10,Ana Sample,,,,02002
        5,Ana Test,,,,
        6,Ana Test,,,,
    """
    clusters = cluster_identities(create_df(spark, "customers_retail", rows))
    assert_rows(clusters, "4,10,4\n3,10,4\n2,10,4\n10,10,4\n5,5,1\n6,6,1")
