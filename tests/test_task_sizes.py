"""Test that task count scales with sales volume while task size stays bounded and results are unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.definitions import load_definition
from starmart.jobs import JOBS
from starmart.maintenance import invoices
from starmart.maintenance.sales_lines import (
    get_priced_lines_covering_year,
    refresh_year,
)
from starmart.operators.skew import find_hot_keys
from starmart.plans import sales_lines
from starmart.plans.sales_lines import combine_lines, merge_feeds, get_staged_lines
from starmart.session import HOT_KEY_ROWS, TASK_ROWS, session_settings
from starmart.sources.staging import read_staging
from starmart.sources.store import Store
from starmart.sources.systems import TableExport
from starmart.streaming.endpoints import Target, read_file_stream
from starmart.streaming.history import keep_invoice_totals
from tests.samples import EXAMPLE_TABLES
from tests.support import assert_same_table, create_df, run_sql, write_staging

MAX_ROWS_PER_TASK = 30

DEFINITIONS = {
    "check_primary_keys": "key_clashes",
    "consumption_by_customer_age": "consumption_by_customer_age",
    "allocate_invoice_discount": "allocated_discounts",
    "employee_performance": "employee_performance",
    "sales_calendar_rollup": "sales_calendar_rollup",
    "moving_product_demand": "moving_product_demand",
    "invoice_totals": "invoice_totals",
    "discounted_invoices": "discounted_invoices",
    "net_revenue_by_branch": "net_revenue_by_branch",
    "customer_rfm_scores": "customer_rfm_scores",
    "discount_rule_usage": "discount_rule_usage",
    "eligible_discounts": "eligible_discounts",
}


@pytest.fixture(scope="module")
def trade_dir(tmp_path_factory):
    """Stage 60 three-line invoices per source system, 20 of which appear in both."""
    headers = {n: (f"2008-{n % 12 + 1:02d}-01 10:00:00", n % 5, 1) for n in range(100)}
    lines = [
        (n, n % 5 + line_index, n % 7 + line_index)
        for n in headers
        for line_index in range(3)
    ]
    sales = {
        "billing_history": [
            (n, n, *headers[n], product, units) for n, product, units in lines if n < 60
        ],
        "billing": [(n, *headers[n], n % 2 + 1, "East") for n in headers if n >= 40],
        "billing_detail": [line for line in lines if line[0] >= 40],
    }
    return write_staging(
        tmp_path_factory.mktemp("trade"), **{**EXAMPLE_TABLES, **sales}
    )


def max_partition_rows(df):
    return max(
        (count for _, count in df.groupBy(spark_partition_id()).count().collect()),
        default=0,
    )


@pytest.fixture
def task_sizes(spark, monkeypatch):
    """Lower the per-task row limit and record the largest input partition size of each ``combine_lines`` call."""
    sizes = []

    def combine_lines_spy(lines, *args):
        sizes.append(max_partition_rows(lines))
        return combine_lines(lines, *args)

    monkeypatch.setattr(sales_lines, "combine_lines", combine_lines_spy)
    monkeypatch.setattr(invoices, "combine_lines", combine_lines_spy)
    with session_settings(
        spark, {TASK_ROWS.name: str(MAX_ROWS_PER_TASK), HOT_KEY_ROWS.name: "20"}
    ):
        yield sizes


def test_row_estimate_excludes_hot_and_null_keys(spark):
    df = spark.range(300).selectExpr(
        "case id % 3 when 0 then -1 when 1 then id end as key"
    )
    with session_settings(spark, {HOT_KEY_ROWS.name: "20"}):
        hot_keys = find_hot_keys("key", df)
    assert (hot_keys.values, hot_keys.usual_rows) == ((-1,), 100)


@pytest.mark.parametrize("row_count", [20_000, 100_000])
def test_merge_feeds_bounds_partition_size_as_input_grows(spark, row_count):
    history = spark.range(row_count).selectExpr(
        "id div 4 as billing_id",
        "timestamp_ntz'2008-06-01' as sold_at",
        "1L as customer_id",
        "1L as employee_id",
        "id % 4 as product_id",
        "1 as quantity",
    )
    with session_settings(spark, {TASK_ROWS.name: "3000"}):
        lines = merge_feeds(
            history,
            create_df(spark, "billing", []),
            create_df(spark, "billing_detail", []),
        ).rows()
        assert lines.count() == row_count
        assert max_partition_rows(lines) < 4_500


@pytest.mark.parametrize(
    "name",
    ["product_recommendations", "approx_invoice_quantiles", "infer_invoice_branch"],
)
def test_estimates_are_independent_of_task_size(spark, trade_dir, task_sizes, name):
    estimate = JOBS[name](spark, trade_dir).toArrow()
    assert estimate.num_rows and max(task_sizes) <= 2 * MAX_ROWS_PER_TASK
    with session_settings(spark, {TASK_ROWS.name: str(TASK_ROWS.default)}):
        assert_same_table(estimate, JOBS[name](spark, trade_dir))


def test_incremental_sales_merge_bounds_task_size(spark, trade_dir, task_sizes):
    staging = read_staging(spark, trade_dir)
    ledger = Store(spark)
    lines = get_staged_lines(staging).rows()
    pricing_dfs = (staging["prices"], staging["discounts"])
    invoices.initialize_ledger(ledger, lines.filter("product_id % 2 = 0"), *pricing_dfs)
    invoices.merge_sales(
        ledger, lines.filter("product_id % 2 = 1"), *pricing_dfs, "rest"
    )
    assert_same_table(
        invoices.read_stored_invoices(ledger),
        run_sql(load_definition("discounted_invoices"), trade_dir),
    )
    assert max(task_sizes) <= 2 * MAX_ROWS_PER_TASK


def test_year_refresh_bounds_task_size(spark, trade_dir, task_sizes):
    months = refresh_year(
        Store(spark),
        get_priced_lines_covering_year(read_staging(spark, trade_dir), 2008),
        2008,
    )
    assert [row.line_count for row in months.orderBy("month").collect()] == [27] * 4 + [
        24
    ] * 8
    assert max(task_sizes) <= 2 * MAX_ROWS_PER_TASK


def test_subsequent_micro_batch_bounds_task_size(
    spark, trade_dir, task_sizes, tmp_path
):
    staging = read_staging(spark, trade_dir)
    input_dir = str(tmp_path / "inbox")
    target = Target(str(tmp_path / "ledger"))
    staging["billing_history"].repartition(2).write.parquet(input_dir)
    stream = read_file_stream(spark, input_dir, "billing_history", files_per_batch=1)
    keep_invoice_totals(
        stream, staging["prices"], staging["discounts"], target
    ).awaitTermination()
    assert [
        row.line_count
        for row in invoices.read_stored_invoices(
            Store(spark, target.location)
        ).collect()
    ] == [3] * 60
    assert max(task_sizes) <= 2 * MAX_ROWS_PER_TASK
