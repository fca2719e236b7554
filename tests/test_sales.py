"""Test the sales pipeline against hand-calculated results and check its physical plan."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.plans.invoices import discounted_invoices, eligible_discounts
from starmart.plans.prices import latest_price, price_validity_ranges
from starmart.plans.sales import (
    process_sales,
    processed_sales,
    select_sales_columns,
    build_discounted_lines,
    with_distinct_litres,
)
from starmart.plans.sales_lines import merge_feeds
from starmart.session import session_settings
from starmart.sources.staging import read_staging
from tests.samples import EXAMPLE_SALES
from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    get_physical_plan,
    write_staging,
)

EXPECTED_LINES = {
    "repeats and an undated twin add up": "2008-06-01,100,1,536871149,1,-1,N/A,6,6.00,60.00,60.00,0,0,60.00",
    "both systems add up, east before N/A": "2008-12-31,101,2,1,2,-1,east,10,3.30,25.00,25.00,0,0,25.00",
    "N/A sorts before West": "2008-12-31,102,2,1,2,-1,N/A,2,0.66,5.00,5.00,0,0,5.00",
    "a price holds from its first second": "2009-02-01,200,1,1,1,1,Central,20,20.00,240.00,250.00,10,25.00,225.00",
    "invoice values repeat on each line": "2009-02-01,200,1,1,2,1,Central,4,1.32,10.00,250.00,10,25.00,225.00",
    "a total equal to the minimum qualifies": "2009-02-01,201,1,1,1,1,South,10,10.00,100.00,100.00,5,5.00,95.00",
    "a rule ends at midnight of its last day": "2009-03-31,202,2,1,1,2,East,10,10.00,120.00,120.00,0,0,120.00",
    "discount and net round separately": "2009-03-31,203,2,1,5,2,East,5,2.50,100.10,100.10,5,5.01,95.10",
    "an unreadable price has no fallback": "2009-05-05,204,1,1,3,1,West,3,2.01,0,2.00,0,0,2.00",
    "a future price does not count": "2009-05-05,204,1,1,4,1,West,1,2.00,0,2.00,0,0,2.00",
    "the higher of two prices wins": "2009-05-05,204,1,1,6,1,West,2,0,2.00,2.00,0,0,2.00",
    "an unlisted product has no litres": "2009-05-05,204,1,1,7,1,West,1,0,0,2.00,0,0,2.00",
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("worked"), **EXAMPLE_SALES)


def test_processed_sales_match_expected_lines(either_session, worked):
    expected = "\n".join(EXPECTED_LINES.values())
    assert_rows(processed_sales(either_session, worked), expected)
    assert_rows(either_session.table("processed_sales"), expected)


def test_invoice_with_null_date_is_retained_without_discount(spark, worked):
    assert_rows(
        discounted_invoices(spark, worked).filter("billing_id = 103"),
        "103,,1,-1,1,0,0,0,0",
    )


def test_eligible_discounts_flag_the_applied_rule(spark, worked):
    discounts = (
        eligible_discounts(spark, worked)
        .filter("billing_id in (200, 202, 204)")
        .drop("sold_at")
    )
    assert_rows(
        discounts,
        """
        200,250.00,1,5.00,true,false
        200,250.00,2,10.00,true,true
        202,120.00,,,false,false
        204,2.00,4,,true,false
        """,
    )


def test_latest_price_as_of_timestamp(either_session, worked):
    prices = latest_price(either_session, worked, datetime(2009, 2, 1, 12)).drop(
        "valid_from"
    )
    assert_rows(prices, "1,12.00\n2,2.50\n3,\n5,20.02\n6,1.00")


def test_unparseable_price_closes_previous_validity_range(spark, worked):
    ranges = price_validity_ranges(spark, worked).filter("product_id = 3")
    assert_rows(ranges, "3,2008-01-01,2009-01-01,4.00,\n3,2009-01-01,,,4.00")


def test_duplicate_product_code_fans_out_sales_lines(spark, tmp_path):
    history = "1,1,2008-06-01,1,1,1,2\n2,2,2008-06-01,1,1,1,0\n3,3,2008-06-01,1,1,1,"
    products = "1,Cola,1 Liter\n01,Cola,1 Liter\n1,Cola,2 Liter"
    staging = read_staging(
        spark, write_staging(tmp_path, billing_history=history, products=products)
    )
    sales = process_sales(staging)
    assert_rows(
        sales.select("billing_id", "litres"),
        [(1, 2), (1, 2), (1, 4), *[(2, 0), (3, None)] * 3],
    )
    deduplicated = with_distinct_litres(
        build_discounted_lines(staging).rows(), staging["products"]
    )
    assert_same_table(select_sales_columns(deduplicated), sales.distinct())


@pytest.mark.parametrize(
    "sales", [EXAMPLE_SALES, {}], ids=["with sales", "without sales"]
)
def test_unparseable_product_code_fails_job(spark, tmp_path, sales):
    staging_dir = write_staging(
        tmp_path, **{**sales, "products": "1,Cola,1 Liter\nP2,Soda,1 Liter"}
    )
    with pytest.raises(Exception, match="Unreadable product_code: 'P2'"):
        processed_sales(spark, staging_dir).collect()


def test_duplicate_headers_and_lines_multiply_quantity_without_join_explosion(spark):
    base_df = spark.range(300_000)
    headers = base_df.selectExpr(
        "1L as billing_id",
        "timestamp_ntz'2009-01-01' as sold_at",
        "2L as customer_id",
        "3L as employee_id",
        "1 as branch_id",
        "'East' as region",
    )
    details = base_df.selectExpr(
        "1L as billing_id", "4L as product_id", "1 as quantity"
    )
    merged = merge_feeds(create_df(spark, "billing_history", []), headers, details)
    assert_rows(merged.rows(), "1,2,3,4,2009-01-01,90000000000,1,East")


def test_skewed_invoice_is_distributed_across_partitions(spark, worked):
    history = spark.range(60_000).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id) as billing_id",
        "timestamp_ntz'2008-06-01' as sold_at",
        "id * 7 as customer_id",
        "1L as employee_id",
        "1L as product_id",
        "1 as quantity",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sales = process_sales(
            {**read_staging(spark, worked), "billing_history": history}
        )
        skewed_lines = sales.withColumn("task", spark_partition_id()).filter(
            "billing_id = -1"
        )
        partition_counts = (
            skewed_lines.groupBy("task", "invoice_total").count().collect()
        )
    assert {row.invoice_total for row in partition_counts} == {200_000}
    assert max(row["count"] for row in partition_counts) < 20_000 / 4


def test_sales_plan_shuffles_rows_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir
):
    plan = get_physical_plan(processed_sales(spark, sample_dir))
    sales_shuffles = re.findall(
        r"Exchange hashpartitioning\([^)]*(?:billing_id|sold_at|customer_id)", plan
    )
    assert (
        len(sales_shuffles) == 2
    ), "one for the lines of both systems and one for the headers"
    assert len(re.findall(r"FileScan parquet \[billing_id", plan)) == 3
    assert "PushedFilters: [IsNotNull(billing_id), IsNotNull(product_id)]" in plan
    assert "SinglePartition" not in plan
