"""Test stock balances and inventory reports against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from starmart.plans.stock import processed_stock, running_stock, parse_movements_lenient
from starmart.reports.inventory import (
    forward_fill_balances,
    match_issues_fifo,
    compute_monthly_stock_cover,
    find_stockout_periods,
    compute_month_end_valuation,
)
from tests.samples import EXAMPLE_STOCK
from tests.support import assert_rows, create_df, write_staging


@pytest.fixture
def movements(spark):
    rows = """
        1,no day,4
        1,01/10/2009,6
        1,01/12/2009,-12
        1,01/13/2009,-1
        1,03/02/2009,5
        1,03/02/2009,-0.5
        2,02/27/2009,-3
        3,,7
        x,01/10/2009,9
        4,03/31/2009,
    """
    return parse_movements_lenient(create_df(spark, "stock", rows))


def test_processed_stock_matches_expected_daily_balances(spark, tmp_path):
    processed_stock(spark, write_staging(tmp_path, stock=EXAMPLE_STOCK))
    assert_rows(
        spark.table("processed_stock"),
        """
        2008-12-31,1,5,5
        2009-01-05,1,100,75
        2009-01-07,1,-20,55
        2009-01-05,2,10,20
        2009-01-06,2,,20
        2009-01-08,2,1,21
        """,
    )


def test_running_stock_orders_by_date_then_quantity_with_nulls_first(spark, tmp_path):
    stock = "1,01/05/2009 08:00:00,10\n1,01/05/2009 09:00:00,10\n1,01/05/2009 17:00:00,-3\n1,,\n,01/05/2009,2"
    assert_rows(
        running_stock(spark, write_staging(tmp_path, stock=stock)),
        "1,1,,,\n1,2,2009-01-05,-3,-3\n1,3,2009-01-05,10,7\n1,4,2009-01-05,10,17\n,1,2009-01-05,2,2",
    )


@pytest.mark.parametrize("job", [processed_stock, running_stock])
@pytest.mark.parametrize("row", ["1,13/45/2009 00:00:00,1", "one,01/05/2009,1"])
def test_unparseable_values_fail_stock_jobs(spark, tmp_path, job, row):
    with pytest.raises(PySparkException, match="Unreadable"):
        job(spark, write_staging(tmp_path, stock=EXAMPLE_STOCK + row)).collect()


def test_balances_are_forward_filled_on_days_without_movements(movements):
    assert_rows(
        forward_fill_balances(movements, date(2009, 2, 26), date(2009, 2, 28)),
        """
        1,2009-02-26,0,0,-3
        1,2009-02-27,0,0,-3
        1,2009-02-28,0,0,-3
        2,2009-02-27,0,3,-3
        2,2009-02-28,0,0,-3
        3,2009-02-26,0,0,7
        3,2009-02-27,0,0,7
        3,2009-02-28,0,0,7
        """,
    )


def test_month_end_valuation_uses_latest_effective_price(spark, movements):
    prices = create_df(spark, "prices", "1,2009-01-31 23:59:59,2\n1,2009-03-01,0.33")
    assert_rows(
        compute_month_end_valuation(movements, prices),
        "1,2009-01-31,-3,2,-6\n1,2009-02-28,-3,2,-6\n1,2009-03-31,1.5,0.33,0.50\n2,2009-02-28,-3,,\n2,2009-03-31,-3,,",
    )


def test_stockout_periods_span_date_gaps_up_to_last_movement_date(movements):
    stockouts = find_stockout_periods(movements)
    assert_rows(
        stockouts,
        "1,2009-01-12,2009-03-01,49,-3,false\n2,2009-02-27,2009-03-02,4,-3,true",
    )


def test_days_of_cover(spark, movements):
    lines = create_df(
        spark,
        "product_id bigint, sold_at timestamp_ntz, quantity bigint",
        "1,2009-02-03,2\n1,2009-03-03,3",
    )
    assert_rows(
        compute_monthly_stock_cover(movements, lines).filter("product_id = 1"),
        "1,2009-01-01,0,13,-3,13,\n1,2009-02-01,2,0,-3,-2,0\n1,2009-03-01,3,0.5,1.5,-2.5,15.5",
    )


def test_fifo_matching_handles_backorders(movements):
    assert_rows(
        match_issues_fifo(movements),
        """
        1,2009-01-10,2009-01-12,6,2
        1,2009-03-02,2009-01-12,5,-49
        1,,2009-01-12,1,
        1,,2009-01-13,1,
        1,,2009-03-02,0.5,
        2,,2009-02-27,3,
        """,
    )
