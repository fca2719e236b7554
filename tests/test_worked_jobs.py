"""Test jobs end to end on small staged datasets with hand-calculated expected values. All people are fictional."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from starmart.jobs import JOBS
from starmart.reports.returns import match_returns_to_purchases
from tests.support import assert_rows, create_df, write_staging

MASTER_TABLES = {
    "products": "1,Diet Cola,330 cm3 can\n2,Cola,1 Liter\n3,Lager Beer,Keg",
    "prices": "1,2008-01-01,2\n2,2008-01-01,10\n3,2008-01-01,1",
    "customers_retail": "1,Ana Test,1980-02-29,,,",
    "customers_wholesale": "2,Bo Sample,,,,",
    "employees": "1,Cy Example,Seller,2001-06-01,1975-12-31,,F",
    "regions": "East,Upland,Alder,01001",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that stages the master data and the given tables, then runs a job.

    ``sales`` holds legacy billing history rows without the row ID: invoice, time, customer, employee, product, units.
    """

    def run_job(job_name, sales="", options=None, **tables):
        history = "\n".join(f"0,{line.strip()}" for line in sales.strip().splitlines())
        staging_dir = write_staging(
            tmp_path, **{**MASTER_TABLES, "billing_history": history, **tables}
        )
        return JOBS[job_name](spark, staging_dir, **(options or {}))

    return run_job


def test_rule_usage_breaks_ties_by_lexicographic_id_and_includes_unused_rules(run):
    rules = """
        9,2009-01-01,2009-12-31,100,5
        " 10 ",2009-01-01,2009-12-31,100,5
        10,2009-01-01,2009-12-31,50,5
        ,2009-01-01,,0,5
        8,2020-01-01,,0,50
    """
    sales = "1,2009-01-10,1,1,2,10\n2,2009-01-10,1,1,2,1\n3,2010-01-01,1,1,2,10"
    assert_rows(
        run("discount_rule_usage", sales, discounts=rules),
        "10,1,1,100,5\n9,1,0,0,0\n,3,2,110,5.5\n8,0,0,0,0",
    )


def test_tied_employees_share_rank_and_unmatched_ids_map_to_unknown_member(run):
    employees = f"{MASTER_TABLES['employees']}\n2,Di Trial,Seller,2011-01-01,,,\n3,Ed Mock,Seller,2011-01-01,,,"
    sales = """
        1,2009-01-01,1,1,2,3
        2,2009-01-01,,1,2,-1
        3,2009-01-01,1,2,2,2
        4,2009-01-01,1,3,2,
        5,2009-01-01,2,99,1,1
        6,2009-01-01,2,,1,1
        7,,1,1,2,50
    """
    assert_rows(
        run("employee_performance", sales, employees=employees),
        """
        2009,1,Seller,F,30-39,10,2,1,20,1
        2009,2,Seller,,,0,1,1,20,1
        2009,3,Seller,,,0,1,1,0,3
        2009,536871149,N/A,N/A,N/A,,2,1,4,1
        """,
    )


def test_cohorts_span_both_source_systems_and_ignore_duplicates(run):
    sales = "1,2008-12-31,1,,,\n1,2008-12-31,1,,,\n2,2008-10-01,2,,,\n3,1970-01-01,3,,,"
    headers = "1,2008-12-31,1,,,\n4,2009-01-01,1,,,\n5,2009-03-31,1,,,\n6,2009-07-01,2,,,\n7,2009-07-01,,,,\n8,,4,,,"
    assert_rows(
        run("customer_cohort_retention", sales, billing=headers),
        "2008-10-01,0,2,2,1\n2008-10-01,1,1,2,0.5\n2008-10-01,3,1,2,0.5\n1970-01-01,0,1,1,1",
    )


def test_top_five_products_break_ties_by_id_and_compute_share_over_all_products(run):
    units = {1: 1, 2: 1, 3: 5, 4: 2, 5: 1, 6: 1}
    sales = (
        "".join(
            f"1,2008-05-01,,,{product},{count}\n" for product, count in units.items()
        )
        + "2,2008-06-01,,,3,-1"
    )
    current_feed = {
        "billing": '3,2009-01-01,1,1,1," east"',
        "billing_detail": "3,1,2\n3,2,-2",
    }
    assert_rows(
        run(
            "top_products_by_region",
            sales,
            prices=[(product, "2008-01-01", 1) for product in units],
            **current_feed,
        ),
        """
        2008,N/A,1,3,4,4,0.4
        2008,N/A,2,4,2,2,0.2
        2008,N/A,3,1,1,1,0.1
        2008,N/A,4,2,1,1,0.1
        2008,N/A,5,5,1,1,0.1
        2009,EAST,1,1,2,2,
        2009,EAST,2,2,-2,-2,
        """,
    )


def test_product_mix_compares_with_same_quarter_of_prior_year(run):
    sales = """
        1,2008-01-01,1,1,1,1
        2,2008-03-31,1,1,2,3
        3,2009-02-01,1,1,1,2
        3,2009-02-01,1,1,2,-2
        4,2009-04-01,1,1,3,5
        4,2009-04-01,1,1,99,5
        5,2011-01-01,1,1,1,1
    """
    assert_rows(
        run("product_mix_trend", sales),
        """
        2008,1,Cola,4,1,1,3,0.25,0.25,,
        2009,1,Cola,0,2,2,-2,,,0.25,0.25
        2009,2,Beer,5,0,0,0,0,0,,
        2011,1,Cola,1,1,1,0,1,1,,
        """,
    )


def test_volume_effect_rounds_half_up_and_price_effect_is_the_residual(run):
    prices = "1,2008-01-01,2\n1,2008-07-01,2.01\n1,2009-01-01,3"
    sales = "1,2008-01-01,,,1,1\n2,2008-07-01,,,1,1\n3,2009-01-01,,,1,3\n4,2009-02-01,,,1,-1\n5,2011-01-01,,,1,1"
    assert_rows(
        run("price_volume_variance", sales, prices=prices),
        "1,2009,3,9,2,4.01,2.01,2.98",
    )


def test_cube_includes_all_grouping_sets_and_treats_na_as_a_value(run):
    current_feed = {
        "billing": "2,2009-01-01,1,1,1,east",
        "billing_detail": "2,1,-10\n2,99,1",
    }
    cube = run("litres_cube", "1,2008-01-01,1,1,2,2", **current_feed)
    assert_rows(
        cube.selectExpr("count(*)", "sum(line_count)", "sum(quantity)"),
        f"30,{16 * 2},{16 * -8}",
    )
    assert_rows(
        cube.filter(
            "year is null and category is null and (region is not null or branch_type is null)"
        ),
        """
        ,,,,2,-8,-1.3,0
        ,N/A,,,1,2,2,20
        ,N/A,N/A,,1,2,2,20
        ,EAST,,,1,-10,-3.3,-20
        ,EAST,Retail,,1,-10,-3.3,-20
        """,
    )


def test_day_type_precedence_is_holiday_then_eve_then_weekend(run):
    holidays = "2009-01-05,A\n2009-01-05,B\n2009-01-06,C\n2010-01-01,D\nsome day,E"
    sales = "1,2009-01-05,,,1,4\n2,2009-01-04,,,1,\n3,2009-12-31 23:59:59,,,1,-1\n4,1970-01-01,,,1,9"
    assert_rows(
        run("holiday_weekend_effect", sales, holidays=holidays),
        "2009,holiday,2,1,4,2\n2009,eve,2,2,-1,-0.5\n2009,weekend,103,0,0,0\n2009,working,258,0,0,0",
    )


def test_branch_revenue_sums_rounded_amounts_once_per_invoice(run):
    revenue = run(
        "net_revenue_by_branch",
        billing="1,2009-01-01,,,1,\n2,2009-01-31,,,1,\n3,2009-01-09,,,3,\n4,,,,1,\n5,2009-01-09,,,1,",
        billing_detail="1,2,10\n1,1,0\n2,1,-1\n3,1,1\n4,1,1\n5,1,",
        prices="1,2008-01-01,2\n2,2008-01-01,10.01",
        discounts="1,2009-01-01,,100,5",
    )
    assert_rows(
        revenue,
        "2009-01-01,Retail,2,1,98.10,5.01,93.10,46.55\n2009-01-01,N/A,1,0,2,0,2,2",
    )


def test_customer_born_on_leap_day_changes_age_band_on_march_first(run):
    sales = """
        1,2010-02-28,1,1,2,1
        2,2010-03-01,1,1,2,3
        3,2010-04-01,1,1,2,-1
        4,2010-04-01,2,1,3,4
        5,2010-04-01,9,1,3,4
    """
    assert_rows(
        run("consumption_by_customer_age", sales),
        "2010,Retail,Under 30,Cola,1,1,10,1\n2010,Retail,30-39,Cola,1,2,20,2\n2010,Wholesale,N/A,Beer,1,0,4,0",
    )


def test_each_unpriced_line_has_one_cause_and_zero_is_a_valid_price(run):
    prices = (
        "1,2009-01-01,0\n1,2009-06-01,ask\n2,never,5\n3,2009-01-01,ask\n3,2009-01-01,1"
    )
    sales = """
        1,2008-12-31 23:59:59,,,1,1
        2,2009-01-01,,,1,2
        3,2009-06-01,1,,1,
        3,2009-07-01,2,,1,4
        4,2009-07-01,,,2,8
        4,2009-07-01,,,3,16
        5,,,,2,32
    """
    assert_rows(
        run("price_coverage_gaps", sales, prices=prices),
        """
        1,before_first_price,1,1,1,2008-12-31 23:59:59,2008-12-31 23:59:59
        1,unreadable_price,2,1,4,2009-06-01,2009-07-01
        2,no_price,1,1,8,2009-07-01,2009-07-01
        """,
    )


def test_reconciliation_compares_only_invoices_with_products_in_both_feeds(run):
    sales = "1,,,,1,2\n1,,,,1,2\n1,,,,2,\n1,,,,3,1\n1,,,,4,1\n2,,,,1,1\n3,,,,,1"
    assert_rows(
        run(
            "reconcile_sales_feeds",
            sales,
            billing_detail="1,1,4\n1,2,0\n1,3,2\n1,5,\n3,1,1",
        ),
        "1,1,4,4,equal\n1,2,0,0,equal\n1,3,1,2,different\n1,4,1,,history_only\n1,5,,0,current_only",
    )


def test_empty_and_overflowing_values_fail_conversion_and_nulls_are_counted_separately(
    run,
):
    rules = [
        (1, None, None, "", "1000"),
        (1, "2009-02-30", " 2009-02-28 ", "3,50", "999.99"),
    ]
    audit = run(
        "check_text_conversions",
        discounts=rules,
        stock="007,02/28/2009 late,1\n7.0,2009-02-28,1",
    )
    assert audit.count() == 15
    assert_rows(
        audit.filter("table_name in ('discounts', 'stock')").drop("table_name"),
        [
            ("valid_from", 1, 0, 1, "2009-02-30"),
            ("valid_until", 1, 1, 0, None),
            ("min_total", 0, 0, 2, ""),
            ("percentage", 0, 1, 1, "1000"),
            ("product_code", 0, 1, 1, "7.0"),
            ("moved_at", 0, 1, 1, "2009-02-28"),
        ],
    )


def test_primary_key_check_distinguishes_conflicts_from_exact_duplicates(run):
    duplicate_keys = run(
        "check_primary_keys",
        billing_history="1,5,2008-01-01,1,1,1,1\n2,5,2008-01-01,2,1,1,1\n,6,,1,1,1,1\n,6,,2,1,1,1",
        billing="7,,,,,\n7,,,,,\n,,,,,\n,,,,,",
        products="1,Cola,Keg\n01,Cola,Keg\nx,Cola,Keg\nx,Cola,Keg",
        customers_wholesale='" 1",Ana Test,1980-02-29,,,',
        employees=[(" ", *[None] * 6)] * 2,
    )
    assert_rows(
        duplicate_keys, "sales,5|1,2,2\nbilling,7,2,1\nproducts,1,2,2\ncustomers,1,2,2"
    )


def test_foreign_key_check_matches_product_codes_as_numbers_and_customer_ids_as_strings(
    run,
):
    orphan_keys = run(
        "check_foreign_keys",
        "1,,7,1,4,1\n1,,7,1,4,1\n2,,2,,,1",
        billing="3,,1,8,3,\n4,,,,-1,",
        billing_detail="3,5,1\n9,4,1\n,,1",
        products="004,Cola,Keg\n4,Cola,Can",
        customers_retail='007,Ana Test,,,,\n" 1 ",Bo Sample,,,,',
        stock="006,,1\nx,,1\n04,,1",
    )
    assert_rows(
        orphan_keys,
        """
        billing_history.customer_id,7,2
        billing.employee_id,8,1
        billing.branch_id,3,1
        billing_detail.product_id,5,1
        billing_detail.billing_id,9,1
        stock.product_code,6,1
        """,
    )


def test_returns_matched_to_a_purchase_do_not_exceed_its_quantity(run):
    prices = "1,2009-01-01,10\n1,2009-01-02,2\n1,2009-01-03,10"
    sales = """
        1,2009-01-01,1,1,1,100
        2,2009-01-02,1,1,1,1
        3,2009-01-03,1,1,1,-50
        4,2009-01-04,1,1,1,-50
        5,2009-01-01,2,1,1,-3
        6,2009-01-02,2,1,1,-7
        7,2009-01-02,2,1,1,5
        8,2009-01-01,,1,1,5
        9,2009-01-03,,1,1,-1
    """
    matched_df = run("traced_returns", sales, prices=prices)
    assert_rows(
        matched_df.select(
            "billing_id", "purchase_billing_id", "units", "days_kept", "overcredited"
        ),
        "3,1,50,2,0\n4,1,49,3,0\n4,2,1,2,8\n5,,3,,\n6,7,5,0,0\n6,,2,,\n9,,1,,",
    )


def test_return_matching_agrees_with_per_unit_stack_simulation(either_session):
    rng, lines, expected = Random(0), [], {}
    for customer_id, invoice_count in enumerate([120, *[6] * 30]):
        purchase_stack = []
        matched_purchase_ids = []
        return_ids = []
        for billing_id in range(
            1_000 * customer_id, 1_000 * customer_id + invoice_count
        ):
            quantity = rng.randint(-6, 6)
            lines.append(
                (
                    billing_id,
                    customer_id,
                    None,
                    1,
                    date(2009, 1, 1) + timedelta(billing_id % 1_000),
                    quantity,
                    1,
                )
            )
            purchase_stack += [billing_id] * quantity
            for _ in range(-quantity):
                if purchase_stack:
                    matched_purchase_ids.append(purchase_stack.pop())
                    return_ids.append(billing_id)
                else:
                    expected[billing_id, None] = expected.get((billing_id, None), 0) + 1
        for pair in zip(return_ids, sorted(matched_purchase_ids)):
            expected[pair] = expected.get(pair, 0) + 1

    key_ddl = (
        "billing_id bigint, customer_id bigint, employee_id bigint, product_id bigint"
    )
    priced_df = create_df(
        either_session,
        f"{key_ddl}, sold_at timestamp_ntz, quantity bigint, unit_price decimal(18,2)",
        lines,
    )
    matched_df = match_returns_to_purchases(priced_df).select(
        "billing_id", "purchase_billing_id", "units"
    )
    assert_rows(matched_df, [(*pair, units) for pair, units in expected.items()])


def test_reorder_points_match_known_demand_and_ignore_future_movements(run):
    days = [date(2011, 12, 31) - timedelta(days_ago) for days_ago in range(100)]
    # Product 1 issues 20 units every other day (20 or 40 per three-day lead time), plus a one-off spike of 900.
    # Product 2 has only two days of history.
    stock = [
        (1, None, 1_940),
        *((1, f"{day:%m/%d/%Y}", -20) for day in days[::2]),
        (1, f"{days[50]:%m/%d/%Y}", -900),
        (1, "05/05/2031", -9_999),
        (2, f"{days[1]:%m/%d/%Y}", 100),
        (2, f"{days[0]:%m/%d/%Y}", -6),
        (3, "01/01/2005", -1),
    ]
    reorder_points = run(
        "reorder_points", options={"lead_days": 3, "history_days": 100}, stock=stock
    )
    assert_rows(reorder_points, "1,19,40,40,true\n2,3,94,9,false\n3,0,-1,0,false")


def test_near_miss_requires_better_active_rule_with_nearby_threshold(run):
    rules = "1,2009-01-01,,110,5\n2,2009-01-01,,110,4\n3,2009-01-01,,115,5\n4,2008-01-01,2008-12-31,105,50"
    sales = "\n".join(
        f"{total},2009-06-01,,,3,{total}" for total in (99, 100, 109, 110)
    )
    assert_rows(
        run("discount_near_misses", sales, discounts=rules),
        "100,100,0,10,5,false\n109,109,0,1,5,true",
    )


def test_invoice_number_gap_between_source_systems_is_flagged(run):
    gaps = run(
        "invoice_number_gaps",
        "1,,,,,\n2,,,,,\n5,,,,,\n6,,,,,\n,,,,,",
        billing="5,,,,,\n900,,,,,\n902,,,,,",
    )
    assert_rows(gaps, "3,4,2,false\n7,899,893,true\n901,901,1,false")


def test_invoice_conflicts_ignore_nulls_and_region_aliases(run):
    headers = '1,2009-01-01,1,1,1,North\n1,,1,,1,"central "\n2,2009-01-01,1,1,1,East\n2,2009-01-01,1,1,2,West'
    sales = "2,2009-01-01,1,9,1,1\n3,2008-01-01,1,1,1,1\n3,2008-01-02,1,1,2,1"
    conflicts = run("conflicting_invoices", sales, billing=headers)
    assert_rows(conflicts, '2,3,"employee_id,branch_id,region"\n3,2,sold_at')


def test_sales_mapped_to_unknown_members_are_counted(run):
    current_feed = {
        "billing": "2,2009-01-01,1,1,3,East\n3,2009-01-01,1,1,1,East",
        "billing_detail": "2,2,3\n3,2,5\n2,99,1",
    }
    assert_rows(
        run("check_unknown_members", "1,2008-01-01,1,1,1,1", **current_feed),
        "dim_employee,536871149,0,0\ndim_geography,N/A,1,2\ndim_branch,-1,2,32",
    )


def test_top_daily_movement_is_the_maximum_signed_quantity(run):
    stock = "1,01/05/2009,5\n01,01/05/2009 23:00:00,5\n1,01/05/2009,-30\n1,01/06/2009,-2\n1,01/06/2009,-7"
    daily_df = run("top_daily_movement", stock=stock).select(
        "product_id", "movement_date", "max_movement", "net_movement"
    )
    assert_rows(daily_df, "1,2009-01-05,5,-20\n1,2009-01-06,-2,-9")
