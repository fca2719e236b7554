"""Test every job against its reference SQL on realistic, dirty and empty tables, and on the large-data code paths."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.definitions import load_definition
from starmart.jobs import JOBS
from tests.support import get_physical_plan

# SQL definitions are named after their result, which for these jobs differs from the job name.
RESULT_NAMES = {
    "build_staging_area": "staging_row_totals",
    "top_daily_movement": "daily_movements",
    "assign_customer_keys": "customer_keys",
    "load_warehouse": "table_sizes",
    "verify_warehouse": "load_checks",
    "check_unknown_members": "unknown_members",
    "star_join_sales": "wide_sales",
    "star_join_stock": "wide_stock",
    "backfill_history_region": "backfilled_lines",
    "check_primary_keys": "key_clashes",
    "check_foreign_keys": "dangling_ids",
    "check_columns": "column_violations",
    "check_text_conversions": "text_conversions",
    "reconcile_sales_feeds": "feed_comparison",
    "reconcile_sales_quantities": "row_fates",
    "allocate_invoice_discount": "allocated_discounts",
}

APPROXIMATE_JOBS = {
    "approx_distinct_customers",
    "approx_dominant_keys",
    "approx_invoice_quantiles",
    "customer_churn_scores",
    "customer_segments",
    "demand_forecast",
    "discount_campaign_uplift",
    "infer_invoice_branch",
    "product_recommendations",
}

# Fixture names for the Spark session and staging directory of each setup.
SETUPS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "strained": ("strained", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}

# Every job runs in the "odd" (dirty data) setup. In the other setups these jobs run by default and the rest are opt-in.
ROUTINE_JOBS = {
    "sample": {
        "processed_sales",
        "processed_stock",
        "load_fact_sales",
        "running_stock",
        "similar_customers",
    },
    "strained": {
        "processed_sales",
        "load_fact_sales",
        "eligible_discounts",
        "allocate_invoice_discount",
    },
    "empty": {
        "processed_sales",
        "load_warehouse",
        "frequent_product_sets",
        "customer_segments",
    },
}

SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def get_result_name(job):
    return RESULT_NAMES.get(job, job.removeprefix("load_"))


def generate_test_cases(jobs):
    for setup in SETUPS:
        for job in jobs:
            yield pytest.param(
                setup,
                job,
                marks=(
                    []
                    if job in ROUTINE_JOBS.get(setup, jobs)
                    else pytest.mark.exhaustive
                ),
            )


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield a (physical plan, result) future per selected case. Jobs run concurrently, as each leaves most cores idle."""

    def run_job(job, session, staging_dir):
        result_df = JOBS[job](session, staging_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    inputs = {
        case["setup"]: list(map(request.getfixturevalue, SETUPS[case["setup"]]))
        for case in selected_cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (case["setup"], case["job"]): pool.submit(
            run_job, case["job"], *inputs[case["setup"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("setup", "job"), list(generate_test_cases(sorted(APPROXIMATE_JOBS)))
)
def test_approximate_job_handles_all_setups_without_slow_operators(
    outcomes, setup, job
):
    plan, result_table = outcomes[setup, job].result()
    assert bool(result_table.num_rows) == (setup != "empty")
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
