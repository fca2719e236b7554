"""Incremental loads must match a full load, be idempotent, and leave the store unchanged on failure."""

from __future__ import annotations

import pytest

from starmart.maintenance.calendar import update_holidays
from starmart.maintenance.customers import merge_customers
from starmart.maintenance.invoices import (
    merge_sales,
    initialize_ledger,
    restate_prices,
    read_stored_invoices,
)
from starmart.maintenance.sales_fact import replay_sales, upsert_invoices
from starmart.maintenance.sales_lines import (
    backfill_history_region,
    get_priced_lines_covering_year,
    refresh_year,
    store_priced_lines,
)
from starmart.maintenance.stock import (
    append_days,
    merge_late_movements,
    read_stored_stock,
)
from starmart.plans.invoices import discounted_invoices
from starmart.plans.sales_lines import (
    normalize_history_lines,
    merge_feeds,
    get_staged_lines,
)
from starmart.plans.stock import processed_stock
from starmart.session import BLOCK_INVOICES, session_settings
from starmart.sources.staging import read_staging
from starmart.sources.store import Store
from starmart.warehouse.calendar import build_base_calendar
from starmart.warehouse.integrity import IntegrityError, require_integrity
from starmart.warehouse.loading import load_tables
from starmart.warehouse.model import FACT_SALES
from tests.samples import EXAMPLE_TABLES, generate_dirty_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    count_rows_written,
    write_staging,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def worked(spark, tmp_path):
    return read_staging(spark, write_staging(tmp_path / "staging", **EXAMPLE_TABLES))


def get_table_folders(store):
    tables = store.snapshot()
    return {name: tables.folders(name) for name in tables}


def test_update_holidays_upserts_and_rejects_invalid_sheet_atomically(spark, store):
    store.replace("dim_date", build_base_calendar(spark))
    update_holidays(
        store, create_df(spark, "holidays", "2000-01-01,New Year\n2000-01-02,Day After")
    )
    holidays = update_holidays(
        store,
        create_df(spark, "holidays", "2000-01-02,Renamed\n2000-01-03,\n2000-01-03,"),
    )
    assert_rows(holidays, "1,2000-01-01,New Year\n2,2000-01-02,Renamed\n3,2000-01-03,")
    assert store.read("dim_date").count() == 36_525

    folders_before = get_table_folders(store)
    with pytest.raises(Exception, match="Unreadable holiday_date"):
        update_holidays(
            store, create_df(spark, "holidays", "2000-01-04,Fine\nsome day,Vague")
        )
    assert get_table_folders(store) == folders_before


def test_merge_customers_preserves_surrogate_keys_and_retail_precedence(
    spark, store, worked
):
    def merge_batch(batch_id, customer_type, rows):
        customers = create_df(spark, "customers_retail", rows)
        merged = merge_customers(
            store, customers, customer_type, worked["regions"], batch_id
        )
        return merged.select(
            "customer_id", "customer_sk", "previous_sk", "full_name", "region", "change"
        )

    first = merge_batch("first", "Wholesale", "5,Eve,,,,01001\n3,Cal,,,,")
    assert_rows(first, "3,1,,Cal,,inserted\n5,2,,Eve,East,inserted")
    for _ in range(2):
        second = merge_batch("second", "Retail", "5,Eva,,,,\n1,Abe,,,,02002\n9,,,,,")
        assert_rows(
            second, "3,1,1,Cal,,kept\n5,2,2,Eva,,updated\n1,3,,Abe,West,inserted"
        )
    third = merge_batch("third", "Wholesale", "5,Evi,,,,\n3,Cai,,,,")
    assert_rows(third, "3,1,1,Cai,,updated\n5,2,2,Eva,,kept\n1,3,3,Abe,West,kept")
    assert_rows(
        store.read("rejected_customers").select("customer_id", "reason"),
        "9,full_name is missing",
    )


def test_merge_sales_restates_affected_invoices(store, worked):
    history, headers, details = (
        worked[name] for name in ("billing_history", "billing", "billing_detail")
    )
    pricing_tables = worked["prices"], worked["discounts"]
    initialize_ledger(
        store, merge_feeds(history, headers.limit(0), details).rows(), *pricing_tables
    )
    batch_lines = merge_feeds(
        history.limit(0), headers.filter("billing_id in (101, 200)"), details
    ).rows()

    folders_before = get_table_folders(store)
    with pytest.raises(Exception, match="min_total"):
        merge_sales(
            store,
            batch_lines,
            worked["prices"],
            worked["discounts"].drop("min_total"),
            "monday",
        )
    assert get_table_folders(store) == folders_before

    for _ in range(2):
        merged = merge_sales(store, batch_lines, *pricing_tables, "monday")
        assert_rows(
            merged.select("billing_id", "invoice_net", "previous_net", "change"),
            """
            100,60,60,unchanged
            101,25,10,restated
            102,2.5,2.5,unchanged
            103,0,0,unchanged
            200,225,,inserted
            """,
        )


def test_merge_sales_rewrites_only_affected_partition(spark, store, worked):
    def create_lines(billing_id):
        return normalize_history_lines(
            create_df(spark, "billing_history", f"1,{billing_id},2008-06-01,1,1,1,1")
        )

    pricing_tables = worked["prices"], worked["discounts"]
    initialize_ledger(
        store, create_lines(1).union(create_lines(3_000_000_000)), *pricing_tables
    )
    (unaffected_partition,) = (
        folder
        for folder in get_table_folders(store)["invoices"]
        if folder.endswith("=0")
    )
    merged = merge_sales(store, create_lines(3_000_000_000), *pricing_tables, "monday")
    assert_rows(merged.select("billing_id", "invoice_total"), "1,10\n3000000000,20")
    assert unaffected_partition in get_table_folders(store)["invoices"]


def test_late_arriving_price_can_remove_invoice_discount(spark, store, worked):
    initialize_ledger(
        store, get_staged_lines(worked).rows(), worked["prices"], worked["discounts"]
    )
    late_prices = create_df(
        spark, "prices", "1,2009-01-15,9.99\n6,2008-01-01,0.95\n5,2012-01-01,1"
    )
    for _ in range(2):
        restated = restate_prices(
            store, worked["prices"], late_prices, worked["discounts"], "late"
        )
        assert_rows(restated, "201,100.00,99.90,5,0,95.00,99.90,4.90")


def test_incrementally_built_ledger_matches_full_load(spark, store, odd_dir):
    tables = generate_dirty_tables(seed=1)
    staging = read_staging(spark, odd_dir)
    known_prices, late_prices = (
        create_df(spark, "prices", tables["prices"][start::2]) for start in range(2)
    )
    for start in range(2):
        history = create_df(
            spark, "billing_history", tables["billing_history"][start::2]
        )
        details = create_df(spark, "billing_detail", tables["billing_detail"][start::2])
        lines = merge_feeds(history, staging["billing"], details).rows()
        merge_sales(store, lines, known_prices, staging["discounts"], f"part-{start}")
    restate_prices(store, known_prices, late_prices, staging["discounts"], "late")
    assert_same_table(read_stored_invoices(store), discounted_invoices(spark, odd_dir))


def test_append_days_carries_balances_across_batches_without_movements(spark, store):
    append_days(
        store,
        create_df(spark, "stock", "1,,5\n2,01/05/2009,7\n,01/05/2009,1\n3,01/05/2009,"),
        1,
    )
    append_days(store, create_df(spark, "stock", "1,01/06/2009,-2\n3,01/06/2009,"), 2)
    for _ in range(2):
        daily_stock = append_days(
            store,
            create_df(spark, "stock", "1,01/07/2009,\n2,01/07/2009,1\n,01/07/2009,1"),
            3,
        )
        assert_rows(
            daily_stock.filter("delivery > 1"),
            "1,2009-01-06,-2,3,2\n3,2009-01-06,,,2\n1,2009-01-07,,3,3\n2,2009-01-07,1,8,3\n,2009-01-07,1,2,3",
        )

    folders_before = get_table_folders(store)
    for overlapping_row in ("2,01/07/2009,1", "2,,1"):
        with pytest.raises(Exception, match="product 2 is already closed"):
            append_days(store, create_df(spark, "stock", overlapping_row), 4)
    assert get_table_folders(store) == folders_before


def test_late_arriving_movements_update_only_subsequent_days(spark, store):
    append_days(
        store,
        create_df(
            spark,
            "stock",
            "1,12/30/2008,5\n1,01/05/2009,5\n1,01/09/2009,5\n2,01/05/2009,1",
        ),
        1,
    )
    (prior_year_partition,) = (
        folder
        for folder in get_table_folders(store)["daily_stock"]
        if folder.endswith("2008")
    )
    for _ in range(2):
        assert_rows(
            merge_late_movements(
                store, create_df(spark, "stock", "1,01/02/2009,3\n1,01/07/2009,-3"), 2
            ),
            "1,2009-01-02,3,8,,inserted\n1,2009-01-05,5,13,10,updated\n1,2009-01-07,-3,10,,inserted",
        )
    assert prior_year_partition in get_table_folders(store)["daily_stock"]


def test_out_of_order_stock_batches_match_full_load(spark, store, odd_dir):
    first_batch, *late_batches = (
        create_df(spark, "stock", generate_dirty_tables(seed=1)["stock"][start::3])
        for start in range(3)
    )
    append_days(store, first_batch, 1)
    for batch_id, movements in enumerate(late_batches, start=2):
        merge_late_movements(store, movements, batch_id)
    expected = processed_stock(spark, odd_dir)
    assert_same_table(read_stored_stock(store).select(*expected.columns), expected)


def test_refresh_year_does_not_rewrite_other_partitions(spark, store):
    schema = "sold_at timestamp_ntz, quantity bigint, gross_amount decimal(18,2)"
    store_priced_lines(
        store,
        create_df(
            spark, schema, "2007-05-01,1,2\n2008-05-01,1,2\n2008-06-01,1,2\n,1,2"
        ),
    )
    (unaffected_partition,) = (
        folder
        for folder in get_table_folders(store)["priced_lines"]
        if folder.endswith("2007")
    )
    for _ in range(2):
        monthly_totals = refresh_year(
            store,
            create_df(spark, schema, "2007-05-01,9,9\n2008-05-01,,\n2009-01-01,9,9"),
            2008,
        )
        assert_rows(monthly_totals, "2007,5,1,1,2,false\n2008,5,1,,,true")
    assert unaffected_partition in get_table_folders(store)["priced_lines"]


def test_priced_lines_covering_year_include_source_rows_from_other_years(worked):
    lines = get_priced_lines_covering_year(worked, 2008).select(
        "billing_id", "quantity"
    )
    assert_rows(lines, "100,6\n101,10\n102,2")
    assert_rows(get_priced_lines_covering_year(worked, 2020), [])


def test_region_backfill_is_idempotent(spark, store, tmp_path):
    staging_dir = write_staging(tmp_path / "staging", **EXAMPLE_TABLES)
    first_run, second_run = (
        backfill_history_region(spark, staging_dir, store.location) for _ in range(2)
    )
    assert_rows(
        first_run.filter("backfilled").select("billing_id", "region"),
        "100,East\n102,West\n103,East",
    )
    assert_same_table(second_run, first_run)


def test_upsert_removes_corrected_invoices_from_old_partition_and_quarantine(
    spark, store, worked
):
    def build_staging(history_rows):
        history = create_df(spark, "billing_history", history_rows)
        return {
            **worked,
            "billing": worked["billing"].limit(0),
            "billing_history": history,
        }

    initial_rows = "1,1,2007-06-01,1,1,1,1\n2,2,2008-06-01,1,1,1,1\n3,3,2008-06-01,1,1,1,1\n4,4,2008-06-01,1,1,99,1"
    load_tables(build_staging(initial_rows), store, [FACT_SALES])
    (unaffected_partition,) = (
        folder
        for folder in get_table_folders(store)["fact_sales"]
        if "year=2007" in folder
    )
    for _ in range(2):
        upsert_invoices(
            store,
            build_staging(
                "5,3,2009-06-01,1,1,1,2\n6,4,2009-06-01,1,1,2,4\n7,5,2009-06-01,8,1,1,1"
            ),
        )
        fact = store.read("fact_sales").select("billing_id", "year", "invoice_total")
        assert_rows(fact, "1,2007,0\n2,2008,10\n3,2009,24\n4,2009,10")
        assert_rows(
            store.read("rejected_sales").select("billing_id", "reason"), "5,customer"
        )
    assert unaffected_partition in get_table_folders(store)["fact_sales"]


def test_single_invoice_upsert_rewrites_only_its_partition(spark, store, worked):
    def build_staging(billing_ids, quantity):
        history = create_df(
            spark,
            "billing_history",
            [
                (1, billing_id, "2008-06-01", 1, 1, 1, quantity)
                for billing_id in billing_ids
            ],
        )
        return {
            **worked,
            "billing": worked["billing"].limit(0),
            "billing_history": history,
        }

    with session_settings(spark, {BLOCK_INVOICES.name: "10"}):
        snapshot_before = load_tables(build_staging(range(200), 1), store, [FACT_SALES])
    upsert_invoices(store, build_staging([57], 2))
    assert count_rows_written(snapshot_before, store.snapshot(), "fact_sales") == 10
    assert_rows(store.read("fact_sales").groupBy("quantity").count(), "1,199\n2,1")


def test_batches_violating_constraints_are_not_published(spark, store, worked):
    tables = load_tables(
        {**worked, "customers_wholesale": worked["customers_wholesale"].limit(0)},
        store,
        [FACT_SALES],
    )
    store.replace("dim_branch", tables["dim_branch"].filter("branch_sk > 0"))
    store.replace(
        "dim_customer",
        tables["dim_customer"].union(
            tables["dim_customer"].replace("1", "2", "customer_id")
        ),
    )
    folders_before = get_table_folders(store)
    for load_batch in (
        lambda: upsert_invoices(store, worked),
        lambda: replay_sales(store),
        lambda: merge_customers(
            store,
            create_df(spark, "customers_retail", "9,Ida,,,,"),
            "Retail",
            worked["regions"],
            "x",
        ),
    ):
        with pytest.raises(IntegrityError):
            load_batch()
    assert get_table_folders(store) == folders_before


def test_replay_loads_quarantined_rows_except_duplicate_keys(spark, store, worked):
    history_rows = "1,1,2008-06-01,2,1,1,3\n2,2,2008-06-01,1,1,1,1\n3,2,2009-06-01,2,1,1,1\n4,3,2008-06-01,8,1,1,1"
    initial_staging = {
        **worked,
        "billing_history": create_df(spark, "billing_history", history_rows),
        **{name: worked[name].limit(0) for name in ("billing", "customers_wholesale")},
    }
    load_tables(initial_staging, store, [FACT_SALES])
    merge_customers(
        store, worked["customers_wholesale"], "Wholesale", worked["regions"], "late"
    )

    assert_rows(replay_sales(store), "1,1,2008-06-01,2,3,30,30")
    assert_rows(replay_sales(store), [])
    assert_rows(
        store.read("fact_sales").select("billing_id", "customer_sk"), "1,2\n2,1"
    )
    assert_rows(
        store.read("rejected_sales").select("billing_id", "reason"),
        "2,duplicate_key\n3,customer",
    )
    require_integrity(store.snapshot(), [FACT_SALES])
