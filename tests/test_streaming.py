"""Test that streaming jobs restarted between input batches produce the same results as the batch logic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from starmart.filesystem import HadoopDirectory
from starmart.maintenance.invoices import read_stored_invoices
from starmart.plans.invoices import discounted_invoices
from starmart.plans.prices import price_validity_ranges
from starmart.session import BLOCK_INVOICES, session_settings
from starmart.sources.blocks import BLOCK_COLUMN
from starmart.sources.store import MAX_FOLDERS, Snapshot, Store
from starmart.streaming import headers, history, products
from starmart.streaming.endpoints import Target, read_file_stream
from tests.samples import EXAMPLE_SALES, generate_dirty_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    count_rows_written,
    write_staging,
    write_table,
)


@pytest.fixture
def target(tmp_path):
    return Target(str(tmp_path / "target"))


@pytest.fixture
def deliver(strained, target, tmp_path):
    """Return a helper that writes one input file per table and runs the job until all input is processed."""

    def run_job(job, *static_dfs, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_table(
                tmp_path / table / f"{len(list(tmp_path.glob(f'{table}/*')))}.parquet",
                table,
                rows,
            )
        streams = [
            read_file_stream(strained, str(tmp_path / table), table)
            for table in rows_by_table
        ]
        job(*streams, *static_dfs, target).awaitTermination()
        return Store(strained, target.location)

    return run_job


def test_lines_are_priced_incrementally(strained, deliver, target):
    prices = create_df(strained, "prices", EXAMPLE_SALES["prices"])
    duplicate_line = "1,100,2009-02-01 12:00:00,1,1,1,2"
    deliver(
        history.price_arriving_lines,
        prices,
        billing_history=f"{duplicate_line}\n2,100,,1,1,1,2",
    )
    deliver(
        history.price_arriving_lines,
        prices,
        billing_history=f"{duplicate_line}\n,101,1970-01-01,1,1,1,",
    )
    assert_rows(
        target.appended(strained, history.PRICED_HISTORY),
        "1,100,1,2009-02-01 12:00:00,2,12,24\n" * 2 + ",101,1,1970-01-01,,0,",
    )


def test_streaming_invoice_totals_match_batch_results(
    spark, strained, deliver, tmp_path
):
    tables = {
        name: rows
        for name, rows in generate_dirty_tables(seed=2).items()
        if name != "billing"
    }
    pricing_dfs = [
        create_df(strained, name, tables[name]) for name in ("prices", "discounts")
    ]
    for start in range(2):
        ledger = deliver(
            history.keep_invoice_totals,
            *pricing_dfs,
            billing_history=tables["billing_history"][start::2],
        )
    assert_same_table(
        read_stored_invoices(ledger),
        discounted_invoices(spark, write_staging(tmp_path / "all", **tables)),
    )


def test_headers_and_lines_join_regardless_of_arrival_order(deliver):
    deliver(
        headers.assemble_invoices,
        billing='1,,1,1,1,"north "\n,,1,1,1,East',
        billing_detail="2,7,\n3,7,1\n,7,1",
    )
    store = deliver(
        headers.assemble_invoices,
        billing="2,,2,2,2,West\n" * 2,
        billing_detail="1,8,5\n1,9,6\n1,,5",
    )
    assert_rows(
        store.read(headers.ASSEMBLED_LINES).drop(BLOCK_COLUMN),
        "1,,1,1,1,Central,8,5\n1,,1,1,1,Central,9,6\n2,,2,2,2,West,7,\n2,,2,2,2,West,7,",
    )


@pytest.mark.parametrize(
    ("header_copies", "line_copies"), [(400, 1_200), (1, 3_000), (3_000, 1)]
)
def test_skewed_join_of_identical_rows_is_spread_across_tasks(
    spark, tmp_path, target, header_copies, line_copies
):
    def build_skewed_rows(row, copies):
        return [(0, *row)] * copies + [
            (billing_id, *row) for billing_id in range(1, 2 * copies + 1)
        ]

    rows_by_table = {
        "billing": build_skewed_rows((None, 1, 1, 1, "East"), header_copies),
        "billing_detail": build_skewed_rows((7, 1), line_copies),
    }
    for table, rows in rows_by_table.items():
        write_table(tmp_path / table / "all.parquet", table, rows)
    streams = [
        read_file_stream(spark, str(tmp_path / table), table) for table in rows_by_table
    ]
    headers.assemble_invoices(*streams, target).awaitTermination()

    joined_df = Store(spark, target.location).read(headers.ASSEMBLED_LINES)
    rows_per_task = [
        count for _, count in joined_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == header_copies * line_copies + 2 * min(
        header_copies, line_copies
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_late_line_rewrites_only_its_invoice_block(strained, deliver):
    pricing_dfs = [
        create_df(strained, name, EXAMPLE_SALES[name])
        for name in ("prices", "discounts")
    ]
    with session_settings(strained, {BLOCK_INVOICES.name: "10"}):
        lines = [
            (billing_id, billing_id, "2008-06-01", 1, 1, 1, 1)
            for billing_id in range(200)
        ]
        before = deliver(
            history.keep_invoice_totals, *pricing_dfs, billing_history=lines
        ).snapshot()
    ledger = deliver(
        history.keep_invoice_totals,
        *pricing_dfs,
        billing_history="999,57,2008-06-01,1,1,1,2",
    )
    assert count_rows_written(before, ledger.snapshot(), "invoices") == 10
    assert_rows(
        read_stored_invoices(ledger)
        .filter("invoice_total != 10")
        .select("billing_id", "invoice_total"),
        "57,30",
    )


def test_folders_read_per_micro_batch_stay_bounded(
    spark, tmp_path, target, monkeypatch
):
    for batch in range(30):
        new_and_duplicate_rows = [
            (billing_id, None, 1, 1, 1, "East") for billing_id in (batch, batch // 2)
        ]
        write_table(
            tmp_path / "inbox" / f"{batch}.parquet", "billing", new_and_duplicate_rows
        )
    folder_counts, get_paths = [], Snapshot._paths
    monkeypatch.setattr(
        Snapshot,
        "_paths",
        lambda *args: folder_counts.append(len(get_paths(*args))) or get_paths(*args),
    )
    with session_settings(spark, {BLOCK_INVOICES.name: "12"}):
        stream = read_file_stream(
            spark, str(tmp_path / "inbox"), "billing", files_per_batch=1
        )
        headers.drop_resent_headers(stream, target).awaitTermination()
    assert max(folder_counts) <= 2 * MAX_FOLDERS
    stored_df = Store(spark, target.location).read(headers.DISTINCT_HEADERS)
    assert_rows(
        stored_df.select("billing_id"), [(billing_id,) for billing_id in range(30)]
    )


def test_header_deduplication_drops_only_exact_duplicates(deliver):
    deliver(
        headers.drop_resent_headers,
        billing="1,,1,,1,East\n1,,1,,1,East\n2,2011-12-31,1,1,1,East",
    )
    store = deliver(
        headers.drop_resent_headers, billing="1,,1,,1,East\n1,,1,,1,east\n,,1,,1,East"
    )
    assert_rows(
        store.read(headers.DISTINCT_HEADERS).drop(BLOCK_COLUMN),
        "1,,1,,1,East\n1,,1,,1,east\n2,2011-12-31,1,1,1,East",
    )


def test_daily_counts_include_late_arriving_headers(deliver):
    deliver(
        headers.count_daily_headers,
        billing='1,2009-01-01 10:00:00,,,1," north"\n2,2011-12-31,,,2,',
    )
    store = deliver(
        headers.count_daily_headers,
        billing="3,2009-01-01 08:00:00,,,3,Central\n4,,,,1,East",
    )
    assert_rows(
        store.read(headers.DAILY_HEADERS),
        "2009-01-01,CENTRAL,2,1,0,2009-01-01 08:00:00,2009-01-01 10:00:00\n2011-12-31,N/A,1,0,1,2011-12-31,2011-12-31",
    )


def test_stock_balances_are_updated_after_each_micro_batch(deliver):
    store = deliver(
        products.keep_stock_balances,
        stock="7,01/05/2009,10\n8,garbled,-1\nx,01/05/2009,1",
    )
    assert_rows(
        store.read(products.STOCK_BALANCES),
        "7,1,10,0,10,false,2009-01-05\n8,1,0,1,-1,true,",
    )
    deliver(products.keep_stock_balances, stock="07,01/02/2009,-10\n8,01/09/2009,")
    assert_rows(
        store.read(products.STOCK_BALANCES),
        "7,2,10,10,0,true,2009-01-05\n8,1,0,1,-1,true,",
    )


def test_price_list_is_independent_of_arrival_order(spark, deliver, odd_dir):
    for start in range(3):
        store = deliver(
            products.keep_price_list,
            prices=generate_dirty_tables(seed=1)["prices"][start::3],
        )
    ranges = price_validity_ranges(spark, odd_dir)
    previous_ranges = ranges.selectExpr(
        "product_id", "valid_to as valid_from", "valid_from as previous_from"
    )
    latest_prices = ranges.filter("valid_to is null").join(
        previous_ranges, ["product_id", "valid_from"], "left"
    )
    price_list = store.read(products.PRICE_LIST)
    assert_same_table(price_list, latest_prices.select(*price_list.columns))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_rows_are_written_exactly_once_after_mid_batch_failure(
    deliver, target, monkeypatch, published
):
    def log_counts(stock, target):
        counts = stock.groupBy("product_code").agg(F.count("*").alias("movements"))
        return target.apply(
            "log",
            counts,
            lambda transaction, batch_df: transaction.append("log", batch_df),
        )

    def fail_create_json(
        directory, name, content, create_json=HadoopDirectory.create_json
    ):
        if published:
            create_json(directory, name, content)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopDirectory, "create_json", fail_create_json)
        deliver(log_counts, stock="7,,1")
    assert not list(Path(target.location).glob("_checkpoints/log/commits/*"))
    assert_rows(deliver(log_counts, stock="7,,1").read("log"), "7,1\n7,2")


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, deliver, target):
    with Store(spark, target.location).change(products.PRICE_LIST, batch=5):
        pass
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        deliver(products.keep_price_list, prices="1,2009-01-01,2")
