from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from starmart.cli import parse_job_options, main
from starmart.jobs import JOBS
from starmart.sources.store import Store
from tests.samples import EXAMPLE_STOCK, EXAMPLE_TABLES
from tests.support import assert_rows, write_staging, write_table


@pytest.fixture
def starmart(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_every_job_is_listed_with_a_summary(capsys):
    main(["jobs"])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines[::2]] == list(JOBS)
    assert "latest_price [cutoff=]" in output_lines


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"{job}` |" not in readme] == []


def test_job_options_are_cast_to_parameter_types():
    assert parse_job_options(JOBS["latest_price"], ["cutoff=2010-01-01T12:00"]) == {
        "cutoff": datetime(2010, 1, 1, 12)
    }
    assert parse_job_options(JOBS["stock_issue_outliers"], ["factor=1.5"]) == {
        "factor": Decimal("1.5")
    }
    assert parse_job_options(
        JOBS["load_dim_employee"], ["as_of=2010-01-01", "warehouse_dir=/data/a=b"]
    ) == {
        "as_of": date(2010, 1, 1),
        "warehouse_dir": "/data/a=b",
    }
    with pytest.raises(SystemExit, match="no option"):
        parse_job_options(JOBS["latest_price"], ["when=now"])


def test_ingests_text_file_and_loads_stock_end_to_end(spark, starmart, tmp_path):
    (tmp_path / "stock.txt").write_text("1;01/05/2009;5\n01;01/06/2009;-2\n")
    starmart(
        "ingest",
        "text",
        "stock",
        tmp_path / "stock.txt",
        tmp_path / "staging",
        "--delimiter",
        ";",
    )
    starmart(
        "run", "processed_stock", tmp_path / "staging", "--output", tmp_path / "result"
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        "2009-01-05,1,5,5\n2009-01-06,1,-2,3",
    )

    starmart("add-stock", tmp_path / "staging", tmp_path / "store", 1)
    starmart("add-stock", tmp_path / "staging", tmp_path / "store", 2, "--late")
    assert_rows(
        Store(spark, str(tmp_path / "store"))
        .read("daily_stock")
        .select("closing_stock"),
        "10\n6",
    )


def test_verify_passes_after_load_and_fails_on_missing_unknown_member(
    spark, starmart, tmp_path, capsys
):
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    starmart(
        "load",
        write_staging(tmp_path / "staging", **EXAMPLE_TABLES),
        warehouse.location,
    )
    assert "fact_sales" in capsys.readouterr().out
    starmart("verify", warehouse.location)
    starmart(
        "sql",
        warehouse.location,
        "SELECT max(full_name) FROM fact_sales JOIN dim_customer USING (customer_sk)",
    )
    assert "Bo Sample" in capsys.readouterr().out

    warehouse.replace(
        "dim_employee", warehouse.read("dim_employee").filter("employee_sk > 0")
    )
    with pytest.raises(SystemExit, match="unknown_employee, orphan_keys"):
        starmart("verify", warehouse.location)
    starmart(
        "sql",
        warehouse.location,
        "SELECT max(full_name) FROM fact_sales JOIN dim_customer USING (customer_sk)",
    )
    assert "Bo Sample" in capsys.readouterr().out


def test_stream_processes_available_files(spark, starmart, tmp_path):
    write_table(tmp_path / "inbox" / "stock" / "monday.parquet", "stock", EXAMPLE_STOCK)
    starmart("stream", "stock-balances", tmp_path / "inbox", tmp_path / "target")
    balances_df = Store(spark, str(tmp_path / "target")).read("stock_balances")
    assert_rows(balances_df.select("product_id", "on_hand"), "1,55\n2,21")
