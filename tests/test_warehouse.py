"""Test warehouse loads, recovery from interrupted loads and detection of corrupted data."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from starmart.maintenance.dimensions import refresh_dimensions
from starmart.operators.skew import SkewSplit
from starmart.session import session_settings
from starmart.sources.staging import SchemaMismatch, read_staging
from starmart.sources.store import Store
from starmart.warehouse import jobs, loading
from starmart.warehouse.dimensions import ValidatedMembers
from starmart.warehouse.facts import build_candidate_sales, validate_sales
from starmart.warehouse.integrity import (
    EXPECTED_COUNTS,
    IntegrityError,
    find_violations,
)
from starmart.warehouse.jobs import (
    load_dim_product,
    load_warehouse,
    star_join_stock,
    verify_warehouse,
)
from starmart.warehouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_EMPLOYEE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    FACT_STOCK,
    TABLES,
)
from tests.samples import EXAMPLE_TABLES
from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    get_physical_plan,
    write_staging,
    write_table,
)

SALES_SCHEMA = "billing_id bigint, sale_date date, product_id bigint, customer_sk bigint, quantity bigint"

# One new member per dimension, each sorting before an existing one, plus a sale and a stock movement that use them.
NEW_ROWS = {
    "products": "0,Water,1 Liter",
    "customers_wholesale": "0,Di Newcomer,,Dale,Coast,04004",
    "employees": "0,Ed Novice,Seller,,,,",
    "regions": "Coast,Coast,Dale,04004",
    "holidays": "2009-02-01,Harbour Day",
    "billing": "300,2009-06-01,0,0,2,Coast",
    "billing_detail": "300,0,1",
    "stock": "0,01/05/2009,3",
}
EXTENDED_TABLES = {
    **EXAMPLE_TABLES,
    **{
        name: f"{EXAMPLE_TABLES[name].strip()}\n{row}" for name, row in NEW_ROWS.items()
    },
}


def get_fact_folders(snapshot):
    return [
        snapshot.folders(name)
        for name in ("fact_sales", "fact_stock", "rejected_sales", "rejected_stock")
    ]


@pytest.fixture(scope="module")
def staging_dir(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("staging"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def loaded(spark, staging_dir, tmp_path_factory):
    warehouse = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    loading.load_tables(read_staging(spark, staging_dir), warehouse)
    return warehouse


@pytest.fixture
def copy(spark, loaded, tmp_path):
    return Store(spark, str(shutil.copytree(loaded.location, tmp_path / "copy")))


def test_every_row_is_loaded_or_quarantined(loaded):
    tables = loaded.snapshot()
    assert (tables["fact_sales"].count(), tables["fact_stock"].count()) == (11, 5)
    assert_rows(
        tables["rejected_sales"].select("billing_id", "product_id", "reason"),
        "204,7,product",
    )
    assert_rows(
        tables["rejected_stock"].select("product_id", "movement_date", "reason"),
        "2,2009-01-06,movement",
    )


def test_validation_reports_first_failure_and_checks_only_valid_rows_for_duplicates(
    spark, loaded
):
    cases = """
        1,1970-01-01,99,,,date
        2,2009-01-01,99,,,product
        3,2009-01-01,1,,,customer
        4,2009-01-01,1,1,,quantity
        4,2009-01-01,1,2,5,
        5,2009-01-01,1,1,5,duplicate_key
        5,2009-01-02,1,2,6,duplicate_key
    """
    expected_df = create_df(spark, f"{SALES_SCHEMA}, reason string", cases)
    validated_df = validate_sales(
        SkewSplit(expected_df.drop("reason")), loaded.snapshot()
    )
    assert_rows(validated_df.select(*expected_df.columns), cases)


def test_large_customer_dimension_uses_skew_join_and_single_invoice_shuffle(
    spark, staging_dir, loaded
):
    history = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id",
        "id * 7 as billing_id",
        "timestamp_ntz'2008-06-01' as sold_at",
        "if(id % 3 = 0, 1, -id) as customer_id",
        "1L as employee_id",
        "1L as product_id",
        "1 as quantity",
    )
    staging = {
        **read_staging(spark, staging_dir),
        "billing_history": history,
        "billing": create_df(spark, "billing", []),
    }
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    dimensions = {
        **loaded.snapshot(),
        "dim_customer": loaded.read("dim_customer").hint("merge"),
    }
    with session_settings(spark, skew_join_settings):
        validated_df = validate_sales(
            build_candidate_sales(staging, dimensions), dimensions
        )
        assert validated_df.toArrow()["reason"].null_count == 30_000
    plan, _ = get_physical_plan(validated_df).split("== Initial Plan ==")
    assert "SortMergeJoin(skew=true) [customer_id" in plan
    assert plan.count("Exchange hashpartitioning(billing_id") == 1


def test_interrupted_load_publishes_nothing_and_resumes(
    spark, staging_dir, loaded, tmp_path, monkeypatch
):
    warehouse = Store(spark, str(tmp_path))
    original_screened_rows = loading.screened_rows

    def interrupt_on_sales(fact, *args):
        if fact == FACT_SALES:
            raise KeyboardInterrupt
        return original_screened_rows(fact, *args)

    def assert_sales_only(fact, *args):
        assert fact == FACT_SALES
        return original_screened_rows(fact, *args)

    monkeypatch.setattr(loading, "screened_rows", interrupt_on_sales)
    with pytest.raises(KeyboardInterrupt):
        load_warehouse(spark, staging_dir, warehouse.location, load_id="nightly")
    assert not warehouse.snapshot()

    monkeypatch.setattr(loading, "screened_rows", assert_sales_only)
    monkeypatch.delattr(loading, "build_dimension")
    load_warehouse(spark, staging_dir, warehouse.location, load_id="nightly")
    monkeypatch.delattr(loading, "screened_rows")
    load_warehouse(spark, staging_dir, warehouse.location, load_id="nightly")

    assert set(warehouse.snapshot()) == set(loaded.snapshot())
    for name, expected_df in loaded.snapshot().items():
        assert_same_table(warehouse.read(name), expected_df)


def test_load_failing_integrity_checks_is_not_published(
    spark, staging_dir, loaded, tmp_path, monkeypatch
):
    duplicate_keys_df = loaded.read("dim_product").withColumn(
        "product_sk", lit(1).cast("bigint")
    )
    monkeypatch.setattr(
        loading,
        "build_dimension",
        lambda *_: ValidatedMembers(duplicate_keys_df, duplicate_keys_df),
    )
    with pytest.raises(
        IntegrityError, match="dim_product: primary key is repeated in 6 rows"
    ):
        load_dim_product(spark, staging_dir, str(tmp_path))
    assert not Store(spark, str(tmp_path)).snapshot()


def test_missing_staging_column_raises_schema_mismatch(spark, tmp_path):
    write_table(tmp_path / "products.parquet", "holidays", "2009-01-01,New Year")
    with pytest.raises(SchemaMismatch, match="product_code"):
        load_dim_product(spark, str(tmp_path))


def test_fact_load_includes_its_dimensions_and_dimension_load_excludes_facts():
    assert loading.resolve_load_scope([FACT_STOCK]) == (
        [DIM_DATE, DIM_PRODUCT],
        [FACT_STOCK],
    )
    assert loading.resolve_load_scope([DIM_CUSTOMER]) == ([DIM_CUSTOMER], [])


@pytest.mark.parametrize(
    ("load", "dimension", "reads"),
    [
        (jobs.load_dim_date, DIM_DATE, ["holidays"]),
        (jobs.load_dim_product, DIM_PRODUCT, ["products"]),
        (
            jobs.load_dim_customer,
            DIM_CUSTOMER,
            ["customers_retail", "customers_wholesale", "regions"],
        ),
        (jobs.load_dim_employee, DIM_EMPLOYEE, ["employees"]),
        (jobs.load_dim_geography, DIM_GEOGRAPHY, ["regions"]),
    ],
)
def test_dimension_load_preserves_surrogate_keys_and_facts(
    spark, copy, tmp_path, load, dimension, reads
):
    for table in reads:
        write_table(
            tmp_path / "masters" / f"{table}.parquet", table, EXTENDED_TABLES[table]
        )
    before = copy.snapshot()
    reloaded_df = load(spark, str(tmp_path / "masters"), copy.location)

    key_columns = [dimension.key, *dimension.natural_key]
    assert (
        before[dimension.name]
        .select(*key_columns)
        .exceptAll(reloaded_df.select(*key_columns))
        .isEmpty()
    )
    fresh_load_df = load(spark, str(tmp_path / "masters"))
    assert_same_table(
        reloaded_df.drop(dimension.key), fresh_load_df.drop(dimension.key)
    )
    assert_same_table(
        reloaded_df.select(dimension.key), fresh_load_df.select(dimension.key)
    )
    assert get_fact_folders(copy.snapshot()) == get_fact_folders(before)


def test_dimension_load_rejects_changes_to_referenced_keys(
    spark, staging_dir, copy, tmp_path
):
    changed_dir = write_staging(
        tmp_path / "next",
        products=EXAMPLE_TABLES["products"].replace("01,Cola", "9,Cola"),
    )
    manifests = set(Path(copy.location).glob("_published/*"))
    with pytest.raises(IntegrityError, match="load_warehouse"):
        load_dim_product(spark, changed_dir, copy.location)
    with pytest.raises(IntegrityError, match="dim_date would change keys"):
        jobs.load_dim_date(
            spark, staging_dir, copy.location, first_day=date(2001, 1, 1)
        )
    assert set(Path(copy.location).glob("_published/*")) == manifests


@pytest.mark.parametrize(
    ("load", "join"),
    [
        (jobs.load_fact_sales, jobs.star_join_sales),
        (jobs.load_fact_stock, star_join_stock),
    ],
)
def test_star_joins_from_warehouse_and_staging_match_on_holidays(
    spark, tmp_path, load, join
):
    extended_dir = write_staging(tmp_path / "staging", **EXTENDED_TABLES)
    warehouse_dir = str(tmp_path / "warehouse")
    load(spark, extended_dir, warehouse_dir)
    stored_df = join(spark, extended_dir, warehouse_dir)
    assert_same_table(stored_df, join(spark, extended_dir))
    assert not stored_df.filter("is_holiday").isEmpty() and all(
        "year=" in path for path in stored_df.inputFiles()
    )


def test_dimension_refresh_upserts_without_deleting_and_is_idempotent(
    spark, copy, tmp_path
):
    tables = {
        **EXAMPLE_TABLES,
        "products": "2,Diet Cola,1 Liter\n0,Water,1 Liter\nx,Broken,Keg",
        "stock": [],
    }
    staging = read_staging(spark, write_staging(tmp_path / "masters", **tables))
    before = copy.snapshot()
    columns = ["member_id", "member_sk", "previous_sk", "change", "sales_rows"]
    product_changes = refresh_dimensions(copy, staging).filter(
        "table_name = 'dim_product' and member_id < '3'"
    )
    assert_rows(
        product_changes.select(*columns),
        "0,7,,inserted,0\n1,1,1,kept,4\n2,2,2,updated,3",
    )
    assert_rows(
        copy.read("rejected_products").select("reason"), "product_id is missing"
    )

    refreshed = copy.snapshot()
    assert refresh_dimensions(copy, staging).filter("change != 'kept'").isEmpty()
    assert_same_table(copy.read("dim_product"), refreshed["dim_product"])
    assert get_fact_folders(copy.snapshot()) == get_fact_folders(before)


def test_overlong_holiday_names_and_regions_are_stored_and_reported(
    spark, tmp_path, caplog
):
    tables = {
        **EXAMPLE_TABLES,
        "holidays": f"2000-01-02,{'h' * 101}",
        "regions": f"{'r' * 101},Upland,Alder,01001",
    }
    staging = read_staging(spark, write_staging(tmp_path, **tables))
    warehouse = loading.load_tables(staging, Store(spark), [DIM_DATE, DIM_CUSTOMER])
    assert_rows(
        warehouse["overlong_values"],
        f"dim_date,holiday_name,2,{'h' * 101}\ndim_customer,region,1,{'r' * 101}",
    )
    assert "2 values are longer" in caplog.text


def test_reconciliation_finds_missing_surplus_and_stale_rows_without_writing(
    spark, staging_dir, loaded, tmp_path
):
    files_before = set(Path(loaded.location).rglob("*"))
    assert jobs.reconcile_warehouse(spark, staging_dir, loaded.location).isEmpty()

    details = (
        EXTENDED_TABLES["billing_detail"]
        .replace("201,1,10", "201,1,1")
        .replace("202,1,10", "998,1,1")
    )
    changed_dir = write_staging(
        tmp_path, **{**EXTENDED_TABLES, "billing_detail": details}
    )
    new_session = spark.newSession()
    assert_rows(
        jobs.reconcile_warehouse(new_session, changed_dir, loaded.location),
        """
        fact_sales,201,,1,different,95,10
        fact_sales,202,,1,surplus,120,
        fact_sales,300,,0,missing,,0
        fact_stock,,2009-01-05,0,missing,,3
        """,
    )
    assert all(
        map(
            new_session.catalog.tableExists,
            ("processed_sales", "processed_stock", "stock", "fact_sales"),
        )
    )
    assert set(Path(loaded.location).rglob("*")) == files_before


def test_reconciliation_reports_sales_whose_key_matches_multiple_customers(
    spark, staging_dir, loaded, tmp_path
):
    corrupted_store = Store(
        spark, str(shutil.copytree(loaded.location, tmp_path / "damaged"))
    )
    for name in ("dim_customer", "fact_sales"):
        corrupted_store.replace(
            name, loaded.read(name).withColumn("customer_sk", lit(1).cast("bigint"))
        )
    expected_count = loaded.read("fact_sales").count() * (
        loaded.read("dim_customer").count() - 1
    )
    mismatches = jobs.reconcile_warehouse(
        spark.newSession(), staging_dir, corrupted_store.location
    )
    assert (
        expected_count
        and [row.status for row in mismatches.collect()]
        == ["different"] * expected_count
    )


def test_verify_warehouse_is_read_only(spark, empty_dir, loaded):
    files_before = set(Path(loaded.location).rglob("*"))
    observed = dict(verify_warehouse(spark, empty_dir, loaded.location).collect())
    assert observed == {
        **EXPECTED_COUNTS,
        "sales_rows": 11,
        "stock_rows": 5,
        "sales_without_employee": 1,
        "sales_without_geography": 3,
        "sales_without_branch": 3,
    }
    assert set(Path(loaded.location).rglob("*")) == files_before


def test_integrity_checks_detect_corrupted_data(spark, empty_dir, copy):
    with copy.change() as transaction:
        transaction.replace(
            "dim_branch", transaction["dim_branch"].filter("branch_sk > 0")
        )
        transaction.append(
            "fact_sales", transaction["fact_sales"].filter("billing_id = 200")
        )
        stock = transaction["fact_stock"].withColumn(
            "closing_stock", expr("nullif(closing_stock, 5)")
        )
        transaction.replace("fact_stock", stock, "year")

    observed = dict(verify_warehouse(spark, empty_dir, copy.location).collect())
    failed_checks = {
        name: observed[name]
        for name in EXPECTED_COUNTS
        if observed[name] != EXPECTED_COUNTS[name]
    }
    assert failed_checks == {
        "unknown_branch": 0,
        "repeated_sales_keys": 2,
        "orphan_keys": 3,
    }
    assert_rows(
        find_violations(copy.snapshot(), TABLES),
        """
        fact_sales,branch_sk has no member,3
        fact_sales,primary key is repeated,4
        fact_stock,closing_stock is missing,1
        """,
    )


def test_report_on_stored_warehouse_does_not_require_staging(spark, empty_dir, copy):
    star_join_stock(spark, empty_dir, copy.location)
    holiday_df = (
        copy.read("wide_stock")
        .filter("is_holiday")
        .select("product_id", "closing_stock", "closing_litres")
    )
    assert_rows(holiday_df, "1,75,75\n2,20,6.60")
