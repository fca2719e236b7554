"""Test ingestion from files and databases into staging. The malformed records and credentials are synthetic."""

from __future__ import annotations

import csv
from uuid import uuid4
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
import pytest

from starmart.plans.staging_area import build_staging_area
from starmart.plans.sales import processed_sales
from starmart.sources.files import (
    read_customer_xml,
    read_delimited,
    read_sheet_export,
    stage_records,
)
from starmart.sources.staging import SchemaMismatch, read_staging, stage_tables
from starmart.sources.store import Store
from tests.samples import EXAMPLE_TABLES
from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    write_staging,
    write_table,
)

EDGE_CASE_PRODUCTS = [
    ("007", ' Cola, "zero" | light; tab\there ', "  "),
    ("#8", "Café \\ 茶 \\", '"'),
    ("#8", "Café \\ 茶 \\", '"'),
    (None, "null", '""'),
    (None, None, None),
]


@pytest.fixture
def area(spark, tmp_path):
    return Store(spark, str(tmp_path / "staging"))


def write_csv(path, rows, encoding="utf-8", **dialect):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("delimiter", ["|", ",", "\t"])
def test_delimited_text_is_staged_unchanged(
    spark, area, tmp_path, delimiter, multiline
):
    rows = EDGE_CASE_PRODUCTS + [("9", "two\nlines", None)] * multiline
    path = write_csv(tmp_path / "products.txt", rows, delimiter=delimiter)
    staged = stage_records(
        area,
        {"products": read_delimited(spark, path, "products", delimiter, multiline)},
    )
    assert_rows(staged["products"], rows)
    assert_rows(area.read("products_malformed"), [])


@pytest.mark.parametrize("multiline", [False, True])
def test_malformed_records_are_quarantined(spark, area, tmp_path, caplog, multiline):
    # Synthetic malformed records: too few fields, too many fields, and an unparseable amount.
    malformed_records = ["2|01/05/2009", "3|01/05/2009|1|extra", "4|01/05/2009|3,50"]
    path = tmp_path / "stock.txt"
    path.write_text("\n".join([" 01|garbled|-7.25", *malformed_records, "||"]))
    staged = stage_records(
        area, {"stock": read_delimited(spark, str(path), "stock", multiline=multiline)}
    )
    assert_rows(staged["stock"], [(" 01", "garbled", "-7.25"), (None, None, None)])
    assert_rows(
        area.read("stock_malformed"),
        [(f"file:{path}", record) for record in malformed_records],
    )
    assert "3 records do not fit stock" in caplog.text


def test_embedded_line_breaks_can_differ_from_line_separator(spark, tmp_path):
    rows = [("1", "a\r\nb", "c\rd"), ("2", "\n", None)]
    path = write_csv(
        tmp_path / "products.txt", rows, delimiter="|", lineterminator="\n"
    )
    records = read_delimited(spark, path, "products", multiline=True, record_end="\n")
    assert_rows(records.drop("file", "malformed"), rows)


def test_read_delimited_supports_latin1_encoding(spark, tmp_path):
    rows = [("1", "Limón", "1 Liter")]
    path = write_csv(tmp_path / "products.txt", rows, "latin-1", delimiter="|")
    assert_rows(
        read_delimited(spark, path, "products", encoding="ISO-8859-1").drop(
            "file", "malformed"
        ),
        rows,
    )


def test_read_sheet_export_skips_one_header_per_file(spark, area, tmp_path):
    header = ("DATE", "HOLIDAY")
    rows = [(" 2009-01-01", 'New "Year",\nobserved'), (None, None), ("DATE", "HOLIDAY")]
    (tmp_path / "sheets").mkdir()
    for name in ("first", "second"):
        write_csv(tmp_path / "sheets" / f"{name}.csv", [header, *rows])
    staged = stage_records(
        area,
        {"holidays": read_sheet_export(spark, str(tmp_path / "sheets"), "holidays")},
    )
    assert_rows(staged["holidays"], rows * 2)


def test_customer_xml_fields_are_read_as_strings(spark, area, tmp_path):
    name = 'Zoë  <Test> & "Co\'s"'
    path = tmp_path / "customers.xml"
    path.write_text(
        f"""<CUSTOMERS>
          <CUSTOMER><CUSTOMER_ID> 007 </CUSTOMER_ID><FULL_NAME>{escape(name)}</FULL_NAME>
            <BIRTH_DATE>never</BIRTH_DATE><CITY/><STATE>  </STATE><ZIPCODE>02134</ZIPCODE></CUSTOMER>
          <CUSTOMER/>
          <CUSTOMER></CUSTOMER>
          <CUSTOMER><ZIPCODE>null</ZIPCODE></CUSTOMER>
        </CUSTOMERS>""",
        encoding="utf-8",
    )
    staged = stage_records(
        area, {"customers_retail": read_customer_xml(spark, str(path))}
    )
    null_fields = (None,) * 5
    assert_rows(
        staged["customers_retail"],
        [
            ("007", name, "never", None, None, "02134"),
            (*null_fields, None),
            (*null_fields, None),
            (*null_fields, "null"),
        ],
    )


def test_malformed_xml_is_quarantined_without_dropping_later_records(
    spark, area, tmp_path
):
    path = tmp_path / "customers.xml"
    # Synthetic malformed record: the ampersand is not escaped.
    path.write_text("""<CUSTOMERS>
          <CUSTOMER><CUSTOMER_ID>1</CUSTOMER_ID></CUSTOMER>
          <CUSTOMER><CUSTOMER_ID>2</CUSTOMER_ID><FULL_NAME>Test & Sample</FULL_NAME></CUSTOMER>
          <CUSTOMER><CUSTOMER_ID>3</CUSTOMER_ID></CUSTOMER>
        </CUSTOMERS>""")
    staged = stage_records(
        area, {"customers_retail": read_customer_xml(spark, str(path))}
    )
    assert_rows(staged["customers_retail"].select("customer_id"), "1\n3")
    [(_, record)] = area.read("customers_retail_malformed").collect()
    assert "Test & Sample" in record


@pytest.fixture
def source(spark):
    """Yield a function that creates tables in an in-memory Derby database in the Spark driver JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    # The username and password are dummy test credentials.
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        f"{url};create=true", "clerk", "made-up"
    )

    def create_table(table, columns, rows):
        values = ", ".join(
            f"({', '.join('NULL' if value is None else repr(value) for value in row)})"
            for row in rows
        )
        connection.createStatement().execute(f"CREATE TABLE {table} ({columns})")
        connection.createStatement().execute(f"INSERT INTO {table} VALUES {values}")
        return url

    yield create_table
    connection.close()


def test_missing_staging_column_raises_instead_of_reporting_zero_revenue(
    spark, area, tmp_path
):
    input_dir = write_staging(tmp_path / "inputs", **EXAMPLE_TABLES)
    prices = pq.read_table(f"{input_dir}/prices.parquet").rename_columns(
        {"price": "amount"}
    )
    pq.write_table(prices, f"{input_dir}/prices.parquet")
    with pytest.raises(SchemaMismatch, match="price"):
        processed_sales(spark, input_dir)

    area.replace("prices", spark.createDataFrame(prices))
    with pytest.raises(SchemaMismatch, match="price"):
        read_staging(spark, area.location)["prices"]


def test_stage_tables_rejects_schema_mismatch(spark, area):
    mismatched_df = create_df(
        spark, "billing_id bigint, product_id string, quantity int", "1,2,3"
    )
    with pytest.raises(SchemaMismatch, match="product_id"):
        stage_tables(
            area,
            {
                "prices": create_df(spark, "prices", "1,2009-01-01,2"),
                "billing_detail": mismatched_df,
            },
        )
    assert not area.snapshot()


def test_build_staging_area_is_idempotent_and_registers_both_views(
    spark, area, tmp_path
):
    input_dir = write_staging(tmp_path / "inputs", **EXAMPLE_TABLES)
    assert_same_table(
        *(build_staging_area(spark, input_dir, area.location) for _ in range(2))
    )
    counts = spark.sql(
        "SELECT count(*), (SELECT count(*) FROM processed_stock) FROM processed_sales"
    )
    assert_rows(counts, "12,6")
    assert all(
        area.location in path for path in spark.table("processed_sales").inputFiles()
    )

    write_table(tmp_path / "inputs" / "stock.parquet", "prices", [])
    with pytest.raises(SchemaMismatch, match="stock"):
        build_staging_area(spark, input_dir, area.location)
