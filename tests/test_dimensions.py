"""Test the dimension builders on hand-written rows. All people and places are fictional."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.warehouse.calendar import date_spine
from starmart.warehouse.dimensions import (
    dim_branch,
    dim_customer,
    dim_employee,
    build_geography_dimension,
    dim_product,
)
from starmart.warehouse.jobs import load_dim_date
from tests.support import assert_rows, create_df, write_staging


def test_date_dimension_has_calendar_attributes_and_holidays(either_session, tmp_path):
    holidays = "2000-01-01,New Year\n2000-01-01 09:00:00,Bank Holiday\n2000-07-01,\n1999-12-25,Christmas\n,Nameless"
    dim_date_df = load_dim_date(
        either_session, write_staging(tmp_path, holidays=holidays)
    )
    assert (dim_date_df.count(), dim_date_df.filter("is_holiday").count()) == (
        36_525,
        2,
    )
    assert_rows(
        dim_date_df.filter("date_sk in (1, 2, 60, 183, 36525)"),
        """
        1,2000-01-01,1,1,January,1,1,2000,7,Saturday,true,true,Bank Holiday
        2,2000-01-02,2,1,January,1,1,2000,1,Sunday,true,false,
        60,2000-02-29,29,2,February,1,1,2000,3,Tuesday,false,false,
        183,2000-07-01,1,7,July,3,2,2000,7,Saturday,true,true,
        36525,2099-12-31,31,12,December,4,2,2099,5,Thursday,false,false,
        """,
    )


def test_date_spine_is_inclusive_and_rejects_reversed_range(spark):
    assert_rows(date_spine(spark, date(2024, 2, 29), date(2024, 2, 29)), "1,2024-02-29")
    with pytest.raises(ValueError, match="cannot end"):
        date_spine(spark, date(2024, 3, 1), date(2024, 2, 29))


def test_product_dimension(spark):
    rows = f"""
        10,Cola-flavoured BEER,670 cm3
        09,Diet Soda," 330 cm3 Can "
        9,Soda,1 Liter
        11,Water,Keg can
        x,Cola,1 Liter
        12,{"d" * 101},1 Liter
        13,Cola," "
    """
    products = dim_product(create_df(spark, "products", rows))
    assert_rows(
        products.members,
        """
        1,9,Diet Soda,Soda,330 cm3 Can,true,330,Can
        2,10,Cola-flavoured BEER,Beer,670 cm3,false,670,Bottle
        3,11,Water,Other,Keg can,false,0,N/A
        """,
    )
    assert_rows(
        products.rejected.select("product_code", "reason"),
        "x,product_id is missing\n12,description is over 100 characters\n13,packaging is missing",
    )


def test_customer_dimension(spark):
    schema = "customer_id string, full_name string, birth_date string, city string, state string, zip_code string"
    rows = """
        7,Abe Test,1960-01-01,Alder,Upland,01001,Wholesale
        7,Zed Test,not given,Birch,,02002,Retail
        " 7",Zed Test,1970-01-01,,Lowland," 02002",Retail
        07,Flo Sample,,,,99999,Wholesale
        8,,1970-01-01,Alder,Upland,01001,Retail
    """
    regions_df = create_df(
        spark, "regions", "West,,,02002\nEast,,,02002\nSouth,,,01001\nSouth,,,"
    )
    customers = dim_customer(
        create_df(spark, f"{schema}, customer_type string", rows), regions_df
    )
    assert_rows(
        customers.members,
        "1,07,Flo Sample,,Wholesale,,,,99999\n2,7,Zed Test,1970-01-01,Retail,,Lowland,East,02002",
    )
    assert_rows(
        customers.rejected.select("customer_id", "reason"), "8,full_name is missing"
    )


def test_employee_dimension(spark):
    rows = """
        1,Cy Example,Seller,2001-07-01,1980-06-30,College,F
        2,Di Example,,2010-07-01,unknown,,
        3,Ed Example,Seller,2001-07-01,1980-06-30,College,not recorded
        536871149,Impostor,Seller,2001-07-01,1980-06-30,College,M
    """
    employees = dim_employee(
        create_df(spark, "employees", rows), as_of=date(2010, 6, 30)
    )
    assert_rows(
        employees.members,
        """
        -1,536871149,N/A,N/A,N/A,,N/A,,,,N/A
        1,1,Cy Example,F,Seller,2001-07-01,College,30,1980-06-30,8,30-39
        2,2,Di Example,,,2010-07-01,,,,,
        """,
    )
    assert_rows(employees.rejected.select("employee_id"), "3\n536871149")


def test_geography_dimension(spark):
    rows = 'East,Upland,Alder,01001\n"East ",Upland,Alder,01001\nEAST,Upland,Alder,\nN/A,N/A,N/A,N/A\nWest,,Birch,02002'
    geography = build_geography_dimension(create_df(spark, "regions", rows))
    assert_rows(
        geography.members,
        "-1,N/A,N/A,N/A,N/A\n1,EAST,Upland,Alder,\n2,East,Upland,Alder,01001",
    )
    assert_rows(
        geography.rejected.select("reason"),
        "repeats the unknown member\nstate is missing",
    )


def test_branch_dimension(spark):
    assert_rows(dim_branch(spark).members, "-1,-1,N/A\n1,1,Retail\n2,2,Wholesale")
