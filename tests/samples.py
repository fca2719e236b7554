"""Small staging tables. All names, addresses and malformed values are synthetic test data."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random
from typing import Any

# Hand-written sales data: the tests assert a manually calculated total for each invoice.
EXAMPLE_SALES = {
    "billing_history": """
        1,100,2008-06-01 10:00:00,1,536871149,1,2
        2,100,2008-06-01 10:00:00,1,536871149,1,3
        3,100,,1,536871149,1,1
        4,100,2008-06-01 10:00:00,1,536871149,,9
        5,101,2008-12-31 09:00:00,2,1,2,4
        6,102,2008-12-31 09:00:00,2,1,2,1
        7,,2008-06-01 10:00:00,1,1,1,1
        8,103,,1,1,1,1
    """,
    "billing": """
        101,2009-01-02 09:00:00,2,1,2,east
        102,2009-01-02 09:00:00,2,1,2,West
        200,2009-02-01 12:00:00,1,1,1,north
        201,2009-02-01 11:59:59,1,1,1,South
        202,2009-03-31 08:00:00,2,1,2,East
        203,2009-03-31 00:00:00,2,1,2,East
        204,2009-05-05 10:00:00,1,1,1,West
        205,2009-05-05 10:00:00,1,1,1,West
    """,
    "billing_detail": """
        101,2,6
        102,2,1
        200,1,20
        200,2,4
        201,1,10
        202,1,10
        203,5,5
        204,3,3
        204,4,1
        204,6,2
        204,7,1
        204,,5
        999,1,1
    """,
    "prices": """
        1,2008-01-01 00:00:00,10.00
        1,2009-02-01 12:00:00,12.00
        2,2008-01-01 00:00:00,2.50
        2,never,99.00
        3,2008-01-01 00:00:00,4.00
        3,2009-01-01 00:00:00,unknown
        4,2010-01-01 00:00:00,6.00
        5,2008-01-01 00:00:00,20.02
        6,2008-01-01 00:00:00,0.90
        6,2008-01-01 00:00:00,1.00
        x,2008-01-01 00:00:00,99.00
    """,
    "discounts": """
        1,2009-01-01,2009-03-31,100,5
        2,2009-02-01,,200,10
        3,2008-01-01,soon,0,50
        4,2009-05-01,,0,high
    """,
    "products": """
        01,Cola,1 Liter
        2,Diet Cola," 330 cm3 can "
        3,Lager Beer,670 cm3
        4,Orange Juice,2 Liter
        5,Energy Drink,500 cm3 can
        6,Soda,Keg
    """,
}

EXAMPLE_STOCK = """
    1,12/31/2008 10:00:00,5.00
    1,01/05/2009 08:00:00,100.00
    1,01/05/2009 17:00:00,-30.00
    1," 01/07/2009 09:00:00",-20.00
    2,01/05/2009 08:00:00,10.00
    2,01/05/2009 09:00:00,10.00
    2,01/06/2009 09:00:00,
    02,01/08/2009 09:00:00,1.00
"""

EXAMPLE_TABLES = {
    **EXAMPLE_SALES,
    "stock": EXAMPLE_STOCK,
    "customers_retail": "1,Ana Test,1980-02-29,Alder,Upland,01001",
    "customers_wholesale": "2,Bo Sample,1960-01-01,Birch,Lowland,02002",
    "employees": "1,Cy Example,Seller,2001-06-01,1975-12-31,College,F",
    "regions": """
        East,Upland,Alder,01001
        East,Upland,Aspen,01002
        West,Lowland,Birch,02002
        Central,Midland,Cedar,03003
    """,
    "holidays": "2009-01-05,Founders Day",
}


def generate_dirty_tables(seed: int) -> dict[str, list[tuple[Any, ...]]]:
    """Generate dirty, low-cardinality tables with frequent ties, duplicates, nulls and boundary values.

    The keys are skewed: one invoice, one customer and one product each account for about a third of the rows.
    """
    rng = Random(seed)

    def pick(*values: Any) -> Any:
        return rng.choice(values)

    def maybe_corrupt(value: Any, *edge_cases: Any) -> Any:
        return pick(None, *edge_cases) if rng.random() < 0.15 else value

    def make_skewed_key(hot_key: int, num_keys: int, *edge_cases: int) -> int | None:
        return maybe_corrupt(
            pick(hot_key, rng.randrange(num_keys), rng.randrange(num_keys)), *edge_cases
        )

    def make_id_string(number: int) -> str:
        return pick(f"{number}", f"{number}", f"0{number}", f" {number} ")

    def make_date() -> date:
        # In some time zones 2008-10-19 has no midnight because of a DST transition.
        boundary_dates = [
            (2008, 2, 29),
            (2008, 10, 19),
            (2008, 12, 31),
            (2009, 1, 1),
            (2011, 1, 1),
            (2011, 12, 31),
        ]
        return pick(
            date(*pick(*boundary_dates)),
            date(2007, 12, 20) + timedelta(9 * rng.randrange(170)),
        )

    def make_timestamp() -> str:
        return f"{make_date()} {pick('00:00:00', '00:30:00', '12:00:00', '23:59:59')}"

    def make_sold_at() -> str | None:
        return maybe_corrupt(
            make_timestamp(),
            "1970-01-01 00:00:00",
            "2100-01-01 00:00:00",
            f"{make_date()} 23:59:59.5",
        )

    def make_raw_timestamp() -> str | None:
        return maybe_corrupt(
            pick(make_timestamp(), f" {make_date()} "),
            "",
            "soon",
            "2009-02-30",
            "9999-12-31",
            "1900-01-01",
        )

    def make_quantity() -> int | None:
        return maybe_corrupt(rng.randrange(1, 12), 0, -3, 700)

    def make_billing_id(start_id: int) -> int | None:
        return maybe_corrupt(
            pick(150, start_id + rng.randrange(200), start_id + rng.randrange(200)),
            -5,
            2**62,
        )

    def make_party_id(
        billing_id: int | None, hot_key: int, num_keys: int
    ) -> int | None:
        default_id = (
            hot_key
            if billing_id is None or billing_id % 3 == 0
            else billing_id % num_keys
        )
        return maybe_corrupt(default_id, rng.randrange(num_keys), 536871149)

    def make_customer_row() -> tuple[Any, ...]:
        name = pick(
            "Ana Test",
            "ANA  TEST",
            "Ana Tést",
            "Anna Tes",
            "Bo <&> 'Q' \"R\"",
            "Жанна Тест",
            "Al",
        )
        birth_date = maybe_corrupt(
            pick("1980-02-29", "1968-12-31 08:00:00", "2009-01-01"), "", "not given"
        )
        zip_code = maybe_corrupt(pick("01001", " 01001", "02002", "03003"), "", "99999")
        customer_id = maybe_corrupt(
            str(rng.randrange(40)), "", " 7 ", "07", "x1", "9" * 51
        )
        return (
            customer_id,
            maybe_corrupt(name, " ", "n" * 101),
            birth_date,
            maybe_corrupt("Alder", "c" * 101),
            maybe_corrupt("Upland"),
            zip_code,
        )

    def make_history_row() -> tuple[Any, ...]:
        billing_id = make_billing_id(0)
        party_ids = make_party_id(billing_id, 7, 42), make_party_id(billing_id, 1, 9)
        return (
            maybe_corrupt(rng.randrange(900)),
            billing_id,
            make_sold_at(),
            *party_ids,
            make_skewed_key(3, 14, 99),
            make_quantity(),
        )

    def make_billing_row() -> tuple[Any, ...]:
        billing_id = make_billing_id(100)
        region = maybe_corrupt(
            pick("East", "east", "West ", "North", "NORTH  ", "South"),
            "",
            " North",
            "N/A",
            "Export",
        )
        party_ids = make_party_id(billing_id, 7, 42), make_party_id(billing_id, 1, 9)
        return (
            billing_id,
            make_sold_at(),
            *party_ids,
            maybe_corrupt(pick(1, 2), 3, -1, -7),
            region,
        )

    def make_price_row() -> tuple[Any, ...]:
        price = maybe_corrupt(
            f"{rng.uniform(0.5, 30):.3f}", "", "3,50", "0", "-1.25", " 2 ", "9" * 17
        )
        return (
            maybe_corrupt(make_id_string(pick(3, rng.randrange(12))), "", "x"),
            make_raw_timestamp(),
            price,
        )

    def make_discount_row() -> tuple[Any, ...]:
        min_amount = maybe_corrupt(
            pick("0", "40", "40.00", "150.5", "600"), "any", "-100"
        )
        percentage = maybe_corrupt(
            pick("5", "7.25", "12.5", "12.5", "33.335"), "5%", "1250", "0", "-2"
        )
        return (
            maybe_corrupt(make_id_string(rng.randrange(9)), ""),
            make_raw_timestamp(),
            make_raw_timestamp(),
            min_amount,
            percentage,
        )

    def make_product_row() -> tuple[Any, ...]:
        description = pick(
            "Diet Cola",
            'ginger BEER, "dry"',
            "Cola|Energy Drink",
            "Water",
            " Juice Soda ",
        )
        packaging = pick(
            "1 Liter", " 2 LITER ", "670 cm3", "330 cm3 can", "500 CM3 Can", "Keg can"
        )
        return (
            maybe_corrupt(make_id_string(rng.randrange(13))),
            maybe_corrupt(description, "", "d" * 101),
            maybe_corrupt(packaging, " "),
        )

    def make_employee_row() -> tuple[Any, ...]:
        name = maybe_corrupt(pick("Cy Example", 'Di "D", Sample', "Ed\nTest"), "")
        birth_date = maybe_corrupt(
            pick("1981-12-31", "1982-01-01", "1961-12-31", "1970-05-05"),
            "?",
            "2012-01-01",
        )
        employee_id = maybe_corrupt(make_id_string(rng.randrange(8)), "536871149", "")
        gender = maybe_corrupt(pick("F", "m"), "not recorded")
        return (
            employee_id,
            name,
            maybe_corrupt(pick("Seller", "Trainee")),
            make_raw_timestamp(),
            birth_date,
            maybe_corrupt("College"),
            gender,
        )

    def make_region_row() -> tuple[Any, ...]:
        name = maybe_corrupt(pick("East", "EAST", " West ", "Central"), "N/A", "")
        return (
            name,
            maybe_corrupt("Upland", "N/A"),
            maybe_corrupt(pick("Alder", "Birch")),
            maybe_corrupt(pick("01001", "02002 "), ""),
        )

    def make_holiday_row() -> tuple[Any, ...]:
        return maybe_corrupt(
            pick(f" {make_date()}", make_timestamp()), "1999-12-25", "2100-01-01"
        ), maybe_corrupt(pick("Alder Day", " Birch Day"))

    def make_stock_row() -> tuple[Any, ...]:
        moved_at = (
            pick("", " ")
            + f"{make_date():%m/%d/%Y}"
            + pick("", " 08:00:00", " 17:30:00", " --:--")
        )
        variation = maybe_corrupt(
            pick("-5", "-5", "-6", "-4.5", "-7", "20", "35.25"), "0", "-400"
        )
        return (
            maybe_corrupt(
                make_id_string(pick(3, rng.randrange(15), rng.randrange(15)))
            ),
            maybe_corrupt(moved_at),
            variation,
        )

    row_factories = {
        "billing_history": (make_history_row, 800),
        "billing": (make_billing_row, 250),
        "billing_detail": (
            lambda: (make_billing_id(100), make_skewed_key(3, 14, 99), make_quantity()),
            800,
        ),
        "prices": (make_price_row, 120),
        "discounts": (make_discount_row, 30),
        "products": (make_product_row, 35),
        "customers_retail": (make_customer_row, 90),
        "customers_wholesale": (make_customer_row, 50),
        "employees": (make_employee_row, 30),
        "regions": (make_region_row, 25),
        "holidays": (make_holiday_row, 20),
        "stock": (make_stock_row, 700),
    }
    tables = {}
    for name, (make_row, row_count) in row_factories.items():
        rows = [make_row() for _ in range(row_count)]
        tables[name] = [
            *rows,
            *rng.sample(rows, row_count // 10),
            (None,) * len(rows[0]),
        ]
    tables["regions"].append(("N/A",) * 4)
    tables["stock"] += [
        ("20", None, "8"),
        ("21", "03/04/2010", None),
        ("22", "01/01/2012 08:00:00", "-1"),
    ]
    return tables
