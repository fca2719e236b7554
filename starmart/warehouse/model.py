"""Star schema table definitions: keys, required columns and string length limits."""

from __future__ import annotations

from dataclasses import dataclass

from starmart.operators.constraints import ColumnRule, optional, required

# Partition column added to fact tables. Sales are also partitioned by invoice block.
YEAR_COLUMN = "year"


@dataclass(frozen=True)
class Table:
    """A dimension table, or a fact table if it has ``dimensions``. Rejected rows go to its ``quarantine`` table.

    A dimension's ``natural_key`` identifies a member across loads. ``advised_widths`` are advisory length
    limits: values that exceed them are reported but still stored.
    """

    name: str
    primary_key: tuple[str, ...]
    rules: tuple[ColumnRule, ...]
    quarantine: str | None = None
    dimensions: tuple[Table, ...] = ()
    natural_key: tuple[str, ...] = ()
    advised_widths: tuple[ColumnRule, ...] = ()

    @property
    def key(self) -> str:
        """The dimension's surrogate key column, which has the same name in the fact tables."""
        (key,) = self.primary_key
        return key

    @property
    def columns(self) -> list[str]:
        return [rule.name for rule in self.rules]

    def rules_for(self, *columns: str) -> list[ColumnRule]:
        return [rule for rule in self.rules if rule.name in columns]


DIM_DATE = Table(
    "dim_date",
    primary_key=("date_sk",),
    natural_key=("calendar_date",),
    advised_widths=(optional("holiday_name", 100),),
    rules=(
        required("date_sk"),
        required("calendar_date"),
        required("day"),
        required("month"),
        required("month_name", 20),
        required("quarter"),
        required("semester"),
        required("year"),
        required("weekday"),
        required("weekday_name", 20),
        required("is_weekend"),
        required("is_holiday"),
        optional("holiday_name"),
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    primary_key=("product_sk",),
    natural_key=("product_id",),
    quarantine="rejected_products",
    rules=(
        required("product_sk"),
        required("product_id"),
        required("description", 100),
        required("category", 50),
        required("packaging", 100),
        required("is_diet"),
        required("capacity_ml"),
        required("container_type", 20),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    primary_key=("customer_sk",),
    natural_key=("customer_id",),
    advised_widths=(optional("region", 100),),
    quarantine="rejected_customers",
    rules=(
        required("customer_sk"),
        required("customer_id", 50),
        required("full_name", 100),
        optional("birth_date"),
        required("customer_type", 20),
        optional("city", 100),
        optional("state", 100),
        optional("region"),
        optional("zip_code", 100),
    ),
)

DIM_EMPLOYEE = Table(
    "dim_employee",
    primary_key=("employee_sk",),
    natural_key=("employee_id",),
    quarantine="rejected_employees",
    rules=(
        required("employee_sk"),
        required("employee_id", 50),
        required("full_name", 100),
        optional("gender", 10),
        optional("category", 50),
        optional("employment_date"),
        optional("education_level", 50),
        optional("age"),
        optional("birth_date"),
        optional("tenure_years"),
        optional("age_band", 30),
    ),
)

DIM_GEOGRAPHY = Table(
    "dim_geography",
    primary_key=("geography_sk",),
    natural_key=("region", "state", "city", "zip_code"),
    quarantine="rejected_regions",
    rules=(
        required("geography_sk"),
        required("region", 100),
        required("state", 100),
        required("city", 100),
        optional("zip_code", 100),
    ),
)

DIM_BRANCH = Table(
    "dim_branch",
    primary_key=("branch_sk",),
    natural_key=("branch_id",),
    rules=(required("branch_sk"), required("branch_id"), required("branch_type", 50)),
)

FACT_SALES = Table(
    "fact_sales",
    primary_key=("billing_id", "product_sk"),
    quarantine="rejected_sales",
    dimensions=(
        DIM_DATE,
        DIM_PRODUCT,
        DIM_CUSTOMER,
        DIM_EMPLOYEE,
        DIM_GEOGRAPHY,
        DIM_BRANCH,
    ),
    rules=(
        required("date_sk"),
        required("product_sk"),
        required("customer_sk"),
        required("employee_sk"),
        required("geography_sk"),
        optional("branch_sk"),
        required("billing_id"),
        required("quantity"),
        required("litres"),
        required("gross_amount"),
        required("invoice_total"),
        optional("discount_pct"),
        required("invoice_discount"),
        required("invoice_net"),
    ),
)

FACT_STOCK = Table(
    "fact_stock",
    primary_key=("date_sk", "product_sk"),
    quarantine="rejected_stock",
    dimensions=(DIM_DATE, DIM_PRODUCT),
    rules=(
        required("date_sk"),
        required("product_sk"),
        required("max_movement"),
        required("closing_stock"),
    ),
)

DIMENSIONS = FACT_SALES.dimensions
FACTS = (FACT_SALES, FACT_STOCK)
TABLES = (*DIMENSIONS, *FACTS)
