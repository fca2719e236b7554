"""Processed sales: invoice lines valued at the price and discount effective at the time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lag

from starmart.functions.dates import as_date
from starmart.functions.numbers import to_litres, zero_if_null
from starmart.operators.lookups import join_aggregate
from starmart.operators.skew import SkewSplit
from starmart.plans.invoices import with_invoice_measures
from starmart.plans.prices import get_staged_priced_lines
from starmart.plans.products import get_product_capacity
from starmart.plans.sales_lines import dated
from starmart.sources.staging import register_view, read_staging
from starmart.sources.store import Tables

# Line-level measures are additive.
LINE_MEASURES = ("quantity", "litres", "gross_amount")
# Invoice-level measures repeat on each line of the invoice, so they must not be summed over lines.
INVOICE_MEASURES = ("invoice_total", "discount_pct", "invoice_discount", "invoice_net")


def with_litres(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``litres`` sold, or 0 for an unknown product. Duplicate product rows fan out the matching lines."""
    with_capacity = lines.join(get_product_capacity(products), "product_id", "left")
    return with_capacity.select(
        *lines.columns,
        to_litres("quantity", zero_if_null("capacity_ml")).alias("litres"),
    )


def with_distinct_litres(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Like :func:`with_litres`, but deduplicated without running ``distinct`` on the lines.

    A line fans out only for a capacity whose litres differ from those of the product's next smaller capacity.
    """
    capacity_window = Window.partitionBy("product_id").orderBy("capacity_ml")
    capacities = (
        get_product_capacity(products)
        .distinct()
        .withColumn("smaller_ml", lag("capacity_ml").over(capacity_window))
    )
    return (
        join_aggregate(lines, capacities, ["product_id"], "left")
        .withColumn("litres", to_litres("quantity", zero_if_null("capacity_ml")))
        .filter(
            isnull("smaller_ml")
            | ~to_litres("quantity", "smaller_ml").eqNullSafe(col("litres"))
        )
        .select(*lines.columns, "litres")
    )


def select_sales_columns(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the output columns, casting customer and employee ids to strings to match the master data."""
    return lines.select(
        as_date("sold_at").alias("sale_date"),
        "billing_id",
        col("customer_id").cast("string"),
        col("employee_id").cast("string"),
        "product_id",
        "branch_id",
        "region",
        *LINE_MEASURES,
        *INVOICE_MEASURES,
        *extra_cols,
    )


def build_discounted_lines(
    staging: Tables, customers: DataFrame | None = None
) -> SkewSplit:
    """Merge, price and discount the staged sales.

    Undated lines are filtered out last, because an undated row still adds its quantity to a dated row with
    the same line key.
    """
    return with_invoice_measures(
        get_staged_priced_lines(staging, customers), staging["discounts"]
    ).map(dated)


def process_sales(staging: Tables) -> DataFrame:
    return select_sales_columns(
        with_litres(build_discounted_lines(staging).rows(), staging["products"])
    )


def processed_sales(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return priced and discounted sales lines from both systems, and register the view ``processed_sales``."""
    return register_view(
        process_sales(read_staging(spark, staging_dir)), "processed_sales"
    )
