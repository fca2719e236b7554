"""Match returned units to their original purchases.

A return is a line with a negative quantity, and is credited at the price in effect when it is booked. If the
price has changed since the purchase, the customer is credited more or less than they paid.

Customers are assumed to return the most recently purchased units they still hold (LIFO). Those units are then
matched to returns chronologically, so the units allocated to a purchase never exceed its quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, struct, when

from starmart.functions.numbers import to_amount
from starmart.operators.lookups import join_null_safe
from starmart.operators.rows import union_by_name
from starmart.operators.skew import SkewSplit
from starmart.operators.totals import max_of, min_of, row_count, sum_of
from starmart.plans.prices import priced_sales_lines
from starmart.plans.sales_lines import LINE_KEY, dated
from starmart.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def match_returns_to_purchases(priced_lines: DataFrame) -> DataFrame:
    """Build one row per matched return and purchase, with the matched quantity in ``units``.

    Units exceeding the customer's holdings at the time, and all units from unknown customers, get a row with null
    purchase columns. Timestamp ties are broken by sorting purchases before returns, then by ascending invoice number.
    """
    nonzero_lines = dated(priced_lines).filter("quantity != 0")
    lines = materialize(
        nonzero_lines.select(*LINE_KEY, "sold_at", "quantity", "unit_price")
    )
    returns = lines.filter("quantity < 0")
    histories = lines.join(
        materialize(returns.select(*_CUSTOMER_PRODUCT_KEY).distinct()),
        _CUSTOMER_PRODUCT_KEY,
        "left_semi",
    )
    matched = materialize(
        _match_units(_with_returned_units(SkewSplit.by("customer_id", histories)))
    )

    matched_units = matched.groupBy(*LINE_KEY).agg(F.sum("units").alias("traced"))
    unmatched = join_null_safe(returns, matched_units, LINE_KEY, "left").selectExpr(
        *LINE_KEY,
        "sold_at as returned_at",
        "-quantity - coalesce(traced, 0) as units",
        "unit_price as credited_price",
    )
    return union_by_name(matched, unmatched.filter("units > 0"), pad=True).withColumns(
        {
            "days_kept": datediff("returned_at", "purchased_at"),
            "overcredited": to_amount(expr("units * (credited_price - paid_price)")),
        }
    )


def _with_returned_units(lines: SkewSplit) -> SkewSplit:
    """Add each line's sequence number (``turn``) and matchable ``units``, dropping lines that have none.

    For a return, these are the units the customer held: a new negative minimum in the running balance means
    that the return exceeded their holdings. For a purchase, these are the units later returned: units up to
    the minimum subsequent holding are never returned.
    """
    order_by = ["sold_at", col("quantity") < 0, "billing_id", "employee_id"]
    returned_units_sql = "least(quantity, held - least_later)"
    held_units_sql = "least(-quantity, balance - quantity - earlier_low)"
    units = expr(f"if(quantity > 0, {returned_units_sql}, {held_units_sql})")
    return (
        lines.with_running_totals(
            _CUSTOMER_PRODUCT_KEY,
            order_by,
            turn=row_count(),
            balance=sum_of("quantity"),
        )
        .with_running_totals(
            _CUSTOMER_PRODUCT_KEY,
            ["turn"],
            earlier_low=min_of(expr("balance - quantity")),
        )
        .map(
            lambda df: df.withColumn("held", expr("greatest(balance - earlier_low, 0)"))
        )
        .with_running_totals(
            _CUSTOMER_PRODUCT_KEY, [desc("turn")], least_later=min_of("held")
        )
        .map(lambda df: df.withColumn("units", units).filter("units > 0"))
    )


def _match_units(lines: SkewSplit) -> DataFrame:
    """Match purchases and returns whose cumulative unit ranges overlap. Each range start begins a new pair."""
    is_purchase = col("quantity") > 0
    is_return = col("quantity") < 0
    units = col("units")
    unit_range = struct(
        "first_unit", "end_unit", "billing_id", "employee_id", "sold_at", "unit_price"
    )

    def with_unit_range(df: DataFrame) -> DataFrame:
        end = when(is_purchase, col("bought")).otherwise(col("brought_back"))
        return df.withColumns({"first_unit": end - units, "end_unit": end})

    cumulative_units = {
        "bought": sum_of(when(is_purchase, units)),
        "brought_back": sum_of(when(is_return, units)),
    }
    latest_ranges = {
        "sale": max_of(when(is_purchase, unit_range)),
        "back": max_of(when(is_return, unit_range)),
    }
    lines_with_ranges = lines.with_running_totals(
        _CUSTOMER_PRODUCT_KEY, ["turn"], **cumulative_units
    ).map(with_unit_range)
    return (
        lines_with_ranges.with_running_totals(
            _CUSTOMER_PRODUCT_KEY, ["first_unit"], **latest_ranges
        )
        .rows()
        .selectExpr(
            "back.billing_id",
            "customer_id",
            "back.employee_id",
            "product_id",
            "back.sold_at as returned_at",
            "least(nvl(sale.end_unit, 0), nvl(back.end_unit, 0)) - first_unit as units",
            "back.unit_price as credited_price",
            "sale.sold_at as purchased_at",
            "sale.billing_id as purchase_billing_id",
            "sale.unit_price as paid_price",
        )
        .filter("units > 0")
    )


def traced_returns(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Report each return with its matched purchases, the days since purchase and the overcredited amount."""
    return match_returns_to_purchases(priced_sales_lines(spark, staging_dir))
