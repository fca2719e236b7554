"""Discount rules and how they apply to an invoice.

A rule applies if the invoice's earliest timestamp is within its validity period and the gross total meets
its minimum. Discounts never stack: the highest eligible percentage is used, even if another eligible rule
has a higher minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from starmart.functions.numbers import (
    PERCENTAGE_TYPE,
    to_amount,
    zero_if_null,
    percent_of,
)
from starmart.functions.parsing import (
    lenient_cast,
    read_amount,
    read_percentage,
    read_time,
)
from starmart.operators.temporal import Periods, with_max_effective_value, period_join

DISCOUNT_PARSERS = {
    "valid_from": read_time,
    "valid_until": read_time,
    "min_total": read_amount,
    "percentage": read_percentage,
}


def parse_discount_rules(discounts: DataFrame) -> Periods:
    """Parse the staged rules, dropping those without a valid period and minimum total.

    Only a null ``valid_until`` is open-ended. An unparseable value disables the rule, and a date without a
    time ends it at midnight.
    """
    has_valid_end = isnull("valid_until") | read_time("valid_until").isNotNull()
    rules = lenient_cast(discounts.filter(has_valid_end), DISCOUNT_PARSERS)
    return Periods(
        rules.dropna(subset=["valid_from", "min_total"]), "valid_from", "valid_until"
    )


def join_matching_rules(
    invoices: DataFrame, discounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each invoice to every rule that applies to it."""
    return period_join(
        invoices,
        parse_discount_rules(discounts),
        "sold_at",
        expr("invoice_total >= min_total"),
        how,
    )


def with_best_discount(df: DataFrame, discounts: DataFrame, at: str) -> DataFrame:
    """Add the highest ``discount_pct`` that ``invoice_total`` qualifies for at time ``at``; 0 if no rule applies."""
    rules = parse_discount_rules(discounts)
    with_percentage = with_max_effective_value(
        df, rules, at, value="percentage", measure="invoice_total", minimum="min_total"
    )
    return with_percentage.select(
        *df.columns,
        zero_if_null("percentage").cast(PERCENTAGE_TYPE).alias("discount_pct"),
    )


def with_net_amounts(df: DataFrame) -> DataFrame:
    """Add ``invoice_discount`` and ``invoice_net``.

    They are rounded independently, so their sum may differ from the total by a cent.
    """
    exact_discount = percent_of("invoice_total", "discount_pct")
    return df.withColumns(
        {
            "invoice_discount": to_amount(exact_discount),
            "invoice_net": to_amount(col("invoice_total") - exact_discount),
        }
    )


def apply_discounts(
    df: DataFrame, discounts: DataFrame, at: str = "sold_at"
) -> DataFrame:
    """Add ``discount_pct``, ``invoice_discount`` and ``invoice_net`` to rows with an ``invoice_total``."""
    return with_net_amounts(with_best_discount(df, discounts, at))
