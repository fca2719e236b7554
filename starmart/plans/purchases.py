"""Customer purchase dates, taken from the invoice headers of both systems without merging their lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starmart.functions.dates import as_date
from starmart.operators.rows import union_by_name
from starmart.sources.store import Tables

# Default as-of date for lookback jobs. They never use the current date, so reruns are deterministic.
LAST_TRADING_DAY = date(2011, 12, 31)
LAST_YEAR_START = LAST_TRADING_DAY.replace(month=1, day=1)


def get_customer_visits(staging: Tables) -> DataFrame:
    """Return ``customer_id`` and ``day`` for every header and historical row that has both, keeping duplicates."""
    feeds = (
        staging[name].select("customer_id", "sold_at")
        for name in ("billing", "billing_history")
    )
    valid_visits = union_by_name(*feeds).filter(
        "customer_id is not null and sold_at is not null"
    )
    return valid_visits.select("customer_id", as_date("sold_at").alias("day"))


def purchase_days(staging: Tables) -> DataFrame:
    """Return the distinct purchase days of each customer."""
    return get_customer_visits(staging).distinct()
