"""Update the stored date dimension from a holiday sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.sources.store import Store
from starmart.warehouse.calendar import with_holidays
from starmart.warehouse.integrity import report_overlong_values, require_integrity
from starmart.warehouse.model import DIM_DATE


def update_holidays(warehouse: Store, holidays: DataFrame) -> DataFrame:
    """Flag the given dates as holidays in the date dimension, and return all dates that are now holidays.

    Surrogate keys and existing holidays are preserved, so the fact tables do not need reloading.
    """
    with warehouse.change() as txn:
        calendar = txn.replace(
            DIM_DATE.name, with_holidays(txn[DIM_DATE.name], holidays)
        )
        require_integrity(txn, [DIM_DATE])
        report_overlong_values(txn)
    return calendar.filter("is_holiday").select(
        "date_sk", "calendar_date", "holiday_name"
    )
