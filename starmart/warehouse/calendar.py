"""The calendar dimension and its holidays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, lit, posexplode, when

from starmart.functions.dates import calendar_attributes, is_weekend
from starmart.functions.parsing import read_date, parse_strict
from starmart.operators.lookups import update_from

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2099, 12, 31)


def date_spine(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Generate ``date_sk`` and ``calendar_date`` for an inclusive date range. Keys are sequential from 1."""
    if end_date < start_date:
        raise ValueError(
            f"The calendar cannot end on {end_date}, before it starts on {start_date}"
        )
    offset = col("id").cast("int")
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        (offset + 1).alias("date_sk"),
        date_add(lit(start_date), offset).alias("calendar_date"),
    )


def build_base_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the calendar dimension with no holidays flagged."""
    holiday_defaults = {
        "is_holiday": lit(False),
        "holiday_name": lit(None).cast("string"),
    }
    return date_spine(spark, start_date, end_date).withColumns(
        {**calendar_attributes("calendar_date"), **holiday_defaults}
    )


def parse_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return one row per ``holiday_date`` with the ``name`` that sorts first. An unparseable date fails the job."""
    holiday_date = parse_strict(read_date, "holiday_date").alias("holiday_date")
    return holidays.groupBy(holiday_date).agg(F.min("holiday_name").alias("name"))


def with_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag and name the dates on the holiday sheet. Holidays do not recur, and existing flags are never cleared."""
    return update_from(
        calendar,
        parse_holiday_dates(holidays),
        on=col("calendar_date") == col("holiday_date"),
        assignments={"is_holiday": lit(True), "holiday_name": col("name")},
    )


def with_day_type(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``day_type`` for each ``calendar_date``: holiday, eve, weekend or working, in order of precedence.

    This is intended for analysis, so unparseable holiday dates are ignored.
    """
    holiday_date = read_date("holiday_date")
    holiday_offsets_df = (
        holidays.select(
            posexplode(array(holiday_date, date_sub(holiday_date, 1))).alias(
                "ahead", "calendar_date"
            )
        )
        .groupBy("calendar_date")
        .agg(F.min("ahead").alias("days_to_holiday"))
    )
    day_type = (
        when(col("days_to_holiday") == 0, "holiday")
        .when(col("days_to_holiday") == 1, "eve")
        .when(is_weekend("calendar_date"), "weekend")
        .otherwise("working")
    )
    return df.join(holiday_offsets_df, "calendar_date", "left").select(
        *df.columns, day_type.alias("day_type")
    )
