"""Generate date dimension rows. The fiscal year matches the calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, ordinal_day, week_of_year_sunday_start


def generate_calendar_days(
    years_df: DataFrame, year_col: str = "calendar_year"
) -> DataFrame:
    """Return one row for each day of the given years, which must be distinct."""
    first_day = F.make_date(year_col, F.lit(1), F.lit(1))
    last_day = F.make_date(year_col, F.lit(12), F.lit(31))
    day = F.col("date")
    return years_df.select(
        F.explode(F.sequence(first_day, last_day)).alias("date")
    ).select(
        date_key(day).alias("sk_date"),
        day.alias("key_date"),
        day,
        F.dayofmonth(day).alias("calendar_day"),
        F.month(day).alias("calendar_month"),
        F.quarter(day).alias("calendar_quarter"),
        F.year(day).alias("calendar_year"),
        F.date_format(day, "EEEE").alias("day_name_long"),
        F.dayname(day).alias("day_name_short"),
        F.dayofweek(day).alias("day_number_of_week"),
        F.dayofyear(day).alias("day_number_of_year"),
        ordinal_day(day).alias("day_suffix"),
        week_of_year_sunday_start(day).alias("fiscal_week"),
        F.month(day).alias("fiscal_period"),
        F.quarter(day).alias("fiscal_quarter"),
        F.year(day).alias("fiscal_year"),
        F.date_format(day, "yyyyMM").alias("fiscal_year_period"),
    )
