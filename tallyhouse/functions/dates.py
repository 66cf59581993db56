"""Date expressions. Timestamps are ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import as_column

US_DATE = "MM/dd/yyyy"
COMPACT_DATE = "yyyyMMdd"


def date_literal(value: date | str) -> Column:
    """Create a date literal from a Python date or an ISO string."""
    return F.lit(str(value)).cast("date")


def timestamp_ntz_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal; ``F.lit`` would give a datetime the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def in_date_range(
    timestamp: Column | str, start_date: Column, end_date: Column
) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    timestamp = as_column(timestamp)
    end_exclusive = F.date_add(end_date, 1)
    return (timestamp >= start_date.cast("timestamp_ntz")) & (
        timestamp < end_exclusive.cast("timestamp_ntz")
    )


def month_bounds(month: str) -> tuple[Column, Column]:
    """Return the first and last day of a month given as ``yyyy-MM``."""
    first_day = date_literal(f"{month}-01")
    return first_day, F.last_day(first_day)


def date_key(timestamp: Column | str) -> Column:
    """Return the date dimension key, an integer in ``yyyyMMdd`` form."""
    day = to_calendar_date(timestamp)
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def ordinal_day(day: Column | str) -> Column:
    """Format the day of the month as two digits with an ordinal suffix: 01st, 11th, 22nd."""
    day_of_month = F.dayofmonth(day)
    suffix = (
        F.when(day_of_month.isin(1, 21, 31), "st")
        .when(day_of_month.isin(2, 22), "nd")
        .when(day_of_month.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(F.lpad(day_of_month.cast("string"), 2, "0"), suffix)


def week_of_year_sunday_start(day: Column | str) -> Column:
    """Return the week number (1-54). Week 1 starts on 1 January and later weeks on Sunday."""
    days_since_first_sunday = F.dayofyear(day) + F.dayofweek(F.trunc(day, "year")) - 2
    return (F.floor(days_since_first_sunday / 7) + 1).cast("int")


def format_date_us(timestamp: Column | str) -> Column:
    """Format the date as ``MM/dd/yyyy``, e.g. ``07/04/2019``."""
    return F.date_format(to_calendar_date(timestamp), US_DATE)


def format_date_compact(timestamp: Column | str) -> Column:
    """Format the date as ``yyyyMMdd``, e.g. ``20190704``."""
    return F.date_format(to_calendar_date(timestamp), COMPACT_DATE)


def register_date_formats(spark: SparkSession) -> None:
    """Register ``format_date_us`` and ``format_date_compact`` as temporary SQL functions."""
    for name, pattern in (
        ("format_date_us", US_DATE),
        ("format_date_compact", COMPACT_DATE),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(day DATE) RETURNS STRING "
            f"RETURN date_format(day, '{pattern}')"
        )
