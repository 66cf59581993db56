"""Time series and date interval operators.

Rows are aggregated to one per day before any window function, so window size is bounded by the
number of days rather than by data volume, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.operators.slices import preceding_rows_window

# A sketch with 2**14 registers has a standard error of about 0.8%.
_HLL_PRECISION_BITS = 14


def merge_intervals(
    df: DataFrame, start_col: str, end_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping date intervals, treating both endpoints as inclusive.

    Returns the ``by`` columns, ``start_col``, ``end_col`` and the number of ``intervals`` merged.
    Intervals with a null date, or that end before they start, are skipped.
    """
    intervals_by_start = (
        df.filter(F.col(start_col) <= F.col(end_col))
        .groupBy(*by, start_col)
        .agg(F.max(end_col).alias(end_col), F.count("*").alias("intervals"))
    )
    starts_new_interval = ~is_true(
        F.col(start_col) <= F.max(end_col).over(preceding_rows_window(by, start_col))
    )
    return (
        intervals_by_start.withColumn(
            "_opened", F.when(starts_new_interval, F.col(start_col))
        )
        .withColumn(
            "_opened", F.max("_opened").over(Window.partitionBy(*by).orderBy(start_col))
        )
        .groupBy(*by, F.col("_opened").alias(start_col))
        .agg(F.max(end_col).alias(end_col), F.sum("intervals").alias("intervals"))
    )


def compute_rolling_totals(
    df: DataFrame, day_col: str, amount_col: str, window_days: int
) -> DataFrame:
    """Compute a rolling ``total`` per day over the last ``window_days`` days that have rows.

    The window includes the current day. ``valued_days`` counts the days in it whose sum is not
    null. The result starts with the first full window.
    """
    window = Window.orderBy(day_col).rowsBetween(1 - window_days, 0)
    return (
        df.groupBy(day_col)
        .agg(F.sum(amount_col).alias(amount_col))
        .select(
            day_col,
            F.sum(amount_col).over(window).alias("total"),
            F.count(amount_col).over(window).alias("valued_days"),
            F.count("*").over(window).alias("_days"),
        )
        .filter(F.col("_days") == window_days)
        .drop("_days")
    )


def find_daily_increases(
    df: DataFrame, by: Sequence[str], day_col: str, amount_col: str
) -> DataFrame:
    """Return the days on which a group's sum exceeds that of the previous calendar day.

    The previous day's sum is returned as ``previous_<amount_col>``. A day without rows is a gap:
    it is neither forward-filled nor treated as zero.
    """
    window = Window.partitionBy(*by).orderBy(day_col)
    previous_col = f"previous_{amount_col}"
    is_consecutive = F.datediff(day_col, F.lag(day_col).over(window)) == 1
    return (
        df.groupBy(*by, day_col)
        .agg(F.sum(amount_col).alias(amount_col))
        .withColumn(
            previous_col, F.when(is_consecutive, F.lag(amount_col).over(window))
        )
        .filter(F.col(amount_col) > F.col(previous_col))
    )


def value_at_period_prices(periods: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    """Return, for each key in ``periods``, the ``units`` sold in its periods and their ``value``.

    ``periods`` has non-null ``start_date, end_date, price``; ``sales`` has ``day, units``. A sale
    counts once for every period that covers its day. To avoid a range join, a period's units are
    computed as the running total at its end minus the running total just before its start.
    """
    period_weight = (F.col("start_date") <= F.col("end_date")).cast("int")
    signed_endpoints = F.stack(
        F.lit(2), F.date_sub("start_date", 1), -period_weight, "end_date", period_weight
    )
    boundaries = periods.select(key, "price", signed_endpoints.alias("day", "sign"))
    daily_sales = sales.groupBy(key, "day").agg(F.sum("units").alias("units"))
    cumulative_units = F.sum("units").over(Window.partitionBy(key).orderBy("day"))
    return (
        daily_sales.unionByName(boundaries, allowMissingColumns=True)
        .withColumn("units", F.col("sign") * zero_if_null(cumulative_units))
        .filter(F.col("sign").isNotNull())
        .groupBy(key)
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("price")).alias("value"),
        )
    )


def approx_rolling_distinct(
    df: DataFrame, day_col: str, member_col: str, window_days: int
) -> DataFrame:
    """Count ``rows`` and estimate distinct ``members`` over the trailing ``window_days``.

    Returns one row per day present in ``df``. Each input row is added to a single daily
    HyperLogLog sketch. Windows then merge the daily sketches, so only sketches are shuffled.
    """
    daily_sketches = df.groupBy(day_col).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(member_col, _HLL_PRECISION_BITS).alias("_sketch"),
    )
    return (
        daily_sketches.withColumn(
            "_lag", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add(day_col, "_lag").alias(day_col))
        .agg(
            F.sum("rows").alias("rows"),
            F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("members"),
            F.min("_lag").alias("_lag"),
        )
        .filter(F.col("_lag") == 0)
        .drop("_lag")
    )
