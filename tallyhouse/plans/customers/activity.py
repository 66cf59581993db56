"""Queries on customer activity and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal, to_calendar_date, in_date_range
from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import divide_and_round
from tallyhouse.operators.propensity import score_repeat_orders
from tallyhouse.operators.sequences import find_run_starts
from tallyhouse.operators.timelines import approx_rolling_distinct
from tallyhouse.sources.tables import read_table


def daily_active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = date(2019, 7, 27),
    days: int = 30,
) -> DataFrame:
    """Count the distinct customers who ordered on each of the ``days`` up to ``last_day``."""
    end_date = date_literal(last_day)
    return (
        read_table(spark, data_dir, "order_headers")
        .filter(in_date_range("order_date", F.date_sub(end_date, days - 1), end_date))
        .groupBy(to_calendar_date("order_date").alias("order_day"))
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate distinct customers over the trailing ``days``, for every day with orders.

    The estimate is typically within 1% of the true number. The order count is exact.
    """
    orders = read_table(spark, data_dir, "order_headers")
    dated_orders = orders.withColumn("order_day", to_calendar_date("order_date"))
    return approx_rolling_distinct(
        dated_orders, "order_day", "customer_id", days
    ).withColumnsRenamed({"rows": "order_count", "members": "active_customers"})


def first_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of first orders requested for the same day, and next-day retention.

    All orders placed on a customer's first order date count as first orders.
    """
    order_day = to_calendar_date("order_date")
    window = Window.partitionBy("customer_id").orderBy("day")
    totals = (
        read_table(spark, data_dir, "order_headers")
        .groupBy("customer_id", order_day.alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("wanted_date") == order_day).alias("immediate"),
        )
        .withColumns(
            {"nth": F.row_number().over(window), "next": F.lead("day").over(window)}
        )
        .filter(F.col("nth") == 1)
        .agg(
            zero_if_null(F.sum("orders")).alias("first_orders"),
            zero_if_null(F.sum("immediate")).alias("immediate_orders"),
            F.count("*").alias("customers"),
            F.count_if(F.datediff("next", "day") == 1).alias("returning_customers"),
        )
    )
    immediate_percent = divide_and_round(
        100 * F.col("immediate_orders"), "first_orders", 2
    )
    retention = divide_and_round("returning_customers", "customers", 2)
    return totals.select(
        "first_orders",
        "immediate_orders",
        immediate_percent.cast("decimal(5,2)").alias("immediate_percent"),
        "customers",
        "returning_customers",
        retention.cast("decimal(3,2)").alias("retention"),
    )


def consecutive_order_runs(
    spark: SparkSession, data_dir: str, *, length: int = 3
) -> DataFrame:
    """Find customers with ``length`` consecutive order IDs, and count those runs."""
    orders = read_table(spark, data_dir, "order_headers")
    run_starts = find_run_starts(orders, "order_id", "customer_id", length)
    return run_starts.groupBy("customer_id").agg(F.count("*").alias("run_starts"))


def repeat_order_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2020, 1, 1),
    horizon_days: int = 182,
) -> DataFrame:
    """Score each customer's likelihood of ordering again, training on orders before ``cutoff``."""
    return score_repeat_orders(
        read_table(spark, data_dir, "order_headers"), cutoff, horizon_days
    )


def mean_process_time(
    spark: SparkSession,
    data_dir: str,
    *,
    start_type: str = "view",
    end_type: str = "purchase",
) -> DataFrame:
    """Compute each user's mean time from a start event to an end event, in seconds.

    A process is one user's events on one day. It runs from the last start event to the last end
    event, and is counted only if both exist.
    """
    start_ts = F.max(F.when(F.col("event_type") == start_type, F.col("ts")))
    end_ts = F.max(F.when(F.col("event_type") == end_type, F.col("ts")))
    mean_seconds = divide_and_round(
        F.sum("microseconds"), F.count("microseconds") * 1_000_000, 3
    )
    return (
        read_table(spark, data_dir, "events")
        .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", to_calendar_date("ts"))
        .agg(
            ((end_ts - start_ts).cast("decimal(12,6)") * 1_000_000)
            .cast("long")
            .alias("microseconds")
        )
        .groupBy("user_id")
        .agg(
            F.count("microseconds").alias("processes"),
            mean_seconds.cast("decimal(12,3)").alias("mean_seconds"),
        )
    )
