"""Flagged orders, order totals and rolling revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date, timestamp_ntz_literal
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.numbers import (
    ROUNDED_MONEY_SUM_TYPE,
    money_sum,
    divide_and_round,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.timelines import compute_rolling_totals
from tallyhouse.sources.tables import read_table

_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_due"]


def flagged_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(1996, 12, 31),
    total_above: int = 200,
    note_bytes_above: int = 15,
) -> DataFrame:
    """Select orders that are recent, exceed an amount, or have a note over the byte limit."""
    is_recent = F.col("order_date") >= timestamp_ntz_literal(since)
    is_large = F.col("total_due") > total_above
    has_long_note = F.octet_length("order_note") > note_bytes_above
    return (
        read_table(spark, data_dir, "order_headers")
        .filter(is_recent | is_large | has_long_note)
        .select(
            *_ORDER_COLUMNS,
            is_true(is_recent).alias("is_recent"),
            is_true(is_large).alias("is_large"),
            is_true(has_long_note).alias("has_long_note"),
        )
    )


def first_and_dearest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest order and all orders tied for the highest total."""
    orders = read_table(spark, data_dir, "order_headers").select(*_ORDER_COLUMNS)
    first_order = orders.orderBy("order_date", "order_id").limit(1)
    highest_value_orders = orders.filter(
        F.col("total_due") == orders.select(F.max("total_due")).scalar()
    )
    return first_order.select(F.lit("first").alias("pick"), "*").union(
        highest_value_orders.select(F.lit("dearest").alias("pick"), "*")
    )


def order_line_summary(
    spark: SparkSession, data_dir: str, *, large_above: int = 300
) -> DataFrame:
    """Aggregate line cost and quantity per order, and rank orders by descending total cost."""
    line_stats = (
        read_table(spark, data_dir, "order_lines")
        .groupBy("order_id")
        .agg(
            money_sum("line_total").alias("total_cost"),
            F.sum("qty").alias("total_qty"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
            F.avg("qty").alias("avg_qty"),
            (F.sum("qty") > large_above).alias("is_large"),
        )
    )
    headers = read_table(spark, data_dir, "order_headers")
    orders = headers.select("order_id", "customer_id", "order_date")
    # Doubles compare much faster than wide decimals, so use the exact decimal only to break ties.
    approx_cost = F.col("total_cost").cast("double")
    order_summaries = orders.join(line_stats, "order_id", "right").withColumn(
        "rough_cost", approx_cost
    )
    sort_keys = [F.desc("rough_cost"), F.desc("total_cost"), "order_id"]
    return with_row_number(order_summaries, sort_keys, "cost_rank").drop("rough_cost")


def moving_revenue(spark: SparkSession, data_dir: str, *, days: int = 7) -> DataFrame:
    """Compute the moving sum and average of daily revenue. Days without orders are skipped."""
    orders = read_table(spark, data_dir, "order_headers")
    orders_with_day = orders.withColumn("order_day", to_calendar_date("order_date"))
    return compute_rolling_totals(
        orders_with_day, "order_day", "total_due", days
    ).select(
        "order_day",
        F.col("total").alias("amount"),
        divide_and_round("total", "valued_days", 2)
        .cast(ROUNDED_MONEY_SUM_TYPE)
        .alias("average_amount"),
    )
