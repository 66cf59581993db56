"""Aggregate daily sales per country from a stream of orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import money_sum
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import BatchChanges, process_available

TOTALS_TABLE = "daily_country_sales"


def stream_daily_country_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update order counts and sales totals per day and ship-to country.

    Orders count toward their order date, however late they arrive. Orders with an unknown country
    are grouped under null.
    """
    orders = stream_table(spark, data_dir, "order_headers", files_per_batch).select(
        "order_date", "ship_to_address_id", "total_due"
    )
    merge_fn = partial(merge_orders, addresses=read_table(spark, data_dir, "addresses"))
    return process_available(
        Warehouse.open(spark, warehouse_dir), TOTALS_TABLE, orders, merge_fn
    )


def merge_orders(
    warehouse: Warehouse, orders: DataFrame, addresses: DataFrame
) -> BatchChanges:
    """Merge a micro-batch into the totals table, which has at most one row per day and country."""
    countries = addresses.select(
        F.col("address_id").alias("ship_to_address_id"), "country"
    )
    totals = (
        orders.join(countries, "ship_to_address_id", "left")
        .groupBy(to_calendar_date("order_date").alias("order_day"), "country")
        .agg(
            F.count("*").alias("order_count"),
            money_sum(zero_if_null("total_due")).alias("total_sales"),
        )
    )
    if TOTALS_TABLE in warehouse:
        totals = (
            totals.unionByName(warehouse.read(TOTALS_TABLE))
            .groupBy("order_day", "country")
            .agg(
                F.sum("order_count").alias("order_count"),
                money_sum("total_sales").alias("total_sales"),
            )
        )
    return BatchChanges(replace={TOTALS_TABLE: totals}, append={})
