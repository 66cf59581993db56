"""Raw table readers shared by several subject areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.joins import key_range_filter
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table


def read_ship_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read addresses keyed by ``ship_to_address_id``, without the ``customer_id`` column."""
    addresses = read_table(spark, data_dir, "addresses").drop("customer_id")
    return addresses.withColumnRenamed("address_id", "ship_to_address_id")


def read_lines_with_headers(
    spark: SparkSession, data_dir: str, period_filter: Column | None = None
) -> DataFrame:
    """Inner join order lines to their headers and add an ``order_day`` column.

    ``period_filter`` is a predicate on the headers. Order IDs increase over time, so filtering on
    the ID range of the matching headers prunes most other lines before the join.
    """
    lines = read_table(spark, data_dir, "order_lines")
    orders = read_table(spark, data_dir, "order_headers")
    if period_filter is not None:
        orders = orders.filter(period_filter)
        lines = lines.filter(key_range_filter(orders, "order_id"))
    return lines.join(
        orders.withColumn("order_day", to_calendar_date("order_date")), "order_id"
    )


def read_lines_for_products(
    spark: SparkSession, data_dir: str, *product_names: str
) -> DataFrame:
    """Read the order lines for the named products and add their ``product_name``.

    The planner cannot estimate the filter's selectivity. Materializing the matching products gives
    it their actual size, so it can broadcast them if they fit instead of shuffling all lines.
    """
    matching_products = read_table(spark, data_dir, "products").filter(
        F.col("product_name").isin(*product_names)
    )
    lines = read_table(spark, data_dir, "order_lines")
    return lines.join(
        materialize(matching_products.select("product_id", "product_name")),
        "product_id",
    )
