"""Sales by ship-to country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.groups import approx_quantiles
from tallyhouse.plans.inputs import read_ship_to_addresses
from tallyhouse.sources.tables import read_table


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by sales, flag the top ten, and add the company's total revenue.

    The total includes orders without a known country. Orders are scanned once and pre-aggregated
    by address before the join; the unpartitioned windows process only one row per country.
    """
    rank_window = Window.orderBy(F.desc("total_sales"), "country")
    return (
        read_table(spark, data_dir, "order_headers")
        .groupBy("ship_to_address_id")
        .agg(F.sum("total_due").alias("total_due"))
        .join(read_ship_to_addresses(spark, data_dir), "ship_to_address_id", "left")
        .groupBy("country")
        .agg(money_sum("total_due").alias("total_sales"))
        .withColumn("company_revenue", F.sum("total_sales").over(Window.partitionBy()))
        .filter(F.col("country").isNotNull())
        .withColumn("sales_rank", F.row_number().over(rank_window).cast("long"))
        .withColumn("in_top_ten", F.col("sales_rank") <= 10)
        .select("country", "total_sales", "sales_rank", "in_top_ten", "company_revenue")
    )


def orders_to_country(
    spark: SparkSession, data_dir: str, *, country: str = "Canada"
) -> DataFrame:
    """List the orders shipped to ``country``, with their addresses."""
    addresses = read_ship_to_addresses(spark, data_dir).filter(
        F.col("country") == country
    )
    order_columns = ["order_id", "order_date", "ship_date", "order_status", "total_due"]
    return (
        read_table(spark, data_dir, "order_headers")
        .join(addresses, "ship_to_address_id")
        .select(*order_columns, "line1", "line2", "city", "state_name", "country")
    )


def monthly_country_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and amounts by month and country, for all and for approved orders."""
    is_approved = F.col("order_status") == "approved"
    return (
        _read_orders_with_country(spark, data_dir)
        .groupBy(
            F.trunc(to_calendar_date("order_date"), "month").alias("order_month"),
            "country",
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_approved).alias("approved_count"),
            zero_if_null(money_sum("total_due")).alias("total_amount"),
            zero_if_null(money_sum(F.when(is_approved, F.col("total_due")))).alias(
                "approved_amount"
            ),
        )
        .withColumn("order_month", F.date_format("order_month", "yyyy-MM"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of order value in each country."""
    orders = _read_orders_with_country(spark, data_dir)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approx_quantiles(orders, ["country"], "total_due", quantiles, "order_count")


def _read_orders_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their ship-to addresses. Unmatched orders have a null country."""
    orders = read_table(spark, data_dir, "order_headers")
    return orders.join(
        read_ship_to_addresses(spark, data_dir), "ship_to_address_id", "left"
    )
