"""Product demand by product, date and shipping destination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_literal,
    in_date_range,
    month_bounds,
    timestamp_ntz_literal,
)
from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.groups import filter_group_minimum
from tallyhouse.operators.timelines import find_daily_increases
from tallyhouse.plans.inputs import (
    read_lines_with_headers,
    read_lines_for_products,
    read_ship_to_addresses,
)
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import read_table


def order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines with their product name, order date, order year and unit price."""
    return (
        read_lines_with_headers(spark, data_dir)
        .withColumn("order_year", F.year("order_day"))
        .join(read_table(spark, data_dir, "products"), "product_id")
        .select(
            "line_id",
            "order_id",
            "order_date",
            "order_year",
            "product_name",
            "unit_price",
        )
    )


def product_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    frequent_above: int = 1000,
    rare_below: int = 10,
) -> DataFrame:
    """Report lines, units and revenue per product name, flagging frequent and rare products.

    Revenue includes only lines that have an order header.
    """
    headers = read_table(spark, data_dir, "order_headers")
    return (
        read_table(spark, data_dir, "order_lines")
        .join(
            headers.select("order_id", F.lit(True).alias("has_header")),
            "order_id",
            "left",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("qty").alias("qty"),
            F.sum(F.when(F.col("has_header"), F.col("line_total"))).alias("billed"),
        )
        .join(read_table(spark, data_dir, "products"), "product_id")
        .groupBy("product_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("qty").alias("units"),
            money_sum("billed").alias("revenue"),
            (F.sum("lines") > frequent_above).alias("is_often"),
            (F.sum("lines") < rare_below).alias("is_rare"),
        )
    )


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that do not appear on any order line."""
    ordered_product_ids = (
        read_table(spark, data_dir, "order_lines").select("product_id").distinct()
    )
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name"
    )
    return products.join(ordered_product_ids, "product_id", "left_anti")


def discontinued_products_ordered(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(1997, 1, 1),
    end: date = date(1998, 1, 1),
) -> DataFrame:
    """List products that were ordered in a period and discontinued by its end.

    The period runs from 00:00 on ``start`` to 00:00 on ``end``, inclusive.
    """
    in_period = F.col("order_date").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    ordered_product_ids = (
        read_lines_with_headers(spark, data_dir, in_period)
        .select("product_id")
        .distinct()
    )
    return (
        read_table(spark, data_dir, "products")
        .filter(F.col("discontinued_date") <= date_literal(end))
        .join(ordered_product_ids, "product_id", "left_semi")
        .select("product_id", "product_name", "discontinued_date")
    )


def product_postal_codes(
    spark: SparkSession, data_dir: str, *, product: str = "Tofu"
) -> DataFrame:
    """List the postal codes to which products with the given name were shipped."""
    order_ids = (
        read_lines_for_products(spark, data_dir, product).select("order_id").distinct()
    )
    orders = read_table(spark, data_dir, "order_headers").join(
        order_ids, "order_id", "left_semi"
    )
    return (
        read_ship_to_addresses(spark, data_dir)
        .join(
            orders.select("ship_to_address_id").distinct(),
            "ship_to_address_id",
            "left_semi",
        )
        .select("postal_code")
        .distinct()
    )


def products_shipped_to_country(
    spark: SparkSession, data_dir: str, *, country: str = "France"
) -> DataFrame:
    """List the names of the products shipped to ``country``."""
    addresses = read_ship_to_addresses(spark, data_dir).filter(
        F.col("country") == country
    )
    orders = read_table(spark, data_dir, "order_headers").join(
        addresses, "ship_to_address_id", "left_semi"
    )
    lines = read_table(spark, data_dir, "order_lines").join(
        orders, "order_id", "left_semi"
    )
    return (
        read_table(spark, data_dir, "products")
        .join(lines.select("product_id").distinct(), "product_id", "left_semi")
        .select("product_name")
        .distinct()
    )


def subcategory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines and insert requests by subcategory, dropping all-zero rows.

    Both fact tables are pre-aggregated to one row per product, which prevents join fan-out from
    inflating the totals.
    """
    sales_totals = (
        read_table(spark, data_dir, "order_lines")
        .groupBy("product_id")
        .agg(
            F.sum("qty").alias("sold_units"),
            money_sum("line_total").alias("sold_amount"),
        )
    )
    request_totals = (
        read_table(spark, data_dir, "order_requests")
        .filter(F.col("request_type") == "insert")
        .select("seq", "product_id", "qty")
        .distinct()
        .groupBy("product_id")
        .agg(F.count("*").alias("request_count"), F.sum("qty").alias("requested_units"))
    )
    measures = ["sold_units", "sold_amount", "request_count", "requested_units"]
    return (
        read_table(spark, data_dir, "products")
        .join(sales_totals, "product_id", "left")
        .join(request_totals, "product_id", "left")
        .groupBy("category", "subcategory")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in measures))
        .filter(F.greatest(*(F.col(name) != 0 for name in measures)))
    )


def day_over_day_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a product sold more units than on the previous calendar day."""
    sales = read_lines_with_headers(spark, data_dir).withColumnRenamed("qty", "units")
    return find_daily_increases(sales, ["product_id"], "order_day", "units")


def first_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sales of each product in the first year in which it was sold."""
    sales = read_lines_with_headers(spark, data_dir).select(
        "line_id",
        "product_id",
        F.year("order_day").alias("first_year"),
        "qty",
        "unit_price",
    )
    return filter_group_minimum(checkpoint(sales), ["product_id"], "first_year")


def products_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sorted list of distinct product names sold on each day.

    Names are deduplicated before aggregation, so each day's group is no larger than its output.
    """
    named_products = read_table(spark, data_dir, "products").filter(
        F.col("product_name").isNotNull()
    )
    sorted_names = F.sort_array(F.collect_list("product_name"))
    return (
        read_lines_with_headers(spark, data_dir)
        .join(named_products, "product_id")
        .select("order_day", "product_name")
        .distinct()
        .groupBy("order_day")
        .agg(
            F.count("*").alias("num_sold"),
            F.array_join(sorted_names, ",").alias("product_names"),
        )
    )


def period_volume(
    spark: SparkSession, data_dir: str, *, month: str = "2020-02", min_units: int = 100
) -> DataFrame:
    """List products with at least ``min_units`` units ordered in ``month``."""
    return (
        read_lines_with_headers(
            spark, data_dir, in_date_range("order_date", *month_bounds(month))
        )
        .groupBy("product_id")
        .agg(F.sum("qty").alias("units"))
        .filter(F.col("units") >= min_units)
        .join(read_table(spark, data_dir, "products"), "product_id")
        .select("product_id", "product_name", "units")
    )
