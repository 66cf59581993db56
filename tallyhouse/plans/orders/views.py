"""SQL views and functions over orders. If a warehouse is given, the views reflect its changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_literal,
    in_date_range,
    register_date_formats,
)
from tallyhouse.functions.logic import is_true
from tallyhouse.jobs import views
from tallyhouse.jobs.orders import OrderBook
from tallyhouse.operators.joins import key_range_filter
from tallyhouse.operators.order_lines import origin_columns
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

_ALL_ORDERS_SQL = "SELECT * FROM customer_orders"
_INSERTED_LINES_SQL = (
    "SELECT line_id, request_seq FROM order_lines WHERE request_seq IS NOT NULL"
)


def customer_orders_view(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the ``customer_orders`` view: order lines with company, date, product and total.

    The total ignores the discount. Individual customers have no company.
    """
    return views.open_view(spark, data_dir, views.CUSTOMER_ORDERS, warehouse_dir)


def yesterday_orders_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = views.DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the ``yesterday_orders`` view: ``customer_orders`` for the day before ``as_of``."""
    orders = read_table(spark, data_dir, "order_headers", warehouse_dir)
    view = views.open_view(
        spark, data_dir, views.YESTERDAY_ORDERS, warehouse_dir, as_of
    )
    return view.filter(_previous_day_id_range_filter(orders, as_of))


def live_order_views(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = views.DEFAULT_AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the views, apply pending requests, and query the updated orders through SQL."""
    order_book = OrderBook(Warehouse.open(spark, warehouse_dir), data_dir)
    views.publish_views(order_book.warehouse, as_of)
    order_book.serve(read_table(spark, data_dir, "order_requests"))
    orders = views.run_sql(
        spark,
        data_dir,
        statement=_ALL_ORDERS_SQL,
        warehouse_dir=order_book.warehouse.root,
    )
    yesterday_orders = spark.table(views.YESTERDAY_ORDERS).filter(
        _previous_day_id_range_filter(order_book.headers(), as_of)
    )
    other_orders = orders.filter(~is_true(_previous_day_filter(as_of)))
    all_orders = other_orders.withColumn("in_yesterday", F.lit(False)).unionByName(
        materialize(yesterday_orders).withColumn("in_yesterday", F.lit(True))
    )
    return _with_origin(all_orders, spark.sql(_INSERTED_LINES_SQL))


def order_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format order and ship dates as month/day/year and as eight digits, using SQL functions."""
    register_date_formats(spark)
    return read_table(spark, data_dir, "order_headers").selectExpr(
        "order_id",
        "format_date_us(order_date) AS order_date_us",
        "format_date_compact(order_date) AS order_date_compact",
        "format_date_us(ship_date) AS ship_date_us",
        "format_date_compact(ship_date) AS ship_date_compact",
    )


def _with_origin(lines: DataFrame, inserted_lines: DataFrame) -> DataFrame:
    """Replace ``line_id`` with origin columns, using the ``request_seq`` of inserted lines."""
    # The order book assigns inserted lines the highest IDs. A filter on that range is pushed down
    # below the view's joins, so each line is joined there once and only new lines are reshuffled.
    is_new = is_true(key_range_filter(inserted_lines, "line_id"))
    new_lines = lines.filter(is_new).join(inserted_lines, "line_id", "left")
    all_lines = new_lines.unionByName(lines.filter(~is_new), allowMissingColumns=True)
    return all_lines.select(*origin_columns(), "*").drop("line_id", "request_seq")


def _previous_day_filter(as_of: date) -> Column:
    yesterday = F.date_sub(date_literal(as_of), 1)
    return in_date_range("order_date", yesterday, yesterday)


def _previous_day_id_range_filter(orders: DataFrame, as_of: date) -> Column:
    # Lines have no date column, so only that day's order ID range can prune their scan. The range
    # is valid for a single query; it can't be part of the view, which must include later arrivals.
    return key_range_filter(orders.filter(_previous_day_filter(as_of)), "order_id")
