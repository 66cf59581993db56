"""Processing of the ``order_requests`` table. Duplicate requests are processed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.jobs.orders import HEADERS, LINES, OrderBook
from tallyhouse.operators.joins import join_sparse, join_aggregated
from tallyhouse.operators.order_lines import (
    DELETE,
    GET,
    INSERT,
    ORDER_PRODUCT_KEY,
    UPDATE,
    get_lines,
    is_request_type,
    origin_columns,
)
from tallyhouse.operators.sequences import with_cumulative_weight
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

_LINE_COLUMNS = [*ORDER_PRODUCT_KEY, "qty", "unit_price", "discount"]


def insert_order_lines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert requested lines and decrement stock, rejecting any that would make stock negative.

    Returns each request's outcome, the price and discount applied, and the resulting stock level.
    """
    order_book, requests = _open_order_book(spark, data_dir, warehouse_dir)
    order_book.insert(requests)
    is_accepted = F.col("reason").isNull()
    outcome = F.when(is_accepted, "accepted").when(
        F.col("reason") == "no_stock", "no_stock"
    )
    return (
        order_book.request_log()
        .filter(is_request_type(INSERT))
        .select(
            "seq",
            *ORDER_PRODUCT_KEY,
            "qty",
            outcome.otherwise("invalid").alias("outcome"),
            F.when(is_accepted, F.col("unit_price")).alias("unit_price"),
            F.when(is_accepted, F.col("discount")).alias("discount"),
            "stock_after",
        )
    )


def update_order_lines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the price, quantity or discount of lines, and adjust stock by the quantity delta.

    Returns all lines, each with the number of updates applied and its product's stock level.
    """
    order_book, requests = _open_order_book(spark, data_dir, warehouse_dir)
    order_book.update(requests)
    applied_updates = order_book.request_log().filter(
        is_request_type(UPDATE) & F.col("reason").isNull()
    )
    update_counts = applied_updates.groupBy(*ORDER_PRODUCT_KEY).agg(
        F.count("*").alias("patches")
    )
    return _with_stock(
        join_sparse(order_book.lines(), update_counts, ORDER_PRODUCT_KEY), order_book
    ).select(
        "line_id",
        *_LINE_COLUMNS,
        zero_if_null("patches").alias("patches"),
        "stock_after",
    )


def get_order_lines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the order's lines for each lookup request, or an error outcome if it has none."""
    lines = read_table(spark, data_dir, "order_lines", warehouse_dir)
    lookups = read_table(spark, data_dir, "order_requests").filter(is_request_type(GET))
    results = get_lines(lines, lookups.select("seq", "order_id").distinct())
    line_columns = [
        "line_id",
        "product_id",
        "qty",
        "unit_price",
        "discount",
        "line_total",
    ]
    return results.select("seq", "order_id", "outcome", *line_columns)


def delete_order_lines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete lines by order and product, and return the number of lines deleted per request."""
    order_book, requests = _open_order_book(spark, data_dir, warehouse_dir)
    order_book.delete(requests)
    outcome = F.when(F.col("reason").isNull(), "deleted").otherwise("invalid")
    lines_deleted = F.col("lines_affected").alias("lines_deleted")
    delete_log = order_book.request_log().filter(is_request_type(DELETE))
    return delete_log.select(
        "seq", *ORDER_PRODUCT_KEY, outcome.alias("outcome"), lines_deleted
    )


def cascade_delete_orders(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested orders and their lines, and return the remaining rows of both tables."""
    order_book, requests = _open_order_book(spark, data_dir, warehouse_dir)
    order_book.delete_orders(requests)
    headers = order_book.headers().select(
        F.lit(HEADERS), F.col("order_id").alias("row_id"), "order_id"
    )
    lines = order_book.lines().select(F.lit(LINES), "line_id", "order_id")
    return headers.union(lines).toDF("table_name", "row_id", "order_id")


def order_request_replay(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay a log of inserts, updates and deletes on lines and stock, with sequential semantics.

    Returns the final lines, each with its origin and its product's stock level.
    """
    order_book, requests = _open_order_book(spark, data_dir, warehouse_dir)
    order_book.replay(requests)
    return _with_stock(order_book.lines(), order_book).select(
        *origin_columns(), *_LINE_COLUMNS, "stock_after"
    )


def live_order_lookups(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply a mixed request log and return each lookup's lines as of its position in the log."""
    order_book, requests = _open_order_book(spark, data_dir, warehouse_dir)
    order_book.serve(requests)
    return order_book.lookups()


def refused_order_requests(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay any pending requests and list all rejected requests with their rejection reason.

    ``stock_after`` is the product's stock level at the time of the request, if stock is tracked.
    """
    order_book, requests = _open_order_book(spark, data_dir, warehouse_dir)
    order_book.replay(requests)
    rejected = order_book.request_log().filter(F.col("reason").isNotNull())
    return rejected.select(
        "seq", "request_type", *ORDER_PRODUCT_KEY, "qty", "reason", "stock_after"
    )


def queue_within_capacity(
    spark: SparkSession, data_dir: str, *, capacity: int = 1000
) -> DataFrame:
    """Compute the running quantity of insert requests and flag the last one within ``capacity``."""
    queue = (
        read_table(spark, data_dir, "order_requests")
        .filter(is_request_type(INSERT) & (F.col("qty") > 0))
        .select("seq", "qty")
        .distinct()
    )
    return with_cumulative_weight(queue, "seq", "qty", capacity, "running_qty")


def _open_order_book(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[OrderBook, DataFrame]:
    order_book = OrderBook(Warehouse.open(spark, warehouse_dir), data_dir)
    return order_book, read_table(spark, data_dir, "order_requests")


def _with_stock(lines: DataFrame, order_book: OrderBook) -> DataFrame:
    stock = order_book.products().select(
        "product_id", F.col("stock_qty").alias("stock_after")
    )
    return join_aggregated(lines, materialize(stock), ["product_id"], "left")
