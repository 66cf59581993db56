"""Incremental loads of source orders into warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.jobs.tables import append_new_rows, load_with_surrogate_keys
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

ORDERS_COPY = "orders_copy"
KEYED_ORDERS = "keyed_orders"


def incremental_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2020, 1, 1), date(2020, 7, 1)),
) -> DataFrame:
    """Incrementally copy orders to the warehouse, appending only new orders.

    Runs one load per cutoff over the orders recorded before it, then a final load over all orders.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    for orders in _iter_orders_by_cutoff(spark, data_dir, cutoffs):
        batch_df = orders.select("order_id", "customer_id", "order_date", "total_due")
        append_new_rows(warehouse, ORDERS_COPY, batch_df, ["order_id"])
    return warehouse.read(ORDERS_COPY)


def surrogate_key_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2020, 1, 1),),
) -> DataFrame:
    """Assign consecutive surrogate keys to new orders by date, starting after the current maximum.

    Runs one load per cutoff over the orders recorded before it, then a final load over all orders.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    sort_cols = ["order_date", "order_id"]
    for orders in _iter_orders_by_cutoff(spark, data_dir, cutoffs):
        load_with_surrogate_keys(
            warehouse,
            KEYED_ORDERS,
            orders.select(*sort_cols),
            ["order_id"],
            "order_sk",
            sort_cols,
        )
    return warehouse.read(KEYED_ORDERS).select("order_id", "order_sk", "load_no")


def _iter_orders_by_cutoff(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    orders = read_table(spark, data_dir, "order_headers")
    for cutoff in sorted(cutoffs):
        yield orders.filter(F.col("recorded_at") < timestamp_ntz_literal(cutoff))
    yield orders
