"""Maintain stock levels from a stream of order line requests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.operators.order_lines import INSERT, validate_inserts, is_request_type
from tallyhouse.operators.stock import allocate_stock_to_inserts
from tallyhouse.session import checkpoint
from tallyhouse.sources.splits import PartitionSpec
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.journal import (
    filter_unprocessed,
    classify_batch,
    get_affected_partitions,
)
from tallyhouse.streaming.runner import BatchChanges, process_available

LEVELS = "stock_levels"
LEDGER = "stock_levels_ledger"
REJECTS = "stock_levels_rejects"

_REQUEST_COLUMNS = ["product_id", "seq", "qty"]
_COUNTER_COLUMNS = ["accepted", "refused", "units_taken"]


def stream_stock_admission(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each requested product's stock from inserts, without overselling.

    The result is equivalent to processing each request exactly once, in ``seq`` order, so a late
    request can take stock already allocated to requests with a higher ``seq``. Invalid requests
    are written to the rejects table.
    """
    requests = stream_table(spark, data_dir, "order_requests", files_per_batch)
    merge_fn = partial(merge_inserts, products=read_table(spark, data_dir, "products"))
    warehouse = Warehouse.open(spark, warehouse_dir)
    return process_available(
        warehouse, LEVELS, requests.filter(is_request_type(INSERT)), merge_fn
    )


def merge_inserts(
    warehouse: Warehouse, inserts: DataFrame, products: DataFrame
) -> BatchChanges:
    """Allocate stock to a batch of inserts, replaying journaled requests that follow late ones."""
    validated_df = checkpoint(validate_inserts(inserts.distinct(), products))
    invalid_df = validated_df.filter(F.col("reason").isNotNull()).select(
        *inserts.columns, "reason"
    )
    valid_df = validated_df.filter(F.col("reason").isNull()).select(
        *_REQUEST_COLUMNS, "stock_qty"
    )
    new_df, replay_df = classify_batch(
        warehouse, LEDGER, valid_df, ["product_id"], "seq"
    )

    if replay_df is None:
        entries = _build_ledger_entries(new_df)
        levels = _to_stock_levels(_sum_counters(["product_id"], entries))
    else:
        partitions, product_ids = get_affected_partitions(
            warehouse, LEVELS, new_df, "product_id"
        )
        entries, totals = _reconcile_ledger(
            new_df, replay_df, partitions.of_keys(product_ids)
        )
        levels = partitions.with_keys_replaced(product_ids, _to_stock_levels(totals))
    return BatchChanges(
        replace={LEVELS: levels},
        append={
            LEDGER: entries,
            REJECTS: filter_unprocessed(warehouse, REJECTS, invalid_df, "seq"),
        },
        split_by={LEVELS: PartitionSpec.by_hash(warehouse.spark, "product_id")},
    )


def _to_stock_levels(totals: DataFrame) -> DataFrame:
    remaining_stock = (F.col("stock_qty") - F.col("units_taken")).alias("stock_left")
    return totals.select("product_id", *_COUNTER_COLUMNS, remaining_stock)


def _reconcile_ledger(
    new_df: DataFrame, replay_df: DataFrame, levels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new ledger entries and the updated totals of the affected products.

    The ledger is append-only. Replayed allocations are reversed and recomputed, and any difference
    is recorded as an adjustment, so a request's entries sum to its current allocation.
    """
    stored_totals = levels.withColumn(
        "stock_qty", F.col("stock_left") + F.col("units_taken")
    )
    reversals = _sum_counters(_REQUEST_COLUMNS, replay_df).withColumns(
        {name: -F.col(name) for name in _COUNTER_COLUMNS}
    )
    rolled_back_totals = checkpoint(
        _sum_counters(["product_id"], stored_totals, reversals)
    )
    allocations = _build_ledger_entries(
        new_df.unionByName(reversals.select(*new_df.columns)), rolled_back_totals
    )
    has_changed = (F.col("accepted") != 0) | (F.col("refused") != 0)
    entries = _sum_counters(_REQUEST_COLUMNS, allocations, reversals).filter(
        has_changed
    )
    return entries, _sum_counters(["product_id"], rolled_back_totals, allocations)


def _build_ledger_entries(
    requests: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Build ledger entries for ``requests``, continuing from the running ``totals``.

    ``stock_qty`` is a product's opening stock, before its first request. Products already in
    ``totals`` use the value stored there, so later catalog changes do not alter past allocations.
    """
    opening_stock = F.col("stock_qty").cast("long")
    units_taken = F.lit(0)
    if totals is not None:
        prior_totals = totals.select(
            "product_id", F.struct("stock_qty", "units_taken").alias("known")
        )
        requests = join_aggregated(requests, prior_totals, ["product_id"], "left")
        opening_stock = F.when(F.col("known").isNull(), opening_stock).otherwise(
            F.col("known.stock_qty")
        )
        units_taken = zero_if_null("known.units_taken")
    remaining_stock = (opening_stock - units_taken).alias("stock_qty")
    pending_df = requests.select(
        *_REQUEST_COLUMNS, opening_stock.alias("opening"), remaining_stock
    )
    return checkpoint(
        allocate_stock_to_inserts(pending_df).select(
            *_REQUEST_COLUMNS,
            F.col("opening").alias("stock_qty"),
            F.col("lines_affected").alias("accepted"),
            (1 - F.col("lines_affected")).alias("refused"),
            "units_taken",
        )
    )


def _sum_counters(group_cols: list[str], *dfs: DataFrame) -> DataFrame:
    entries = reduce(
        DataFrame.union,
        (df.select(*group_cols, "stock_qty", *_COUNTER_COLUMNS) for df in dfs),
    )
    return entries.groupBy(*group_cols, "stock_qty").agg(
        *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS)
    )
