"""Commit streaming micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.splits import PartitionSubset, PartitionSpec
from tallyhouse.sources.warehouse import Warehouse, create_empty_df


class BatchChanges(NamedTuple):
    """A micro-batch's replacements and appends, with partition specs for any tables it creates."""

    replace: Mapping[str, DataFrame | PartitionSubset]
    append: Mapping[str, DataFrame]
    split_by: Mapping[str, PartitionSpec] | None = None


MergeFunction = Callable[[Warehouse, DataFrame], BatchChanges]


def start_stream(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    merge_fn: MergeFunction,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream called ``name``, merging ``source_df`` into the warehouse.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. Each batch ID is committed atomically with its changes, so a batch that
    Spark redelivers after a restart is skipped.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.mark(progress_key, -1):
            warehouse.commit(
                **merge_fn(warehouse, batch_df)._asdict(),
                marks={progress_key: batch_id},
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def process_available(
    warehouse: Warehouse, table_name: str, source_df: DataFrame, merge_fn: MergeFunction
) -> DataFrame:
    """Merge all available rows and return the stream's target table."""
    start_stream(warehouse, table_name, source_df, merge_fn).awaitTermination()
    if table_name not in warehouse:
        warehouse.commit(
            **merge_fn(
                warehouse, create_empty_df(warehouse.spark, source_df.schema)
            )._asdict()
        )
    return warehouse.read(table_name)
