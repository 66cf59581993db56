"""Maintain an SCD Type 2 dimension from a stream of extract rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.jobs.dimensions import PERSON_SPEC
from tallyhouse.operators.dimensions import extend_versions
from tallyhouse.session import checkpoint
from tallyhouse.sources.splits import PartitionSpec
from tallyhouse.sources.tables import stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.journal import (
    get_rewind_points,
    classify_batch,
    get_affected_partitions,
)
from tallyhouse.streaming.runner import BatchChanges, process_available

VERSIONS = "person_versions"
JOURNAL = "person_versions_journal"


def stream_scd2_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each person's version history from incoming extract rows.

    The result is equivalent to processing each row exactly once, in extract order. A late row can
    therefore revise existing versions, which is why they have no surrogate keys.
    """
    extracts = stream_table(spark, data_dir, "person_extracts", files_per_batch)
    return process_available(
        Warehouse.open(spark, warehouse_dir), VERSIONS, extracts, merge_extract_rows
    )


def merge_extract_rows(warehouse: Warehouse, batch: DataFrame) -> BatchChanges:
    """Roll back each person's versions to their earliest new row and replay from there."""
    key_cols = list(PERSON_SPEC.key)
    as_of_col = PERSON_SPEC.as_of
    new_df, replay_df = classify_batch(
        warehouse, JOURNAL, checkpoint(batch.distinct()), key_cols, as_of_col
    )
    if replay_df is None:
        versions = extend_versions(None, new_df, PERSON_SPEC)
    else:
        partitions, person_ids = get_affected_partitions(
            warehouse, VERSIONS, new_df, "person_id"
        )
        rolled_back_df = _rollback_versions(
            partitions.of_keys(person_ids),
            get_rewind_points(new_df, key_cols, as_of_col),
        )
        updated_df = extend_versions(
            rolled_back_df, new_df.unionByName(replay_df), PERSON_SPEC
        )
        versions = partitions.with_keys_replaced(person_ids, updated_df)
    return BatchChanges(
        replace={VERSIONS: versions},
        append={JOURNAL: new_df},
        split_by={VERSIONS: PartitionSpec.by_hash(warehouse.spark, "person_id")},
    )


def _rollback_versions(versions: DataFrame, rewind_points: DataFrame) -> DataFrame:
    """Drop versions that start after a person's rewind point and reopen the preceding version."""
    should_reopen = is_true(F.col("end_date") > F.col("rewind_to"))
    return (
        versions.join(rewind_points, list(PERSON_SPEC.key), "left")
        .filter(~is_true(F.col("start_date") > F.col("rewind_to")))
        .withColumns(
            {
                "end_date": F.when(~should_reopen, F.col("end_date")),
                "is_current": F.col("is_current") | should_reopen,
            }
        )
        .drop("rewind_to")
    )
