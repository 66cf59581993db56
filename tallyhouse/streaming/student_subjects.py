"""Maintain each student's current subject from a stream of change requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregated
from tallyhouse.operators.subject_changes import (
    flag_changes,
    rejection_reason,
    with_previous_request,
)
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

CURRENT_TABLE = "student_subjects"
JOURNAL = "student_subjects_journal"
REJECTS = "student_subjects_rejects"

_REQUEST_COLUMNS = ["student_id", "seq", "subject_id"]


def stream_subject_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each student's request count, change count and latest subject.

    The result is equivalent to processing each request exactly once, in ``seq`` order. Requests
    with a null ID are written to the rejects table.
    """
    requests = stream_table(spark, data_dir, "subject_requests", files_per_batch)
    merge_fn = partial(
        merge_requests, history=read_table(spark, data_dir, "subject_allotments")
    )
    current_df = process_available(
        Warehouse.open(spark, warehouse_dir), CURRENT_TABLE, requests, merge_fn
    )
    return current_df.drop("last_request")


def merge_requests(
    warehouse: Warehouse, batch: DataFrame, history: DataFrame
) -> BatchChanges:
    """Evaluate a batch of requests, replaying journaled requests that follow late ones.

    The journal stores each outcome with the previously requested subject, which is all the state
    needed to replay from that request. Recomputed outcomes are appended with a higher ``revision``.
    """
    validated_df = checkpoint(batch.distinct().withColumn("reason", rejection_reason()))
    invalid_df = validated_df.filter(F.col("reason").isNotNull())
    valid_df = validated_df.filter(F.col("reason").isNull()).select(*_REQUEST_COLUMNS)
    new_df, replay_df = classify_batch(
        warehouse, JOURNAL, valid_df, ["student_id"], "seq"
    )

    if replay_df is None:
        outcomes = checkpoint(flag_changes(history, with_previous_request(new_df)))
        current_state = _merge_student_totals(_outcomes_to_totals(outcomes))
    else:
        partitions, student_ids = get_affected_partitions(
            warehouse, CURRENT_TABLE, new_df, "student_id"
        )
        stored_totals = partitions.of_keys(student_ids)
        revoked_df = _get_latest_outcomes(replay_df)
        history = history.join(student_ids, "student_id", "left_semi")
        outcomes = checkpoint(
            flag_changes(
                history, _build_replay_requests(new_df, revoked_df, stored_totals)
            )
        )
        totals = _merge_student_totals(
            _outcomes_to_totals(outcomes).unionByName(
                _subtract_revoked(stored_totals, revoked_df)
            )
        )
        current_state = partitions.with_keys_replaced(student_ids, totals)
    return BatchChanges(
        replace={CURRENT_TABLE: current_state},
        append={
            JOURNAL: outcomes.withColumn(
                "revision", F.lit(warehouse.version).cast("long")
            ),
            REJECTS: filter_unprocessed(warehouse, REJECTS, invalid_df, "seq"),
        },
        split_by={CURRENT_TABLE: PartitionSpec.by_hash(warehouse.spark, "student_id")},
    )


def _merge_student_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("student_id").agg(
        F.sum("request_count").alias("request_count"),
        F.sum("change_count").alias("change_count"),
        F.max_by("subject_id", "last_change_seq").alias("subject_id"),
        F.max("last_change_seq").alias("last_change_seq"),
        F.max("last_request").alias("last_request"),
    )


def _get_latest_outcomes(journal_df: DataFrame) -> DataFrame:
    latest_exprs = (
        F.max_by(name, "revision").alias(name)
        for name in ("previous_subject", "is_change")
    )
    return journal_df.groupBy(*_REQUEST_COLUMNS).agg(*latest_exprs)


def _build_replay_requests(
    new_df: DataFrame, revoked_df: DataFrame, stored_totals: DataFrame
) -> DataFrame:
    """Return the new and revoked requests to evaluate, each with its ``previous_subject``.

    For each student's first request, that is the subject of their last non-revoked request.
    """
    resume_points = revoked_df.select("student_id", "seq", "previous_subject").union(
        stored_totals.select(
            "student_id", F.col("last_request.seq") + 1, "last_request.subject_id"
        )
    )
    prior_subjects = resume_points.groupBy("student_id").agg(
        F.min_by("previous_subject", "seq").alias("standing")
    )
    requests = with_previous_request(
        new_df.unionByName(revoked_df.select(*_REQUEST_COLUMNS))
    )
    return (
        join_aggregated(requests, prior_subjects, ["student_id"], "left")
        .withColumn("previous_subject", F.coalesce("previous_subject", "standing"))
        .drop("standing")
    )


def _outcomes_to_totals(outcomes: DataFrame) -> DataFrame:
    """Project each outcome onto the student totals schema."""
    return outcomes.select(
        "student_id",
        F.lit(1).alias("request_count"),
        F.col("is_change").cast("int").alias("change_count"),
        "subject_id",
        F.when(F.col("is_change"), F.col("seq")).alias("last_change_seq"),
        F.struct("seq", "subject_id").alias("last_request"),
    )


def _subtract_revoked(stored_totals: DataFrame, revoked_df: DataFrame) -> DataFrame:
    """Subtract the revoked outcomes from the stored totals.

    If the last change is revoked, ``last_change_seq`` is reset to null. This is safe because adding
    requests to a sequence that contained a change always leaves at least one change, so the
    recomputed outcomes supply the new value.
    """
    revoked_counts = revoked_df.groupBy("student_id").agg(
        F.count("*").alias("requests"), F.count_if("is_change").alias("changes")
    )
    return (
        stored_totals.join(revoked_counts, "student_id", "left")
        .fillna(0, ["requests", "changes"])
        .withColumns(
            {
                "request_count": F.col("request_count") - F.col("requests"),
                "change_count": F.col("change_count") - F.col("changes"),
                "last_change_seq": F.when(
                    F.col("changes") == 0, F.col("last_change_seq")
                ),
            }
        )
        .drop("requests", "changes")
    )
