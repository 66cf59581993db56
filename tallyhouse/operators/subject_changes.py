"""Apply subject change requests to a history table that retains all earlier choices.

``history`` has ``student_id, subject_id, is_valid``; a student may have no valid row or several.
``requests`` has one row per ``seq``, with a non-null ``student_id`` and ``subject_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.operators.slices import with_last_preceding
from tallyhouse.session import checkpoint


def rejection_reason() -> Column:
    """Return the reason a request is rejected, or null if it is valid."""
    missing_student_reason = F.when(F.col("student_id").isNull(), "missing_student")
    return missing_student_reason.when(F.col("subject_id").isNull(), "missing_subject")


def with_previous_request(requests: DataFrame) -> DataFrame:
    """Add ``previous_subject`` from the student's previous request, or null if there is none."""
    subject = F.col("subject_id")
    return with_last_preceding(
        requests, ["student_id"], "seq", {"previous_subject": subject}
    )


def flag_changes(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``is_change`` to ``requests``, which must have a ``previous_subject`` column.

    A request is a change if the student has no valid row, or a valid row for another subject.
    Change or not, the requested subject is then their current one, so only their first request is
    compared with ``history``, and each later one with the previous request. The exception is a
    student whose valid rows all have a null subject: none of their requests counts as a change.
    """
    current_subjects = (
        history.filter("is_valid")
        .groupBy("student_id")
        .agg(
            F.min("subject_id").alias("_least"), F.max("subject_id").alias("_greatest")
        )
        .withColumn("_has_valid", F.lit(True))
    )
    requested = F.col("subject_id")
    previous = F.col("previous_subject")
    is_change = (
        F.when(F.col("_has_valid") & F.col("_least").isNull(), False)
        .when(previous.isNotNull(), requested != previous)
        .otherwise(
            ~is_true((F.col("_least") == requested) & (F.col("_greatest") == requested))
        )
    )
    joined = join_aggregated(requests, current_subjects, ["student_id"], "left")
    return joined.select(*requests.columns, is_change.alias("is_change"))


def apply_changes(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply requests in ``seq`` order and return the updated history.

    Each change appends a row with its request's ``seq`` and invalidates the student's earlier
    rows. Returning to an earlier subject also appends a row rather than reactivating the old one.
    """
    flagged = flag_changes(history, with_previous_request(requests))
    changes = checkpoint(
        flagged.filter("is_change").select("student_id", "subject_id", "seq")
    )
    latest_changes = changes.groupBy("student_id").agg(
        F.max("seq").alias("_last_change")
    )

    is_superseded = F.col("_last_change").isNotNull() & F.col("is_valid")
    existing_rows = join_aggregated(
        history, latest_changes, ["student_id"], "left"
    ).withColumn("is_valid", F.when(is_superseded, False).otherwise(F.col("is_valid")))
    new_rows = join_aggregated(changes, latest_changes, ["student_id"]).withColumn(
        "is_valid", F.col("seq") == F.col("_last_change")
    )
    return existing_rows.unionByName(new_rows, allowMissingColumns=True).drop(
        "_last_change"
    )
