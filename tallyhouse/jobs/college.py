"""Jobs that load enrolment tables, allocate seats and apply subject changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.jobs.requests import RequestLog
from tallyhouse.operators.allocation import allocate, compute_seat_usage
from tallyhouse.operators.constraints import has_null, require_primary_key
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.operators.subject_changes import apply_changes, rejection_reason
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.splits import PartitionSubset, PartitionSpec
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.warehouse import Warehouse

STUDENTS = "students"
SUBJECTS = "subjects"
PREFERENCES = "preferences"
REJECTED_PREFERENCES = "preferences_rejects"
ALLOTMENTS = "allotments"
UNALLOTTED = "unallotted_students"
SEATS = "subjects_after_allocation"
SUBJECT_HISTORY = "subject_history"
REQUEST_LOG = RequestLog("applied_subject_requests", "refused_subject_requests")

ENROLMENT_SCHEMAS = {
    STUDENTS: (
        "student_id string, student_name string, gpa double, branch string, class_section string"
    ),
    SUBJECTS: SCHEMAS["subjects"],
    PREFERENCES: "student_id string, subject_id string, preference int",
}


def load_enrolment(
    warehouse: Warehouse, students: DataFrame, subjects: DataFrame
) -> None:
    """Overwrite the student, subject and preference tables, enforcing their key constraints.

    A null or duplicate student or subject id fails the load. Preferences with a null field or an
    unknown subject, and duplicates of valid preferences, go to the rejects table with a ``reason``
    and the number of ``copies``.
    """
    require_primary_key(students, ["student_id"])
    require_primary_key(subjects, ["subject_id"])
    key_cols = ["student_id", "subject_id", "preference"]
    reason = F.when(has_null(key_cols), "null_key").when(
        F.col("known").isNull(), "unknown_subject"
    )
    candidates = checkpoint(
        students.select("student_id", F.inline("preferences"))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .join(
            subjects.select("subject_id", F.lit(True).alias("known")),
            "subject_id",
            "left",
        )
        .select(*key_cols, "copies", reason.alias("reason"))
    )
    accepted = candidates.filter(F.col("reason").isNull())
    duplicates = accepted.filter(F.col("copies") > 1).withColumns(
        {"copies": F.col("copies") - 1, "reason": F.lit("duplicate_key")}
    )
    tables = {STUDENTS: students, SUBJECTS: subjects, PREFERENCES: accepted}
    typed_tables = {
        name: tables[name].to(StructType.fromDDL(schema))
        for name, schema in ENROLMENT_SCHEMAS.items()
    }
    rejected = candidates.filter(F.col("reason").isNotNull()).unionByName(duplicates)
    warehouse.commit(replace={**typed_tables, REJECTED_PREFERENCES: rejected})


def allot(students: DataFrame, subjects: DataFrame) -> DataFrame:
    """Allocate seats from each student's ``preferences``, returning a row per allotted student."""
    return allocate(
        students.select("student_id", "gpa", F.inline("preferences")), subjects
    )


def run_allocation(
    warehouse: Warehouse, students: DataFrame, subjects: DataFrame
) -> None:
    """Allocate seats and atomically commit allotments, unallotted students and remaining seats."""
    allotments = allot(students, subjects)
    seats = compute_seat_usage(allotments, subjects).withColumn(
        "remaining_seats", F.col("seats_left")
    )
    warehouse.commit(
        replace={
            ALLOTMENTS: allotments.select("student_id", "subject_id", "preference"),
            UNALLOTTED: students.select("student_id").join(
                allotments, "student_id", "left_anti"
            ),
            SEATS: seats.select(
                *(F.col(name).cast(dtype) for name, dtype in subjects.dtypes)
            ),
        }
    )


def apply_subject_requests(
    warehouse: Warehouse, requests: DataFrame, opening_history: DataFrame
) -> None:
    """Apply a batch of change requests to the stored history, seeded from ``opening_history``.

    Requests with a null id are rejected, and already processed requests are skipped. If a request
    arrives late, the student's requests are replayed in order on top of their opening history.
    """
    pending = REQUEST_LOG.pending(warehouse, requests)
    if pending is None:
        return
    outcomes = checkpoint(pending.withColumn("reason", rejection_reason()))
    valid_requests = outcomes.filter(F.col("reason").isNull()).drop("reason")
    if SUBJECT_HISTORY in warehouse:
        history = _build_updated_history(warehouse, valid_requests, opening_history)
    else:
        history = apply_changes(opening_history, valid_requests)
    warehouse.commit(
        replace={SUBJECT_HISTORY: history},
        append=REQUEST_LOG.entries(outcomes),
        split_by={
            SUBJECT_HISTORY: PartitionSpec.by_hash(warehouse.spark, "student_id")
        },
    )


def _build_updated_history(
    warehouse: Warehouse, requests: DataFrame, opening_history: DataFrame
) -> PartitionSubset:
    """Apply ``requests`` to the history partitions containing their students and return those."""
    earliest_seqs = requests.groupBy("student_id").agg(F.min("seq").alias("earliest"))
    applied_with_earliest = join_aggregated(
        REQUEST_LOG.applied_after(warehouse, requests), earliest_seqs, ["student_id"]
    )
    students_to_replay = materialize(
        applied_with_earliest.filter(F.col("seq") > F.col("earliest"))
        .select("student_id")
        .distinct()
    )
    requests_to_replay = warehouse.read(REQUEST_LOG.applied).join(
        students_to_replay, "student_id", "left_semi"
    )
    opening_rows = opening_history.join(
        students_to_replay, "student_id", "left_semi"
    ).withColumn("seq", F.lit(None))
    base_history = warehouse.section(SUBJECT_HISTORY, requests).with_keys_replaced(
        students_to_replay, opening_rows
    )
    return base_history.holding(
        apply_changes(
            base_history.rows, checkpoint(requests.unionByName(requests_to_replay))
        )
    )
