"""Queries on elective subjects: enrolment, seat allocation and subject changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import divide_and_round
from tallyhouse.jobs import college
from tallyhouse.operators.allocation import compute_seat_usage
from tallyhouse.operators.reshape import cross_join_distinct_values
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def enrolment_tables_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the student, subject and preference tables, enforcing their key constraints.

    Returns each distinct preference with its occurrence count and its outcome: ``loaded`` or the
    rejection reason.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    college.load_enrolment(warehouse, *_read_students_and_subjects(spark, data_dir))

    loaded = warehouse.read(college.PREFERENCES)
    outcome = F.when(F.col("reason") != "duplicate_key", F.col("reason")).otherwise(
        "loaded"
    )
    return (
        loaded.withColumn("copies", F.lit(1))
        .unionByName(
            warehouse.read(college.REJECTED_PREFERENCES), allowMissingColumns=True
        )
        .groupBy(*loaded.columns, outcome.alias("outcome"))
        .agg(F.sum("copies").alias("copies"))
        .select(*loaded.columns, "copies", "outcome")
    )


def allocate_seats(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Allocate seats in descending GPA order, giving each student their top available choice.

    Returns every student, with nulls for those left without a seat.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    college.run_allocation(warehouse, *_read_students_and_subjects(spark, data_dir))
    unallotted = warehouse.read(college.UNALLOTTED)
    return warehouse.read(college.ALLOTMENTS).unionByName(
        unallotted, allowMissingColumns=True
    )


def seat_cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate seats and report each subject's filled seats, remaining seats and cutoff GPA."""
    students, subjects = _read_students_and_subjects(spark, data_dir)
    return compute_seat_usage(college.allot(students, subjects), subjects).select(
        "subject_id", "allotted", "first_choices", "seats_left", "cutoff_gpa"
    )


def apply_subject_changes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply students' subject change requests, keeping all earlier choices as history."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    college.apply_subject_requests(
        warehouse,
        read_table(spark, data_dir, "subject_requests"),
        opening_history=read_table(spark, data_dir, "subject_allotments"),
    )
    return warehouse.read(college.SUBJECT_HISTORY)


def subject_enrolment(
    spark: SparkSession, data_dir: str, *, large_from: int = 5
) -> DataFrame:
    """Report each subject's valid entries, distinct students and percentage of all students."""
    total_students = (
        read_table(spark, data_dir, "students").select(F.count("*")).scalar()
    )
    enrolled_percent = divide_and_round(100 * F.col("enrolled"), "everyone", 2)
    return (
        read_table(spark, data_dir, "subject_allotments")
        .filter("is_valid")
        .dropna()
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("entries"),
            (F.count("*") >= large_from).alias("is_large"),
            F.count_distinct("student_id").alias("enrolled"),
        )
        .withColumn("everyone", total_students)
        .withColumn("percent_of_students", enrolled_percent.cast("decimal(18,2)"))
        .drop("everyone")
    )


def exam_attendance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams attended for every student and subject name, including zero counts."""
    students, subjects = _read_students_and_subjects(spark, data_dir)
    exam_count = F.array_size("exams") - F.array_size(
        F.array_remove("exams", F.col("subject_name"))
    )
    return cross_join_distinct_values(students, subjects, "subject_name").select(
        "student_id",
        "student_name",
        "subject_name",
        zero_if_null(exam_count).cast("long").alias("attended_exams"),
    )


def _read_students_and_subjects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "students"), read_table(
        spark, data_dir, "subjects"
    )
