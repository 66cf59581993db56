"""Allocate limited seats as if students chose one at a time, in descending GPA order.

Filling all first choices and then all second choices would be wrong, because a higher-ranked
student's second choice must beat a lower-ranked student's first. Deferred acceptance (Gale and
Shapley, 1962) matches the sequential result when all subjects rank students the same way, and it
runs in parallel: every student applies for their best remaining choice, each subject tentatively
accepts its top applicants, and the rest advance to their next choice. Rejections are final, so the
algorithm terminates.

Every few passes, students who can no longer be displaced are finalized and removed along with their
seats, so later passes rank only the seats that are still contested.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.operators.slices import SLICE_COLUMN, rank_across_slices, slice_groups
from tallyhouse.session import IterationCheckpointer, materialize

_PASSES_PER_STAGE = 6
# Sorting ascending on these columns orders students from highest to lowest priority.
_PRIORITY_COLUMNS = ["_demerit", "student_id"]


def allocate(choices: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return one row per student allocated a seat: ``student_id, subject_id, preference, gpa``.

    ``choices`` has ``student_id, gpa, subject_id, preference``, where a lower preference is
    better. ``subjects`` has ``subject_id, remaining_seats``. Students without a grade choose
    last, and their ``gpa`` is returned as null. Ties go to the lower id. Choices with a null field
    or an unknown subject are skipped.
    """
    seats_df = subjects.select("subject_id", F.col("remaining_seats").alias("seats"))
    # NaN sorts after every number.
    gpa_sort_key = F.coalesce(-F.col("gpa").cast("double"), F.lit(float("nan")))
    valid_choices_df = (
        choices.filter(F.col("preference").isNotNull())
        .join(seats_df.filter(F.col("seats") > 0), "subject_id")
        .select(
            "student_id",
            gpa_sort_key.alias("_demerit"),
            "preference",
            "subject_id",
            "seats",
        )
    )
    sliced_groups = slice_groups(valid_choices_df, ["subject_id"], _PRIORITY_COLUMNS)
    run_passes = (
        _passes_over_whole_subjects if sliced_groups.hot is None else _run_sliced_pass
    )

    is_rejected = F.col("_place") > F.col("seats")
    applicants = _build_choice_lists(sliced_groups.rows)
    finalized_dfs = []
    checkpointer = IterationCheckpointer()
    while True:
        ranked_df = checkpointer.advance(run_passes(applicants))
        reapplicants_df = _advance_rejected(ranked_df.filter(is_rejected))
        if reapplicants_df.isEmpty():
            return reduce(
                DataFrame.union,
                finalized_dfs,
                _to_allotments(ranked_df.filter(~is_rejected)),
            )
        flagged_df = checkpointer.advance(_with_safe_flag(ranked_df, reapplicants_df))
        finalized_dfs.append(materialize(_to_allotments(flagged_df.filter("_is_safe"))))
        applicants = _get_remaining_applicants(flagged_df)


def compute_seat_usage(allotments_df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add ``allotted``, ``first_choices``, ``seats_left`` and ``cutoff_gpa`` to each subject."""
    usage_df = allotments_df.groupBy("subject_id").agg(
        F.count("*").alias("allotted"),
        F.count_if(F.col("preference") == 1).alias("first_choices"),
        F.min("gpa").alias("cutoff_gpa"),
    )
    return subjects.join(usage_df, "subject_id", "left").select(
        *subjects.columns,
        zero_if_null("allotted").alias("allotted"),
        zero_if_null("first_choices").alias("first_choices"),
        (F.col("remaining_seats") - zero_if_null("allotted")).alias("seats_left"),
        "cutoff_gpa",
    )


def _build_choice_lists(choices: DataFrame) -> DataFrame:
    """Return one row per student, with an array of their choices sorted by preference."""
    choice = F.struct("preference", "subject_id", "seats", SLICE_COLUMN)
    sorted_choices = F.sort_array(F.collect_list(choice)).alias("_choices")
    # Partial aggregation does not shrink collect_list data, so shuffle before aggregating.
    return (
        choices.repartition("student_id")
        .groupBy(*_PRIORITY_COLUMNS)
        .agg(sorted_choices)
    )


def _passes_over_whole_subjects(applicants: DataFrame) -> DataFrame:
    """Chain several passes in one query plan, since each needs only one shuffle."""
    for _ in range(_PASSES_PER_STAGE - 1):
        applicants = _advance_rejected(_apply(applicants))
    return _apply(applicants)


def _run_sliced_pass(applicants: DataFrame) -> DataFrame:
    """Run a single pass, since ranking across slices reads the applicants twice."""
    return rank_across_slices(_apply(materialize(applicants)), ["subject_id"], "_place")


def _apply(applicants: DataFrame) -> DataFrame:
    """Rank each applicant within the subject and slice of their best remaining choice."""
    priority_window = Window.partitionBy("subject_id", SLICE_COLUMN).orderBy(
        *_PRIORITY_COLUMNS
    )
    applications_df = applicants.select("*", F.inline(F.slice("_choices", 1, 1)))
    return applications_df.withColumn("_place", F.row_number().over(priority_window))


def _advance_rejected(ranked_df: DataFrame) -> DataFrame:
    """Remove each rejected applicant's current choice, and drop applicants with none left."""
    num_rejected = (F.col("_place") > F.col("seats")).cast("int")
    remaining_choices = F.slice("_choices", num_rejected + 1, F.size("_choices"))
    return ranked_df.filter(F.size("_choices") > num_rejected).select(
        *_PRIORITY_COLUMNS, remaining_choices.alias("_choices")
    )


def _with_safe_flag(ranked_df: DataFrame, reapplicants_df: DataFrame) -> DataFrame:
    """Add ``_is_safe``: whether a student holds a seat and outranks all who may still apply for it.

    Only a higher-priority student can displace another, so students ranked above the top
    reapplicant will never be displaced.
    """
    priority = F.struct(*_PRIORITY_COLUMNS)
    later_choices = F.slice("_choices", 2, F.size("_choices"))["subject_id"]
    top_competitors_df = (
        ranked_df.filter(priority >= reapplicants_df.select(F.min(priority)).scalar())
        .select(priority.alias("_rival"), F.explode(later_choices).alias("subject_id"))
        .groupBy("subject_id")
        .agg(F.min("_rival").alias("_rival"))
    )
    is_safe = (F.col("_place") <= F.col("seats")) & ~is_true(F.col("_rival") < priority)
    return join_aggregated(
        ranked_df, top_competitors_df, ["subject_id"], "left"
    ).withColumn("_is_safe", is_safe)


def _get_remaining_applicants(flagged_df: DataFrame) -> DataFrame:
    """Return non-finalized applicants, pruning choices below the cutoff and updating seats."""
    priority = F.struct(*_PRIORITY_COLUMNS)
    subjects = flagged_df.groupBy("subject_id").agg(
        F.count_if("_is_safe").alias("_taken"),
        F.max(F.when(F.col("_place") == F.col("seats"), priority)).alias("_cutoff"),
    )
    choices = _advance_rejected(flagged_df.filter(~F.col("_is_safe"))).select(
        *_PRIORITY_COLUMNS, F.inline("_choices")
    )
    return _build_choice_lists(
        join_aggregated(choices, subjects, ["subject_id"], "left")
        .filter(~is_true(priority > F.col("_cutoff")))
        .withColumn("seats", F.col("seats") - zero_if_null("_taken"))
    )


def _to_allotments(accepted_df: DataFrame) -> DataFrame:
    gpa = F.nanvl(0 - F.col("_demerit"), F.lit(None))
    return accepted_df.select(
        "student_id", "subject_id", "preference", gpa.alias("gpa")
    )
