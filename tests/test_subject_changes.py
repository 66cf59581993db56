"""Tests for applying subject change requests."""

from datetime import datetime

from tallyhouse import read_table
from tallyhouse.jobs import college
from tallyhouse.plans.college import apply_subject_changes
from tests.models import reference_subject_history
from tests.support import assert_rows, load, reopen_warehouse, stopped_at_commit


def expected_history(input_dir):
    return reference_subject_history(
        load(input_dir, "subject_allotments"), load(input_dir, "subject_requests")
    )


def test_history_matches_sequential_reference(spark, data_dir):
    assert_rows(apply_subject_changes(spark, data_dir), expected_history(data_dir))


def test_history_matches_reference_when_skewed_student_is_sliced(
    spark, odd_dir, small_slices
):
    assert_rows(apply_subject_changes(spark, odd_dir), expected_history(odd_dir))


def test_returning_to_subject_adds_row_and_null_ids_are_rejected(
    spark, tables, warehouse
):
    requests = [
        ("s", "A"),
        ("s", "B"),
        ("s", "B"),
        ("s", "A"),
        (None, "A"),
        ("s", None),
    ]
    input_dir = tables(
        subject_allotments=[("s", "A", True)],
        subject_requests=[
            (seq, datetime(2020, 1, 1), *ids) for seq, ids in enumerate(requests)
        ],
    )
    history_df = apply_subject_changes(spark, input_dir, warehouse_dir=warehouse.root)
    assert_rows(
        history_df, [("s", "A", False, None), ("s", "B", False, 1), ("s", "A", True, 3)]
    )
    rejects_df = (
        reopen_warehouse(warehouse)
        .read(college.REQUEST_LOG.refused)
        .select("seq", "reason")
    )
    assert_rows(rejects_df, [(4, "missing_student"), (5, "missing_subject")])


def test_requests_apply_exactly_once_across_batches_failures_and_reruns(
    spark, odd_dir, warehouse
):
    requests_df = read_table(spark, odd_dir, "subject_requests")
    allotments_df = read_table(spark, odd_dir, "subject_allotments")
    college.apply_subject_requests(
        warehouse, requests_df.filter("seq < 300"), allotments_df
    )
    with stopped_at_commit():
        college.apply_subject_requests(warehouse, requests_df, allotments_df)
    for _ in range(2):
        history_df = apply_subject_changes(spark, odd_dir, warehouse_dir=warehouse.root)
        assert_rows(history_df, expected_history(odd_dir))


def test_late_requests_are_applied_in_sequence_order(spark, odd_dir, warehouse):
    requests_df = read_table(spark, odd_dir, "subject_requests")
    allotments_df = read_table(spark, odd_dir, "subject_allotments")
    college.apply_subject_requests(
        warehouse, requests_df.filter("xxhash64(seq) % 7 != 0"), allotments_df
    )
    history_df = apply_subject_changes(spark, odd_dir, warehouse_dir=warehouse.root)
    assert_rows(history_df, expected_history(odd_dir))
