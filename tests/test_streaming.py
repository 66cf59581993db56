"""Tests that streaming results are unaffected by batching, late data, duplicates and restarts."""

from datetime import datetime, timedelta

import pytest

from tallyhouse import streaming
from tallyhouse.queries import get_equivalent_sql
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import person_versions, stock_levels, student_subjects
from tallyhouse.streaming.runner import start_stream
from tests.models import reference_subject_totals
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_table_file,
    load,
    reopen_warehouse,
    count_rewritten_files,
)

# Each case is (streaming query, source table, lookup table).
STREAM_CASES = [
    (streaming.stream_scd2_load, "person_extracts", None),
    (streaming.stream_stock_admission, "order_requests", "products"),
    (streaming.stream_subject_changes, "subject_requests", "subject_allotments"),
    (streaming.stream_daily_country_sales, "order_headers", "addresses"),
]
NOON = datetime(2020, 7, 14, 12)


def assert_final_result(result_df, query, input_dir):
    if query is streaming.stream_subject_changes:
        allotments = load(input_dir, "subject_allotments")
        requests = load(input_dir, "subject_requests")
        assert_rows(result_df, reference_subject_totals(allotments, requests))
    else:
        assert_matches_sql(result_df, get_equivalent_sql(query), input_dir)


def test_subject_totals_match_sequential_reference(spark, data_dir):
    query = streaming.stream_subject_changes
    assert_final_result(query(spark, data_dir), query, data_dir)


@pytest.mark.parametrize(
    "stream, table, row",
    [
        (
            STREAM_CASES[0],
            person_versions.VERSIONS,
            lambda n: (n % 99, NOON + timedelta(n), "", "", n),
        ),
        (
            STREAM_CASES[1],
            stock_levels.LEVELS,
            lambda n: (n, NOON, "insert", 1, n % 99, 1),
        ),
        (
            STREAM_CASES[2],
            student_subjects.CURRENT_TABLE,
            lambda n: (n, NOON, str(n % 99), str(n)),
        ),
    ],
)
def test_single_row_batch_rewrites_one_partition(
    spark, tmp_path, warehouse, stream, table, row
):
    query, source_table, _ = stream
    append_table_file(tmp_path, "products", [(n,) for n in range(99)])
    append_table_file(tmp_path, "subject_allotments", [])
    for batch in (range(99), [99]):
        append_table_file(tmp_path, source_table, list(map(row, batch)))
    query(spark, str(tmp_path), warehouse_dir=warehouse.root, files_per_batch=1)
    assert count_rewritten_files(warehouse, table) == (1, 15)


def test_applies_late_insert_in_order_and_rejects_invalid_insert_once(
    spark, tmp_path, warehouse
):
    def process_batch(*requests):
        rows = [(seq, NOON, "insert", 1, 7, qty) for seq, qty in requests]
        append_table_file(tmp_path, "order_requests", rows)
        return streaming.stream_stock_admission(
            spark, str(tmp_path), warehouse_dir=warehouse.root
        )

    append_table_file(tmp_path, "products", [{"product_id": 7, "stock_qty": 10}])
    assert_rows(process_batch((2, 9), (3, 2), (4, 0)), [(7, 1, 1, 9, 1)])
    assert_rows(process_batch((1, 3), (3, 2), (4, 0)), [(7, 2, 1, 5, 5)])
    assert_rows(process_batch((5, 5)), [(7, 3, 1, 10, 0)])
    rejects_df = reopen_warehouse(warehouse).read(stock_levels.REJECTS)
    assert_rows(rejects_df.select("seq", "reason"), [(4, "bad_quantity")])


def test_late_subject_request_can_supersede_applied_change(spark, tmp_path, warehouse):
    def process_batch(*requests):
        rows = [(seq, NOON, "s", subject_id) for seq, subject_id in requests]
        append_table_file(tmp_path, "subject_requests", rows)
        return streaming.stream_subject_changes(
            spark, str(tmp_path), warehouse_dir=warehouse.root
        )

    append_table_file(tmp_path, "subject_allotments", [("s", "A", True)])
    assert_rows(process_batch((1, "A"), (5, "B"), (6, None)), [("s", 2, 1, "B", 5)])
    assert_rows(process_batch((3, "B"), (6, None)), [("s", 3, 1, "B", 3)])
    assert_rows(process_batch((7, "B")), [("s", 4, 1, "B", 3)])
    rejects_df = reopen_warehouse(warehouse).read(student_subjects.REJECTS)
    assert_rows(rejects_df.select("seq", "reason"), [(6, "missing_subject")])


def test_running_stream_processes_new_files(spark, tmp_path, warehouse):
    earlier = datetime(2020, 1, 1)
    append_table_file(tmp_path, "person_extracts", [(1, NOON, "A", "B", 2)])
    source_df = stream_table(spark, str(tmp_path), "person_extracts")
    merge_fn = person_versions.merge_extract_rows
    query = start_stream(
        warehouse, "people", source_df, merge_fn, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, "person_extracts", [(1, earlier, "A", "B", 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    versions_df = warehouse.read(person_versions.VERSIONS).select(
        "start_date", "end_date"
    )
    assert_rows(versions_df, [(earlier, NOON), (NOON, None)])


def test_stream_with_no_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "person_extracts.parquet").mkdir()
    assert streaming.stream_scd2_load(spark, str(tmp_path)).isEmpty()
