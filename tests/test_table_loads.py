"""Tests for typed imports, incremental loads, surrogate keys, the date dimension and sales facts."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import star_schema
from tallyhouse.jobs.tables import (
    append_new_rows,
    load_text_files,
    load_with_surrogate_keys,
    rejects_table_name,
)
from tallyhouse.plans.dimensions import sales_fact_load
from tallyhouse.sources.delimited import write_delimited
from tallyhouse.sources.tables import SCHEMAS
from tests.support import (
    assert_rows,
    frame,
    reopen_warehouse,
    count_rewritten_files,
    settings,
    stopped_at_commit,
)


def test_special_characters_round_trip_with_escaping(spark, warehouse, tmp_path):
    # Synthetic edge cases: every short combination of tokens with special meaning in delimited files.
    tokens = ["", *',"\\\n\r #\0nb0', "\ufeff", "\u2028", "NULL", "😀"]
    texts = [
        None,
        *sorted({"".join(parts) for parts in itertools.product(tokens, repeat=3)}),
    ]
    schema = "head string, id bigint, tail string"
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    write_delimited(frame(spark, rows, schema), str(tmp_path / "text"), escaped=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        load_text_files(warehouse, "t", str(tmp_path / "text"), schema, escaped=True)
    assert_rows(warehouse.read("t"), rows)
    assert warehouse.read(rejects_table_name("t")).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_plain_csv_distinguishes_null_empty_and_quoted_values(
    warehouse, tmp_path, line_end
):
    lines = [
        "id,note",
        "1,",
        '2,""',
        "3,NULL",
        r"4, C:\new ",
        '5,"a,""b""',
        'c"',
        '6,"\r\n \n\r"',
        "",
    ]
    (tmp_path / "batch.csv").write_text(line_end.join(lines), newline="")
    load_text_files(warehouse, "t", str(tmp_path / "batch.csv"), "id int, note string")
    expected_notes = [None, "", "NULL", r" C:\new ", f'a,"b"{line_end}c', "\r\n \n\r"]
    assert_rows(warehouse.read("t"), enumerate(expected_notes, 1))


def test_dates_and_decimals_round_trip(spark, warehouse, tmp_path):
    schema = "id bigint, at timestamp_ntz, day date, amount decimal(19,4)"
    rows = [
        (-(2**63), datetime.min, date.min, Decimal("-999999999999999.9999")),
        (2**63 - 1, datetime.max, date.max, Decimal("0.0001")),
        (0, datetime(2019, 3, 10, 2, 30, 0, 1), date(1582, 10, 10), Decimal(0)),
        (1, None, None, None),
    ]
    write_delimited(frame(spark, rows, schema), str(tmp_path / "text"))
    load_text_files(warehouse, "t", str(tmp_path / "text"), schema)
    assert_rows(warehouse.read("t"), rows)


def test_malformed_records_are_rejected_and_reload_is_idempotent(warehouse, tmp_path):
    # Synthetic input with deliberately malformed records.
    lines = [
        "id,day",
        "1,2020-02-29",
        "x,2020-02-30",
        "3,2020",
        "4",
        "5,,6",
        ",2020-01-01",
        "7,",
    ]
    (tmp_path / "batch.csv").write_text("\n".join(lines))
    for _ in range(2):
        load_text_files(
            warehouse, "t", str(tmp_path / "batch.csv"), "id int NOT NULL, day date"
        )
    assert_rows(warehouse.read("t"), [(1, date(2020, 2, 29)), (7, None)])
    expected_reasons = ["wrong type: id, day", "wrong type: day", "wrong type: id"]
    expected_reasons += ["wrong number of fields"] * 2
    assert_rows(
        warehouse.read(rejects_table_name("t")).select("reason"), zip(expected_reasons)
    )


def test_incremental_load_ingests_each_file_once_regardless_of_path_format(
    warehouse, tmp_path
):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for batch_id, path in enumerate(
        [str(input_dir), f"{input_dir}/", f"file:{input_dir}/*.csv"]
    ):
        (input_dir / f"batch [{batch_id}] 5%.csv").write_text(f"id\n{batch_id}\n")
        load_text_files(warehouse, "t", path, "id int")
    assert_rows(warehouse.read("t"), [(0,), (1,), (2,)])


def test_header_mismatch_fails_load(warehouse, tmp_path):
    (tmp_path / "batch.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="batch.csv"):
        load_text_files(warehouse, "t", str(tmp_path / "batch.csv"), "a int, b int")
    assert "t" not in reopen_warehouse(warehouse)


def test_append_inserts_new_keys_once_without_updating_existing_rows(spark, warehouse):
    schema = "id int, value string"
    append_new_rows(
        warehouse, "t", frame(spark, [(1, "old"), (None, "old")], schema), ["id"]
    )
    source_df = frame(spark, [(1, "new"), (None, "new"), (2, "new")], schema)
    with stopped_at_commit():
        append_new_rows(warehouse, "t", source_df, ["id"])
    for _ in range(2):
        append_new_rows(warehouse, "t", source_df, ["id"])
    assert_rows(warehouse.read("t"), [(1, "old", 1), (None, "old", 1), (2, "new", 2)])


def test_surrogate_keys_continue_from_max_existing_key(
    spark, warehouse, many_partitions
):
    for source_df in (spark.range(50, 90), spark.range(90), spark.range(90)):
        load_with_surrogate_keys(warehouse, "t", source_df, ["id"], "sk", ["id"])
    expected = [(n, n - 49, 1) for n in range(50, 90)] + [
        (n, n + 41, 2) for n in range(50)
    ]
    assert_rows(warehouse.read("t"), expected)


def test_dim_date_loads_each_year_once_with_weeks_starting_on_sunday(warehouse):
    for day in ("2020-07-14", date(2020, 1, 1), "2000-05-05"):
        star_schema.load_dim_date_year(warehouse, day)
    dim_date_df = warehouse.read(star_schema.DIM_DATE)
    assert dim_date_df.count() == 2 * 366
    sample_df = dim_date_df.filter(
        "sk_date IN (20200104, 20200105, 20200714, 20001231)"
    )
    assert_rows(
        sample_df.select(
            "day_suffix", "day_name_long", "day_number_of_week", "fiscal_week"
        ),
        [
            ("04th", "Saturday", 7, 1),
            ("05th", "Sunday", 1, 2),
            ("14th", "Tuesday", 3, 29),
            ("31st", "Sunday", 1, 54),
        ],
    )


def test_unmatched_order_line_loads_exactly_once_after_header_arrives(
    spark, tables, warehouse
):
    def load_facts(order_ids, lines):
        headers = [
            {"order_id": n, "order_date": datetime(2020, 1, n)} for n in order_ids
        ]
        input_dir = tables(order_headers=headers, order_lines=lines)
        facts_df = sales_fact_load(
            spark, input_dir, warehouse_dir=warehouse.root, period="day"
        )
        unmatched_df = reopen_warehouse(warehouse).read(star_schema.FACT_SALES_REJECTS)
        return facts_df.select("line_id", "sk_date"), unmatched_df.select("line_id")

    facts_df, unmatched_df = load_facts([1], [(10, 1), (20, 2), (30, 3)])
    assert_rows(facts_df, [(10, 20200101)])
    assert_rows(unmatched_df, [(20,), (30,)])
    facts_df, unmatched_df = load_facts([1, 2], [(10, 1), (30, 3)])
    assert_rows(facts_df, [(10, 20200101), (20, 20200102)])
    assert_rows(unmatched_df, [(30,)])


def test_facts_join_dimensions_and_are_restated_for_late_scd2_version(
    spark, tables, warehouse
):
    january, april, july = (datetime(2020, month, 1) for month in (1, 4, 7))
    input_dir = tables(
        person_extracts=[(5, january, "A", "B", 0), (5, july, "A", "B", 2)],
        customer_accounts=[(1, "c", 5)],
        order_headers=[
            (month, 1, None, None, datetime(2020, month, 9)) for month in (2, 5, 8)
        ],
        order_lines=[(month, month) for month in (2, 5, 8)],
    )
    sales_fact_load(spark, input_dir, warehouse_dir=warehouse.root, period="month")
    snapshot_before = reopen_warehouse(warehouse)
    late_extract_df = frame(
        spark, [(5, april, "A", "B", 2)], SCHEMAS["person_extracts"]
    )
    with stopped_at_commit(2):
        star_schema.load_person_extracts(reopen_warehouse(warehouse), late_extract_df)
    for _ in range(2):
        star_schema.load_person_extracts(reopen_warehouse(warehouse), late_extract_df)

    snapshot_after = reopen_warehouse(warehouse)
    joined_df = (
        snapshot_after.read(star_schema.FACT_SALES)
        .join(snapshot_after.read(star_schema.DIM_DATE), "sk_date")
        .join(snapshot_after.read(star_schema.DIM_PERSON), "person_sk")
    )
    assert_rows(
        joined_df.select("calendar_month", "start_date"),
        [(2, january), (5, april), (8, april)],
    )
    assert count_rewritten_files(snapshot_after, star_schema.FACT_SALES) == (2, 1)
    assert_rows(
        star_schema.build_restatement_report(snapshot_before, snapshot_after),
        [
            (5, january, april, 0, "kept", 2, 1),
            (5, april, None, 2, "added", 0, 2),
            (5, july, None, 2, "withdrawn", 1, 0),
        ],
    )
