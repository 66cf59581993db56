"""Tests for slowly changing dimensions (SCD)."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import read_table
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.jobs.dimensions import (
    PERSON_SPEC,
    load_extract,
    load_log_table_name,
    load_pending_extracts,
    read_dimension,
)
from tallyhouse.operators.dimensions import (
    SCD_TYPES,
    DimensionTables,
    Type1,
    Type2,
    Type4,
    classify,
)
from tallyhouse.plans import dimensions
from tallyhouse.queries import get_equivalent_sql
from tallyhouse.sources.tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    load,
    reopen_warehouse,
    stopped_at_commit,
)

T1, T2, T3 = (datetime(2020, month, 1) for month in (1, 2, 3))
LOADERS_BY_SCD_TYPE = {
    0: dimensions.scd0_retain_load,
    1: dimensions.scd1_overwrite_load,
    2: dimensions.scd2_version_load,
    3: dimensions.scd3_previous_value_load,
    4: dimensions.scd4_history_load,
    6: dimensions.scd6_hybrid_load,
}


def make_extracts_df(spark, *rows):
    return frame(spark, rows, SCHEMAS["person_extracts"])


@pytest.mark.parametrize(
    "scd_type, main, history",
    [
        (0, [(2, "Al", "Old", 1)], None),
        (1, [(2, "Al", "Old", 2)], None),
        (
            2,
            [
                (1, 2, "Al", "Old", 1, T1, T2, False),
                (2, 2, "Al", "New", 2, T2, None, True),
            ],
            None,
        ),
        (3, [(2, "Al", "Old", 2, 1)], None),
        (4, [(2, "Al", "New")], [(1, 2, 1, T1, T2), (2, 2, 2, T2, None)]),
        (
            6,
            [
                (1, 2, "Al", "Old", 2, None, T1, T2, False),
                (2, 2, "Al", "New", 2, 1, T2, None, True),
            ],
            None,
        ),
    ],
)
def test_each_scd_type_applies_a_single_change(spark, scd_type, main, history):
    dimension = SCD_TYPES[scd_type](PERSON_SPEC)
    initial = dimension.load(None, make_extracts_df(spark, (2, T1, "Al", "Old", 1)))
    updated = dimension.load(initial, make_extracts_df(spark, (2, T2, "Al", "New", 2)))
    assert_rows(updated.main, main)
    if history:
        assert_rows(updated.history, history)


def test_change_to_or_from_null_is_detected_only_if_null_safe(spark):
    to_null = (1, T1, "A", "B", 1), (1, T2, "A", "B", None)
    from_null = (2, T1, "A", "B", None), (2, T2, "A", "B", 1)
    extracts_df = make_extracts_df(spark, *to_null, *from_null)
    for null_safe, expected in (
        (False, [(1, 1), (2, None)]),
        (True, [(1, None), (2, 1)]),
    ):
        dimension_df = (
            Type1(replace(PERSON_SPEC, null_safe=null_safe))
            .load(None, extracts_df)
            .main
        )
        assert_rows(dimension_df.select("person_id", "email_promotion"), expected)


def test_type_4_replaces_stored_null_unless_new_value_is_the_sentinel(spark):
    extracts_df = make_extracts_df(
        spark, (1, T1, "A", "B", None), (1, T2, "A", "B", -1), (1, T3, "A", "B", 0)
    )
    changes_df = (
        Type4(PERSON_SPEC)
        .classify(None, extracts_df)
        .select("extracted_at", "change_type")
    )
    assert_rows(changes_df, [(T1, "New"), (T2, "NoChange"), (T3, "Changed")])


def test_composite_key_and_multiple_tracked_columns(spark):
    key_cols = ["person_id", "first_name"]
    tracked_cols = ["last_name", "email_promotion"]
    spec = replace(PERSON_SPEC, key=key_cols, tracked=tracked_cols, descriptive=[])
    name_change_rows = (1, T1, "A", "X", 1), (1, T2, "A", "Y", 1), (1, T3, "A", "Y", 1)
    extracts_df = make_extracts_df(spark, *name_change_rows, (1, T3, "B", "Y", 1))
    versions_df = (
        Type2(spec)
        .load(None, extracts_df)
        .main.select("first_name", "last_name", "end_date")
    )
    assert_rows(versions_df, [("A", "X", T2), ("A", "Y", None), ("B", "Y", None)])
    assert_rows(Type4(spec).load(None, extracts_df).main, [(1, "A"), (1, "B")])


def test_key_with_only_expired_versions_is_not_reopened(spark):
    dimension_df = (
        Type2(PERSON_SPEC)
        .load(None, make_extracts_df(spark, (1, T1, "A", "B", 1)))
        .main
    )
    expired_df = dimension_df.withColumns(
        {"end_date": timestamp_ntz_literal(T2), "is_current": F.lit(False)}
    )
    reloaded = Type2(PERSON_SPEC).load(
        DimensionTables(expired_df), make_extracts_df(spark, (1, T3, "A", "B", 2))
    )
    assert_rows(reloaded.main, expired_df)


def test_conflicting_rows_in_one_extract_fail_the_load(spark):
    extracts_df = make_extracts_df(spark, (1, T1, "A", "B", 1), (1, T1, "A", "B", 2))
    with pytest.raises(PySparkException, match="different rows for the key 1"):
        classify(extracts_df, None, PERSON_SPEC).collect()


def test_load_extract_is_idempotent_and_backfills_an_older_extract(spark, warehouse):
    extract_df = make_extracts_df(spark, (1, T1, "A", "B", 1))
    with stopped_at_commit():
        load_extract(warehouse, extract_df, T2, PERSON_SPEC, 2)
    for _ in range(2):
        load_extract(reopen_warehouse(warehouse), extract_df, T2, PERSON_SPEC, 2)
    assert reopen_warehouse(warehouse).version == 1
    load_extract(reopen_warehouse(warehouse), extract_df, T1, PERSON_SPEC, 2)
    versions_df = read_dimension(reopen_warehouse(warehouse), PERSON_SPEC, 2).main
    assert_rows(versions_df.select("person_sk", "start_date"), [(2, T1)])


def test_late_arriving_rows_match_full_load_for_all_scd_types_and_load_log(
    spark, odd_dir, warehouse
):
    extracts_df = read_table(spark, odd_dir, "person_extracts")
    is_late = (F.month("extracted_at") == 4) | (
        F.xxhash64("person_id", "extracted_at") % 5 == 0
    )
    load_pending_extracts(
        warehouse,
        extracts_df.filter(~is_late & (F.col("person_id") % 9 > 0)),
        PERSON_SPEC,
    )
    old_snapshot = reopen_warehouse(warehouse)
    load_pending_extracts(warehouse, extracts_df, PERSON_SPEC)

    load_log_df = warehouse.read(load_log_table_name(PERSON_SPEC))
    assert_matches_sql(
        load_log_df, get_equivalent_sql(dimensions.dimension_refresh), odd_dir
    )
    for scd_type, scd_class in SCD_TYPES.items():
        stored = (
            read_dimension(snapshot, PERSON_SPEC, scd_type)
            for snapshot in (old_snapshot, warehouse)
        )
        for old_df, new_df, full_load_df in zip(
            *stored, scd_class(PERSON_SPEC).load(None, extracts_df)
        ):
            if new_df is not None:
                assert_rows(
                    *(
                        df.drop("person_sk", "history_sk")
                        for df in (new_df, full_load_df)
                    )
                )
            if new_df is not None and "start_date" in new_df.columns:
                keys = (
                    old_df.union(new_df)
                    .select(new_df.columns[0], "person_id", "start_date")
                    .distinct()
                    .collect()
                )
                assert (
                    len(keys)
                    == len({row[0] for row in keys})
                    == len({row[1:] for row in keys})
                )
