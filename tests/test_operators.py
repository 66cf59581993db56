"""Test operators on data that spans partition, block and slice boundaries."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tallyhouse.operators.reshape import with_columns_swapped
from tallyhouse.operators.sequences import (
    find_run_starts,
    swap_adjacent_positions,
    with_cumulative_weight,
)
from tallyhouse.operators.slices import SLICE_COLUMN, slice_groups, with_last_preceding
from tallyhouse.operators.timelines import find_daily_increases, merge_intervals
from tests.support import assert_rows, to_multiset, frame


@pytest.fixture
def skewed():
    """Return ``(id, key, value)`` rows where one hot key accounts for over a third of the rows."""
    rng = random.Random(2)
    ids = rng.sample(range(-500, 500), 600)
    return [
        (n, rng.choice([0, 0, 1, rng.randrange(60)]), rng.choice([None, -2, 5]))
        for n in ids
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions, skewed):
    df = frame(spark, skewed, "id int, key int, value int")
    sorted_rows = sorted(skewed, key=lambda row: (-row[1], row[0]))
    expected = [(*row, number) for number, row in enumerate(sorted_rows, 1)]
    numbered_df = ordering.with_row_number(df, [F.desc("key"), "id"], "number")
    assert_rows(numbered_df, expected)
    assert (
        max(to_multiset(numbered_df.select(F.spark_partition_id())).values())
        < len(skewed) / 4
    )


def test_row_numbers_are_stable_across_actions(spark, many_partitions):
    tied_df = spark.range(0, 1000, 1, 8).withColumn("key", F.col("id") % 3)
    numbered_df = ordering.with_row_number(tied_df, ["key"], "number")
    assert_rows(numbered_df.select("number"), spark.range(1, 1001))
    assert_rows(
        numbered_df.select("id", "number"),
        numbered_df.repartition(3).select("id", "number"),
    )


def test_running_totals_accumulate_across_partitions(spark, many_partitions, skewed):
    df = frame(spark, skewed, "id int, key int, value int")
    totals = accumulate(value or 0 for _, _, value in sorted(skewed))
    expected = [(*row, total) for row, total in zip(sorted(skewed), totals)]
    assert_rows(
        ordering.with_running_totals(df, ["id"], {"total": F.col("value")}), expected
    )


@pytest.mark.parametrize("offset", [0, 7, ordering.MAX_TOP_K_ROWS, 19_999])
def test_paginate_handles_small_and_large_offsets(spark, offset):
    result = ordering.paginate(
        spark.range(20_000), [F.desc("id")], "rank", size=3, offset=offset
    )
    ranks = range(offset + 1, min(offset + 3, 20_000) + 1)
    assert_rows(result, [(20_000 - rank, rank) for rank in ranks])


def test_slices_are_bounded_ordered_and_preserve_all_rows(spark, small_slices, skewed):
    groups = slice_groups(
        frame(spark, skewed, "id int, key int, value int"), ["key"], ["id"]
    )
    assert_rows(groups.rows.select("id", "key", "value"), skewed)
    assert max(to_multiset(groups.rows.select("key", SLICE_COLUMN)).values()) == 25
    hot_rows = sorted(to_multiset(groups.hot.select("key", "id", SLICE_COLUMN)))
    assert [slice_id for _, _, slice_id in hot_rows] == sorted(
        slice_id for _, _, slice_id in hot_rows
    )


@pytest.mark.parametrize("every", [1, 97])
def test_last_preceding_value_propagates_across_slices(
    spark, small_slices, skewed, every
):
    latest_by_key, expected = {}, []
    for row_id, key, value in sorted(skewed):
        expected.append((row_id, latest_by_key.get(key)))
        if value is not None and row_id % every == 0:
            latest_by_key[key] = value
    df = frame(spark, skewed, "id int, key int, value int")
    value = F.when(F.col("id") % every == 0, F.col("value"))
    assert_rows(
        with_last_preceding(df, ["key"], "id", {"last": value}).select("id", "last"),
        expected,
    )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_runs_are_found_across_block_boundaries(spark, length):
    rng = random.Random(length)
    ids = [
        boundary + offset
        for boundary in range(-40_960, 40_960, 4096)
        for offset in range(-6, 6)
    ]
    values = {n: rng.choice([1] * 9 + [2, None]) for n in ids if rng.random() > 0.05}
    expected = [
        (n, value)
        for n, value in values.items()
        if value is not None
        and all(values.get(n + offset) == value for offset in range(length))
    ]
    df = frame(spark, list(values.items()), "id int, value int")
    assert_rows(find_run_starts(df, "id", "value", length), expected)


@pytest.mark.parametrize(
    "capacity, last", [(3, None), (4, 1), (12, 1), (13, 2), (99, 3)]
)
def test_cumulative_weight_flags_last_row_within_capacity(spark, capacity, last):
    queue_df = frame(spark, [(1, 4), (2, 9), (3, 1)], "turn int, weight int")
    result = with_cumulative_weight(queue_df, "turn", "weight", capacity, "load")
    assert_rows(
        result.select("turn", "is_last_fit"), [(n, n == last) for n in (1, 2, 3)]
    )


@pytest.mark.parametrize("places", [[1], [2, 1, 4, 3], [2, 1, 4, 3, 5]])
def test_swaps_adjacent_positions_except_unpaired_last_row(spark, places):
    positions_df = spark.range(1, len(places) + 1)
    assert_rows(
        swap_adjacent_positions(positions_df, "id", "new"), enumerate(places, 1)
    )


def test_intervals_merge_only_if_they_overlap(spark):
    def make_intervals(*rows):
        return [
            (key, date(2022, 1, start), date(2022, 1, end), *rest)
            for key, start, end, *rest in rows
        ]

    intervals = make_intervals(
        ("a", 1, 10),
        ("a", 2, 3),
        ("a", 10, 20),
        ("a", 21, 21),
        ("b", 5, 6),
        ("b", 9, 6),
    )
    merged_df = merge_intervals(
        frame(spark, intervals, "k string, s date, e date"), "s", "e", by=["k"]
    )
    assert_rows(
        merged_df, make_intervals(("a", 1, 20, 3), ("a", 21, 21, 1), ("b", 5, 6, 1))
    )


def test_daily_increases_require_consecutive_days(spark):
    readings = [
        (date(2020, 1, day), units) for day, units in ((1, 1), (3, 2), (4, 1), (4, 2))
    ]
    increases_df = find_daily_increases(
        frame(spark, readings, "day date, units int"), [], "day", "units"
    )
    assert_rows(increases_df, [(date(2020, 1, 4), 3, 2)])


def test_swapping_columns_twice_restores_original_rows(spark):
    df = frame(spark, [(5, 3), (7, None)], "a int, b int")
    swapped_df = with_columns_swapped(df, "a", "b")
    assert to_multiset(swapped_df) == Counter([(3, 5), (None, 7)])
    assert_rows(with_columns_swapped(swapped_df, "a", "b"), df)
