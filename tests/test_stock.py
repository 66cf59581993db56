"""Test applying events to stock levels, for both unsliced and sliced products."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from tallyhouse.operators import stock
from tallyhouse.operators.stock import ADD, RESIZE, TOUCH
from tests.support import assert_rows, frame

INSERT_SCHEMA = "product_id bigint, seq bigint, qty int, stock_qty int"
EVENT_SCHEMA = (
    f"{INSERT_SCHEMA}, line_set string, stored_lines int, stored_units int, action int"
)


def reference_stock_results(events):
    stock_levels = {}
    quantities_by_line_set = defaultdict(list)
    results = []
    for (
        product_id,
        seq,
        qty,
        initial_stock,
        line_set,
        stored_lines,
        stored_units,
        action,
    ) in sorted(events, key=lambda event: event[1]):
        stock_level = stock_levels.setdefault(product_id, initial_stock)
        quantities = quantities_by_line_set.setdefault(
            (product_id, line_set), [stored_units] * stored_lines
        )
        units_before = sum(quantities)
        if action == ADD:
            lines_affected = int(stock_level is None or qty <= stock_level)
            quantities += [qty] * lines_affected
        else:
            lines_affected = len(quantities)
            quantities[:] = [qty] * lines_affected if action == RESIZE else quantities
        stock_levels[product_id] = (
            None
            if stock_level is None
            else stock_level - (sum(quantities) - units_before)
        )
        results.append(
            (
                seq,
                lines_affected,
                sum(quantities) - units_before,
                stock_levels[product_id],
            )
        )
    return results


def run_stock_events(spark, events):
    result = stock.apply_stock_events(frame(spark, events, EVENT_SCHEMA))
    return result.select("seq", "lines_affected", "units_taken", "stock_after")


def test_small_request_is_accepted_after_large_request_is_rejected(spark):
    inserts_df = frame(
        spark, [(1, 1, 6, 10), (1, 2, 7, 10), (1, 3, 4, 10)], INSERT_SCHEMA
    )
    result = stock.allocate_stock_to_inserts(inserts_df).select(
        "seq", "lines_affected", "stock_after"
    )
    assert_rows(result, [(1, 1, 4), (2, 0, 4), (3, 1, 0)])


def test_sequential_processing_starts_at_first_shortfall(spark, small_slices):
    quantities = [2] * 90 + [30, 5, 20, 15, 1]
    events = [
        (product_id, seq, qty, initial_stock, "", 0, 0, ADD)
        for product_id, initial_stock in ((1, 200), (2, None))
        for seq, qty in enumerate(quantities, 100 * product_id)
    ]
    with patch.object(stock, "_walk", wraps=stock._walk) as walk_spy:
        result = stock.allocate_stock_to_inserts(frame(spark, events, INSERT_SCHEMA))
    assert_rows(
        result.select("seq", "lines_affected", "units_taken", "stock_after"),
        reference_stock_results(events),
    )
    assert walk_spy.call_args.args[0].count() == 5


def test_null_stock_accepts_all_inserts_and_negative_stock_rejects_all(spark):
    inserts_df = frame(
        spark, [(1, 1, 2**31 - 1, None), (1, 2, 5, None), (2, 3, 1, -4)], INSERT_SCHEMA
    )
    result = stock.allocate_stock_to_inserts(inserts_df).select(
        "seq", "lines_affected", "stock_after"
    )
    assert_rows(result, [(1, 1, None), (2, 1, None), (3, 0, -4)])


@pytest.mark.parametrize("line_sets", [2, 60])
def test_sliced_products_match_sequential_reference(spark, small_slices, line_sets):
    rng = random.Random(line_sets)
    initial_stock_by_product = {1: 150, 2: None, 3: -5, 4: 8}
    events = []
    for seq in rng.sample(range(10_000), 420):
        product_id = rng.choice([1, 1, 1, 2, 3, 3] * 4 + [4])
        line_set = rng.randrange(line_sets)
        action = rng.choices([ADD, RESIZE, TOUCH], [6, 3, 1])[0]
        stored_lines = line_set % 2
        qty = rng.randint(1, 9) if action == ADD else rng.choice([-1, 1, 2, 3, 7])
        events.append(
            (
                product_id,
                seq,
                qty,
                initial_stock_by_product[product_id],
                str(line_set),
                stored_lines,
                8 * stored_lines,
                action,
            )
        )
    assert_rows(run_stock_events(spark, events), reference_stock_results(events))


def test_remaining_stock_propagates_across_many_slices(spark, small_slices):
    quantities = [10] * 300 + [3, 10, 4, 1]
    events = [(1, seq, qty, 407, "", 0, 0, ADD) for seq, qty in enumerate(quantities)]
    assert_rows(run_stock_events(spark, events), reference_stock_results(events))


def test_correction_passes_do_not_grow_with_slice_count(spark, small_slices):
    rng = random.Random(0)
    events = [(1, seq, rng.randint(1, 9), 12_345, "", 0, 0, ADD) for seq in range(5000)]
    with patch.object(stock, "_corrected", wraps=stock._corrected) as correction_spy:
        assert_rows(run_stock_events(spark, events), reference_stock_results(events))
    assert 1 <= correction_spy.call_count <= 4
