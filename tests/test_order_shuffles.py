"""Test that a request batch shuffles only the affected rows, not the whole order book."""

from datetime import datetime

import pytest

from tallyhouse.jobs.orders import OrderBook
from tallyhouse.operators import joins
from tallyhouse.plans import orders
from tallyhouse.sources.splits import NUM_PARTITIONS_CONF
from tallyhouse.sources.tables import SCHEMAS
from tests.support import (
    assert_rows,
    frame,
    reopen_warehouse,
    settings,
    count_shuffled_rows,
    sum_task_metric,
    write_tables,
)

ORDERS, LINES = 120_000, 240_000
LONG_AGO = datetime(2019, 1, 1)
YESTERDAY = datetime(2020, 7, 13)
TODAY = datetime(2020, 7, 14)


@pytest.fixture(scope="module")
def large_shop(spark, tmp_path_factory):
    """Write a dataset where order n has line 2n for product 0 and line 2n + 1 for product 1."""
    rows_by_table = {
        "products": [
            {"product_id": n, "list_price": 3, "stock_qty": 10} for n in (0, 1)
        ],
        "customer_accounts": [(1,)],
        "order_headers": [
            (n, 1, None, None, YESTERDAY if n == 100_000 else LONG_AGO)
            for n in range(ORDERS)
        ],
        "order_lines": [(n, n // 2, n % 2, 1) for n in range(LINES)],
        "order_requests": [
            (1, TODAY, "update", 5, 1, 4),
            (2, TODAY, "update", 90_000, 1, 2),
            (3, TODAY, "insert", 100_000, 0, 2),
            (4, TODAY, "delete_order", 7),
            (5, TODAY, "get", 5),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("large_shop"), rows_by_table)


@pytest.fixture
def measured(spark, tmp_path):
    """Run a job with auto-broadcast disabled and return its result and shuffled row count."""

    def run(job):
        results = []
        with settings(
            spark,
            {"spark.sql.autoBroadcastJoinThreshold": "-1", NUM_PARTITIONS_CONF: "2"},
        ):
            shuffled_rows = count_shuffled_rows(
                spark, tmp_path / "log", lambda: results.append(job().localCheckpoint())
            )
        return results[0], shuffled_rows

    return run


@pytest.mark.parametrize("words", [1, 4, 2**20])
def test_sparse_join_matches_left_join_at_any_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    left_keys = [*range(-300, 300), 7, None, 2**63 - 1]
    left_df = frame(
        spark, [(key, n) for n, key in enumerate(left_keys)], "key bigint, n int"
    )
    right_keys = [*range(-294, 400, 7), 7, None]
    right_df = frame(
        spark, [(key, n) for n, key in enumerate(right_keys)], "key int, extra int"
    )
    assert_rows(
        joins.join_sparse(left_df, right_df, ["key"]),
        left_df.join(right_df, "key", "left"),
    )


def test_orders_not_referenced_by_batch_are_not_shuffled(
    spark, large_shop, warehouse, measured
):
    def serve_deletes():
        book = OrderBook(warehouse, large_shop)
        deletes = [(n, TODAY, "delete_order", n) for n in (7, 90_000)]
        book.serve(frame(spark, deletes, SCHEMAS["order_requests"]))
        return book.lines().select("line_id")

    lines_df, shuffled_rows = measured(serve_deletes)
    assert_rows(lines_df, [(n,) for n in range(LINES) if n // 2 not in (7, 90_000)])
    headers_df = warehouse.read("order_headers").select("order_id")
    assert_rows(headers_df, [(n,) for n in range(ORDERS) if n not in (7, 90_000)])
    assert 0 < shuffled_rows < LINES / 100


def test_live_views_shuffle_lines_only_for_order_and_product_joins(
    spark, large_shop, measured
):
    views_df, shuffled_rows = measured(
        lambda: orders.live_order_views(spark, large_shop)
    )
    assert views_df.count() == LINES - 1
    changed_or_recent_df = views_df.filter(
        "in_yesterday IS NOT FALSE OR origin != 'stored' OR qty != 1"
    )
    assert_rows(
        changed_or_recent_df.select("origin", "origin_id", "qty", "in_yesterday"),
        [
            ("stored", 11, 4, False),
            ("stored", 180_001, 2, False),
            ("stored", 200_000, 1, True),
            ("stored", 200_001, 1, True),
            ("request", 3, 2, True),
        ],
    )
    assert shuffled_rows < 2.1 * (LINES + ORDERS)


def test_live_views_read_each_line_once_per_join(spark, large_shop, measured, tmp_path):
    views_df, _ = measured(lambda: orders.live_order_views(spark, large_shop))
    assert views_df.count() == LINES - 1
    # Each line is read from the shuffle twice (order and product joins) and each order three times
    # (customer, stored-line and new-line joins). Any extra pass would add another sort and spill.
    assert (
        sum_task_metric(tmp_path / "log", "Total Records Read")
        < 2.1 * LINES + 3 * ORDERS
    )


def test_lookups_do_not_shuffle_unrequested_orders(spark, tables, measured):
    input_dir = tables(
        order_lines=[(n, 1 if n else 2, 7, 1) for n in range(20_000)],
        order_requests=[
            (1, TODAY, "update", 1, 7, 4),
            (2, TODAY, "get", 2),
            (3, TODAY, "get", 3),
        ],
    )
    lookups_df, shuffled_rows = measured(
        lambda: orders.live_order_lookups(spark, input_dir)
    )
    assert_rows(
        lookups_df.select("seq", "outcome", "qty"),
        [(2, "found", 1), (3, "not_found", None)],
    )
    # The updated lines are shuffled only three times: to count, patch and write them.
    assert shuffled_rows < 3.1 * 20_000


def test_serve_does_not_shuffle_unchanged_lines_of_modified_order(
    spark, tables, warehouse, measured
):
    input_dir = tables(
        products=[{"product_id": 7, "list_price": 3, "stock_qty": 10}],
        order_lines=[(n, 1 if n > 1 else 2, n, 1) for n in range(60_000)],
        order_requests=[
            (1, TODAY, "insert", 1, 7, 2),
            (2, TODAY, "update", 1, 7, 4),
            (3, TODAY, "delete", 1, 8),
            (4, TODAY, "update", 2, 1, 5),
            (5, TODAY, "get", 2),
        ],
    )
    lookups_df, shuffled_rows = measured(
        lambda: orders.live_order_lookups(
            spark, input_dir, warehouse_dir=warehouse.root
        )
    )
    assert_rows(lookups_df.select("seq", "origin_id", "qty"), [(5, 0, 1), (5, 1, 5)])
    book = OrderBook(reopen_warehouse(warehouse), input_dir)
    assert_rows(book.lines().groupBy("qty").count(), [(1, 59_997), (4, 2), (5, 1)])
    assert_rows(book.products().select("stock_qty"), [(3,)])
    assert shuffled_rows < 600


def test_updates_shuffle_unpatched_lines_only_for_stock_join(
    spark, large_shop, measured
):
    lines_df, shuffled_rows = measured(
        lambda: orders.update_order_lines(spark, large_shop)
    )
    assert_rows(
        lines_df.groupBy("product_id", "qty", "patches", "stock_after").count(),
        [
            (0, 1, 0, 10, ORDERS),
            (1, 1, 0, 6, ORDERS - 2),
            (1, 4, 1, 6, 1),
            (1, 2, 1, 6, 1),
        ],
    )
    assert shuffled_rows < 1.1 * LINES


def test_updates_count_affected_lines_without_shuffling_them(
    spark, tables, warehouse, measured
):
    input_dir = tables(
        products=[{"product_id": 7, "stock_qty": 10}],
        order_lines=[(n, 1, 7, 1) for n in range(20_000)],
    )

    def apply_update():
        book = OrderBook(warehouse, input_dir)
        book.update(
            frame(spark, [(1, TODAY, "update", 1, 7, 2)], SCHEMAS["order_requests"])
        )
        return book.products().select("stock_qty")

    stock_df, shuffled_rows = measured(apply_update)
    assert_rows(stock_df, [(10 - 20_000,)])
    # Each line is shuffled once for the patch and once for the write.
    assert shuffled_rows < 2.1 * 20_000
