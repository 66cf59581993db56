"""Test applying order requests to stored order lines and stock."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import read_table
from tallyhouse.jobs.orders import REQUEST_LOG, OrderBook
from tallyhouse.plans.orders import (
    live_order_lookups,
    live_order_views,
    order_request_replay,
    refused_order_requests,
)
from tallyhouse.sources.tables import SCHEMAS
from tests.models import ReferenceOrderBook
from tests.support import (
    assert_rows,
    to_multiset,
    frame,
    load,
    reopen_warehouse,
    count_rewritten_files,
    stopped_at_commit,
)


@pytest.fixture
def shop(tables):
    return tables(
        products=[{"product_id": 7, "list_price": Decimal(3), "stock_qty": 10}],
        order_headers=[{"order_id": 1}, {"order_id": 2}],
        order_lines=[
            (40, 1, 7, 5, Decimal(2), Decimal(0), Decimal(10), "T1"),
            (41, 2, 7, 1, Decimal(2), Decimal(0), Decimal("1.99")),
            (42, 9, 7, 1, Decimal(2), Decimal(0), Decimal(2)),
        ],
    )


def make_requests_df(spark, *requests):
    """Build a requests DataFrame from ``(seq, type, order, product, qty, price, discount)``."""
    rows = [(seq, datetime(2020, 7, 14), *fields) for seq, *fields in requests]
    return frame(spark, rows, SCHEMAS["order_requests"])


def read_rejections(book):
    return book.warehouse.read(REQUEST_LOG.refused).select("seq", "reason")


def get_stock_qty(book):
    return book.products().first().stock_qty


def test_replay_matches_sequential_reference(spark, data_dir, warehouse):
    reference = ReferenceOrderBook(
        load(data_dir, "order_lines"), load(data_dir, "products")
    )
    reference.take_all(load(data_dir, "order_requests"))
    lines_df = order_request_replay(spark, data_dir, warehouse_dir=warehouse.root)
    assert_rows(lines_df, reference.final_lines())
    book = OrderBook(reopen_warehouse(warehouse), data_dir)
    log_df = book.request_log()
    assert_rows(
        log_df.filter("reason IS NOT NULL").select("seq", "stock_after"),
        reference.refused.items(),
    )
    order_deletes_df = log_df.filter("request_type = 'delete_order'")
    assert_rows(
        order_deletes_df.select("seq", "lines_affected"), reference.removed.items()
    )
    assert_rows(
        book.products().select("product_id", "stock_qty"), reference.stock.items()
    )


def test_replay_handles_skewed_product_order_and_pair_keys(
    spark, odd_dir, small_slices
):
    reference = ReferenceOrderBook(
        load(odd_dir, "order_lines"), load(odd_dir, "products")
    )
    expected = reference.take_all(load(odd_dir, "order_requests")).final_lines()
    assert_rows(order_request_replay(spark, odd_dir), expected)


def test_replay_in_overlapping_batches_matches_single_batch(spark, odd_dir, warehouse):
    requests_df = read_table(spark, odd_dir, "order_requests")
    OrderBook(warehouse, odd_dir).replay(requests_df.filter(F.col("seq") < 2000))
    lines_df = order_request_replay(spark, odd_dir, warehouse_dir=warehouse.root)
    reference = ReferenceOrderBook(
        load(odd_dir, "order_lines"), load(odd_dir, "products")
    )
    assert_rows(
        lines_df, reference.take_all(load(odd_dir, "order_requests")).final_lines()
    )
    assert (
        max(
            to_multiset(
                OrderBook(reopen_warehouse(warehouse), odd_dir)
                .lines()
                .select("line_id")
            ).values()
        )
        == 1
    )


def test_rejected_requests_are_listed_with_reasons(spark, odd_dir):
    reference = ReferenceOrderBook(
        load(odd_dir, "order_lines"), load(odd_dir, "products")
    )
    reference.take_all(load(odd_dir, "order_requests"))
    rejected_rows = refused_order_requests(spark, odd_dir).collect()
    assert sorted(row.seq for row in rejected_rows) == sorted(reference.refused)
    reasons = {
        "missing_order",
        "bad_quantity",
        "unknown_product",
        "no_stock",
        "no_such_line",
    }
    assert {row.reason for row in rejected_rows} == reasons
    assert all(
        row.qty > row.stock_after for row in rejected_rows if row.reason == "no_stock"
    )


def test_inserts_assign_new_ids_defaults_and_totals(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    book.insert(
        make_requests_df(
            spark,
            (1, "insert", 1, 7, 6),
            (2, "insert", 1, 7, 7),
            (3, "insert", 5, 7, 4, Decimal(10), Decimal("0.25")),
            (4, "insert", None, 7, 1),
            (5, "insert", 1, 7, 0),
            (6, "insert", 1, 8, 1),
        )
    )
    inserted_df = book.lines().filter("request_seq IS NOT NULL").drop("tracking_number")
    assert_rows(
        inserted_df,
        [(43, 1, 7, 6, 3, 0, 18, 1), (44, 5, 7, 4, 10, Decimal("0.25"), 30, 3)],
    )
    assert (book.lines().count(), get_stock_qty(book)) == (5, 0)
    assert_rows(
        read_rejections(book),
        [
            (2, "no_stock"),
            (4, "missing_order"),
            (5, "bad_quantity"),
            (6, "unknown_product"),
        ],
    )


def test_updates_preserve_omitted_values_and_adjust_stock(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    quantity_only = (1, "update", 1, 7, 8)
    price_only = (2, "update", 1, 7, None, Decimal(4))
    book.update(make_requests_df(spark, quantity_only, price_only, (3, "update", 3, 7)))
    lines_df = book.lines().select(
        "line_id", "qty", "unit_price", "line_total", "tracking_number"
    )
    unchanged_rows = [(41, 1, 2, Decimal("1.99"), None), (42, 1, 2, 2, None)]
    assert_rows(lines_df, [(40, 8, 4, 32, "T1"), *unchanged_rows])
    assert get_stock_qty(book) == 7
    assert_rows(read_rejections(book), [(3, "no_such_line")])


def test_deletes_do_not_restore_stock(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    book.delete(
        make_requests_df(
            spark, (1, "delete", 1, 7), (2, "delete", 1, 7), (3, "delete", None, 7)
        )
    )
    assert_rows(book.lines().select("line_id"), [(41,), (42,)])
    assert get_stock_qty(book) == 10
    assert_rows(read_rejections(book), [(2, "no_such_line"), (3, "no_such_line")])


def test_delete_orders_preserves_orphaned_lines(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    book.delete_orders(
        make_requests_df(spark, (1, "delete_order", 1), (2, "delete_order", 9))
    )
    assert_rows(book.headers().select("order_id"), [(2,)])
    assert_rows(book.lines().select("line_id"), [(41,), (42,)])
    assert_rows(read_rejections(book), [(2, "no_such_order")])


@pytest.mark.parametrize(
    "method, units, stock, orders",
    [
        ("insert", 9, 8, 2),
        ("update", 3, 14, 2),
        ("delete_orders", 6, 10, 1),
        ("replay", 3, 13, 2),
    ],
)
def test_interrupted_batch_is_atomic_and_retry_is_idempotent(
    spark, shop, warehouse, method, units, stock, orders
):
    def get_state(book):
        return (
            book.lines().agg(F.sum("qty")).first()[0],
            get_stock_qty(book),
            book.headers().count(),
        )

    requests_df = make_requests_df(
        spark, (1, "insert", 1, 7, 2), (2, "update", 1, 7, 1), (3, "delete_order", 2)
    )
    book = OrderBook(warehouse, shop)
    with stopped_at_commit():
        getattr(book, method)(requests_df)
    book = OrderBook(reopen_warehouse(warehouse), shop)
    assert get_state(book) == (7, 10, 2)
    version_before_retry = book.warehouse.version
    for _ in range(2):
        getattr(book, method)(requests_df)
        assert get_state(book) == (units, stock, orders)
        assert book.warehouse.version == version_before_retry + 1


def test_deleted_line_id_is_not_reused(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    for seq in (10, 20):
        book.delete(make_requests_df(spark, (seq, "delete", 9, 7)))
        book.insert(make_requests_df(spark, (seq + 1, "insert", 9, 7, 1)))
    assert_rows(book.lines().select("line_id"), [(40,), (41,), (44,)])


def test_late_arriving_request_is_applied_in_next_batch(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    book.insert(make_requests_df(spark, (5, "insert", 1, 7, 2)))
    book.insert(make_requests_df(spark, (5, "insert", 1, 7, 2), (3, "insert", 1, 7, 1)))
    assert get_stock_qty(book) == 7


def test_late_arriving_request_does_not_overwrite_newer_request(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    book.serve(make_requests_df(spark, (10, "update", 1, 7, 6)))
    late_requests = (
        (1, "update", 1, 7, 9),
        (2, "delete_order", 1),
        (3, "get", 1),
        (4, "insert", 1, 7, 1),
    )
    book.serve(make_requests_df(spark, *late_requests, (5, "update", 2, 7, 2)))
    assert_rows(book.lines().select("line_id", "qty"), [(40, 6), (41, 2), (42, 1)])
    assert_rows(read_rejections(book), [(seq, "late") for seq in (1, 2, 3, 4)])
    assert_rows(book.lookups().select("seq", "outcome"), [(3, "late")])


def test_cascade_delete_after_replay_still_deletes_header(spark, shop, warehouse):
    book = OrderBook(warehouse, shop)
    requests_df = make_requests_df(
        spark, (1, "delete_order", 1), (2, "insert", 1, 7, 1)
    )
    book.replay(requests_df)
    assert book.headers().count() == 2
    book.delete_orders(requests_df)
    assert_rows(book.headers().select("order_id"), [(2,)])
    assert_rows(book.lines().select("line_id"), [(41,), (42,)])


def test_live_lookups_and_views_match_sequential_reference(spark, data_dir, warehouse):
    reference = ReferenceOrderBook(
        load(data_dir, "order_lines"), load(data_dir, "products")
    )
    requests = load(data_dir, "order_requests")
    reference.take_all(requests)
    OrderBook(warehouse, data_dir).serve(
        read_table(spark, data_dir, "order_requests").filter("seq < 2000")
    )
    assert_rows(
        live_order_lookups(spark, data_dir, warehouse_dir=warehouse.root),
        reference.answers,
    )

    customer_ids = {row["customer_id"] for row in load(data_dir, "customer_accounts")}
    deleted_order_ids = {
        row["order_id"] for row in requests if row["request_type"] == "delete_order"
    }
    is_yesterday = {
        row["order_id"]: str(row["order_date"].date()) == "2020-07-13"
        for row in load(data_dir, "order_headers")
        if row["customer_id"] in customer_ids
        and row["order_id"] not in deleted_order_ids
    }
    views_df = live_order_views(spark, data_dir, warehouse_dir=warehouse.root)
    assert_rows(
        views_df.select(
            "origin", "origin_id", "order_id", "qty", "unit_price", "in_yesterday"
        ),
        [
            (origin, origin_id, order_id, qty, price, is_yesterday[order_id])
            for origin, origin_id, order_id, product_id, qty, price, *_ in reference.final_lines()
            if order_id in is_yesterday and product_id in reference.stock
        ],
    )


def test_single_row_change_does_not_rewrite_unaffected_files(spark, tables, warehouse):
    ids = range(0, 8000, 500)
    input_dir = tables(
        order_headers=[(n,) for n in ids], order_lines=[(n, n, 7, 1) for n in ids]
    )
    book = OrderBook(warehouse, input_dir)
    book.update(
        make_requests_df(spark, *((n, "update", n, 7, 2) for n in range(0, 5000, 1000)))
    )
    book.update(make_requests_df(spark, (9000, "update", 1500, 7, 3)))
    assert count_rewritten_files(warehouse, "order_lines") == (1, 5)
    book.delete(make_requests_df(spark, (9001, "delete", 7000, 7)))
    assert count_rewritten_files(warehouse, "order_lines") == (0, 6)
    updated_qty_by_id = dict.fromkeys(range(0, 5000, 1000), 2) | {1500: 3}
    assert_rows(
        book.lines().select("line_id", "qty"),
        [(n, updated_qty_by_id.get(n, 1)) for n in ids if n != 7000],
    )
