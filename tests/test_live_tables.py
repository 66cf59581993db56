"""Test that reports, views and repairs reflect changes that jobs make to stored tables."""

from datetime import date, datetime

from tallyhouse.jobs.orders import OrderBook
from tallyhouse.jobs.repairs import delete_duplicates, deleted_rows_table_name
from tallyhouse.jobs.views import publish_views, run_sql
from tallyhouse.plans import orders, products, upkeep
from tallyhouse.sources.tables import SCHEMAS
from tests.small_world import MORNING, TABLES
from tests.support import (
    assert_rows,
    append_table_file,
    frame,
    load,
    reopen_warehouse,
    stopped_at_commit,
)


def test_reports_and_published_views_include_inserted_line(spark, tables, warehouse):
    input_dir = tables(**{**TABLES, "order_requests": [(9, MORNING, "get", 2)]})
    book = OrderBook(warehouse, input_dir)
    warehouse_kwargs = {"warehouse_dir": warehouse.root}
    publish_views(warehouse, as_of=date(2020, 2, 2))
    book.insert(
        frame(spark, [(1, MORNING, "insert", 2, 2, 3, 5)], SCHEMAS["order_requests"])
    )

    assert_rows(
        orders.get_order_lines(spark, input_dir, **warehouse_kwargs),
        [(9, 2, "found", 6, 2, 3, 5, 0, 15)],
    )
    assert (
        orders.customer_orders_view(spark, input_dir, **warehouse_kwargs).count() == 5
    )
    low_stock_df = products.low_stock_not_on_order(spark, input_dir, **warehouse_kwargs)
    assert_rows(low_stock_df, [(1, "Tofu", 9), (2, "Chai", 7)])
    sales_df = products.product_sales(spark, f"warehouse:{warehouse.root}")
    assert_rows(sales_df.select("product_name", "units"), [("Tofu", 401), ("Chai", 6)])

    views = ("customer_orders", "yesterday_orders", "active_products")
    statement = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )
    assert_rows(
        run_sql(spark.newSession(), input_dir, statement=statement, **warehouse_kwargs),
        [(5, 3, 1)],
    )
    assert_rows(
        run_sql(spark.newSession(), input_dir, statement=statement), [(4, 0, 1)]
    )


def test_yesterday_orders_view_includes_order_appended_after_publishing(
    spark, tmp_path
):
    def append_order(order_id):
        append_table_file(
            tmp_path,
            "order_headers",
            [(order_id, 1, None, None, datetime(2020, 7, 13, 23))],
        )
        append_table_file(tmp_path, "order_lines", [(order_id, order_id, 1, 1)])
        spark.catalog.refreshByPath(str(tmp_path))

    for name in ("customer_accounts", "products"):
        append_table_file(tmp_path, name, TABLES[name])
    append_order(1)
    assert orders.yesterday_orders_view(spark, str(tmp_path)).count() == 1
    append_order(500)
    spark.catalog.refreshTable("yesterday_orders")
    assert spark.table("yesterday_orders").count() == 2


def test_swapping_columns_twice_restores_stored_table(spark, tables, warehouse):
    input_dir = tables(**TABLES)
    upkeep.swap_columns(spark, input_dir, warehouse_dir=warehouse.root)
    with stopped_at_commit():
        upkeep.swap_columns(spark, input_dir, warehouse_dir=warehouse.root)
    upkeep.swap_columns(spark, input_dir, warehouse_dir=warehouse.root)
    assert_rows(
        reopen_warehouse(warehouse).read("addresses"),
        map(dict.values, load(input_dir, "addresses")),
    )


def test_delete_duplicates_deduplicates_across_runs(spark, warehouse):
    for batch in ([(5, "a"), (6, "a"), (7, None), (8, None)], [(1, "a")], []):
        warehouse.commit(append={"t": frame(spark, batch, "id int, email string")})
        delete_duplicates(warehouse, "t", ["email"], "id")
    assert_rows(warehouse.read("t"), [(1, "a"), (7, None), (8, None)])
    assert_rows(
        warehouse.read(deleted_rows_table_name("t")), [(6, "a", 2), (5, "a", 4)]
    )
