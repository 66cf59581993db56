"""Non-materialized SQL views over the order and product tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import register_date_formats
from tallyhouse.sources.tables import read_table, list_tables
from tallyhouse.sources.warehouse import Warehouse

CUSTOMER_ORDERS = "customer_orders"
YESTERDAY_ORDERS = "yesterday_orders"
ACTIVE_PRODUCTS = "active_products"
DEFAULT_AS_OF = date(2020, 7, 14)

_VIEWS_KEY = "views"


def get_view_definitions(as_of: date = DEFAULT_AS_OF) -> dict[str, str]:
    """Return each view's SQL, with ``{name}`` placeholders for source tables and earlier views."""
    return {
        CUSTOMER_ORDERS: """
            SELECT line_id, store_name AS company_name, order_id, order_date, product_id,
                   product_name, qty, unit_price,
                   CAST(unit_price * qty AS decimal(38,4)) AS total_price
            FROM {order_headers}
            JOIN {customer_accounts} USING (customer_id)
            JOIN {order_lines} USING (order_id)
            JOIN {products} USING (product_id)""",
        YESTERDAY_ORDERS: f"""
            SELECT * FROM {{customer_orders}}
            WHERE order_date >= TIMESTAMP_NTZ '{as_of - timedelta(days=1):%Y-%m-%d}'
              AND order_date < TIMESTAMP_NTZ '{as_of:%Y-%m-%d}'""",
        ACTIVE_PRODUCTS: """
            SELECT product_id, product_name, list_price AS unit_price, vendor_code,
                   vendor_name AS company_name, category
            FROM {products} LATERAL VIEW inline(array_distinct(offers)) offer
            WHERE discontinued_date IS NULL AND category IS NOT NULL AND vendor_code IS NOT NULL""",
    }


def publish_views(warehouse: Warehouse, as_of: date) -> None:
    """Persist the view definitions in the warehouse so that later sessions can query them."""
    if warehouse.mark(_VIEWS_KEY) != get_view_definitions(as_of):
        warehouse.commit(marks={_VIEWS_KEY: get_view_definitions(as_of)})


def open_view(
    spark: SparkSession,
    data_dir: str,
    name: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the view ``name`` as a DataFrame and register it as a temporary view."""
    definitions = get_view_definitions(as_of)
    sources = {
        source: (
            open_view(spark, data_dir, source, warehouse_dir, as_of)
            if source in definitions
            else read_table(spark, data_dir, source, warehouse_dir)
        )
        for source in _get_view_dependencies(definitions[name])
    }
    df = spark.sql(definitions[name], **sources)
    df.createOrReplaceTempView(name)
    return df


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run a Spark SQL statement against the raw tables, the views and an optional warehouse.

    Warehouse tables are read at the latest commit and shadow raw tables of the same name,
    including within views.
    """
    raw_table_names = list_tables(spark, data_dir)
    tables = {
        name: read_table(spark, data_dir, name, warehouse_dir)
        for name in raw_table_names
    }
    definitions = get_view_definitions()
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
        tables |= {name: warehouse.read(name) for name in warehouse.table_names}
        definitions = warehouse.mark(_VIEWS_KEY, definitions)
    _register_views(spark, tables, definitions)
    return spark.sql(statement)


def _register_views(
    spark: SparkSession, tables: dict[str, DataFrame], views: Mapping[str, str]
) -> None:
    for name, sql in views.items():
        if _get_view_dependencies(sql) <= tables.keys():
            tables[name] = spark.sql(
                sql,
                **{source: tables[source] for source in _get_view_dependencies(sql)},
            )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_date_formats(spark)


def _get_view_dependencies(sql: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(sql) if name}
