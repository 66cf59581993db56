"""Loads for the date dimension and sales fact table, and reporting on the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_SUM_TYPE
from tallyhouse.jobs import star_schema
from tallyhouse.operators.dimensions import get_current_rows
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def date_dimension_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year_of: date | None = None,
) -> DataFrame:
    """Populate the date dimension with every day of each year that has an order.

    Pass ``year_of`` to load the year containing that date instead, for example a future year.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    if year_of is None:
        orders = read_table(spark, data_dir, "order_headers")
        star_schema.load_dim_date_years(warehouse, orders, "order_date")
    else:
        star_schema.load_dim_date_year(warehouse, year_of)
    return warehouse.read(star_schema.DIM_DATE)


def sales_fact_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Load the sales fact table, resolving each line's date key and point-in-time person key.

    Also loads both dimensions. A new fact table is partitioned by ``period`` (day, month or
    year); use a finer granularity for larger tables.
    """
    facts = _load_star_schema(spark, data_dir, warehouse_dir, period).read(
        star_schema.FACT_SALES
    )
    return facts.drop("order_date", "person_sk")


def star_sales_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Load the star schema and report monthly sales by order-time and current email preference."""
    warehouse = _load_star_schema(spark, data_dir, warehouse_dir, period)
    versions = warehouse.read(star_schema.DIM_PERSON)
    promotion = F.col("email_promotion")
    historical_preferences = versions.select(
        "person_sk", promotion.alias("promotion_then")
    )
    current_preferences = get_current_rows(versions).select(
        "person_id", promotion.alias("promotion_now")
    )
    # Pre-aggregate to order grain before joining: each order has one date, customer and version.
    orders = (
        warehouse.read(star_schema.FACT_SALES)
        .groupBy("order_id", "sk_date", "customer_id", "person_id", "person_sk")
        .agg(
            F.count("*").alias("lines"),
            F.sum("qty").alias("qty"),
            F.sum("line_total").alias("total"),
        )
    )
    return (
        orders.join(historical_preferences, "person_sk", "left")
        .join(current_preferences, "person_id", "left")
        .join(warehouse.read(star_schema.DIM_DATE), "sk_date")
        .groupBy("fiscal_year_period", "promotion_then", "promotion_now")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("qty").alias("units"),
            F.sum("total").cast(MONEY_SUM_TYPE).alias("revenue"),
        )
    )


def _load_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, period: str
) -> Warehouse:
    warehouse = Warehouse.open(spark, warehouse_dir)
    star_schema.load_star_schema(
        warehouse,
        lines=read_table(spark, data_dir, "order_lines"),
        headers=read_table(spark, data_dir, "order_headers"),
        customers=read_table(spark, data_dir, "customer_accounts"),
        extracts=read_table(spark, data_dir, "person_extracts"),
        period=period,
    )
    return warehouse
