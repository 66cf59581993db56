"""Average selling prices and point-in-time price lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import (
    ROUNDED_MONEY_SUM_TYPE,
    MONEY_TYPE,
    divide_and_round,
)
from tallyhouse.operators.timelines import value_at_period_prices
from tallyhouse.plans.inputs import read_lines_with_headers
from tallyhouse.sources.tables import read_table


def average_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each priced product's average price, weighting the effective price by units sold.

    A sale counts once for each price period that covers its date. Unsold products average 0.
    """
    products = read_table(spark, data_dir, "products")
    price_periods = products.select("product_id", F.inline("price_periods")).dropna()
    sales = read_lines_with_headers(spark, data_dir).withColumnsRenamed(
        {"order_day": "day", "qty": "units"}
    )
    average_price = zero_if_null(divide_and_round("value", "units", 2)).cast(
        ROUNDED_MONEY_SUM_TYPE
    )
    return value_at_period_prices(price_periods, sales, "product_id").select(
        "product_id", "units", average_price.alias("average_price")
    )


def price_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2019, 8, 16),
    default_price: int = 10,
) -> DataFrame:
    """Look up each priced product's price as of ``day``, using a default before its first change.

    If several changes share a start date, the highest price is used.
    """
    price_changes = F.transform(
        F.filter(
            "price_periods", lambda p: p.start_date.isNotNull() & p.price.isNotNull()
        ),
        lambda p: F.struct(p.start_date.alias("start_date"), p.price.alias("price")),
    )
    latest_change = F.array_max(
        F.filter("changes", lambda change: change.start_date <= date_literal(day))
    )
    return (
        read_table(spark, data_dir, "products")
        .select("product_id", price_changes.alias("changes"))
        .filter(F.array_size("changes") > 0)
        .select("product_id", latest_change.alias("latest"))
        .select(
            "product_id",
            F.coalesce("latest.price", F.lit(default_price))
            .cast(MONEY_TYPE)
            .alias("price"),
            F.col("latest.start_date").alias("changed_on"),
        )
    )
