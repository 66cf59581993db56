"""Queries on customer locations and store coverage. Location names are matched exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.sources.tables import read_table

_AREA_KEY = ["area_type", "area_name"]


def customers_by_location(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: Sequence[str] = ("Berlin", "London"),
    country_codes: Sequence[str] = ("UK", "US"),
) -> DataFrame:
    """Find customers in the given cities or countries, with one row per matching address."""
    accounts = read_table(spark, data_dir, "customer_accounts")
    in_cities = F.col("city").isin(*cities)
    in_countries = F.col("country_code").isin(*country_codes)
    return (
        read_table(spark, data_dir, "addresses")
        .filter(in_cities | in_countries)
        .join(accounts, "customer_id")
        .select(
            "address_id",
            "customer_id",
            "account_number",
            "city",
            "country_code",
            is_true(in_cities).alias("in_cities"),
            is_true(in_countries).alias("in_countries"),
        )
    )


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known customers' addresses and distinct stores in each city and each state."""
    customers = read_table(spark, data_dir, "customer_accounts")
    address_counts = (
        read_table(spark, data_dir, "addresses")
        .join(customers, "customer_id", "left_semi")
        .select(_explode_areas("city", "state_name"))
        .filter(F.col("area_name").isNotNull())
        .groupBy(*_AREA_KEY)
        .agg(F.count("*").alias("customer_addresses"))
    )
    return address_counts.join(
        _count_stores_per_area(customers), _AREA_KEY, "full"
    ).select(
        *_AREA_KEY,
        *(zero_if_null(name).alias(name) for name in ("customer_addresses", "stores")),
    )


def customers_near_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with an address in a city or a state that has a store."""
    nearby_customers = _find_customers_in_store_areas(
        spark, data_dir, city_stores_above=0, state_stores_above=0
    )
    return nearby_customers.select(
        "customer_id",
        "account_number",
        F.col("by_city").alias("same_city"),
        F.col("by_state").alias("same_state"),
    )


def orders_in_store_dense_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    city_stores_above: int = 2,
    state_stores_above: int = 5,
) -> DataFrame:
    """List the orders of customers in a city or a state whose store count exceeds its threshold."""
    dense_area_customers = _find_customers_in_store_areas(
        spark, data_dir, city_stores_above, state_stores_above
    )
    orders = read_table(spark, data_dir, "order_headers")
    return join_aggregated(orders, dense_area_customers, ["customer_id"]).select(
        "order_id",
        "customer_id",
        "order_date",
        "total_due",
        F.col("by_city").alias("dense_city"),
        F.col("by_state").alias("dense_state"),
    )


def _explode_areas(city_col: str, state_col: str) -> Column:
    """Unpivot the city and state columns into two ``area_type, area_name`` rows."""
    return F.stack(F.lit(2), F.lit("city"), city_col, F.lit("state"), state_col).alias(
        *_AREA_KEY
    )


def _count_stores_per_area(customers: DataFrame) -> DataFrame:
    return (
        customers.filter(F.col("store_id").isNotNull())
        .select("store_id", _explode_areas("store_city", "store_state"))
        .filter(F.col("area_name").isNotNull())
        .groupBy(*_AREA_KEY)
        .agg(F.count_distinct("store_id").alias("stores"))
    )


def _find_customers_in_store_areas(
    spark: SparkSession, data_dir: str, city_stores_above: int, state_stores_above: int
) -> DataFrame:
    """Find customers in areas above the store thresholds, flagged ``by_city`` and ``by_state``."""
    customers = read_table(spark, data_dir, "customer_accounts")
    is_city = F.col("area_type") == "city"
    exceeds_threshold = F.col("stores") > F.when(is_city, city_stores_above).otherwise(
        state_stores_above
    )
    customer_areas = read_table(spark, data_dir, "addresses").select(
        "customer_id", _explode_areas("city", "state_name")
    )
    return (
        join_aggregated(
            customer_areas,
            _count_stores_per_area(customers).filter(exceeds_threshold),
            _AREA_KEY,
            "left_semi",
        )
        .groupBy("customer_id")
        .agg(F.bool_or(is_city).alias("by_city"), F.bool_or(~is_city).alias("by_state"))
        .join(customers, "customer_id")
    )
