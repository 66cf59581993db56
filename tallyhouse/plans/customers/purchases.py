"""Queries on customer purchases. Order metrics are aggregated per customer before lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.functions.numbers import money_sum, divide_and_round
from tallyhouse.functions.text import full_name
from tallyhouse.operators.groups import find_groups_with_all_items
from tallyhouse.operators.ordering import paginate
from tallyhouse.plans.inputs import read_lines_for_products
from tallyhouse.sources.tables import read_table


def customer_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every customer's order count, number of orders without lines, and shipped rate.

    The rate is computed over orders with a non-null status, and is 0 if there are none.
    """
    orders_with_lines = (
        read_table(spark, data_dir, "order_lines").select("order_id").distinct()
    )
    activity = (
        read_table(spark, data_dir, "order_headers")
        .join(
            orders_with_lines.withColumn("has_lines", F.lit(True)), "order_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("has_lines").isNull()).alias("empty"),
            F.count_if(F.col("order_status") == "shipped").alias("shipped"),
            F.count("order_status").alias("with_status"),
        )
    )
    shipped_rate = zero_if_null(divide_and_round("shipped", "with_status", 2)).cast(
        "decimal(3,2)"
    )
    return (
        read_table(spark, data_dir, "customer_accounts")
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            full_name().alias("contact_name"),
            zero_if_null("orders").alias("order_count"),
            F.col("orders").isNotNull().alias("has_ordered"),
            zero_if_null("empty").alias("empty_orders"),
            shipped_rate.alias("shipped_rate"),
        )
    )


def product_buyers(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = "Tofu",
    city_product: str = "Chai",
    city: str = "London",
) -> DataFrame:
    """Find customers who bought ``product`` anywhere, or had ``city_product`` sent to ``city``."""
    product_name = F.col("product_name")
    city_addresses = (
        read_table(spark, data_dir, "addresses")
        .filter(F.col("city") == city)
        .select(F.col("address_id").alias("ship_to_address_id"), "city")
    )
    return (
        read_lines_for_products(spark, data_dir, product, city_product)
        .join(read_table(spark, data_dir, "order_headers"), "order_id")
        .join(city_addresses, "ship_to_address_id", "left")
        .groupBy("customer_id")
        .agg(
            F.bool_or(product_name == product).alias("anywhere"),
            F.bool_or((product_name == city_product) & F.col("city").isNotNull()).alias(
                "in_city"
            ),
        )
        .filter(F.col("anywhere") | F.col("in_city"))
        .join(read_table(spark, data_dir, "customer_accounts"), "customer_id")
        .select(
            "customer_id",
            "account_number",
            F.col("anywhere").alias(f"bought_{product}".lower()),
            F.col("in_city").alias(f"bought_{city_product}_in_{city}".lower()),
        )
    )


def orders_per_contact(
    spark: SparkSession, data_dir: str, *, frequent_above: int = 3
) -> DataFrame:
    """Count orders per contact name, combining same-named contacts, and flag frequent buyers."""
    return (
        _aggregate_customer_spend(read_table(spark, data_dir, "order_headers"))
        .join(_read_customers_with_contact(spark, data_dir), "customer_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum("order_count").alias("order_count"))
        .select(
            "first_name",
            "last_name",
            full_name().alias("contact_name"),
            "order_count",
            (F.col("order_count") > frequent_above).alias("is_frequent"),
        )
    )


def best_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all orders of the highest-spending customer, breaking ties by lowest customer ID."""
    orders = read_table(spark, data_dir, "order_headers")
    top_customer = (
        _aggregate_customer_spend(orders)
        .orderBy(F.desc("total_spent"), "customer_id")
        .limit(1)
    )
    return orders.join(F.broadcast(top_customer), "customer_id").select(
        "order_id", "customer_id", "order_date", "total_due", "total_spent"
    )


def top_customers(
    spark: SparkSession, data_dir: str, *, offset: int = 0, size: int = 10
) -> DataFrame:
    """Return one page of the customers who have a contact, ranked by total spend."""
    customer_spend = (
        _aggregate_customer_spend(read_table(spark, data_dir, "order_headers"))
        .join(_read_customers_with_contact(spark, data_dir), "customer_id")
        .select("customer_id", "first_name", "last_name", "total_spent")
    )
    ranked = paginate(
        customer_spend,
        [F.desc("total_spent"), "customer_id"],
        "spend_rank",
        size,
        offset,
    )
    return ranked.withColumnRenamed("total_spent", "total_business")


def orders_without_fax(
    spark: SparkSession, data_dir: str, *, phone_type: str = "Fax"
) -> DataFrame:
    """List the orders of contacts who have no phone number of type ``phone_type``."""
    has_number = F.exists(
        "phones",
        lambda phone: (phone.phone_type == phone_type) & phone.phone_number.isNotNull(),
    )
    return (
        read_table(spark, data_dir, "order_headers")
        .join(
            _read_customers_with_contact(spark, data_dir).filter(~is_true(has_number)),
            "customer_id",
        )
        .select(
            "order_id",
            "order_date",
            "total_due",
            "customer_id",
            "first_name",
            "last_name",
        )
    )


def bought_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have purchased from every product category."""
    products = read_table(spark, data_dir, "products").filter(
        F.col("category").isNotNull()
    )
    purchases = (
        read_table(spark, data_dir, "order_lines")
        .join(products, "product_id")
        .join(read_table(spark, data_dir, "order_headers"), "order_id")
    )
    return find_groups_with_all_items(
        purchases, ["customer_id"], "category", products, "categories"
    )


def _aggregate_customer_spend(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"), money_sum("total_due").alias("total_spent")
    )


def _read_customers_with_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_accounts").filter(
        F.col("person_id").isNotNull()
    )
