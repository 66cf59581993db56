"""Store and salesperson performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.numbers import money_sum
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.session import checkpoint
from tallyhouse.sources.tables import read_table


def store_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_above: int = 500_000,
    orders_above: int = 200,
) -> DataFrame:
    """Aggregate sales and order counts by store name, flagging high-selling and busy stores."""
    customers = read_table(spark, data_dir, "customer_accounts")
    return (
        read_table(spark, data_dir, "order_headers")
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum("total_due").alias("total_due"))
        .join(customers.filter(F.col("store_id").isNotNull()), "customer_id")
        .groupBy("store_name")
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("total_due").alias("total_sales"),
        )
        .withColumns(
            {
                "is_high_selling": is_true(F.col("total_sales") > sales_above),
                "is_busy": F.col("order_count") > orders_above,
            }
        )
    )


def salesperson_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    first_account: str = "A",
    last_account: str = "AO",
    top_above: int = 1_000_000,
) -> DataFrame:
    """Aggregate sales and order counts per salesperson, both by employee ID and by name.

    ``range_orders`` counts orders whose account number is lexicographically between
    ``first_account`` and ``last_account``, inclusive.
    """
    customers_in_range = (
        read_table(spark, data_dir, "customer_accounts")
        .filter(F.col("account_number").between(first_account, last_account))
        .select("customer_id", F.lit(True).alias("in_range"))
    )
    name_cols = ["first_name", "last_name"]
    seller_totals = checkpoint(
        read_table(spark, data_dir, "order_headers")
        .join(customers_in_range, "customer_id", "left")
        .groupBy(F.col("salesperson_id").alias("employee_id"))
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_due").alias("total_sales"),
            F.count("in_range").alias("range_orders"),
        )
        .join(
            read_table(spark, data_dir, "employees").select("employee_id", *name_cols),
            "employee_id",
        )
    )
    orders_by_name = F.sum("order_count").alias("name_orders")
    sales_by_name = money_sum("total_sales").alias("name_sales")
    return with_group_totals(
        seller_totals, name_cols, orders_by_name, sales_by_name
    ).select(
        "employee_id",
        full_name().alias("salesperson_name"),
        "order_count",
        "total_sales",
        "range_orders",
        "name_orders",
        "name_sales",
        is_true(F.col("name_sales") > top_above).alias("is_top"),
    )


def daily_sales_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's number of active salespeople and the salesperson with the most orders.

    Ties are broken by lowest ID. Days whose leader has no matching employee record are excluded.
    """
    top_seller = F.min(
        F.struct((-F.col("orders")).alias("negated_orders"), "salesperson_id")
    )
    leaders = (
        read_table(spark, data_dir, "order_headers")
        .filter(F.col("salesperson_id").isNotNull())
        .groupBy(to_calendar_date("order_date").alias("order_day"), "salesperson_id")
        .agg(F.count("*").alias("orders"))
        .groupBy("order_day")
        .agg(
            F.count("*").alias("salespeople"),
            top_seller["salesperson_id"].alias("leader_id"),
            (-top_seller["negated_orders"]).alias("leader_orders"),
        )
    )
    employee_names = read_table(spark, data_dir, "employees").select(
        F.col("employee_id").alias("leader_id"), full_name().alias("leader_name")
    )
    return leaders.join(employee_names, "leader_id").select(
        *leaders.columns, "leader_name"
    )
