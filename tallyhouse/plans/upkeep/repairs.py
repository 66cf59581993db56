"""Data quality audits and repairs for stored tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.repairs import delete_duplicates, swap_stored_columns
from tallyhouse.operators.constraints import audit_keys
from tallyhouse.sources.tables import register_raw_table, read_table
from tallyhouse.sources.warehouse import Warehouse

# The composite key columns of each audited table, mapped to the parent tables they reference.
AUDITED_FOREIGN_KEYS = {
    "order_lines": {"order_id": "order_headers", "product_id": "products"},
    "subject_allotments": {"student_id": "students", "subject_id": "subjects"},
}


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys, duplicate keys and orphaned rows in order lines and subject allotments."""
    read = partial(read_table, spark, data_dir)
    audits = []
    for table, foreign_keys in AUDITED_FOREIGN_KEYS.items():
        parent_dfs = {column: read(parent) for column, parent in foreign_keys.items()}
        violations = audit_keys(read(table), list(foreign_keys), parent_dfs)
        audits.append(violations.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, audits)


def dedupe_contacts_by_email(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stored customers by email, keeping the one with the lowest ID."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    register_raw_table(warehouse, data_dir, "customer_accounts")
    delete_duplicates(warehouse, "customer_accounts", ["email"], "customer_id")
    customers = warehouse.read("customer_accounts")
    return customers.select("customer_id", "email", "first_name", "last_name")


def swap_columns(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Swap latitude and longitude in the stored addresses to fix an import that reversed them."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    register_raw_table(warehouse, data_dir, "addresses")
    swap_stored_columns(warehouse, "addresses", "lat_n", "long_w")
    return warehouse.read("addresses").select("address_id", "city", "lat_n", "long_w")
