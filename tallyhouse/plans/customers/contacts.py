"""Queries on customer profiles: directory, contact details and occupations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    capitalised,
    ends_with,
    full_name,
    is_email_at_domain,
)
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.operators.reshape import pivot_sorted_values
from tallyhouse.sources.tables import read_table


def customer_directory(
    spark: SparkSession, data_dir: str, *, store_suffix: str = "N", referee_id: int = 2
) -> DataFrame:
    """List every customer with their contact, store and referrer.

    Flags store names that end in ``store_suffix``, customers whose contact is null or not found in
    ``person_extracts``, and customers who were not referred by ``referee_id``.
    """
    customers = read_table(spark, data_dir, "customer_accounts")
    person_ids = (
        read_table(spark, data_dir, "person_extracts").select("person_id").distinct()
    )
    referees = customers.select(
        F.col("customer_id").alias("referee_id"),
        F.col("account_number").alias("referee_account"),
    )
    return (
        join_aggregated(
            customers,
            person_ids.withColumn("known", F.lit(True)),
            ["person_id"],
            "left",
        )
        .join(referees, "referee_id", "left")
        .select(
            "customer_id",
            "account_number",
            full_name().alias("contact_name"),
            "store_name",
            ends_with("store_name", store_suffix).alias(
                f"store_ends_in_{store_suffix.lower()}"
            ),
            F.col("known").isNull().alias("lacks_contact"),
            "referee_account",
            (~F.col("referee_id").eqNullSafe(referee_id)).alias("other_referee"),
        )
    )


def contact_cleanup(
    spark: SparkSession, data_dir: str, *, domain: str = "example.com"
) -> DataFrame:
    """Normalise the capitalisation of contact names and validate emails against ``domain``."""
    return read_table(spark, data_dir, "customer_accounts").select(
        "customer_id",
        capitalised("first_name").alias("first_name"),
        capitalised("last_name").alias("last_name"),
        is_email_at_domain("email", domain).alias("email_valid"),
    )


def ranked_name_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    occupations: Sequence[str] = ("Doctor", "Professor", "Singer", "Actor"),
) -> DataFrame:
    """Pivot contacts' last names into one sorted column per occupation."""
    customers = read_table(spark, data_dir, "customer_accounts")
    pivot_columns = {occupation: occupation.lower() for occupation in occupations}
    return pivot_sorted_values(
        customers, "occupation", "last_name", "customer_id", pivot_columns
    )
