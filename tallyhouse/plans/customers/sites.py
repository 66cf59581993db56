"""Geospatial queries on address coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import ROUNDED_MONEY_SUM_TYPE
from tallyhouse.sources.tables import read_table


def bounding_box_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Manhattan distance across the bounding box of all address coordinates."""
    distance = F.max("lat_n") - F.min("lat_n") + F.max("long_w") - F.min("long_w")
    return read_table(spark, data_dir, "addresses").agg(
        F.min("lat_n").alias("min_lat"),
        F.max("lat_n").alias("max_lat"),
        F.min("long_w").alias("min_long"),
        F.max("long_w").alias("max_long"),
        distance.cast("decimal(12,4)").alias("distance"),
    )


def shared_value_unique_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``insured_now`` for addresses with a shared ``insured_prior`` and unique coordinates.

    Both sides are aggregated to one row per ``insured_prior`` first, avoiding an address-level join.
    """
    addresses = read_table(spark, data_dir, "addresses")
    shared_values = (
        addresses.groupBy("insured_prior").count().filter(F.col("count") > 1)
    )
    return (
        addresses.dropna(subset=["lat_n", "long_w"])
        .groupBy("lat_n", "long_w")
        .agg(
            F.count("*").alias("addresses"),
            F.max("insured_prior").alias("insured_prior"),
            F.max("insured_now").alias("insured_now"),
        )
        .filter(F.col("addresses") == 1)
        .groupBy("insured_prior")
        .agg(F.count("*").alias("addresses"), F.sum("insured_now").alias("insured_now"))
        .join(shared_values, "insured_prior", "left_semi")
        .agg(
            zero_if_null(F.sum("addresses")).alias("address_count"),
            F.sum("insured_now").cast(ROUNDED_MONEY_SUM_TYPE).alias("insured_total"),
        )
    )
