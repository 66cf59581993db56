"""Monthly employee cost and revenue reports. Repeated entries for a month are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import ROUNDED_MONEY_SUM_TYPE, safe_divide
from tallyhouse.sources.tables import read_table


def cost_split(
    spark: SparkSession,
    data_dir: str,
    *,
    locations: Sequence[str] = ("India", "International"),
) -> DataFrame:
    """Break down each job family's cost by location, as an amount and a percentage of its total.

    The total includes locations not in ``locations``, so the percentages may not sum to 100.
    """
    costs = {
        location.lower(): zero_if_null(
            F.sum(F.when(F.col("work_country") == location, F.col("cost")))
        )
        for location in locations
    }
    amounts = (
        cost.cast(ROUNDED_MONEY_SUM_TYPE).alias(f"{name}_cost")
        for name, cost in costs.items()
    )
    percentages = (
        safe_divide(100 * cost, F.sum("cost")).alias(f"{name}_percent")
        for name, cost in costs.items()
    )
    return (
        _read_monthly_costs(spark, data_dir)
        .groupBy("job_family")
        .agg(*amounts, *percentages)
    )


def cost_revenue_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost-to-revenue ratio per business unit and month; null if there is no revenue."""
    return (
        _read_monthly_costs(spark, data_dir)
        .groupBy("business_unit", "cost_month")
        .agg(
            F.sum("cost").cast(ROUNDED_MONEY_SUM_TYPE).alias("total_cost"),
            F.sum("revenue").cast(ROUNDED_MONEY_SUM_TYPE).alias("total_revenue"),
            safe_divide(F.sum("cost"), F.sum("revenue")).alias("cost_revenue_ratio"),
        )
    )


def weighted_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted average cost per business unit; null if the weights sum to 0."""
    weighted_sum = F.sum(F.col("cost") * F.col("weight"))
    return (
        _read_monthly_costs(spark, data_dir)
        .dropna(subset=["cost", "weight"])
        .groupBy("business_unit")
        .agg(
            F.sum("weight").cast(ROUNDED_MONEY_SUM_TYPE).alias("total_weight"),
            safe_divide(weighted_sum, F.sum("weight")).alias("weighted_cost"),
        )
    )


def _read_monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees").select(
        "*", F.inline("monthly_costs")
    )
