"""Salary, bonus and pay band reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    divide_and_ceil,
    safe_divide,
    without_zero_digits,
)
from tallyhouse.operators.groups import filter_top_n_values
from tallyhouse.operators.ordering import paginate
from tallyhouse.operators.reshape import count_by_bucket
from tallyhouse.sources.tables import read_table

_EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name"]


def top_earners(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the ``count`` highest-paid employees, breaking ties by lowest ID."""
    employees = read_table(spark, data_dir, "employees").select(
        *_EMPLOYEE_COLUMNS, "salary"
    )
    top_employees = paginate(
        employees, [F.desc("salary"), "employee_id"], "pay_rank", count
    )
    return top_employees.withColumn("pay_rank", F.col("pay_rank").cast("int"))


def top_salaries_per_department(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the employees earning one of the top ``count`` distinct salaries per department."""
    department = F.explode(F.array_distinct("departments.department")).alias(
        "department"
    )
    members = (
        read_table(spark, data_dir, "employees")
        .select(department, *_EMPLOYEE_COLUMNS, "salary")
        .filter(F.col("department").isNotNull())
    )
    return filter_top_n_values(members, ["department"], "salary", count, "salary_rank")


def salary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second-highest salary, the highest unique salary and the dropped-zero error.

    The error is the mean salary minus the mean with all 0 digits removed, rounded up.
    """
    salary_counts = (
        read_table(spark, data_dir, "employees")
        .filter(F.col("salary").isNotNull())
        .groupBy("salary")
        .agg(F.count("*").alias("earners"))
    )
    second_highest = (
        salary_counts.select("salary").orderBy(F.desc("salary")).offset(1).limit(1)
    )
    total_error = F.sum(
        (F.col("salary") - without_zero_digits("salary")) * F.col("earners")
    )
    return salary_counts.agg(
        F.max(F.when(F.col("earners") == 1, F.col("salary"))).alias("largest_single"),
        divide_and_ceil(total_error, F.sum("earners")).alias("dropped_zero_error"),
    ).select(second_highest.scalar().alias("second_highest"), "*")


def income_bands(
    spark: SparkSession, data_dir: str, *, low: int = 20_000, high: int = 50_000
) -> DataFrame:
    """Count employees below, within and above an inclusive salary range. Empty bands report 0."""
    salary = F.col("salary")
    bands = {
        "Low Salary": salary < low,
        "Average Salary": salary.between(low, high),
        "High Salary": salary > high,
    }
    return count_by_bucket(
        read_table(spark, data_dir, "employees"), bands, "band", "headcount"
    )


def headcount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pay band's headcount and its percentage of total headcount."""
    employees = read_table(spark, data_dir, "employees")
    total_count = employees.select(F.count("*")).scalar()
    band_counts = employees.groupBy("sub_band").agg(F.count("*").alias("headcount"))
    return band_counts.withColumn(
        "headcount_percent", safe_divide(100 * F.col("headcount"), total_count)
    )


def low_or_no_bonus(
    spark: SparkSession, data_dir: str, *, below: int = 1000
) -> DataFrame:
    """Return employees whose bonus is null or less than ``below``."""
    employees = read_table(spark, data_dir, "employees")
    is_low_or_null = (F.col("bonus") < below) | F.col("bonus").isNull()
    return employees.filter(is_low_or_null).select(*_EMPLOYEE_COLUMNS, "bonus")
