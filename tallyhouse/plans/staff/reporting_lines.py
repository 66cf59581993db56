"""Org hierarchy queries over materialized paths (``org_path``) or parent IDs (``manager_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.functions.numbers import ROUNDED_MONEY_SUM_TYPE, divide_and_round
from tallyhouse.functions.text import contains, full_name, parent_path
from tallyhouse.operators.hierarchy import subtree_rollup, with_node_type
from tallyhouse.operators.joins import join_aggregated, with_group_totals
from tallyhouse.sources.tables import read_table


def direct_report_counts(
    spark: SparkSession, data_dir: str, *, wide_above: int = 4
) -> DataFrame:
    """Count each employee's direct reports by ``org_path`` and flag wide spans of control.

    Employees who share a path each get the full count. ``is_wide`` is based on the total across
    all employees with the same name.
    """
    employees = read_table(spark, data_dir, "employees")
    report_counts = (
        employees.groupBy(parent_path("org_path").alias("org_path"))
        .agg(F.count("*").alias("reports"))
        .filter(F.col("org_path").isNotNull())
    )
    managers = join_aggregated(employees, report_counts, ["org_path"], "left")
    reports_by_name = zero_if_null(F.sum("reports")).alias("name_reports")
    return with_group_totals(
        managers, ["first_name", "last_name"], reports_by_name
    ).select(
        "employee_id",
        full_name().alias("manager_name"),
        zero_if_null("reports").alias("direct_reports"),
        "name_reports",
        (F.col("name_reports") > wide_above).alias("is_wide"),
    )


def employee_supervisors(
    spark: SparkSession, data_dir: str, *, letter: str = "a"
) -> DataFrame:
    """Join each employee to every supervisor at their parent path, with nulls if there is none.

    Also flags employees whose first name contains ``letter``.
    """
    employees = read_table(spark, data_dir, "employees")
    supervisors = employees.select(
        F.col("org_path").alias("parent"),
        F.col("employee_id").alias("supervisor_id"),
        F.col("first_name").alias("supervisor_first_name"),
        F.col("last_name").alias("supervisor_last_name"),
    )
    parent = parent_path("org_path").alias("parent")
    return (
        employees.select("employee_id", "first_name", "last_name", parent)
        .join(supervisors, "parent", "left")
        .withColumn(f"name_has_{letter.lower()}", contains("first_name", letter))
        .drop("parent")
    )


def manager_report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's direct report count and mean age, flagging teams of five or more."""
    employees = read_table(spark, data_dir, "employees")
    team_stats = employees.groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.count("*").alias("reports_count"),
        divide_and_round(F.sum("age"), F.count("age"), 0)
        .cast("int")
        .alias("average_age"),
        (F.count("*") >= 5).alias("has_five"),
    )
    managers = employees.select("employee_id", full_name().alias("manager_name"))
    return managers.join(team_stats, "employee_id")


def tree_node_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each employee as a root, inner or leaf node in the management hierarchy."""
    employees = read_table(spark, data_dir, "employees")
    return with_node_type(employees, "employee_id", "manager_id").select(
        "employee_id", "node_type"
    )


def orphaned_employees(
    spark: SparkSession, data_dir: str, *, below: int = 30_000
) -> DataFrame:
    """Find employees who earn less than ``below`` and whose manager has left the company."""
    employees = read_table(spark, data_dir, "employees")
    valid_manager_ids = employees.select(F.col("employee_id").alias("manager_id"))
    return (
        employees.filter((F.col("salary") < below) & F.col("manager_id").isNotNull())
        .join(valid_manager_ids, "manager_id", "left_anti")
        .select("employee_id", "manager_id", "salary")
    )


def org_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's depth, root manager, and team size and salary across all levels.

    Employees whose reporting chain reaches a cycle have no root manager. Team totals cover all
    descendants and exclude the employee.
    """
    employees = read_table(spark, data_dir, "employees")
    return subtree_rollup(employees, "employee_id", "manager_id", "salary").select(
        "employee_id",
        "depth",
        F.col("root").alias("root_id"),
        F.col("descendants").alias("team_size"),
        F.col("descendant_weight").cast(ROUNDED_MONEY_SUM_TYPE).alias("team_salary"),
    )
