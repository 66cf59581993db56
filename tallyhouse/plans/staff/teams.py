"""Company, department and project reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import divide_and_round
from tallyhouse.functions.text import full_name, is_yes
from tallyhouse.operators.timelines import merge_intervals
from tallyhouse.sources.tables import read_table

# Maps each counted job level to its output column name.
_JOB_LEVEL_COLUMNS = {
    "Lead Manager": "lead_managers",
    "Senior Manager": "senior_managers",
    "Manager": "managers",
    "Employee": "staff",
}


def org_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's headcount at four job levels and its founder with the lowest ID."""
    level = F.col("job_level")
    founder = F.min_by(full_name(), F.when(level == "Founder", F.col("employee_id")))
    return (
        read_table(spark, data_dir, "employees")
        .filter(F.col("company_code").isNotNull())
        .groupBy("company_code")
        .agg(
            founder.alias("founder"),
            *(
                F.count_if(level == name).alias(alias)
                for name, alias in _JOB_LEVEL_COLUMNS.items()
            ),
        )
    )


def primary_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's departments flagged as primary, or their only department."""
    memberships = F.filter("departments", lambda entry: entry.department.isNotNull())
    has_one_department = F.array_size("memberships") == 1
    primary = F.filter(
        "memberships", lambda entry: has_one_department | is_yes(entry.primary_flag)
    )
    return (
        read_table(spark, data_dir, "employees")
        .select("employee_id", memberships.alias("memberships"))
        .select(
            "employee_id",
            F.explode(F.array_distinct(primary.department)).alias("department"),
        )
    )


def project_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tasks with overlapping dates into projects and rank them by ascending duration.

    Projects never overlap, so the unpartitioned ranking window has at most one row per day.
    """
    tasks = read_table(spark, data_dir, "employees").select(F.inline("tasks"))
    duration = F.datediff("end_date", "start_date")
    rank = F.row_number().over(Window.orderBy(duration, "start_date"))
    return merge_intervals(tasks, "start_date", "end_date").select(
        F.col("start_date").alias("project_start"),
        F.col("end_date").alias("project_end"),
        duration.alias("duration_days"),
        F.col("intervals").alias("task_count"),
        rank.cast("long").alias("length_rank"),
    )


def project_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team size and average years of experience for each project."""
    project = F.explode(F.array_distinct("tasks.project_code")).alias("project_code")
    avg_years = divide_and_round(
        F.sum("experience_years"), F.count("experience_years"), 2
    )
    return (
        read_table(spark, data_dir, "employees")
        .select(project, "experience_years")
        .filter(F.col("project_code").isNotNull())
        .groupBy("project_code")
        .agg(
            F.count("*").alias("members"),
            avg_years.cast("decimal(12,2)").alias("average_years"),
        )
    )
