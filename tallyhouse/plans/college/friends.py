"""Queries on the directed student friendship graph. Duplicate edges count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.edges import compute_degrees, find_mutual_pairs
from tallyhouse.sources.tables import read_table


def better_paid_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, for each student, the friends who were offered a higher salary."""
    students = read_table(spark, data_dir, "students")
    friend_offers = students.select(
        F.col("student_id").alias("friend_id"),
        F.col("offer_salary").alias("friend_salary"),
    )
    return (
        _build_friendship_edges(students)
        .join(friend_offers, "friend_id")
        .filter(F.col("friend_salary") > F.col("offer_salary"))
        .select(
            "student_id", "student_name", "offer_salary", "friend_id", "friend_salary"
        )
    )


def mutual_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students who list each other as friends, including self-loops."""
    edges = _build_friendship_edges(read_table(spark, data_dir, "students"))
    pairs = find_mutual_pairs(edges, "student_id", "friend_id")
    return pairs.withColumn("is_self", F.col("x") == F.col("y"))


def friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's follower count and degree, and flag the highest-degree student."""
    edges = _build_friendship_edges(read_table(spark, data_dir, "students"))
    degrees = compute_degrees(edges, "student_id", "friend_id").withColumnsRenamed(
        {"node": "student_id", "in_degree": "followers"}
    )
    top_student = (
        degrees.orderBy(F.desc("degree"), "student_id").limit(1).select("student_id")
    )
    return degrees.withColumn("is_top", F.col("student_id") == top_student.scalar())


def _build_friendship_edges(students: DataFrame) -> DataFrame:
    edges = students.withColumn("friend_id", F.explode(F.array_distinct("friend_ids")))
    return edges.filter(F.col("friend_id").isNotNull())
