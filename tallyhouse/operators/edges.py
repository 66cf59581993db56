"""Graph metrics for a directed edge list. Edges must be distinct and have no null endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_mutual_pairs(
    edges_df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return the pairs ``x <= y`` with an edge in both directions, including self-loops."""
    return (
        edges_df.groupBy(
            F.least(source_col, target_col).alias("x"),
            F.greatest(source_col, target_col).alias("y"),
        )
        .agg(F.count("*").alias("_directions"))
        .filter((F.col("_directions") == 2) | (F.col("x") == F.col("y")))
        .drop("_directions")
    )


def compute_degrees(edges_df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return the ``in_degree`` and total ``degree`` (incoming plus outgoing) of each ``node``."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array(source_col, target_col)).alias("_is_target", "node")
    )
    return endpoints_df.groupBy("node").agg(
        F.sum("_is_target").alias("in_degree"), F.count("*").alias("degree")
    )
