"""Reshaping operators: column swaps, pivots, cross joins and bucket counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import with_row_number


def with_columns_swapped(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Swap the values of two columns in every row, including nulls."""
    return df.withColumns({first_col: F.col(second_col), second_col: F.col(first_col)})


def pivot_sorted_values(
    df: DataFrame,
    category_col: str,
    value_col: str,
    id_col: str,
    output_names: Mapping[str, str],
) -> DataFrame:
    """Pivot each category in ``output_names`` to a column of sorted values, aligned by ``row_no``.

    All categories are numbered in one distributed sort and then offset to start at 1, because a
    window partitioned by category would use only as many tasks as there are output columns.
    """
    filtered = df.filter(F.col(category_col).isin(*output_names)).select(
        category_col, value_col, id_col
    )
    numbered = with_row_number(filtered, [category_col, value_col, id_col], "_number")
    category_starts = numbered.groupBy(category_col).agg(
        F.min("_number").alias("_first")
    )
    return (
        numbered.join(
            broadcast_if_small(category_starts, len(output_names)), category_col
        )
        .groupBy((F.col("_number") - F.col("_first") + 1).alias("row_no"))
        .agg(
            *(
                F.max(F.when(F.col(category_col) == category, F.col(value_col))).alias(
                    output_name
                )
                for category, output_name in output_names.items()
            )
        )
    )


def cross_join_distinct_values(
    df: DataFrame, values: DataFrame, name: str
) -> DataFrame:
    """Cross join ``df`` with the distinct non-null values of column ``name`` in ``values``.

    This runs as an equi-join on the values' row numbers, so they are broadcast only if their count
    is small enough.
    """
    distinct_values = values.select(name).filter(F.col(name).isNotNull()).distinct()
    numbered = with_row_number(distinct_values, [name], "_number")
    value_count = numbered.count()
    exploded = df.withColumn(
        "_number", F.explode(F.sequence(F.lit(1), F.lit(max(value_count, 1))))
    )
    return exploded.join(broadcast_if_small(numbered, value_count), "_number").drop(
        "_number"
    )


def count_by_bucket(
    df: DataFrame, buckets: Mapping[str, Column], label_col: str, count_col: str
) -> DataFrame:
    """Count the rows that match each bucket's condition in a single scan. Empty buckets count 0."""
    bucket_counts = (
        F.struct(F.lit(bucket).alias(label_col), F.count_if(condition).alias(count_col))
        for bucket, condition in buckets.items()
    )
    return df.agg(F.array(*bucket_counts).alias("_bands")).select(F.inline("_bands"))
