"""Per-group ranking and filtering that avoids shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregated

_QUANTILE_ACCURACY = 5000
_DOUBLE_DIGITS = 15


def filter_group_minimum(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows whose ``value_col`` equals the minimum of their group."""
    min_values_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias(value_col))
    )
    return join_aggregated(df, min_values_df, [*group_cols, value_col])


def filter_top_n_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return all rows with one of their group's top ``n`` distinct values, ranked in ``rank_col``.

    Only distinct values are ranked, and each task emits at most ``n`` per group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    non_null_df = df.filter(F.col(value_col).isNotNull())
    top_values_df = (
        non_null_df.select(*group_cols, value_col)
        .distinct()
        .withColumn(rank_col, F.row_number().over(rank_window))
        .filter(F.col(rank_col) <= n)
    )
    return join_aggregated(non_null_df, top_values_df, [*group_cols, value_col])


def find_groups_with_all_items(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    required_df: DataFrame,
    count_col: str,
) -> DataFrame:
    """Return the groups that contain every non-null item in ``required_df`` (relational division).

    ``count_col`` holds the number of matched items. The result is empty if no items are required.
    """
    items_df = (
        required_df.select(item_col).filter(F.col(item_col).isNotNull()).distinct()
    )
    matched_df = join_aggregated(
        df.select(*group_cols, item_col).distinct(), items_df, [item_col]
    )
    counts_df = matched_df.groupBy(*group_cols).agg(F.count("*").alias(count_col))
    return counts_df.filter(F.col(count_col) == items_df.select(F.count("*")).scalar())


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Return each group's exact non-null count and one named column per approximate quantile.

    Each task aggregates its rows into mergeable sketches, so only those are shuffled. Each estimate
    is an actual decimal value from the group, with a rank error of at most about 0.02%.
    """
    decimal_type = df.schema[value_col].dataType
    exact_value = F.col(value_col)
    double_value = exact_value.cast("double")
    estimates = F.percentile_approx(
        double_value, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    summaries_df = (
        df.filter(exact_value.isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias(count_col), estimates.alias("_estimates"))
    )

    # Sketches store doubles, so values beyond double precision must be looked up again. There are
    # usually none, in which case file statistics let the second scan skip all data.
    bound = 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    high_precision_df = (
        df.filter((exact_value >= bound) | (exact_value <= -bound))
        .select(*group_cols, value_col)
        .distinct()
    )
    matches_estimate = F.array_contains("_estimates", double_value)

    def recover_exact_value(position: int) -> Column:
        estimate = F.col("_estimates")[position]
        return F.coalesce(
            F.max(F.when(double_value == estimate, exact_value)),
            F.max(estimate).try_cast(decimal_type),
        )

    return (
        join_aggregated(
            summaries_df, high_precision_df, group_cols, "left", [matches_estimate]
        )
        .groupBy(*group_cols, count_col)
        .agg(
            *(
                recover_exact_value(position).alias(name)
                for position, name in enumerate(quantiles)
            )
        )
    )
