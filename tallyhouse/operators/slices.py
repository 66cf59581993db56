"""Skew-tolerant window operations for groups that may be too large for a single task.

Groups are counted first, and those within the size limit are not split. A skewed (hot) group is
split into consecutive slices of bounded size, which are processed in parallel and then combined
using one summary row per slice. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.operators.ordering import SortOrder, with_row_number
from tallyhouse.session import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS_CONF = "spark.tallyhouse.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000


class SlicedGroups(NamedTuple):
    """Rows with a ``_slice`` id: 0 in unsplit (``whole``) groups, 1 and up in ``hot`` groups."""

    whole: DataFrame
    hot: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups."""
        return self.whole if self.hot is None else self.whole.unionByName(self.hot)


def slice_groups(df: DataFrame, by: Sequence[str], order: SortOrder) -> SlicedGroups:
    """Split groups into slices of at most ``spark.tallyhouse.sliceRows`` rows.

    ``df`` is read more than once: checkpoint it first if it is expensive to compute.
    """
    max_rows = int(df.sparkSession.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    unsliced_id = F.lit(0).cast("long")
    hot_keys = (
        df.groupBy(*by)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_rows)
    )
    if hot_keys.isEmpty():
        return SlicedGroups(df.withColumn(SLICE_COLUMN, unsliced_id), None)

    hot_keys = materialize(hot_keys.select(*by))
    numbered = with_row_number(
        df.join(hot_keys, list(by), "left_semi"), [*by, *order], SLICE_COLUMN
    )
    return SlicedGroups(
        df.join(hot_keys, list(by), "left_anti").withColumn(SLICE_COLUMN, unsliced_id),
        numbered.withColumn(
            SLICE_COLUMN, F.expr(f"({SLICE_COLUMN} - 1) div {max_rows} + 1")
        ),
    )


def preceding_rows_window(by: Sequence[str], order: Column | str) -> WindowSpec:
    """Return a window over all preceding rows of a group, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_last_preceding(
    df: DataFrame, by: Sequence[str], order: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add the last non-null value of each expression in ``values`` over the group's preceding rows."""
    groups = slice_groups(df, by, [order])
    slice_keys = [*by, SLICE_COLUMN]

    def build_last_value_columns(partition_keys: Sequence[str]) -> dict[str, Column]:
        return {
            name: F.last(value, True).over(preceding_rows_window(partition_keys, order))
            for name, value in values.items()
        }

    unsliced_rows = groups.whole.drop(SLICE_COLUMN).withColumns(
        build_last_value_columns(by)
    )
    if groups.hot is None:
        return unsliced_rows

    carry_names = {name: f"_carried{name}" for name in values}
    slice_last_values = (
        F.max_by(value, F.when(value.isNotNull(), F.col(order))).alias(
            carry_names[name]
        )
        for name, value in values.items()
    )
    carry_columns = {
        name: F.last(name, True).over(preceding_rows_window(by, SLICE_COLUMN))
        for name in carry_names.values()
    }
    slice_summaries = (
        groups.hot.groupBy(*slice_keys)
        .agg(*slice_last_values)
        .withColumns(carry_columns)
    )
    hot_rows = groups.hot.join(slice_summaries, slice_keys).withColumns(
        {
            name: F.coalesce(last_value, carry_names[name])
            for name, last_value in build_last_value_columns(slice_keys).items()
        }
    )
    return unsliced_rows.unionByName(hot_rows.drop(SLICE_COLUMN, *carry_names.values()))


def with_preceding_sum(
    df: DataFrame, by: Sequence[str], order: str, value_col: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over the preceding rows of the same group."""
    groups = slice_groups(df, by, [order])
    slice_keys = [*by, SLICE_COLUMN]
    unsliced_rows = groups.whole.drop(SLICE_COLUMN).withColumn(
        name, zero_if_null(F.sum(value_col).over(preceding_rows_window(by, order)))
    )
    if groups.hot is None:
        return unsliced_rows

    slice_offsets = groups.hot.groupBy(*slice_keys).agg(
        F.sum(value_col).alias("_carried")
    )
    slice_offsets = slice_offsets.withColumn(
        "_carried", F.sum("_carried").over(preceding_rows_window(by, SLICE_COLUMN))
    )
    total = zero_if_null(
        F.sum(value_col).over(preceding_rows_window(slice_keys, order))
    ) + zero_if_null("_carried")
    hot_rows = groups.hot.join(slice_offsets, slice_keys).withColumn(name, total)
    return unsliced_rows.unionByName(hot_rows.drop(SLICE_COLUMN, "_carried"))


def rank_across_slices(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Convert ``name`` from a per-slice row number to a per-group row number."""
    slice_keys = [*by, SLICE_COLUMN]
    slice_sizes = (
        df.filter(F.col(SLICE_COLUMN) > 0)
        .groupBy(*slice_keys)
        .agg(F.count("*").alias("_ahead"))
    )
    slice_offsets = materialize(
        slice_sizes.withColumn(
            "_ahead", F.sum("_ahead").over(preceding_rows_window(by, SLICE_COLUMN))
        )
    )
    ranked = df.join(slice_offsets, slice_keys, "left").withColumn(
        name, F.col(name) + zero_if_null("_ahead")
    )
    return ranked.drop("_ahead")
