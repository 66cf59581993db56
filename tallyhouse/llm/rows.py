"""Helpers for preserving input columns through an operator, regardless of their names.

Each input row is packed into a struct to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row of ``df`` into a ``row`` struct and add ``extra_cols`` computed from it."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(F.struct("*").alias(ROW_COLUMN), *aliased_cols)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any with the same name."""
    input_cols = (
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in input_cols), *result_cols
    )


def empty_if_null(text: str | Column) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(text, F.lit(""))
