"""Operators over numbered rows: consecutive runs, cumulative weights and adjacent swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.session import materialize

_IDS_PER_BLOCK = 4096


def find_run_starts(
    df: DataFrame, id_col: str, value_col: str, length: int
) -> DataFrame:
    """Return the rows that start a run of ``length`` consecutive ids with the same non-null value.

    ``id_col`` must be unique. Rows are partitioned into blocks by id range, so a frequent value
    cannot cause skew. The first ``length - 1`` ids of each block are also copied to the previous
    block, to detect runs that cross a boundary.
    """
    if length < 1:
        raise ValueError("A run has a length of at least 1.")
    lookahead = length - 1
    min_block_size = max(_IDS_PER_BLOCK, length)
    shift = (min_block_size - 1).bit_length()
    block_id = F.shiftright(F.col(id_col).cast("long"), shift)
    in_overlap = F.pmod(id_col, F.lit(2**shift)) < lookahead
    target_blocks = F.when(in_overlap, F.array(block_id, block_id - 1)).otherwise(
        F.array(block_id)
    )
    run_end_id = F.lead(id_col, lookahead).over(
        Window.partitionBy("_block", value_col).orderBy(id_col)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .withColumn("_block", F.explode(target_blocks))
        .withColumn("_span", run_end_id - F.col(id_col))
        .filter((F.col("_block") == block_id) & (F.col("_span") == lookahead))
        .drop("_block", "_span")
    )


def with_cumulative_weight(
    df: DataFrame, order_col: str, weight_col: str, capacity: int, name: str
) -> DataFrame:
    """Add the running total ``name``, and ``is_last_fit`` to flag the last row within ``capacity``.

    ``order_col`` must be unique and weights must be positive integers.
    """
    cumulative = materialize(
        with_running_totals(df, [order_col], {name: F.col(weight_col)})
    )
    max_within_capacity = (
        cumulative.filter(F.col(name) <= capacity).select(F.max(name)).scalar()
    )
    return cumulative.withColumn(
        "is_last_fit", is_true(F.col(name) == max_within_capacity)
    )


def swap_adjacent_positions(df: DataFrame, position_col: str, name: str) -> DataFrame:
    """Add ``name`` with positions swapped in pairs (1-2, 3-4, ...). An odd last one is unchanged."""
    position = F.col(position_col)
    max_position = df.select(F.max(position_col)).scalar()
    return df.withColumn(
        name,
        F.when(position % 2 == 0, position - 1).otherwise(
            F.least(position + 1, max_position)
        ),
    )
