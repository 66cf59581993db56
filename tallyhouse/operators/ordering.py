"""Global row numbers and running totals without moving the table to a single partition.

The table is range-partitioned into sorted blocks, one per partition. Each block is numbered or
summed independently and offset by the total of the preceding blocks. Only those totals, one row
per partition, are collected to the driver. Range partitioning picks its boundaries by sampling, so
the blocks are checkpointed: a retried task must see the same rows that were counted.

``order`` should end in a unique column. That makes results deterministic, and lets Spark split a
run of equal values across several blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.session import checkpoint

SortOrder = Sequence[Column | str]

MAX_TOP_K_ROWS = 10_000

_BLOCK_COLUMN = "_block"
_BLOCK_OFFSET_COLUMN = "_place_in_block"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_BLOCK_OFFSET_MASK = 2**33 - 1


def with_row_number(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add the bigint column ``name``, which numbers all rows from 1 in ``order``."""
    index_in_block = F.monotonically_increasing_id().bitwiseAND(_BLOCK_OFFSET_MASK)
    blocks = _sort_into_blocks(df, order, {_BLOCK_OFFSET_COLUMN: index_in_block})
    (rows_before,) = _totals_before_block(blocks, [F.lit(1)])
    return blocks.withColumn(name, rows_before + F.col(_BLOCK_OFFSET_COLUMN) + 1).drop(
        _BLOCK_COLUMN, _BLOCK_OFFSET_COLUMN
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each integer expression in ``values``."""
    addends = {name: zero_if_null(value.cast("long")) for name, value in values.items()}
    blocks = _sort_into_blocks(df, order, addends)
    offsets = _totals_before_block(blocks, [F.col(name) for name in values])
    running_window = (
        Window.partitionBy(_BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + offset
        for name, offset in zip(values, offsets)
    }
    return blocks.withColumns(totals).drop(_BLOCK_COLUMN)


def assign_surrogate_keys(
    new_rows: DataFrame, existing_rows: DataFrame, key: str, order: SortOrder
) -> DataFrame:
    """Assign ``new_rows`` consecutive surrogate keys above the maximum in ``existing_rows``."""
    max_key = existing_rows.select(zero_if_null(F.max(key))).scalar()
    return with_row_number(new_rows, order, key).withColumn(key, F.col(key) + max_key)


def paginate(
    df: DataFrame, order: SortOrder, rank_col: str, size: int, offset: int = 0
) -> DataFrame:
    """Return the ``size`` rows after the first ``offset`` in ``order``, ranked in ``rank_col``.

    Early pages need only each partition's top-k rows. Deep pages fall back to a full sort.
    """
    if size < 0 or offset < 0:
        raise ValueError("The size and offset of a page cannot be negative.")
    last_rank = offset + size
    if last_rank <= MAX_TOP_K_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
        ranked = df.orderBy(*order).limit(last_rank).withColumn(rank_col, row_number)
    else:
        ranked = with_row_number(df, order, rank_col).filter(
            F.col(rank_col) <= last_rank
        )
    return ranked.filter(F.col(rank_col) > offset)


def _sort_into_blocks(
    df: DataFrame, order: SortOrder, columns: Mapping[str, Column]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumns({_BLOCK_COLUMN: F.spark_partition_id(), **columns})
    )


def _totals_before_block(blocks: DataFrame, values: Sequence[Column]) -> list[Column]:
    """Return, for each value, an expression for its sum over all blocks preceding the row's block."""
    totals = {
        row[0]: row[1:]
        for row in blocks.groupBy(_BLOCK_COLUMN).agg(*map(F.sum, values)).collect()
    }
    zeros = (0,) * len(values)
    block_totals = [
        totals.get(block, zeros) for block in range(max(totals, default=0) + 1)
    ]
    offsets = (
        ", ".join(f"{n}L" for n in accumulate(sums, initial=0))
        for sums in zip(*block_totals)
    )
    return [F.expr(f"array({literals})[{_BLOCK_COLUMN}]") for literals in offsets]
