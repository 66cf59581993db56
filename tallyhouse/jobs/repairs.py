"""Table repair jobs. Each one reads the table's latest version and writes a single commit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from tallyhouse.operators.constraints import deduplicate_by_lowest_id
from tallyhouse.operators.reshape import with_columns_swapped
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import Warehouse


def deleted_rows_table_name(table: str) -> str:
    """Return the name of the archive table for rows that repairs have deleted from ``table``."""
    return f"{table}_deleted"


def swap_stored_columns(
    warehouse: Warehouse, table: str, first_col: str, second_col: str
) -> None:
    """Swap the values of two columns in every row. Running it again restores the table."""
    warehouse.commit(
        replace={
            table: with_columns_swapped(warehouse.read(table), first_col, second_col)
        }
    )


def delete_duplicates(
    warehouse: Warehouse, table: str, key_cols: Sequence[str], id_col: str
) -> None:
    """Deduplicate ``table`` on ``key_cols``, keeping the lowest id. Rows with null keys are kept.

    Deleted rows are archived unchanged, with the deleting warehouse version in ``deleted_in``.
    """
    df = warehouse.read(table)
    deduplicated = deduplicate_by_lowest_id(
        df.select(id_col, *key_cols), key_cols, id_col
    )
    duplicate_ids = materialize(
        df.select(id_col).join(deduplicated, id_col, "left_anti")
    )
    retained_rows, deleted_rows = (
        df.join(duplicate_ids, id_col, how).select(*df.columns)
        for how in ("anti", "semi")
    )
    deleted_rows = deleted_rows.withColumn("deleted_in", F.lit(warehouse.version + 1))
    warehouse.commit(
        replace={table: retained_rows},
        append={deleted_rows_table_name(table): deleted_rows},
    )
