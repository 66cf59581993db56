"""Generic table loads: typed file ingestion, incremental appends and surrogate key assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.constraints import filter_new_keys, with_declared_types
from tallyhouse.operators.ordering import (
    SortOrder,
    with_row_number,
    assign_surrogate_keys,
)
from tallyhouse.session import checkpoint
from tallyhouse.sources.delimited import (
    MALFORMED,
    SOURCE_FILE,
    list_files,
    read_delimited,
)
from tallyhouse.sources.warehouse import Warehouse


def rejects_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected while loading ``table``."""
    return f"{table}_rejects"


def load_text_files(
    warehouse: Warehouse,
    table: str,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
    separator: str = ",",
    escaped: bool = False,
) -> None:
    """Load delimited text files into ``table`` using ``schema``, creating the table if needed.

    Records that do not match the schema go to the rejects table with their text and the reason,
    rather than being loaded with nulls. ``path`` is a file, directory or glob pattern. Each file
    is loaded only once, regardless of how its path is specified.
    """
    loaded_files = warehouse.mark(f"files:{table}", [])
    new_files = sorted({*list_files(warehouse.spark, path)} - {*loaded_files})
    if not new_files and table in warehouse:
        return
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = read_delimited(
        warehouse.spark, new_files, schema.names, separator, escaped
    )
    reject_reason = F.when(F.col(MALFORMED).isNotNull(), "wrong number of fields").when(
        F.col("misfits") != "", F.concat(F.lit("wrong type: "), "misfits")
    )
    raw_record = F.coalesce(MALFORMED, F.to_json(F.struct(*schema.names)))
    validated = checkpoint(
        with_declared_types(records, schema)
        .withColumn("reason", reject_reason)
        .withColumn("record", F.when(F.col("reason").isNotNull(), raw_record))
        .select("typed", "reason", "record", SOURCE_FILE)
    )
    is_valid = F.col("reason").isNull()
    rejects = validated.filter(~is_valid).select(
        F.col(SOURCE_FILE).alias("path"), "record", "reason"
    )
    warehouse.commit(
        append={
            table: validated.filter(is_valid).select("typed.*"),
            rejects_table_name(table): rejects,
        },
        marks={f"files:{table}": [*loaded_files, *new_files]},
        partition_by={table: partition_by},
    )


def append_new_rows(
    warehouse: Warehouse, table: str, source: DataFrame, key: Sequence[str]
) -> None:
    """Append the ``source`` rows whose key is not in ``table``, tagged with the current ``run_no``."""
    _append_with_run_number(
        warehouse, table, _filter_new_rows(warehouse, table, source, key), "run_no"
    )


def load_with_surrogate_keys(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    key: Sequence[str],
    surrogate_key: str,
    order: SortOrder,
) -> None:
    """Append the rows whose key is new, tagged with the current ``load_no``.

    Surrogate keys are assigned consecutively in ``order``, starting after the current maximum.
    """
    new_rows = _filter_new_rows(warehouse, table, source, key)
    if table in warehouse:
        keyed_rows = assign_surrogate_keys(
            new_rows, warehouse.read(table), surrogate_key, order
        )
    else:
        keyed_rows = with_row_number(new_rows, order, surrogate_key)
    _append_with_run_number(warehouse, table, keyed_rows, "load_no")


def _filter_new_rows(
    warehouse: Warehouse, table: str, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    return (
        filter_new_keys(source, warehouse.read(table), key)
        if table in warehouse
        else source
    )


def _append_with_run_number(
    warehouse: Warehouse, table: str, df: DataFrame, run_number_col: str
) -> None:
    run_number = warehouse.mark(f"runs:{table}", 0) + 1
    tagged_df = df.withColumn(run_number_col, F.lit(run_number))
    warehouse.commit(append={table: tagged_df}, marks={f"runs:{table}": run_number})
