"""The person dimension as SCD types 0-4 and 6, loaded from full extracts of the person table.

The tracked column is the email preference. By default, only type 4 treats a transition to or from
null as a change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.jobs.dimensions import (
    PERSON_SPEC,
    load_log_table_name,
    load_pending_extracts,
    read_dimension,
)
from tallyhouse.operators.dimensions import (
    DimensionSpec,
    DimensionTables,
    get_current_rows,
    get_rows_as_of,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def scd0_retain_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD type 0 person dimension: insert new people and never update existing rows."""
    return _load_dimension(spark, data_dir, warehouse_dir, 0).main


def scd1_overwrite_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD type 1 person dimension, overwriting only the email preference."""
    return _load_dimension(spark, data_dir, warehouse_dir, 1).main


def scd2_version_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD type 2 person dimension: each change expires a version and inserts a new one."""
    return _load_dimension(spark, data_dir, warehouse_dir, 2).main


def scd2_null_safe_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    tracked: Sequence[str] = ("first_name", "last_name", "email_promotion"),
) -> DataFrame:
    """Load an SCD type 2 dimension with null-safe change detection on the ``tracked`` columns."""
    untracked_columns = [
        name for name in PERSON_SPEC.columns if name not in (*PERSON_SPEC.key, *tracked)
    ]
    spec = replace(
        PERSON_SPEC,
        name="person_details",
        tracked=tracked,
        descriptive=untracked_columns,
        null_safe=True,
    )
    versions = _load_dimension(spark, data_dir, warehouse_dir, 2, spec).main
    return versions.withColumnRenamed(f"{spec.name}_sk", "person_sk")


def current_person_snapshot(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the SCD type 2 person dimension and return each person's current version."""
    return get_current_rows(
        scd2_version_load(spark, data_dir, warehouse_dir=warehouse_dir)
    )


def person_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    day: date = date(2020, 1, 1),
) -> DataFrame:
    """Refresh the SCD type 2 person dimension and return the rows valid at the start of ``day``."""
    versions = scd2_version_load(spark, data_dir, warehouse_dir=warehouse_dir)
    return get_rows_as_of(versions, timestamp_ntz_literal(day))


def scd3_previous_value_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD type 3 person dimension, which stores the current and previous preference."""
    return _load_dimension(spark, data_dir, warehouse_dir, 3).main


def scd4_history_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD type 4 person dimension: names in a main table, preferences in a history table.

    Returns the history rows joined to each person's latest names.
    """
    main, history = _load_dimension(spark, data_dir, warehouse_dir, 4)
    history_with_names = history.join(main, "person_id")
    return history_with_names.select(
        "history_sk", *PERSON_SPEC.columns, "start_date", "end_date"
    )


def scd6_hybrid_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD type 6 person dimension: each version stores the previous and current value."""
    return _load_dimension(spark, data_dir, warehouse_dir, 6).main


def dimension_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    extracts_per_commit: int | None = None,
) -> DataFrame:
    """Load all pending extracts into all six person dimensions, and return the load log."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    extracts = read_table(spark, data_dir, "person_extracts")
    load_pending_extracts(
        warehouse, extracts, PERSON_SPEC, extracts_per_commit=extracts_per_commit
    )
    return warehouse.read(load_log_table_name(PERSON_SPEC))


def _load_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    scd_type: int,
    spec: DimensionSpec = PERSON_SPEC,
) -> DimensionTables:
    warehouse = Warehouse.open(spark, warehouse_dir)
    extracts = read_table(spark, data_dir, "person_extracts")
    load_pending_extracts(warehouse, extracts, spec, [scd_type])
    return read_dimension(warehouse, spec, scd_type)
