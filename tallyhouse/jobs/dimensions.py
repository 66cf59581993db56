"""Jobs that load source extracts into slowly changing dimension (SCD) tables.

Every loaded row is recorded in a journal. When late-arriving rows belong to an earlier extract,
the affected keys are rebuilt from the journal, giving the same result as an in-order load.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.dimensions import (
    CHANGED,
    NEW,
    SCD_TYPES,
    Dimension,
    DimensionSpec,
    DimensionTables,
)
from tallyhouse.operators.joins import key_range_filter
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources.warehouse import Warehouse

PERSON_SPEC = DimensionSpec(
    name="person",
    key=("person_id",),
    tracked=("email_promotion",),
    descriptive=("first_name", "last_name"),
    as_of="extracted_at",
    null_stand_ins={"email_promotion": -1},
)


def dimension_table_name(spec: DimensionSpec, scd_type: int) -> str:
    """Return the name of a dimension's main table. SCD type 4 also has a ``_history`` table."""
    return f"dim_{spec.name}_scd{scd_type}"


def load_log_table_name(spec: DimensionSpec) -> str:
    """Return the name of the table that records change counts per extract and dimension."""
    return f"dim_{spec.name}_load_log"


def journal_table_name(spec: DimensionSpec) -> str:
    """Return the name of the table that records every loaded row and its target ``scd_types``."""
    return f"dim_{spec.name}_journal"


def read_dimension(
    warehouse: Warehouse, spec: DimensionSpec, scd_type: int
) -> DimensionTables | None:
    """Read a dimension's tables, or return ``None`` if it has never been loaded."""
    name = dimension_table_name(spec, scd_type)
    tables = [
        warehouse.read(table)
        for table in (name, f"{name}_history")
        if table in warehouse
    ]
    return DimensionTables(*tables) if tables else None


def load_extract(
    warehouse: Warehouse,
    extract: DataFrame,
    as_of: datetime,
    spec: DimensionSpec,
    scd_type: int,
) -> None:
    """Load a snapshot of the source table, taken at ``as_of``, into a dimension.

    The load is idempotent. The extract may be partial, or older than the last one loaded.
    """
    timestamped_extract = extract.withColumn(spec.as_of, timestamp_ntz_literal(as_of))
    load_pending_extracts(warehouse, timestamped_extract, spec, [scd_type])


def load_pending_extracts(
    warehouse: Warehouse,
    extracts: DataFrame,
    spec: DimensionSpec,
    scd_types: Iterable[int] = tuple(SCD_TYPES),
    extracts_per_commit: int | None = None,
) -> None:
    """Incrementally load all rows of ``extracts`` that the dimensions have not yet processed.

    The result matches loading each extract in chronological order, even if rows arrive late.
    Every commit rewrites a dimension, so by default all new extracts share a single commit. Set
    ``extracts_per_commit`` to limit the work lost on interruption. The next run resumes from the
    last completed commit.
    """
    if extracts_per_commit is not None and extracts_per_commit < 1:
        raise ValueError("A commit takes at least one extract.")
    as_of = F.col(spec.as_of)
    latest_time = get_latest_extract_time(extracts, spec)
    for dimensions in _group_compatible_dimensions(warehouse, spec, scd_types):
        watermark = _get_watermark(warehouse, spec, dimensions[0].scd_type)
        if watermark:
            _load_late_arriving_rows(
                warehouse,
                extracts.filter(as_of <= timestamp_ntz_literal(watermark)),
                watermark,
                dimensions,
            )
        while latest_time and (watermark is None or watermark < latest_time):
            pending = (
                extracts.filter(as_of > timestamp_ntz_literal(watermark))
                if watermark
                else extracts
            )
            watermark = latest_time
            if extracts_per_commit:
                batch_times = (
                    pending.select(as_of)
                    .distinct()
                    .orderBy(as_of)
                    .limit(extracts_per_commit)
                )
                watermark = get_latest_extract_time(batch_times, spec)
            _load_extracts(
                warehouse,
                pending.filter(as_of <= timestamp_ntz_literal(watermark)),
                watermark,
                dimensions,
            )
        if dimension_table_name(spec, dimensions[0].scd_type) not in warehouse:
            _load_extracts(warehouse, extracts.limit(0), None, dimensions)


def get_latest_extract_time(
    extracts: DataFrame, spec: DimensionSpec
) -> datetime | None:
    """Return the latest extract timestamp, or ``None`` if ``extracts`` is empty."""
    return extracts.select(F.max(F.col(spec.as_of).cast("timestamp_ntz"))).first()[0]


def _group_compatible_dimensions(
    warehouse: Warehouse, spec: DimensionSpec, scd_types: Iterable[int]
) -> list[list[Dimension]]:
    """Group the dimensions that can share a change detection pass and a commit.

    Dimensions with the same ``fills_unknown`` setting that have always been loaded together hold
    the same values.
    """
    groups: dict[tuple, list[Dimension]] = {}
    for scd_type in scd_types:
        dimension = SCD_TYPES[scd_type](spec)
        last_load_id = warehouse.mark(dimension_table_name(spec, scd_type), {}).get(
            "load"
        )
        groups.setdefault((last_load_id, dimension.fills_unknown), []).append(dimension)
    return list(groups.values())


def _get_watermark(
    warehouse: Warehouse, spec: DimensionSpec, scd_type: int
) -> datetime | None:
    watermark = warehouse.mark(dimension_table_name(spec, scd_type), {}).get("through")
    return datetime.fromisoformat(watermark) if watermark else None


def _load_extracts(
    warehouse: Warehouse,
    extracts: DataFrame,
    watermark: datetime | None,
    dimensions: Sequence[Dimension],
) -> None:
    spec = dimensions[0].spec
    existing_tables = {
        dim: read_dimension(warehouse, spec, dim.scd_type) for dim in dimensions
    }
    # Type 0 has the keys but not their latest values, so it only drives change detection if alone.
    reference_dim = max(dimensions, key=lambda dim: dim.replaces_values)
    changes = reference_dim.changes(existing_tables[reference_dim], extracts)

    # A dimension that never updates values is append-only.
    merge_tasks = [
        partial(
            dim.merge, existing_tables[dim] if dim.replaces_values else None, changes
        )
        for dim in dimensions
    ]
    merged = dict(zip(dimensions, run_concurrently(warehouse.spark, merge_tasks)))
    appended = {dim: merged.pop(dim) for dim in dimensions if not dim.replaces_values}
    _commit_dimensions(
        warehouse,
        extracts,
        _count_changes(extracts, changes, spec),
        watermark,
        merged,
        appended,
    )


def _load_late_arriving_rows(
    warehouse: Warehouse,
    extracts: DataFrame,
    watermark: datetime,
    dimensions: Sequence[Dimension],
) -> None:
    """Restate the keys of any rows in ``extracts`` that are missing from the journal."""
    reference_dim = max(dimensions, key=lambda dim: dim.replaces_values)
    spec = reference_dim.spec
    columns = [*reference_dim.spec.columns, reference_dim.spec.as_of]
    journal = warehouse.read(journal_table_name(spec))
    loaded_rows = journal.filter(
        F.array_contains("scd_types", reference_dim.scd_type)
    ).select(*columns)
    late_rows = materialize(
        extracts.select(*columns).subtract(
            loaded_rows.filter(key_range_filter(extracts, spec.as_of))
        )
    )
    if late_rows.isEmpty():
        return
    prior_rows = materialize(loaded_rows.join(late_rows, list(spec.key), "left_semi"))
    combined_rows = prior_rows.unionByName(late_rows)
    changes = reference_dim.changes(None, combined_rows)
    reversal_counts = _count_changes(
        prior_rows, reference_dim.changes(None, prior_rows), spec
    ).withColumns({name: -F.col(name) for name in ("keys", "new", "changed")})
    restate_tasks = [
        partial(dim.restate, read_dimension(warehouse, spec, dim.scd_type), changes)
        for dim in dimensions
    ]
    restated = dict(zip(dimensions, run_concurrently(warehouse.spark, restate_tasks)))
    _commit_dimensions(
        warehouse,
        late_rows,
        _count_changes(combined_rows, changes, spec).union(reversal_counts),
        watermark,
        restated,
        {},
    )


def _commit_dimensions(
    warehouse: Warehouse,
    source_rows: DataFrame,
    counts: DataFrame,
    watermark: datetime | None,
    replaced: dict[Dimension, DimensionTables],
    appended: dict[Dimension, DimensionTables],
) -> None:
    """Atomically commit the dimensions, their journal rows, the load log and the watermark."""
    dimensions = [*replaced, *appended]
    spec = dimensions[0].spec
    scd_types = F.lit([dim.scd_type for dim in dimensions])
    replace = {
        load_log_table_name(spec): _build_load_log(warehouse, counts, dimensions)
    }
    append = {
        journal_table_name(spec): source_rows.select(
            *spec.columns, spec.as_of, scd_types.alias("scd_types")
        )
    }
    marks = {}
    load_state = {
        "through": watermark and watermark.isoformat(),
        "load": uuid.uuid4().hex,
    }
    for dimension, tables in (replaced | appended).items():
        name = dimension_table_name(spec, dimension.scd_type)
        (replace if dimension in replaced else append)[name] = tables.main
        if tables.history is not None:
            replace[f"{name}_history"] = tables.history
        marks[name] = load_state
    warehouse.commit(replace=replace, append=append, marks=marks)


def _count_changes(
    extracts: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Count the distinct ``keys`` per extract, and how many are ``new`` or ``changed``."""
    change_type = F.col("change_type")
    change_labels = changes.select(F.col("start_date").alias(spec.as_of), change_type)
    return (
        extracts.select(spec.as_of, *spec.key)
        .distinct()
        .unionByName(change_labels, allowMissingColumns=True)
        .groupBy(spec.as_of)
        .agg(
            F.count_if(change_type.isNull()).alias("keys"),
            F.count_if(change_type == NEW).alias("new"),
            F.count_if(change_type == CHANGED).alias("changed"),
        )
    )


def _build_load_log(
    warehouse: Warehouse, counts: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add ``counts`` to the load log, returning one row of metrics per extract and dimension."""
    spec = dimensions[0].spec
    metric_cols = ("new_keys", "changed_keys", "unchanged_keys")

    def build_log_entry(dimension: Dimension) -> Column:
        changed = (
            F.col("changed") if dimension.replaces_values else F.lit(0).cast("long")
        )
        values = F.col("new"), changed, F.col("keys") - F.col("new") - changed
        fields = (value.alias(name) for value, name in zip(values, metric_cols))
        return F.struct(F.lit(dimension.scd_type).alias("scd_type"), *fields)

    entries = counts.withColumn("entries", F.array(*map(build_log_entry, dimensions)))
    load_log = entries.select(spec.as_of, F.inline("entries"))
    if load_log_table_name(spec) in warehouse:
        load_log = load_log.unionByName(
            warehouse.read(load_log_table_name(spec)).drop("total_rows")
        )
    versioned_types = [
        scd_type for scd_type, dim_cls in SCD_TYPES.items() if dim_cls.keeps_versions
    ]
    new_versions = F.when(
        F.col("scd_type").isin(versioned_types), F.col("changed_keys")
    ).otherwise(0)
    cumulative_window = Window.partitionBy("scd_type").orderBy(spec.as_of)
    return (
        load_log.groupBy(spec.as_of, "scd_type")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .withColumn(
            "total_rows",
            F.sum(F.col("new_keys") + new_versions).over(cumulative_window),
        )
    )
