"""Slowly changing dimensions (SCD) of types 0, 1, 2, 3, 4 and 6.

A load has two steps. Source rows are classified as New, Changed or NoChange, and the New and
Changed rows are merged into the stored tables. The source may contain any number of extracts: one
pass gives the same result as loading them one by one, oldest first, so a backfill rewrites the
dimension only once. Keys that disappear from the source are neither deleted nor expired.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.ordering import with_row_number, assign_surrogate_keys
from tallyhouse.session import checkpoint

NEW = "New"
CHANGED = "Changed"
NO_CHANGE = "NoChange"


@dataclass(frozen=True)
class DimensionSpec:
    """The roles of the source columns in a dimension.

    Change detection compares the ``tracked`` columns; ``descriptive`` columns are only passed
    through. ``as_of`` identifies the extract. When all tracked columns are null the value is
    unknown, and a transition to or from it is not a change unless ``null_safe`` is set. Type 4 does
    replace an unknown value, comparing each column against its default in ``null_stand_ins``.
    """

    name: str
    key: Sequence[str]
    tracked: Sequence[str]
    descriptive: Sequence[str]
    as_of: str
    null_safe: bool = False
    null_stand_ins: Mapping[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The source columns stored in the dimension."""
        return [*self.key, *self.descriptive, *self.tracked]


class DimensionTables(NamedTuple):
    """The stored state of a dimension. Only type 4 has a ``history`` table."""

    main: DataFrame
    history: DataFrame | None = None


def classify(
    extracts_df: DataFrame,
    stored_df: DataFrame | None,
    spec: DimensionSpec,
    fill_unknown: bool = False,
) -> DataFrame:
    """Label each distinct row of ``extracts_df`` with its ``change_type`` and ``previous`` value.

    ``stored_df`` has one row per existing key, with its ``tracked_value``. That row sorts before
    the extracts in the key's window. Rows are deduplicated first, so a window has at most one row
    per extract.
    """
    key_cols = list(spec.key)
    as_of = F.col(spec.as_of)
    value = F.col("tracked_value")
    df = extracts_df.select(*spec.columns, spec.as_of).distinct()
    df = df.withColumn("tracked_value", _tracked_struct(spec))
    if stored_df is not None:
        df = df.unionByName(stored_df, allowMissingColumns=True)

    df = df.withColumn("is_unknown", value.isNull())
    key_window = Window.partitionBy(*key_cols).orderBy(as_of, "is_unknown")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_value = F.last(value, ignorenulls=True).over(preceding_window)
    if fill_unknown:
        null_defaults = (
            F.lit(spec.null_stand_ins.get(name)).alias(name) for name in spec.tracked
        )
        is_changed = value != F.coalesce(previous_value, F.struct(*null_defaults))
    else:
        is_changed = ~F.first("is_unknown").over(preceding_window) & (
            value != previous_value
        )
    conflict_message = F.concat_ws(
        " ", F.lit("One extract has different rows for the key"), *key_cols
    )
    change_type = (
        F.when(F.count("*").over(preceding_window) == 0, NEW)
        .when(
            F.max(as_of).over(preceding_window) == as_of,
            F.raise_error(conflict_message),
        )
        .when(is_changed, CHANGED)
        .otherwise(NO_CHANGE)
    )
    classified_df = df.select(
        *spec.columns,
        as_of,
        change_type.alias("change_type"),
        previous_value.alias("previous"),
    )
    return classified_df.filter(as_of.isNotNull())


def filter_changes(classified_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the New and Changed rows with their effective ``start_date`` and ``end_date``."""
    next_change = F.lead(spec.as_of).over(
        Window.partitionBy(*spec.key).orderBy(spec.as_of)
    )
    changes_df = classified_df.filter(F.col("change_type") != NO_CHANGE)
    return changes_df.withColumn("end_date", next_change).withColumnRenamed(
        spec.as_of, "start_date"
    )


def get_current_rows(versions_df: DataFrame) -> DataFrame:
    """Return the current version of each key in a type 2 or type 6 dimension."""
    return versions_df.filter("is_current")


def get_rows_as_of(versions_df: DataFrame, as_of: Column) -> DataFrame:
    """Return each key's version effective at ``as_of`` (start inclusive, end exclusive)."""
    return versions_df.filter(
        (F.col("start_date") <= as_of) & ~is_true(F.col("end_date") <= as_of)
    )


def extend_versions(
    versions_df: DataFrame | None, extracts_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Run a type 2 load without surrogate keys, for versions that late data may still revise."""
    stored_df = None if versions_df is None else _get_current_values(versions_df, spec)
    changes_df = filter_changes(classify(extracts_df, stored_df, spec), spec)
    if versions_df is None:
        return _to_versions(changes_df, spec.columns)
    changes_df = checkpoint(changes_df)
    return _close_versions(versions_df, changes_df, spec).unionByName(
        _to_versions(changes_df, spec.columns)
    )


class Dimension(ABC):
    """Base class for SCD load strategies. ``tables`` is ``None`` before the first load."""

    scd_type: ClassVar[int]
    replaces_values: ClassVar[bool] = True
    fills_unknown: ClassVar[bool] = False
    keeps_versions: ClassVar[bool] = False

    def __init__(self, spec: DimensionSpec):
        self.spec = spec

    def load(
        self, tables: DimensionTables | None, extracts_df: DataFrame
    ) -> DimensionTables:
        """Return the tables after loading the extracts, which must be newer than all prior ones."""
        return self.merge(tables, self.changes(tables, extracts_df))

    def restate(
        self, tables: DimensionTables, changes_df: DataFrame
    ) -> DimensionTables:
        """Rebuild the keys in ``changes_df``, which must contain their full change history.

        A version with an unchanged start date keeps its surrogate key. A version is removed only
        when another is added, so the maximum surrogate key never decreases and none is reused.
        """
        keys_df = changes_df.select(*self.spec.key)
        table_pairs = zip(tables, self.merge(None, changes_df))
        return DimensionTables(
            *(
                _replace_rows_by_key(old_df, new_df, keys_df)
                for old_df, new_df in table_pairs
                if old_df is not None
            )
        )

    def changes(
        self, tables: DimensionTables | None, extracts_df: DataFrame
    ) -> DataFrame:
        """Return the New and Changed rows, checkpointed because the merge reads them repeatedly."""
        return checkpoint(filter_changes(self.classify(tables, extracts_df), self.spec))

    def classify(
        self, tables: DimensionTables | None, extracts_df: DataFrame
    ) -> DataFrame:
        """Classify the rows of ``extracts_df`` against the stored tables; see :func:`classify`."""
        stored_df = None if tables is None else self.stored_values(tables)
        return classify(extracts_df, stored_df, self.spec, self.fills_unknown)

    def stored_values(self, tables: DimensionTables) -> DataFrame:
        """Return the existing keys with the ``tracked_value`` used for change detection."""
        return tables.main.select(
            *self.spec.key, _tracked_struct(self.spec).alias("tracked_value")
        )

    @abstractmethod
    def merge(
        self, tables: DimensionTables | None, changes_df: DataFrame
    ) -> DimensionTables:
        """Return the tables after merging the New and Changed rows."""


class Type0(Dimension):
    """Insert new keys, and never update existing rows."""

    scd_type = 0
    replaces_values = False

    def merge(
        self, tables: DimensionTables | None, changes_df: DataFrame
    ) -> DimensionTables:
        return DimensionTables(_insert_new_keys(tables, changes_df, self.spec.columns))


class Type1(Dimension):
    """Overwrite the tracked columns. Descriptive columns keep their initial values."""

    scd_type = 1

    def merge(
        self, tables: DimensionTables | None, changes_df: DataFrame
    ) -> DimensionTables:
        main_df = _insert_new_keys(tables, changes_df, self.spec.columns)
        return DimensionTables(
            _overwrite_columns(main_df, changes_df, self.spec, self.spec.tracked)
        )


class Type2(Dimension):
    """Close the current version on each change, and insert one with a new surrogate key."""

    scd_type = 2
    keeps_versions = True

    def stored_values(self, tables: DimensionTables) -> DataFrame:
        return _get_current_values(tables.main, self.spec)

    def merge(
        self, tables: DimensionTables | None, changes_df: DataFrame
    ) -> DimensionTables:
        new_versions_df = _to_versions(changes_df, self.spec.columns)
        stored_df = tables.main if tables else None
        return DimensionTables(
            _append_keyed_versions(
                stored_df, new_versions_df, self.spec, f"{self.spec.name}_sk"
            )
        )


class Type3(Dimension):
    """Store each tracked column as a ``current_*`` and ``previous_*`` pair."""

    scd_type = 3

    def stored_values(self, tables: DimensionTables) -> DataFrame:
        value = _tracked_struct(self.spec, "current_")
        return tables.main.select(*self.spec.key, value.alias("tracked_value"))

    def merge(
        self, tables: DimensionTables | None, changes_df: DataFrame
    ) -> DimensionTables:
        spec = self.spec
        paired_cols = _current_and_previous_columns(self.spec)
        changes_df = changes_df.withColumns(paired_cols)
        main_df = _insert_new_keys(
            tables, changes_df, [*spec.key, *spec.descriptive, *paired_cols]
        )
        return DimensionTables(
            _overwrite_columns(main_df, changes_df, spec, list(paired_cols))
        )


class Type4(Dimension):
    """Store tracked columns in a history table; a change also updates the main table."""

    scd_type = 4
    fills_unknown = True
    keeps_versions = True

    def stored_values(self, tables: DimensionTables) -> DataFrame:
        return _get_current_values(tables.history, self.spec)

    def merge(
        self, tables: DimensionTables | None, changes_df: DataFrame
    ) -> DimensionTables:
        spec = self.spec
        main_df = _insert_new_keys(tables, changes_df, [*spec.key, *spec.descriptive])
        new_versions_df = changes_df.select(
            *spec.key, *spec.tracked, "start_date", "end_date"
        )
        return DimensionTables(
            _overwrite_columns(main_df, changes_df, spec, spec.descriptive),
            _append_keyed_versions(
                tables.history if tables else None, new_versions_df, spec, "history_sk"
            ),
        )


class Type6(Dimension):
    """Store versions with ``previous_*`` values, and overwrite ``current_*`` on all of them."""

    scd_type = 6
    keeps_versions = True

    def stored_values(self, tables: DimensionTables) -> DataFrame:
        return _get_current_values(tables.main, self.spec, "current_")

    def merge(
        self, tables: DimensionTables | None, changes_df: DataFrame
    ) -> DimensionTables:
        spec = self.spec
        paired_cols = _current_and_previous_columns(self.spec)
        changes_df = changes_df.withColumns(paired_cols)
        new_versions_df = _to_versions(
            changes_df, [*spec.key, *spec.descriptive, *paired_cols]
        )
        main_df = _append_keyed_versions(
            tables.main if tables else None, new_versions_df, spec, f"{spec.name}_sk"
        )
        current_cols = [f"current_{name}" for name in spec.tracked]
        return DimensionTables(
            _overwrite_columns(main_df, changes_df, spec, current_cols)
        )


SCD_TYPES = {cls.scd_type: cls for cls in (Type0, Type1, Type2, Type3, Type4, Type6)}


def _tracked_struct(spec: DimensionSpec, prefix: str = "") -> Column:
    """Return the tracked columns as a struct, or null if all are null and ``null_safe`` is off."""
    value = F.struct(*(F.col(prefix + name).alias(name) for name in spec.tracked))
    is_known = reduce(or_, (F.col(prefix + name).isNotNull() for name in spec.tracked))
    return value if spec.null_safe else F.when(is_known, value)


def _current_and_previous_columns(spec: DimensionSpec) -> dict[str, Column]:
    current_cols = {f"current_{name}": F.col(name) for name in spec.tracked}
    return current_cols | {
        f"previous_{name}": F.col("previous")[name] for name in spec.tracked
    }


def _get_current_values(
    versions_df: DataFrame, spec: DimensionSpec, prefix: str = ""
) -> DataFrame:
    """Return each key's current value. A key whose versions have all expired is never reopened."""
    current_value = F.when(F.col("end_date").isNull(), _tracked_struct(spec, prefix))
    return versions_df.groupBy(*spec.key).agg(
        F.max(current_value).alias("tracked_value")
    )


def _replace_rows_by_key(
    stored_df: DataFrame, rebuilt_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    if "start_date" in stored_df.columns:
        surrogate_key = stored_df.columns[0]
        version_cols = ["start_date", *keys_df.columns]
        existing_keys_df = stored_df.join(keys_df, keys_df.columns, "left_semi").select(
            surrogate_key, *version_cols
        )
        joined_df = checkpoint(
            rebuilt_df.drop(surrogate_key).join(existing_keys_df, version_cols, "left")
        )
        is_new = F.col(surrogate_key).isNull()
        new_versions_df = assign_surrogate_keys(
            joined_df.filter(is_new), stored_df, surrogate_key, version_cols
        )
        rebuilt_df = joined_df.filter(~is_new).unionByName(new_versions_df)
    return (
        stored_df.join(keys_df, keys_df.columns, "left_anti")
        .select(*stored_df.columns)
        .unionByName(rebuilt_df)
    )


def _to_versions(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_current = F.col("end_date").isNull().alias("is_current")
    return changes_df.select(*columns, "start_date", "end_date", is_current)


def _insert_new_keys(
    tables: DimensionTables | None, changes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    inserts_df = changes_df.filter(F.col("change_type") == NEW).select(*columns)
    return tables.main.unionByName(inserts_df) if tables else inserts_df


def _overwrite_columns(
    df: DataFrame, changes_df: DataFrame, spec: DimensionSpec, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` on all rows of a key with the values from its latest change."""
    latest_changes_df = changes_df.filter(
        (F.col("change_type") == CHANGED) & F.col("end_date").isNull()
    )
    latest_values_df = latest_changes_df.select(
        *spec.key, F.struct(*columns).alias("_newest")
    )
    is_unchanged = F.col("_newest").isNull()
    updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(F.col("_newest")[name])
        for name in columns
    }
    return (
        df.join(latest_values_df, list(spec.key), "left")
        .withColumns(updates)
        .select(*df.columns)
    )


def _close_versions(
    versions_df: DataFrame, new_versions_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Close each open version at the start date of the earliest new version for its key."""
    close_dates_df = new_versions_df.groupBy(*spec.key).agg(
        F.min("start_date").alias("_closed_at")
    )
    updates = {"end_date": F.coalesce("end_date", "_closed_at")}
    if "is_current" in versions_df.columns:
        updates["is_current"] = is_true("is_current") & F.col("_closed_at").isNull()
    closed_df = versions_df.join(close_dates_df, list(spec.key), "left").withColumns(
        updates
    )
    return closed_df.select(*versions_df.columns)


def _append_keyed_versions(
    versions_df: DataFrame | None,
    new_versions_df: DataFrame,
    spec: DimensionSpec,
    surrogate_key: str,
) -> DataFrame:
    order_cols = ["start_date", *spec.key]
    if versions_df is None:
        return with_row_number(new_versions_df, order_cols, surrogate_key).select(
            surrogate_key, *new_versions_df.columns
        )
    keyed_df = assign_surrogate_keys(
        new_versions_df, versions_df, surrogate_key, order_cols
    )
    return _close_versions(versions_df, new_versions_df, spec).unionByName(keyed_df)
