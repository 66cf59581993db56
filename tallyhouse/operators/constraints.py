"""Type, key and uniqueness constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.session import checkpoint

# A cast alone would accept "2020" as a date, and would ignore a time zone or trailing text.
_TEXT_FORMAT_PATTERNS = {
    DateType(): r"\A\s*[+-]?\d{4,}-\d\d-\d\d\s*\z",
    TimestampNTZType(): r"\A\s*[+-]?\d{4,}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?\s*\z",
}


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def with_declared_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``typed``, the row cast to ``schema``, and ``misfits``, its invalid column names as text.

    A column is invalid if it cannot be cast to the declared type, or is null but not nullable.
    """
    source_schema = df.schema

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name)
        pattern = _TEXT_FORMAT_PATTERNS.get(field.dataType)
        if pattern and source_schema[field.name].dataType == StringType():
            value = F.when(value.rlike(pattern), value)
        return value.try_cast(field.dataType).alias(field.name)

    def name_if_invalid(field: StructField) -> Column:
        must_have_value = F.col(field.name).isNotNull() | F.lit(not field.nullable)
        return F.when(must_have_value & F.col("typed")[field.name].isNull(), field.name)

    typed_df = df.withColumn("typed", F.struct(*map(cast_field, schema)))
    return typed_df.withColumn(
        "misfits", F.concat_ws(", ", *map(name_if_invalid, schema))
    )


def filter_new_keys(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target, using null-safe equality."""
    existing_keys_df = target_df.select(
        *(F.col(name).alias(f"_stored_{name}") for name in key_cols)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in key_cols
    ]
    return source_df.join(existing_keys_df, join_condition, "left_anti")


def deduplicate_by_lowest_id(
    df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Keep the row with the lowest id for each key. All rows with a null key are kept.

    Partial aggregation runs before the shuffle, so a hot key such as a placeholder causes no skew.
    """
    lowest_id_row = F.min_by(F.struct(*df.columns), id_col).alias("_row")
    deduplicated_df = (
        df.filter(~has_null(key_cols))
        .groupBy(*key_cols)
        .agg(lowest_id_row)
        .select("_row.*")
    )
    return deduplicated_df.unionByName(df.filter(has_null(key_cols)))


def require_primary_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``ValueError``, with an example, if any key is null or duplicated."""
    counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("rows"))
    violation = counts_df.filter(has_null(key_cols) | (F.col("rows") > 1)).first()
    if violation:
        raise ValueError(f"{list(key_cols)} is not a primary key: {violation.asDict()}")


def audit_keys(
    df: DataFrame, key_cols: Sequence[str], parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return primary and foreign key violations: ``problem, key_1, key_2, ..., n``.

    ``parent_dfs`` maps a key column to the table it references, which must have a column of the
    same name. ``problem`` is ``null_key``, ``duplicate_key``, or ``orphan_<i>`` for the i-th key
    column. Key values are reported as strings, and ``n`` is the number of affected rows.
    """
    counts_df = checkpoint(df.groupBy(*key_cols).agg(F.count("*").alias("n")))
    string_keys = {
        name: F.col(name).cast("string").alias(f"key_{i}")
        for i, name in enumerate(key_cols, 1)
    }
    violation_type = F.when(has_null(key_cols), "null_key").when(
        F.col("n") > 1, "duplicate_key"
    )
    violations_df = counts_df.filter(violation_type.isNotNull()).select(
        violation_type.alias("problem"), *string_keys.values(), "n"
    )
    for name, parent_df in parent_dfs.items():
        # Avoid an anti join, which Spark may push below the aggregation and run on every row.
        orphans_df = (
            counts_df.filter(F.col(name).isNotNull())
            .groupBy(name)
            .agg(F.sum("n").alias("n"))
            .join(parent_df.select(name, F.lit(True).alias("_known")), name, "left")
            .filter(F.col("_known").isNull())
            .select(
                F.lit(f"orphan_{key_cols.index(name) + 1}").alias("problem"),
                string_keys[name],
                "n",
            )
        )
        violations_df = violations_df.unionByName(orphans_df, allowMissingColumns=True)
    return violations_df
