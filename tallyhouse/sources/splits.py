"""Partitioning of warehouse tables, so that an update rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null

NUM_PARTITIONS_CONF = "spark.tallyhouse.tableParts"
DEFAULT_NUM_PARTITIONS = 16

_NARROWEST_RANGE, _WIDEST_RANGE = 1000, 5_000_000


class PartitionSpec(NamedTuple):
    """Range partitioning on an integer ``column`` if ``width`` is set, else hash partitioning."""

    column: str
    width: int | None = None
    hash_parts: int = DEFAULT_NUM_PARTITIONS

    @classmethod
    def by_hash(cls, spark: SparkSession, column: str) -> PartitionSpec:
        """Create a hash spec with the partition count from ``spark.tallyhouse.tableParts``."""
        return cls(column, hash_parts=_get_num_partitions(spark))

    @classmethod
    def by_range(cls, df: DataFrame, column: str) -> PartitionSpec:
        """Create a range spec sized to the IDs in ``df``, co-locating IDs assigned close in time."""
        min_id, max_id = df.select(
            zero_if_null(F.min(column)), zero_if_null(F.max(column))
        ).first()
        width = (max_id - min_id) // _get_num_partitions(df.sparkSession) + 1
        return cls(column, min(max(width, _NARROWEST_RANGE), _WIDEST_RANGE))

    def part(self) -> Column:
        """Return an expression for each row's partition ID."""
        if self.width:
            return zero_if_null(F.expr(f"`{self.column}` div {self.width}"))
        return F.pmod(
            F.xxhash64(F.col(self.column).cast("string")), F.lit(self.hash_parts)
        )

    def lies_in(self, partition_ids: Collection[int]) -> Column:
        """Return a filter for ``partition_ids``. Range specs add bounds to enable file skipping."""
        in_partitions = self.part().isin(*partition_ids)
        key = F.col(self.column)
        if not (self.width and partition_ids):
            return in_partitions
        low = (min(partition_ids) - 1) * self.width
        high = (max(partition_ids) + 1) * self.width
        return in_partitions & (
            key.between(max(low, -(2**63)), min(high, 2**63 - 1)) | key.isNull()
        )


class PartitionSubset(NamedTuple):
    """The ``rows`` in the partitions ``parts``, or in the whole table if ``parts`` is ``None``.

    ``untouched`` holds any other rows in those partitions, which are written back unchanged.
    """

    rows: DataFrame
    parts: frozenset[int] | None = None
    untouched: DataFrame | None = None

    def divided(
        self, affected_df: DataFrame, untouched_df: DataFrame
    ) -> PartitionSubset:
        """Return the same partitions, split into rows affected by an update and all other rows."""
        return PartitionSubset(affected_df, self.parts, untouched_df)

    def holding(self, df: DataFrame) -> PartitionSubset:
        """Return a copy with ``df`` as the rows to commit in place of the current ones."""
        return self._replace(rows=df)

    def of_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match a key in ``keys_df``."""
        return self.rows.join(keys_df, keys_df.columns, "left_semi")

    def with_keys_replaced(
        self, keys_df: DataFrame, new_df: DataFrame
    ) -> PartitionSubset:
        """Return a copy with the rows matching ``keys_df`` removed and ``new_df`` appended."""
        return self.holding(
            self.rows.join(keys_df, keys_df.columns, "left_anti").unionByName(new_df)
        )


def _get_num_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(NUM_PARTITIONS_CONF, str(DEFAULT_NUM_PARTITIONS)))
