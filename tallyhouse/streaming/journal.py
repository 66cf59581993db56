"""Putting late and repeated rows back in order.

A watermark would drop rows that come too late. These streams instead append every row to a
journal. When a late one arrives, its key is rewound to that point, and the journal's later rows
for that key are worked through again. The cost follows how late rows are, not how long the stream
has run.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import key_range_filter, join_aggregated, get_key_bounds
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.splits import PartitionSubset
from tallyhouse.sources.warehouse import Warehouse


class ClassifiedBatch(NamedTuple):
    """A batch's ``fresh`` rows, and the journal rows that they precede, once there is a journal."""

    fresh: DataFrame
    overtaken: DataFrame | None


def classify_batch(
    warehouse: Warehouse, journal: str, rows: DataFrame, key: Sequence[str], order: str
) -> ClassifiedBatch:
    """Compare the distinct ``rows`` of a batch with the journal, by ``key`` and ``order``."""
    if journal not in warehouse:
        return ClassifiedBatch(rows, None)
    earliest, _ = get_key_bounds(rows, order)
    recent = warehouse.read(journal).filter(F.col(order) >= earliest)
    fresh = checkpoint(
        rows.join(recent, [*key, order], "left_anti").select(*rows.columns)
    )
    rewound = join_aggregated(recent, get_rewind_points(fresh, key, order), key)
    overtaken = rewound.filter(F.col(order) > F.col("rewind_to")).drop("rewind_to")
    return ClassifiedBatch(fresh, checkpoint(overtaken))


def get_affected_partitions(
    warehouse: Warehouse, table: str, fresh: DataFrame, key: str
) -> tuple[PartitionSubset, DataFrame]:
    """The parts of ``table`` that a batch concerns, and its keys, measured for a broadcast."""
    keys = materialize(fresh.select(key).distinct())
    return warehouse.section(table, keys), keys


def get_rewind_points(fresh: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Per key with fresh rows: ``rewind_to``, the place of the earliest."""
    return fresh.groupBy(*key).agg(F.min(order).alias("rewind_to"))


def filter_unprocessed(
    warehouse: Warehouse, table: str, rows: DataFrame, order: str
) -> DataFrame:
    """The ``rows`` whose place in ``order`` is not in ``table``."""
    if table not in warehouse:
        return rows
    return rows.join(
        warehouse.read(table).filter(key_range_filter(rows, order)), order, "left_anti"
    )
