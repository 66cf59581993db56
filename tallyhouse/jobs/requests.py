"""Log of processed requests, used to make jobs idempotent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import key_range_filter, get_key_bounds
from tallyhouse.session import checkpoint
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RequestLog:
    """A pair of tables that record every applied and rejected request, keyed by ``seq``.

    Tracking individual requests instead of a ``seq`` high-water mark means a late-arriving request
    is not lost: the job can either apply it in sequence or reject it as late.
    """

    applied: str
    refused: str

    def pending(self, warehouse: Warehouse, requests: DataFrame) -> DataFrame | None:
        """Return the distinct unprocessed requests, or ``None`` if an existing log has them all."""
        if self.applied not in warehouse:
            return requests.distinct()
        processed_seqs = (
            self.read(warehouse).filter(key_range_filter(requests, "seq")).select("seq")
        )
        new_requests = checkpoint(
            requests.distinct().join(processed_seqs, "seq", "left_anti")
        )
        return None if new_requests.isEmpty() else new_requests

    def applied_after(self, warehouse: Warehouse, pending: DataFrame) -> DataFrame:
        """Return the applied requests with a higher ``seq`` than the earliest ``pending`` one."""
        min_seq, _ = get_key_bounds(pending, "seq")
        return warehouse.read(self.applied).filter(F.col("seq") > min_seq)

    def entries(self, outcomes: DataFrame) -> dict[str, DataFrame]:
        """Split ``outcomes`` into rows to append to each table. A ``reason`` marks a rejection."""
        is_rejected = F.col("reason").isNotNull()
        return {
            self.applied: outcomes.filter(~is_rejected).drop("reason"),
            self.refused: outcomes.filter(is_rejected),
        }

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return all processed requests. ``reason`` is null for those that were applied."""
        applied = warehouse.read(self.applied)
        rejected = warehouse.read(self.refused)
        return applied.unionByName(rejected, allowMissingColumns=True)
