"""Deterministic shuffling into shards using a Feistel permutation of global row numbers.

A Feistel network is a keyed bijection on integers of an even bit length. Reapplying it until the
result falls below the row count ("cycle walking"; Black and Rogaway, 2002) makes it a bijection on
the row numbers. Dividing the permuted position by the shard count gives the shard and slot, and
the inverse mapping recovers the row in any slot without a lookup table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import splitmix64_mix
from tallyhouse.llm.rows import ROW_COLUMN, pack_row, unpack_row
from tallyhouse.operators.ordering import with_row_number

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers from 0 to ``size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0

    def position_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each index."""
        return self._walk(indices, self._encipher)

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index at each shuffled position."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, indices: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk into range. This takes few steps, as the domain is at most ``4 * size``."""
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys:
            left, right = right, left ^ (splitmix64_mix(right + key) % self._half)
        return left * self._half + right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in reversed(self._keys):
            left, right = right ^ (splitmix64_mix(left + key) % self._half), left
        return left * self._half + right

    @property
    def _half(self) -> np.uint64:
        """The number of values each half of a Feistel block can take."""
        return np.uint64(1 << (max(self.size - 1, 1).bit_length() + 1) // 2)

    @property
    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(b"%d" % self.seed).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot`` (consecutive from 0 in each shard).

    Shard sizes differ by at most one row, and the row at shuffled position ``p`` satisfies
    ``p = slot * num_shards + shard``. The result depends on the rows and ``seed``, never on the
    input partitioning. Rows are numbered by ``key``, nulls first, with ties broken by a content
    hash; duplicate rows each get their own slot. Empty input gives an empty result, and existing
    ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed_df = pack_row(df, key=F.col(key)).withColumns(
        # The partition id only breaks ties between duplicates, spreading them out to avoid skew.
        {
            "content": F.xxhash64(F.col(ROW_COLUMN).cast("string")),
            "origin": F.spark_partition_id(),
        }
    )
    numbered_df = with_row_number(packed_df, ["key", "content", "origin"], "number")
    permutation = FeistelPermutation(numbered_df.count(), seed)

    @F.arrow_udf("long")
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(indices.to_numpy()))

    sharded_df = numbered_df.withColumn(
        "position", permute(F.col("number") - 1)
    ).withColumns(
        {
            "shard": (F.col("position") % num_shards).cast("int"),
            "slot": F.expr(f"position div {num_shards:d}"),
        }
    )
    return unpack_row(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new directory per shard; reading its files in name order gives slot order.

    Slot ranges are written in parallel, so a shard is not bottlenecked on a single task.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
