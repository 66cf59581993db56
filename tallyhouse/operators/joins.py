"""Join helpers that handle key skew and avoid shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true
from tallyhouse.session import materialize

MAX_BROADCAST_ROWS = 100_000

_SIEVE_WORDS = 2**20


class KeyBloomFilter:
    """Bloom filter over the integer columns ``on`` of ``keys``, to prune rows without a shuffle.

    The filter is stored as a table of at most 2**20 64-bit words, so it can be broadcast regardless
    of the number of keys. More keys only raise the false positive rate. Matching is null-safe.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        hash_sql = f"xxhash64({', '.join(f'CAST(`{key}` AS bigint)' for key in on)})"
        bit_masks = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
        self._word = F.expr(f"{hash_sql} & {_SIEVE_WORDS - 1}")
        self._bits = F.expr(" | ".join(bit_masks))
        by_word = keys.groupBy(self._word.alias("_sieve_word"))
        self._words = materialize(
            by_word.agg(F.bit_or(self._bits).alias("_sieve_bits"))
        )

    def split(
        self, rows: DataFrame, *other_filters: KeyBloomFilter
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        A row is a possible match if it passes this filter or any of ``other_filters``.
        """
        probed = rows.withColumn("_passes", F.lit(False))
        might_match = F.col("_passes")
        for bloom in (self, *other_filters):
            has_bits = is_true(
                F.col("_sieve_bits").bitwiseAND(bloom._bits) == bloom._bits
            )
            probed = (
                probed.join(
                    F.broadcast(bloom._words),
                    bloom._word == F.col("_sieve_word"),
                    "left",
                )
                .withColumn("_passes", might_match | has_bits)
                .drop("_sieve_word", "_sieve_bits")
            )
        return probed.filter(might_match).drop("_passes"), probed.filter(
            ~might_match
        ).drop("_passes")


def join_sparse(rows: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join ``right`` when it matches few of ``rows``, shuffling only the possible matches.

    The join keys ``on`` must be integer columns. ``rows`` is read twice.
    """
    right = materialize(right)
    candidates, unmatched = KeyBloomFilter(right, on).split(rows)
    return candidates.join(right, list(on), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_aggregated(
    rows: DataFrame,
    aggregated: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Null-safe join ``rows`` to ``aggregated``, which was grouped by ``on``.

    Adaptive query execution splits a skewed partition only if both sides of a join come directly
    from a shuffle, and a plain join would reuse the aggregate's partitioning instead. Null-safe
    keys are hashed differently from grouping keys, so the aggregated side is shuffled again and
    the skew join optimization applies.
    """
    key_aliases = {key: f"_summary_{key}" for key in on}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        aggregated.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*key_aliases.values())


def get_key_bounds(rows: DataFrame, key: str) -> tuple[Column, Column]:
    """Return the minimum and maximum ``key`` in ``rows`` as literals, to enable file skipping."""
    min_key, max_key = rows.select(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    key_type = rows.schema[key].dataType
    return F.lit(min_key).cast(key_type), F.lit(max_key).cast(key_type)


def key_range_filter(rows: DataFrame, key: str) -> Column:
    """Return a predicate for the range of ``key`` in ``rows``, to prune the other side of a join."""
    return F.col(key).between(*get_key_bounds(rows, key))


def with_group_totals(rows: DataFrame, by: Sequence[str], *totals: Column) -> DataFrame:
    """Add each group's aggregates to all of its rows.

    A window would process each group in a single task. Here groups are partially aggregated before
    the shuffle and joined back, so ``rows`` is read twice: checkpoint it first if it is expensive
    to compute.
    """
    return join_aggregated(rows, rows.groupBy(*by).agg(*totals), by)
