"""Sliding-window SimHash and an exact Hamming join, using only built-in Spark expressions."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_INDEX_ROWS = 2_000_000

_BLOCKS, _BLOCK_BITS = 4, 16


def compute_window_fingerprints(
    df: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Compute SimHash fingerprints of sliding windows over the ``hashes`` array column.

    ``sizes`` must be odd and ascending, and windows start every ``stride`` elements. Each row is
    exploded into one row per window, with its zero-based ``start``, ``size`` and ``fingerprint``
    (the bitwise majority of its hashes). Windows that extend past the end are zero-padded.
    """
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("hashes") - sizes[0], F.lit(0)), F.lit(stride)
    )
    windows = df.select("*", F.explode(starts).alias("start")).withColumn(
        "window", F.slice("hashes", F.col("start") + 1, sizes[-1])
    )
    counter, majority_exprs = _BitCounter(), []
    for size in sizes:
        while counter.count < size:
            counter.add(f"coalesce(get(window, {counter.count}), 0L)")
        majority_exprs.append(counter.majority())
    for layer in counter.layers:
        windows = windows.selectExpr("*", *layer)
    passthrough_cols = [name for name in df.columns if name != "hashes"]
    explode_expr = (
        f"posexplode(array({', '.join(majority_exprs)})) AS (size, fingerprint)"
    )
    return windows.selectExpr(*passthrough_cols, "start", explode_expr).withColumn(
        "size", F.lit(list(sizes))[F.col("size")]
    )


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius: int,
    exact_targets: DataFrame | None = None,
) -> DataFrame:
    """Join ``probes`` to each ``target`` fingerprint of the same ``size`` within ``radius`` bits.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints are split into four
    blocks, and any matching pair has a block that differs in at most ``radius // 4`` bits. Targets
    are indexed under every value within that distance of each block, so four lookups per probe
    find all matches. A pair is returned once per matching block. The index is broadcast if its
    row count is small enough, and shuffled otherwise.

    ``exact_targets`` are additional targets that are indexed under a single key, so they are only
    guaranteed to match an identical probe.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_bits)
    ]
    distinct_targets = targets.select("size", "fingerprint").distinct()
    index = (
        distinct_targets.select(F.col("fingerprint").alias("target"), _block_keys())
        .withColumn(
            "flip", F.explode(F.expr(f"array({', '.join(map(str, flip_masks))})"))
        )
        .select(
            "target", F.col("block_key").bitwiseXOR(F.col("flip")).alias("block_key")
        )
    )
    index_rows = targets.count() * _BLOCKS * len(flip_masks)
    if exact_targets is not None:
        exact_index = (
            exact_targets.select("size", "fingerprint")
            .distinct()
            .select("fingerprint", _block_keys(1))
        )
        index = index.union(exact_index)
        index_rows = index_rows + exact_targets.count()
    if index_rows <= BROADCAST_INDEX_ROWS:
        index = F.broadcast(index)
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("target")))
    candidates = (
        probes.select("*", _block_keys()).join(index, "block_key").drop("block_key")
    )
    return candidates.withColumn("distance", distance).filter(
        F.col("distance") <= radius
    )


def _block_keys(num_blocks: int = _BLOCKS) -> Column:
    """Emit one join key per ``fingerprint`` block, packing window size, block index and bits."""
    size_prefix = F.shiftleft(
        F.col("size").cast("long"), _BLOCK_BITS + _BLOCKS.bit_length() - 1
    )
    keys = (
        F.shiftright("fingerprint", block * _BLOCK_BITS)
        .bitwiseAND(2**_BLOCK_BITS - 1)
        .bitwiseOR(block << _BLOCK_BITS)
        .bitwiseOR(size_prefix)
        for block in range(num_blocks)
    )
    return F.explode(F.array(*keys)).alias("block_key")


class _BitCounter:
    """Build SQL that counts the set bits at all 64 positions across values, in parallel.

    Counts are bit-sliced, with one 64-bit column per binary digit, and accumulated with carry-save
    adders. This takes about five bitwise operations per value instead of 64 additions.
    ``layers`` holds the select lists that define those columns, in dependency order.
    """

    def __init__(self) -> None:
        self.count = 0
        self.layers: list[list[str]] = []
        self._layer_of: dict[str, int] = {}
        self._addends: dict[int, deque[str]] = defaultdict(deque)

    def add(self, value: str) -> None:
        # Inline the value as SQL so Spark compiles it into its own method as a common
        # subexpression. As a column, it would make the generated method too large to JIT-compile.
        self._addends[0].append(value)
        self.count += 1

    def majority(self) -> str:
        """Return SQL for the bits that are set in more than half of the values added so far."""
        threshold = self.count // 2 + 1
        meets_threshold = "-1L"
        for digit in range(self.count.bit_length()):
            meets_threshold = f"({self._settle(digit)} {'&' if threshold >> digit & 1 else '|'} {meets_threshold})"
        return meets_threshold

    def _settle(self, digit: int) -> str:
        """Reduce one digit's addends to a single column, propagating carries to the next digit."""
        addends = self._addends[digit]
        carries = self._addends[digit + 1]
        while len(addends) > 2:
            a = addends.popleft()
            b = addends.popleft()
            c = addends.popleft()
            addends.append(self._define(f"{a} ^ {b} ^ {c}", a, b, c))
            carries.append(self._define(f"({a} & {b}) | ({c} & ({a} | {b}))", a, b, c))
        if len(addends) == 2:
            a, b = addends.popleft(), addends.popleft()
            addends.append(self._define(f"{a} ^ {b}", a, b))
            carries.append(self._define(f"{a} & {b}", a, b))
        return addends[0]

    def _define(self, sql: str, *inputs: str) -> str:
        name = f"bits_{len(self._layer_of)}"
        layer = self._layer_of[name] = (
            max(self._layer_of.get(operand, -1) for operand in inputs) + 1
        )
        if layer == len(self.layers):
            self.layers.append([])
        self.layers[layer].append(f"{sql} AS {name}")
        return name
