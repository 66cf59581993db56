"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts.
Distinct fingerprints are therefore packed into tiles of equal popcount. Tile pairs whose popcounts
differ by more than the radius are pruned, and the rest are compared using XOR and popcount.

The bound also holds for each segment of a fingerprint, and the differences add up. Large corpora
therefore use per-segment popcounts, which find the same matches with less work: one segment leaves
46% of random pairs to compare, two leave 21%, four 4% and eight 0.1%.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tallyhouse.llm.rows import ROW_COLUMN, pack_row, empty_if_null, unpack_row
from tallyhouse.operators.joins import broadcast_if_small, join_aggregated
from tallyhouse.session import materialize

TILE_ROWS = 4096

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**16
_MAX_SEGMENTS = 10


def simhash_fingerprint(text: str | Column = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms one shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(empty_if_null(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's integer ``key``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the lowest
    key in the row's connected component. Texts with no words are linked like any others. Rows
    that share a key are all kept but count as one document, which merges the groups of all its
    texts. Rows with a null key cannot be identified and are excluded. Other columns are ignored,
    and empty input gives an empty result.
    """
    keyed_docs = docs.filter(F.col(key).isNotNull())
    fingerprints = keyed_docs.select(
        F.col(key).cast("long"), simhash_fingerprint(text, shingle_words)
    )
    groups = cluster_fingerprints(
        materialize(fingerprints.toDF("id", "fingerprint")), radius, tile_rows
    )
    return groups.withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest key in each group from ``find_near_duplicate_groups``.

    Ties on the key are broken by a content hash. Rows with a null key are kept, and the schema is
    unchanged. Texts are shuffled only if the set of keys to drop is too large to broadcast.
    """
    texts_df = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    groups = find_near_duplicate_groups(texts_df, shingle_words, radius, "id")
    duplicate_ids = materialize(
        groups.groupBy("id")
        .agg(
            (F.min("component_id") < F.col("id")).alias("is_copy"),
            F.count("*").alias("rows"),
        )
        .filter(F.col("is_copy") | (F.col("rows") > 1))
    )
    num_duplicates, num_tied = duplicate_ids.select(
        F.count("*"), F.count_if(~F.col("is_copy"))
    ).first()
    packed_df = pack_row(docs, id=F.col(key).cast("long"))
    deduped_df = packed_df.join(
        broadcast_if_small(duplicate_ids.select("id"), num_duplicates),
        "id",
        "left_anti",
    )
    if num_tied:
        tied_ids = broadcast_if_small(
            duplicate_ids.filter(~F.col("is_copy")).select("id"), num_tied
        )
        min_hash_row = F.min_by(
            ROW_COLUMN, F.xxhash64(F.col(ROW_COLUMN).cast("string"))
        ).alias(ROW_COLUMN)
        deduped_df = deduped_df.unionByName(
            packed_df.join(tied_ids, "id", "left_semi").groupBy("id").agg(min_hash_row)
        )
    return unpack_row(deduped_df)


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``id`` and ``fingerprint``, scanning it several times.

    Fingerprints are deduplicated first, so any number of exact duplicates takes one tile entry.
    """
    if radius < 0 or tile_rows < 1:
        raise ValueError(
            "The radius cannot be negative, and a tile has at least one row."
        )
    representatives = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("leader"))
    )
    duplicates = join_aggregated(fingerprints, representatives, ["fingerprint"]).filter(
        F.col("id") > F.col("leader")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        return contract_edges(
            edges for pair in pairs for edges in _find_close_pairs(*pair, radius)
        )

    edges_df = _build_tile_pairs(representatives, radius, tile_rows).mapInArrow(
        find_edges, EDGE_SCHEMA
    )
    roots = connected_components(edges_df.union(duplicates.select("id", "leader")))
    return fingerprints.join(roots, F.col("id") == F.col("node"), "left").select(
        "id", "fingerprint", F.coalesce("root", "id").alias("component_id")
    )


def _build_tile_pairs(
    representatives: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return each unordered pair of tiles whose popcounts are within ``radius``.

    A cell holds all fingerprints with the same popcounts and is split into as many tiles as needed.
    Tile keys are paired before their contents are joined, so a skewed cell spreads across tasks.
    """
    num_segments = _choose_segment_count(representatives.count(), tile_rows)
    bucketed_df = representatives.withColumn("cell", _segment_popcounts(num_segments))
    cells = materialize(
        bucketed_df.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    )
    tiles = materialize(
        bucketed_df.join(cells, "cell")
        .groupBy(
            "cell", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part")
        )
        .agg(F.collect_list(F.struct("fingerprint", "leader")).alias("tile"))
        .select(
            "cell", "part", F.struct("tile.fingerprint", "tile.leader").alias("tile")
        )
    )

    part_index = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    forward_offsets = [
        offset
        for offset in _offsets_within_radius(num_segments, radius)
        if offset >= (0,) * num_segments
    ]
    offsets_sql = ", ".join(
        f"array({', '.join(map(str, offset))})" for offset in forward_offsets
    )
    pairs = (
        cells.select("cell", part_index.alias("part"))
        .withColumn("step", F.explode(F.expr(f"array({offsets_sql})")))
        .withColumn(
            "other_cell",
            F.zip_with("cell", "step", lambda popcount, offset: popcount + offset),
        )
        .join(cells.withColumnRenamed("cell", "other_cell"), "other_cell")
        .select("cell", "part", "other_cell", part_index.alias("other_part"))
        .filter(
            (F.col("cell") != F.col("other_cell"))
            | (F.col("part") <= F.col("other_part"))
        )
    )
    other_tiles = tiles.toDF("other_cell", "other_part", "other_tile")
    return (
        pairs.join(tiles.hint("shuffle_hash"), ["cell", "part"])
        .join(other_tiles.hint("shuffle_hash"), ["other_cell", "other_part"])
        .select("tile", "other_tile")
    )


def _choose_segment_count(num_fingerprints: int, tile_rows: int) -> int:
    """Return the largest segment count at which a typical cell fills at least a quarter tile."""

    def estimate_cell_count(num_segments: int) -> float:
        return (math.pi * 64 / num_segments) ** (num_segments / 2)

    candidates = (
        n
        for n in range(1, _MAX_SEGMENTS + 1)
        if estimate_cell_count(n) * tile_rows <= 4 * num_fingerprints
    )
    return max(candidates, default=1)


def _segment_popcounts(num_segments: int) -> Column:
    """Split ``fingerprint`` evenly into ``num_segments`` segments and return their popcounts."""
    bit_ranges = pairwise(64 * n // num_segments for n in range(num_segments + 1))
    segments = (
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
        for low, high in bit_ranges
    )
    return F.array(*map(F.bit_count, segments))


def _offsets_within_radius(length: int, radius: int) -> list[tuple[int, ...]]:
    """Return all tuples of ``length`` integers with an L1 norm of at most ``radius``."""
    if not length:
        return [()]
    return [
        (first, *rest)
        for first in range(-radius, radius + 1)
        for rest in _offsets_within_radius(length - 1, radius - abs(first))
    ]


def _find_close_pairs(
    tile: pa.StructScalar, other_tile: pa.StructScalar, radius: int
) -> Iterator[np.ndarray]:
    """Yield id pairs within Hamming distance ``radius``, in batches sized to fit the CPU cache."""
    fingerprints, ids = (column.values.to_numpy() for column in tile.values())
    other_fingerprints, other_ids = (
        column.values.to_numpy() for column in other_tile.values()
    )
    batch_rows = max(1, _PAIR_BATCH_SIZE // len(other_fingerprints))
    for start in range(0, len(fingerprints), batch_rows):
        diff_bits = (
            fingerprints[start : start + batch_rows, None] ^ other_fingerprints
        ).view(np.uint64)
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        if len(matches):
            rows, columns = np.divmod(matches, len(other_fingerprints))
            yield np.column_stack([ids[start + rows], other_ids[columns]])


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
