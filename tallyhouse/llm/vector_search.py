"""Exact top-k inner product search over a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, and the sorted keys are
split into shells of bounded size. By the triangle inequality, a query at distance ``d`` from a
pivot is at least ``|d - r|`` away from a vector at distance ``r``, and

    query . vector = (|query|^2 + |vector|^2 - |query - vector|^2) / 2,

which gives an upper bound on every score in an annulus. A query first searches its nearest pivot's
shells to get a lower bound (``floor``) on its k-th best score, then searches only shells whose
upper bound meets that threshold. Each shell is scanned one annulus at a time, raising the threshold
and pruning annuli whose upper bound is below it.

Components are integers, so scores and ties are exact. Pruning is data-dependent: it saves most of
the work for clustered vectors, and little for uniformly random ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, iter_equal_runs
from tallyhouse.session import materialize

_KEYED_SCHEMA = "id long, vector array<long>, pivot int, distance double"
_SHELL_SCHEMA = (
    "pivot int, inner double, outer double, longest double, "
    "ids array<long>, distances array<double>, vectors array<long>"
)
_PROBE_SCHEMA = (
    "pivot int, nearest double, farthest double, query_ids array<long>, "
    "query_distances array<double>, floors array<long>, queries array<long>"
)
_HIT_SCHEMA = "query_id long, id long, score long"

_NO_MIN_SCORE = -(2**63) + 1
_MAX_SQUARED_NORM = 2.0**62
_ANNULUS_ROWS = 256
_QUERY_BATCH_SIZE = 512
_SAMPLES_PER_PIVOT = 16
_KMEANS_ITERATIONS = 5
# Bounds are widened by this fraction, which far exceeds any floating-point rounding error.
_RELATIVE_TOLERANCE = 1e-6


def quantize(vector: str | Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that is not a valid 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """A vector index of pivots, per-pivot bounds and ``shells`` materialized in shared storage.

    Each row of ``reach`` holds the minimum distance, maximum distance and maximum squared norm of
    the vectors assigned to one pivot.
    """

    pivots: np.ndarray
    reach: np.ndarray
    shells: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str,
        vector: str | Column,
        skip_own: bool = False,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring hits per query as ``query_id, rank, id, score``.

        Ties go to the lower id. ``skip_own`` excludes indexed rows with the same key as the query.
        Queries are validated as in ``build_index`` and deduplicated by key, keeping the smallest
        vector. They are shuffled in batches to the shells they need and are never broadcast.
        """
        if k < 1:
            raise ValueError("At least one neighbour must be asked for.")
        valid_df = (
            _filter_valid_vectors(queries, key, vector)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        query_df = materialize(
            valid_df.select(
                F.col("id").alias("query_id"), _pad_or_truncate(self.pivots.shape[1])
            )
        )
        nearest_pivot_hits = self._visit(
            query_df.withColumn("floor", F.lit(_NO_MIN_SCORE)), True, k, skip_own
        )
        initial_hits = materialize(_top_k_hits(nearest_pivot_hits, k))
        min_scores = initial_hits.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        bounded_df = query_df.join(min_scores, "query_id", "left")
        bounded_df = bounded_df.withColumn(
            "floor", F.coalesce("floor", F.lit(_NO_MIN_SCORE))
        )
        return _top_k_hits(
            initial_hits.drop("rank").unionByName(
                self._visit(bounded_df, False, k, skip_own)
            ),
            k,
        )

    def _visit(
        self, queries: DataFrame, at_home: bool, k: int, skip_own: bool
    ) -> DataFrame:
        """Return the top hits per shell. Joining on shell id spreads skewed pivots across tasks."""
        probes = queries.mapInArrow(
            partial(_build_probes, self.pivots, self.reach, at_home), _PROBE_SCHEMA
        )
        overlaps = (F.col("nearest") <= F.col("outer")) & (
            F.col("farthest") >= F.col("inner")
        )
        candidates = probes.join(
            self.shells.select("pivot", "shell", "inner", "outer"), "pivot"
        )
        shell_data = self.shells.select("shell", "ids", "distances", "vectors")
        joined_df = candidates.filter(overlaps).join(
            shell_data.hint("shuffle_hash"), "shell"
        )
        return joined_df.mapInArrow(partial(_search_shells, k, skip_own), _HIT_SCHEMA)


def build_index(
    df: DataFrame,
    key: str,
    vector: str | Column,
    max_pivots: int = 1024,
    shell_rows: int = 2048,
) -> PivotIndex:
    """Index each row's integer ``vector`` under its integer ``key``.

    Pivots are k-means centroids of a sample of 16 rows per pivot; they only affect performance.
    Shorter vectors are zero-padded, and duplicate rows are indexed separately. A row is excluded if
    its key, its vector or any component is null, or if its squared norm is 2^62 or more, as scores
    would then overflow. Other columns are ignored. Empty input gives an index that returns no hits.
    """
    valid_df = materialize(_filter_valid_vectors(df, key, vector))
    num_rows, max_dim = valid_df.select(F.count("*"), F.max(F.size("vector"))).first()
    dim = max(max_dim or 0, 1)
    padded_df = valid_df.select("id", _pad_or_truncate(dim))
    num_pivots = min(max_pivots, math.ceil(2 * num_rows / shell_rows))
    sample = (
        _sample_vectors(padded_df, num_rows, num_pivots * _SAMPLES_PER_PIVOT)
        if num_rows
        else np.zeros((1, dim))
    )
    pivots = _compute_centroids(sample, max(num_pivots, 1))

    shells = materialize(
        padded_df.mapInArrow(partial(_assign_pivots, pivots), _KEYED_SCHEMA)
        .repartitionByRange("pivot", "distance", "id")
        .sortWithinPartitions("pivot", "distance", "id")
        .mapInArrow(partial(_split_into_shells, shell_rows), _SHELL_SCHEMA)
        .withColumn("shell", F.monotonically_increasing_id())
    )
    pivot_bounds = np.tile([np.inf, -np.inf, 0.0], (len(pivots), 1))
    bounds_df = shells.groupBy("pivot").agg(
        F.min("inner"), F.max("outer"), F.max("longest")
    )
    for pivot, *bounds in bounds_df.collect():
        pivot_bounds[pivot] = bounds
    return PivotIndex(pivots, pivot_bounds, shells)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str | Column) -> DataFrame:
    vectors_df = df.select(F.col(key).cast("long"), vector).toDF("id", "vector")
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & (sq_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.withColumn("vector", F.col("vector").cast("array<long>"))


def _pad_or_truncate(dim: int) -> Column:
    """Zero-pad or truncate ``vector`` to ``dim``, beyond which all indexed vectors are zero."""
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), dim))
    return F.slice(padded, 1, dim).alias("vector")


def _sample_vectors(rows: DataFrame, count: int, size: int) -> np.ndarray:
    """Sample the ``size`` vectors with the lowest hashes, prefiltering so few rows are sorted."""
    hash_bucket = F.pmod(F.xxhash64("id", "vector"), F.lit(count))
    sampled_rows = rows.filter(hash_bucket < 2 * size).orderBy(hash_bucket, "id").limit(
        size
    ).collect() or rows.take(1)
    return np.array([row.vector for row in sampled_rows], np.float64)


def _compute_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    centroids = sample[:count]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _assign_pivots(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            chunk = batch.slice(start, _QUERY_BATCH_SIZE)
            distances = _pairwise_distances(_to_matrix(chunk["vector"]), pivots)
            chunk = chunk.append_column(
                "pivot", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield chunk.append_column("distance", pa.array(distances.min(axis=1)))


def _split_into_shells(
    shell_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in iter_equal_runs(batch["pivot"].to_numpy()):
            for start in range(run.start, run.stop, shell_rows):
                shell = batch[start : min(start + shell_rows, run.stop)]
                vectors = _to_matrix(shell["vector"])
                distances = shell["distance"].to_numpy()
                yield pa.record_batch(
                    {
                        "pivot": shell["pivot"][:1],
                        "inner": distances[:1],
                        "outer": distances[-1:],
                        "longest": [_squared_norms(vectors).max()],
                        "ids": to_list_array([shell["id"].to_numpy()]),
                        "distances": to_list_array([distances]),
                        "vectors": to_list_array([vectors.ravel()]),
                    }
                )


def _build_probes(
    pivots: np.ndarray,
    reach: np.ndarray,
    at_home: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the queries that must probe each pivot, with the distance range to scan."""
    for batch in batches:
        queries = _to_matrix(batch["vector"])
        min_scores = batch["floor"].to_numpy()
        distances = _pairwise_distances(queries, pivots)
        sq_norms = _squared_norms(queries)
        nearest_pivot = distances.argmin(axis=1)
        for pivot, (inner, outer, max_sq_norm) in enumerate(reach):
            distance = distances[:, pivot]
            sq_radius = (
                sq_norms
                + max_sq_norm
                - 2.0 * min_scores
                + _rounding_tolerance(sq_norms, max_sq_norm, distance)
            )
            radius = np.sqrt(sq_radius.clip(min=0))
            min_distance = distance - radius
            max_distance = distance + radius
            in_range = (
                (sq_radius >= 0) & (min_distance <= outer) & (max_distance >= inner)
            )
            candidates = np.flatnonzero(
                in_range & ((nearest_pivot == pivot) == at_home)
            )
            candidates = candidates[np.argsort(distance[candidates])]
            for start in range(0, len(candidates), _QUERY_BATCH_SIZE):
                block = candidates[start : start + _QUERY_BATCH_SIZE]
                yield pa.record_batch(
                    {
                        "pivot": pa.array([pivot], pa.int32()),
                        "nearest": [min_distance[block].min()],
                        "farthest": [max_distance[block].max()],
                        "query_ids": to_list_array(
                            [batch["query_id"].to_numpy()[block]]
                        ),
                        "query_distances": to_list_array([distance[block]]),
                        "floors": to_list_array([min_scores[block]]),
                        "queries": to_list_array([queries[block].ravel()]),
                    }
                )


def _search_shells(
    k: int, skip_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    array_cols = (
        "query_ids",
        "query_distances",
        "floors",
        "queries",
        "ids",
        "distances",
        "vectors",
    )
    for batch in batches:
        for row in range(len(batch)):
            yield _expand_annuli(
                k,
                skip_own,
                *(batch[name][row].values.to_numpy() for name in array_cols),
            )


def _expand_annuli(
    k: int,
    skip_own: bool,
    query_ids: np.ndarray,
    query_distances: np.ndarray,
    floors: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    distances: np.ndarray,
    vectors: np.ndarray,
) -> pa.RecordBatch:
    """Search one shell for a batch of queries, starting at their median distance to the pivot."""
    queries = queries.reshape(len(query_ids), -1)
    vectors = vectors.reshape(len(ids), -1)
    sq_norms = _squared_norms(queries)
    floors = floors.copy()
    median_distance = np.median(query_distances)
    annuli = [
        slice(start, start + _ANNULUS_ROWS)
        for start in range(0, len(ids), _ANNULUS_ROWS)
    ]
    top_hits = np.zeros((3, 0), np.int64)
    for annulus in sorted(
        annuli, key=lambda rows: abs(distances[rows].mean() - median_distance)
    ):
        inner, outer = distances[annulus][[0, -1]]
        gap = np.maximum(inner - query_distances, query_distances - outer).clip(min=0)
        max_sq_norm = _squared_norms(vectors[annulus]).max()
        upper_bounds = (
            sq_norms
            + max_sq_norm
            - gap**2
            + _rounding_tolerance(sq_norms, max_sq_norm, query_distances)
        ) / 2
        active = np.flatnonzero(upper_bounds >= floors)
        if not len(active):
            continue
        scores = _inner_products(
            queries[active], vectors[annulus], sq_norms.max() * max_sq_norm
        )
        is_hit = scores >= floors[active, None]
        if skip_own:
            is_hit &= query_ids[active, None] != ids[annulus]
        rows, columns = np.nonzero(is_hit)
        top_hits = np.hstack(
            [top_hits, [active[rows], ids[annulus][columns], scores[rows, columns]]]
        )
        top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
        ranks = (
            np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0]) + 1
        )
        floors[top_hits[0, ranks == k]] = top_hits[2, ranks == k]
        top_hits = top_hits[:, ranks <= k]
    return pa.record_batch(
        {"query_id": query_ids[top_hits[0]], "id": top_hits[1], "score": top_hits[2]}
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, sq_score_bound: float
) -> np.ndarray:
    """Compute exact inner products, using much faster float64 math when no sum can reach 2^53."""
    if sq_score_bound < 2.0**104:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    return queries @ vectors.T


def _rounding_tolerance(
    sq_norms: np.ndarray, longest: float, distances: np.ndarray
) -> np.ndarray:
    return _RELATIVE_TOLERANCE * (sq_norms + longest + distances**2 + 1)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    products = vectors @ pivots.T
    sq_distances = (
        _squared_norms(vectors)[:, None] - 2 * products + _squared_norms(pivots)
    )
    return np.sqrt(sq_distances.clip(min=0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
