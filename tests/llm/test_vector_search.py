import math

import numpy as np
import pyarrow as pa

from tallyhouse.llm import queries, vector_search
from tallyhouse.llm.vector_search import build_index
from tests.llm.support import run_sql_file, write_corpus
from tests.support import assert_rows, frame

VECTOR_SCHEMA = "key long, numbers array<long>, pivot string"


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in query_rows:
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), key) for key, vector in rows
        )
        for rank, (neg_score, key) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, key, -neg_score


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_sql_file("nearest_vectors", sample_dir),
    )


def test_search_is_exact_with_clusters_ties_and_mixed_dimensions(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (12, 5))
    vectors = (
        centroids[rng.integers(0, 12, 1600)] + rng.integers(-9, 9, (1600, 5))
    ).tolist()
    vectors += [vectors[0]] * 800 + [[], [0] * 5, [3], [2**30 + 1, 1], [2**30 + 1, 2]]
    rows = list(enumerate(vectors))
    query_rows = rows[::37] + rows[-5:] + [(-1, [1, -1, 1, -1, 1, 999])]
    index = build_index(
        frame(spark, rows + rows[:3], VECTOR_SCHEMA), "key", "numbers", shell_rows=300
    )
    result = index.search(
        frame(spark, query_rows * 2, VECTOR_SCHEMA), 7, "key", "numbers"
    )
    assert len(index.pivots) > 4
    assert_rows(result, brute_force_top_k(query_rows, rows + rows[:3], 7))


def test_bounds_prune_distant_pivots_and_annuli(monkeypatch):
    pivots = np.array([[100.0, 0], [0, 100], [-100, 0]])
    bounds = np.array([[0, 10, 100.0**2]] * 3)
    query = pa.record_batch({"query_id": [1], "vector": [[71, 70]], "floor": [7000]})
    probes = vector_search._build_probes(pivots, bounds, False, [query])
    assert [probe["pivot"][0].as_py() for probe in probes] == [1]

    angles = np.linspace(0, math.pi, 2560)
    vectors = np.rint(
        10_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    scored_batches = []
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda a, b, _: scored_batches.append(b) or a @ b.T,
    )
    probe = np.array([-1]), distances[[900]], np.array([0]), vectors[900]
    hits = vector_search._expand_annuli(
        3, False, *probe, np.arange(2560), distances, vectors.ravel()
    )
    assert hits["score"].to_pylist() == sorted(vectors @ vectors[900], reverse=True)[:3]
    assert len(scored_batches) == 1


def test_invalid_vectors_are_excluded(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [3e38, 1.0]]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (2, [])]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    result = queries.nearest_vectors(spark, write_corpus(tmp_path, embeddings=rows))
    assert_rows(result, [(0, 1, 1, 256 * 128 - 128), (0, 2, 2, 0)])
