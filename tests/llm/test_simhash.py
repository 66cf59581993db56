import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import components, queries
from tallyhouse.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tallyhouse.llm.simhash import drop_near_duplicates, cluster_fingerprints
from tests.llm.support import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_words, write_corpus
from tests.support import assert_rows, frame


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[n : n + 3]), seed=42).intdigest() for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def reference_components(fingerprints, radius=3):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return label_connected_components(range(len(fingerprints)), edges)


def test_simhash_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(10):
        words = generate_words(rng, 400)
        for _ in range(8):
            words[rng.randrange(400)] = "EDIT"
            texts.append(" ".join(words))
    texts.append(" ".join(generate_words(rng, 70_000, vocabulary=2)))
    fingerprints = list(map(plain_fingerprint, texts))
    groups = reference_components(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints))
    result = queries.simhash_groups(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert_rows(
        result,
        [(n, f"{value:016x}", groups[n]) for n, value in enumerate(fingerprints)],
    )


@pytest.mark.parametrize("tile_rows, radius", [(64, 3), (4, 3), (24, 5)])
def test_clustering_preserves_edges_across_tiles(spark, tile_rows, radius):
    rng = random.Random(tile_rows)
    fingerprints = [0, 1, 2**64 - 1, 2**63 - 1]
    while len(fingerprints) < 1200:
        value = rng.choice(fingerprints) if rng.random() < 0.7 else rng.getrandbits(64)
        fingerprints.append(
            value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(spark, list(enumerate(signed)), "id long, fingerprint long")
    result = cluster_fingerprints(fingerprints_df, radius, tile_rows).drop(
        "fingerprint"
    )
    assert_rows(result, reference_components(fingerprints, radius).items())


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, many_partitions
):
    chain = random.Random(2).sample(range(-50, 150), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(node, 200) for node in range(201, 400)] + [
        (600, node) for node in range(500, 600)
    ]
    roots = label_connected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows(connected_components(frame(spark, edges * 2, EDGE_SCHEMA)), expected)


def test_batched_edge_contraction_preserves_components(monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 10)
    edges = np.random.default_rng(3).integers(0, 300, (200, 2))
    contracted = [
        edge.values()
        for batch in contract_edges(np.split(edges, 50))
        for edge in batch.to_pylist()
    ]
    assert label_connected_components(
        range(300), contracted
    ) == label_connected_components(range(300), edges.tolist())


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    expected_kept = [
        (1, "a b c d"),
        (3, None),
        (5, "other words here"),
        (None, "a b c d"),
    ]
    expected_dropped = [
        (2, "A  b C d"),
        (2, "unlike all others"),
        (4, ""),
        (5, "other words here"),
    ]
    rows = [(*row, "x", "y") for row in expected_kept + expected_dropped]
    docs = frame(spark, rows, f"{TEXT_SCHEMA}, id string, fingerprint string")
    assert_rows(drop_near_duplicates(docs), rows[: len(expected_kept)])
