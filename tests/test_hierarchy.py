"""Tests for subtree rollups over parent-pointer trees."""

import random
from unittest.mock import patch

from tallyhouse.operators import hierarchy
from tests.models import reference_subtree_rollup
from tests.support import assert_rows, frame


def assert_rollup_matches_reference(spark, parents):
    weights = {node: None if node % 7 == 0 else node for node in parents}
    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = frame(spark, rows, "id bigint, up bigint, pay bigint")
    assert_rows(
        hierarchy.subtree_rollup(nodes_df, "id", "up", "pay"),
        reference_subtree_rollup(parents, weights),
    )


def test_deep_chain_converges_in_logarithmic_iterations(spark):
    with patch.object(
        hierarchy, "_double_reach", wraps=hierarchy._double_reach
    ) as doubling_spy:
        assert_rollup_matches_reference(spark, {node: node - 1 for node in range(1000)})
    assert doubling_spy.call_count <= 11


def test_rollup_handles_cycles_of_varying_length_with_attached_subtrees(spark):
    rng = random.Random(5)
    unused_ids = rng.sample(range(1000), 400)
    parents = {}
    for length in (1, 2, 3, 4, 8, 33):
        cycle = [unused_ids.pop() for _ in range(length)]
        parents.update(zip(cycle, cycle[1:] + cycle[:1]))
    parents.update({unused_ids.pop(): None, unused_ids.pop(): -1})
    for node in unused_ids:
        parents[node] = rng.choice(list(parents)[-3:] + [rng.choice(list(parents))])
    assert_rollup_matches_reference(spark, parents)


def test_rollup_handles_single_long_cycle(spark):
    assert_rollup_matches_reference(
        spark, {node: (node + 1) % 20 for node in range(20)}
    )
