import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, TEXT_SCHEMA, write_corpus
from tests.support import assert_rows, frame


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 255, 1025, 70_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)
    positions = permutation.position_of(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.number_at(positions), indices)


def test_permutation_supports_random_access_on_large_domain():
    permutation = FeistelPermutation(2**62 + 5)
    indices = np.array([0, 10**15, 2**62 + 4])
    assert np.array_equal(
        permutation.number_at(permutation.position_of(indices)), indices
    )
    with pytest.raises(ValueError):
        permutation.position_of(np.array([-1]))


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).position_of(indices) for seed in (1, 2)
    )
    for other in (indices, second, np.roll(first, 1)):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.03


def test_shuffled_shards_assigns_rows_by_permuted_row_number(
    spark, tmp_path, many_partitions
):
    texts = [*EDGE_CASE_TEXTS * 10, "long " * 300_000]
    rows = [(3 * n - 50, text) for n, text in enumerate(texts)]
    result = queries.shuffled_shards(
        spark, write_corpus(tmp_path, documents=rows[::-1])
    )
    positions = FeistelPermutation(len(rows)).position_of(np.arange(len(rows))).tolist()
    contents = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(content) + 16,
            zlib.crc32(content),
            "rows",
            pos % 40,
            pos // 40,
            None,
        )
        for (doc_id, _), content, pos in zip(rows, contents, positions)
    ]
    assert_rows(result, expected)


def test_duplicate_and_null_keys_get_slots_independent_of_partitioning(
    spark, tmp_path, many_partitions
):
    rows = [(n % 9 or None, f"t{n % 4}", "a", "b", "old") for n in range(100)]
    docs = frame(
        spark, rows, f"{TEXT_SCHEMA}, position string, `a.row` string, shard string"
    )
    sharded = assign_shards(docs, 7)
    assert sharded.columns == ["doc_id", "text", "position", "a.row", "shard", "slot"]
    assert_rows(sharded, assign_shards(docs.repartition(5), 7))
    assert_rows(sharded.drop("shard", "slot"), [row[:4] for row in rows])

    write_shards(sharded, str(tmp_path / "out"))
    for shard, size in Counter(n % 7 for n in range(100)).items():
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))
