import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import mix_sources, weight_by_name, compute_sampling_rates
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_rows, to_multiset, frame, records


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        unit_budget = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if unit_budget * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: unit_budget * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sampled_sizes_approximate_capped_and_redistributed_targets(spark, tmp_path):
    counts = {"hot": 6000, "Zed": 2, "": 300, "é": 900, "￿": 450, "🙂": 800, None: 700}
    texts = [
        (source, "word " * (n % 7 + 1))
        for source in counts
        for n in range(counts[source])
    ]
    texts += [("hot", text) for text in EDGE_CASE_TEXTS] + [("wordless", None)]
    rows = [(n, text, "en", source) for n, (source, text) in enumerate(texts)]
    result = records(queries.source_mix(spark, write_corpus(tmp_path, documents=rows)))

    sizes, sampled_sizes = Counter(), Counter()
    for source, text in texts:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes)
    assert len(result) == len(rows)
    for row in result:
        source, text = texts[row["doc_id"]]
        rate = targets[source] / max(sizes[source], 1)
        assert (row["size"], row["source_size"]) == (
            len((text or "").encode().split()),
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["copies"] in (math.floor(rate), math.ceil(rate))
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.08)


def test_excess_budget_samples_all_weighted_sources_at_max_rate(spark):
    sizes = frame(spark, [("a", 10), ("b", 1000), ("c", 5)], "source string, size long")
    rates = compute_sampling_rates(
        sizes, weight_by_name({"a": 1, "b": 1}), budget=10, max_rate=2
    )
    assert_rows(
        rates, [("a", 10, 20.0, 2.0), ("b", 1000, 2000.0, 2.0), ("c", 5, 0.0, 0.0)]
    )


def test_sampling_is_independent_of_partitioning(spark):
    rows = [(n or None, "ab"[n % 4 > 0], n % 3 or None, "x", "y") for n in range(400)]
    docs = frame(
        spark, rows, "doc_id long, source string, tokens int, copies string, key string"
    )

    def run_mix(df, seed=0):
        return to_multiset(
            mix_sources(
                df, weight_by_name({"a": 5, "b": 3}), F.col("tokens"), seed=seed
            )
        )

    row_counts = run_mix(docs)
    assert row_counts == run_mix(docs.repartition(5)) != run_mix(docs, seed=1)
    assert {(row[1], row_counts[row]) for row in rows} == {
        ("a", 2),
        ("a", 3),
        ("b", 0),
        ("b", 1),
    }
