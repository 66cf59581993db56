import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, seating
from tallyhouse.llm.language_model import (
    SEATED_PAIRS,
    WORD_STATS,
    SamplerConfig,
    fit_word_model,
)
from tallyhouse.llm.parcels import INTEGER, LIST, MessageType
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_texts_df,
    run_sql_file,
    write_corpus,
)
from tests.support import frame, load, records

SAMPLER = SamplerConfig(context_strength=1.0, sweeps=2, samples=2)


@cache
def seatings(customers: int, tables: int) -> float:
    """Return the total weight of all Pitman-Yor seatings (a generalized Stirling number)."""
    if not 0 < tables <= customers:
        return float(customers == tables)
    existing_table_weight = (customers - 1 - seating.DISCOUNT * tables) * seatings(
        customers - 1, tables
    )
    return existing_table_weight + seatings(customers - 1, tables - 1)


@pytest.mark.parametrize("strength", [0.3, 20.0])
def test_sampler_converges_to_exact_table_count_posterior(strength):
    customers = np.array([3, 9])
    base_probs = np.array([0.5, 0.2])
    num_chains = 100_000
    rng = np.random.default_rng(1)
    tables = np.ones((num_chains, 2), np.int64)
    for _ in range(15):
        rates = seating.sample_new_table_rates(rng, tables.sum(axis=1), strength)
        tables = seating.sample_table_counts(
            rng, customers, tables, rates[:, None] * base_probs
        )

    def posterior_weight(first, second):
        new_table_weight = math.prod(
            strength + seating.DISCOUNT * n for n in range(first + second)
        )
        return (
            new_table_weight
            * seatings(3, first)
            * seatings(9, second)
            * 0.5**first
            * 0.2**second
        )

    exact_weights = {
        (first, second): posterior_weight(first, second)
        for first in (1, 2, 3)
        for second in range(1, 10)
    }
    sample_counts = Counter(map(tuple, tables.tolist()))
    for state, weight in exact_weights.items():
        assert sample_counts[state] / num_chains == pytest.approx(
            weight / sum(exact_weights.values()), abs=0.005
        )


def test_mean_of_sampled_distributions_matches_predictive_distribution():
    rng = np.random.default_rng(2)
    customers = np.array([1, 7, 2])
    tables = np.array([1, 3, 2])
    rates = seating.sample_new_table_rates(rng, np.full(20_000, tables.sum()), 2.0) / 3
    masses = np.array(
        [seating.sample_dish_masses(rng, customers, tables, rate) for rate in rates]
    )
    expected = seating.predictive_probability(
        customers, tables, customers.sum(), tables.sum(), 2.0, 1 / 3
    )
    assert (masses / masses.sum(axis=1)[:, None]).mean(axis=0) == pytest.approx(
        expected, abs=0.005
    )


def test_pack_unpack_round_trips_variable_length_lists():
    message_type = MessageType("lists", {"n": INTEGER, "ids": LIST})
    lists = [[-(2**63), 7], [], [2**63 - 1], [0]]
    columns = {"n": np.arange(4), "ids": pa.array(lists, pa.large_list(pa.int64()))}
    packed = message_type.pack(np.array([5, 2, 5, 0]), columns)
    unpacked = message_type.unpack(packed)
    assert unpacked["ids"].to_pylist() == [lists[n] for n in unpacked["n"]]
    assert sorted(unpacked["n"]) == [0, 1, 2, 3]
    assert len(message_type.unpack(packed[:0], "ids")["ids"]) == 0


def get_bigrams(text):
    words = [
        word + b"\n" for word in [b"", *(text or "").encode().lower().split(), b""]
    ]
    return list(zip(words, words[1:]))


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(3)
    random_texts = [
        " ".join(rng.choices("abcdefgh", range(1, 9), k=12)) for _ in range(60)
    ]
    return [*random_texts, *random_texts[:5], *EDGE_CASE_TEXTS, "hot " * 3000]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_word_model(make_texts_df(spark, training_texts), sampler=SAMPLER, side=3)


@pytest.fixture(scope="module")
def chance(model, training_texts):
    """Return a reference function for P(word | context), built from the model's table counts."""
    packed = model.parcels.toArrow()
    seated_pairs = SEATED_PAIRS.unpack(packed)
    word_stats = WORD_STATS.unpack(packed)
    counts = Counter(pair for text in training_texts for pair in get_bigrams(text))
    tables = dict.fromkeys(counts, np.ones(SAMPLER.samples))
    tables.update(
        zip(
            zip(seated_pairs["context"].to_pylist(), seated_pairs["word"].to_pylist()),
            seated_pairs["tables"],
        )
    )
    root_tables = dict(zip(word_stats["word"].to_pylist(), word_stats["tables"]))
    assert all(
        1 <= min(tables[pair]) <= max(tables[pair]) <= counts[pair] for pair in counts
    )
    assert any(first != second for first, second in tables.values())

    @cache
    def mean_probability(context, word):
        root_count = sum(n for pair, n in tables.items() if pair[1] == word)
        base_mass = (1 + sum(root_tables.values()) / 2) / (len(root_tables) + 1)
        root_prob = (root_count - root_tables.get(word, 0) / 2 + base_mass) / (
            1 + sum(tables.values())
        )
        context_pairs = [pair for pair in counts if pair[0] == context]
        backoff_weight = 1 + sum(tables[pair] for pair in context_pairs) / 2
        discounted_count = counts[context, word] - tables.get((context, word), 0) / 2
        return np.mean(
            (discounted_count + backoff_weight * root_prob)
            / (1 + sum(counts[pair] for pair in context_pairs))
        )

    return mean_probability


def test_probabilities_sum_to_one_per_context(chance, training_texts):
    vocabulary = {word for text in training_texts for _, word in get_bigrams(text)} | {
        b"unknown\n"
    }
    for context in (b"\n", b"h\n", b"hot\n", b"unknown\n"):
        assert sum(chance(context, word) for word in vocabulary) == pytest.approx(1)


def test_scores_match_reference_log_probabilities(spark, model, chance, training_texts):
    texts = [*training_texts, "one hot a never seen h", "hot hot one"]
    rows = [
        (*row, "clash")
        for row in [*enumerate(texts), (-1, "a"), (-1, "b"), (None, "c")]
    ]
    expected = Counter()
    for doc_id, text, _ in rows[:-1]:
        expected[doc_id] += sum(math.log10(chance(*pair)) for pair in get_bigrams(text))
    scored = records(model.score(frame(spark, rows, f"{TEXT_SCHEMA}, score string")))
    assert max(model.lanes.values()) > 1
    assert {row["doc_id"]: row["score"] for row in scored} == pytest.approx(
        expected, abs=1e-5
    )


def test_model_is_independent_of_partitioning(
    spark, model, training_texts, many_partitions
):
    docs = make_texts_df(spark, training_texts[::-1]).repartition(3)
    assert fit_word_model(docs, sampler=SAMPLER, side=3).totals == model.totals


def test_perplexity_scores_match_sql_counts_and_beat_baseline_on_held_out_texts(
    spark, sample_dir, tmp_path
):
    texts = [row["text"] for row in load(sample_dir, "documents")] + EDGE_CASE_TEXTS
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = sorted(queries.perplexity_scores(spark, data_dir).collect())
    expected = sorted(run_sql_file("add_one_word_scores", data_dir))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
