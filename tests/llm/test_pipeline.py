from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.session import materialize
from tests.llm.support import write_corpus
from tests.support import load

QUERIES = [
    queries.token_counts,
    queries.perplexity_scores,
    queries.shuffled_shards,
    queries.simhash_groups,
    queries.nearest_vectors,
    queries.formatted_conversations,
    queries.predicted_languages,
    queries.archived_pages,
    queries.benchmark_leaks,
    queries.source_mix,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    sample_rows = [tuple(row.values()) for row in load(sample_dir, "documents")]
    items = [tuple(row.values()) for row in load(sample_dir, "benchmark")]
    extra_rows = [
        (5001, None, "en", "src0"),
        (5002, "1234 5678", None, None),
        (5003, sample_rows[0][1].replace(" ", "  "), "en", None),
        (5004, f"{sample_rows[1][1]} {items[0][1]}", None, "src1"),
        (5005, "A.", "en", "src1"),
        (5006, "Avec.", "fr", "src1"),
        (5007, "ο καιρός είναι καλός και τα παιδιά παίζουν στον κήπο", None, "src1"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=sample_rows + extra_rows, benchmark=items
    )
    docs, ids_by_stage = read_corpus_table(spark, data_dir, "documents"), {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        docs = materialize(
            apply_stage(spark, docs.selectExpr("*", "1 AS row", "2 AS slot"), data_dir)
        )
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    lang_filtered, deduped, decontaminated, mixed, sharded = ids_by_stage.values()
    text_by_id = {row[0]: row[1] for row in sample_rows + extra_rows}
    assert set(text_by_id) - set(lang_filtered) == {5001, 5002, 5007}
    assert (
        5003 not in deduped and len({text_by_id[n] for n in deduped}) == deduped.total()
    )
    assert set(deduped - decontaminated) == {
        n for n in deduped if any(t in text_by_id[n] for _, t in items)
    }
    assert 5004 in deduped - decontaminated
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 3
    assert sharded == mixed
    positions = docs.selectExpr(f"slot * {queries.NUM_SHARDS} + shard").collect()
    assert sorted(row[0] for row in positions) == list(range(mixed.total()))
