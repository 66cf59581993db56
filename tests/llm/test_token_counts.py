import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm import token_counts as tokens
from tallyhouse.llm.prefix_tables import PrefixTokenCounter
from tests.llm.support import EDGE_CASE_TEXTS, make_texts_df, write_corpus
from tests.support import assert_rows, load, get_physical_plan, records


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokens.default_model_path())


@pytest.fixture(scope="module")
def counter(library):
    return PrefixTokenCounter(library.serialized_model_proto())


def count_prefix_tokens(library, text):
    return [len(library.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=400, deadline=None, database=None)
@given(st.text(max_size=40) | st.text(" \n▁=-.*aeinrst0é漢🙂", max_size=90))
def test_prefix_counts_match_sentencepiece(library, counter, text):
    assert counter.tables([text])[0].tolist() == count_prefix_tokens(library, text)


def test_prefix_counts_for_long_texts_without_word_boundaries(library, counter):
    texts = ["=" * 300, "", " " * 400 + "a", "ion" * 200, "entertainment" * 30 + "꧁"]
    tables = [table.tolist() for table in counter.tables(texts)]
    assert tables == [count_prefix_tokens(library, text) for text in texts]


def test_counts_match_sentencepiece_for_concatenated_vocabulary_pieces(
    library, counter
):
    pieces = library.id_to_piece(list(range(len(library))))
    for start in range(0, len(pieces), 50):
        text = "".join(pieces[start : start + 50])
        assert counter.tables([text])[0][-1] == len(library.encode(text))


def test_counts_and_truncates_from_stored_prefix_table_without_python_udf(
    spark, library, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "Internationalization is understandably complicated.",
    ] * 2
    docs = make_texts_df(spark, texts).withColumn("prefix_tokens", F.lit("clash"))
    tokens.with_prefix_tokens(
        docs, f"file://{tokens.default_model_path()}"
    ).write.parquet(str(tmp_path / "t"))
    result = spark.read.parquet(str(tmp_path / "t")).select(
        "text",
        tokens.prefix_token_count(12).alias("in_twelve"),
        F.array(*(tokens.truncate_to_budget(budget) for budget in range(6))).alias(
            "cuts"
        ),
    )
    assert "Python" not in get_physical_plan(result)
    rows = records(result)
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"]
        counts = count_prefix_tokens(library, text or "")
        end_offsets = [
            max(end for end, n in enumerate(counts) if n <= budget)
            for budget in range(6)
        ]
        assert row["in_twelve"] == counts[:13][-1]
        assert row["cuts"] == [text and text[:end] for end in end_offsets]


def test_token_counts_query_matches_sentencepiece(spark, library, sample_dir, tmp_path):
    texts = [row["text"] for row in load(sample_dir, "documents")]
    texts += [*EDGE_CASE_TEXTS, "long text " * 200_000, "unbroken" * 20_000]
    result = queries.token_counts(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    counts = map(len, library.encode([text or "" for text in texts]))
    assert_rows(
        result.drop("chars_within_limit"),
        [
            (n, len((texts[n] or "").encode()), count, count > 4096)
            for n, count in enumerate(counts)
        ],
    )
