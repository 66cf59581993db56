from collections import Counter

import numpy as np
import pytest
import regex

from tallyhouse.llm import language_id, queries
from tallyhouse.llm.language_id import (
    ProfileConfig,
    filter_by_language_score,
    fit_language_model,
    with_language,
)
from tests.llm.support import EDGE_CASE_TEXTS, TEXT_SCHEMA
from tests.support import assert_rows, frame, load, records

LABELLED_TEXTS = [
    (1, "the weather is fine and the children are playing in the garden", "en"),
    (2, "das wetter ist schön und die kinder spielen im garten", "de"),
    (3, "погода хорошая и дети играют в саду", "ru"),
    (4, "погода хорошая и дети играют в саду", "ru-twin"),
    (5, None, "mute"),
    (6, "text without a label", None),
]


def reference_profile(config, text):
    padding = " " * (config.gram_letters - 1)
    words = regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
    padded = padding + " ".join(words) + padding
    profile = np.zeros(config.dimensions)
    for ngram, count in Counter(
        zip(*(padded[n:] for n in range(config.gram_letters)))
    ).items():
        if set(ngram) != {" "}:
            letter_vectors = config._letter_vectors(
                np.array([ord(letter) for letter in ngram])
            )
            rotated = [
                np.roll(vector, position)
                for position, vector in enumerate(letter_vectors)
            ]
            profile += count.bit_length() * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("letters", [1, 3, 5])
def test_ngram_profiles_match_reference(letters):
    config = ProfileConfig(dimensions=64, gram_letters=letters)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["again and " * 500]
    assert np.array_equal(
        config.profiles(texts), [reference_profile(config, text) for text in texts]
    )
    assert not config.profiles(["", "1"]).any()


def test_combining_marks_are_ignored_without_preceding_letter():
    config = ProfileConfig(dimensions=64)
    texts = ["\u0301a", "किताबें", "कुतुब", "cafe\u0301 1\u0301"]
    assert np.array_equal(
        config.profiles(texts), [reference_profile(config, text) for text in texts]
    )
    assert not config.profiles(["a", "\u0301", "❤\ufe0f"])[1:].any()


def test_batched_counting_of_large_alphabet_matches_reference(monkeypatch):
    config = ProfileConfig(dimensions=64)
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x4E40, 700))) * 2 for _ in range(3)]
    expected = np.array([reference_profile(config, text) for text in texts])
    groups = np.array([[True, False, True], [False, True, False]])
    monkeypatch.setattr(language_id, "_COUNTS_AT_ONCE", 2000)
    assert np.array_equal(config.profiles(texts), expected)
    assert np.array_equal(config.profiles(texts, groups), groups @ expected)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    rows = [
        (1, "some words", None),
        (None, "сад", None),
        (3, "12 + 30", None),
        (4, None, None),
    ]
    docs = frame(spark, rows, f"{TEXT_SCHEMA}, lang string")
    assert_rows(filter_by_language_score(docs, fit_language_model(docs), 0.1), rows[:2])


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in load(sample_dir, "documents")}
    rows = records(queries.predicted_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert len(is_correct) > len(rows) / 4 and np.mean(is_correct) > 0.98


def test_handles_edge_case_rows(spark):
    labelled_df = frame(spark, LABELLED_TEXTS, f"{TEXT_SCHEMA}, lang string")
    model = fit_language_model(labelled_df)
    assert model.languages == ("de", "en", "ru", "ru-twin")
    assert np.array_equal(
        fit_language_model(labelled_df.repartition(4)).vectors, model.vectors
    )

    known = [
        ("THE CHILDREN", "en"),
        ("дети в саду", "ru"),
        ("die kinder " * 200_000, "de"),
    ] * 2
    unknown = [(None, "und"), ("", "und"), ("12 + 30 = 42", "und")]
    rows = [(text, "clash", "kept") for text, _ in known + unknown]
    docs = frame(spark, rows, "text string, score string, found string")
    assert_rows(with_language(docs, model).select("text", "lang_pred"), known + unknown)
    unseen_lang_df = frame(
        spark, [("ελληνικά γράμματα",)], "text string, score string, found string"
    )
    assert_rows(
        filter_by_language_score(docs.union(unseen_lang_df), model, 0.1),
        rows[: len(known)],
    )
