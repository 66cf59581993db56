import math
import random
import re
from collections import Counter

import pytest

from tallyhouse.llm import hamming, queries
from tallyhouse.llm.decontamination import (
    WINDOW_SIZES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_words,
    make_texts_df,
)
from tests.support import assert_rows, frame, load, records

ITEM_SCHEMA = "item_id long, text string"


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def count_shingles(words):
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def best_similarity(words, item, items):
    """Return the maximum IDF-weighted Jaccard similarity between an item and any text window."""
    doc_freq = Counter(shingle for entry in items for shingle in count_shingles(entry))
    target = count_shingles(item)

    def weight(counts):
        return sum(
            n * math.log1p(len(items) / max(doc_freq[s], 1)) for s, n in counts.items()
        )

    windows = (count_shingles(words[n : n + len(item)]) for n in range(len(words)))
    return max(
        (weight(w & target) / weight(w | target) for w in windows if w & target),
        default=0,
    )


def test_window_fingerprints_match_bitwise_majority(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) for _ in range(70)]

    def simhash(start, size):
        votes = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        return to_signed_int64(
            sum(1 << bit for bit in range(64) if 2 * votes[bit] > size)
        )

    hashes_df = frame(
        spark, [([to_signed_int64(value) for value in hashes],)], "hashes array<long>"
    )
    expected = [
        (pos, size, simhash(pos, size))
        for pos in range(0, 70, 3)
        for size in WINDOW_SIZES
    ]
    assert_rows(
        hamming.compute_window_fingerprints(hashes_df, WINDOW_SIZES, stride=3), expected
    )


@pytest.mark.parametrize("radius, broadcast_rows", [(3, 0), (7, 10**6), (9, 10**6)])
def test_hamming_join_finds_all_pairs_within_radius(
    spark, monkeypatch, radius, broadcast_rows
):
    monkeypatch.setattr(hamming, "BROADCAST_INDEX_ROWS", broadcast_rows)
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(40)]
    bit_flips = (
        rng.sample(range(64), rng.randint(radius - 1, radius + 1)) for _ in range(600)
    )
    probes = [rng.choice(targets) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    schema = "size int, fingerprint long"
    matches = hamming.join_within_radius(
        frame(
            spark,
            [(size, to_signed_int64(value)) for value in probes for size in (5, 7)],
            schema,
        ),
        frame(spark, [(7, to_signed_int64(value)) for value in targets], schema),
        radius,
    )
    pairs = {
        (7, to_signed_int64(p), to_signed_int64(t), (p ^ t).bit_count())
        for p in probes
        for t in targets
    }
    assert_rows(matches.distinct(), [pair for pair in pairs if pair[3] <= radius])


def test_injected_item_detection_matches_brute_force(spark):
    rng = random.Random(2)
    shared_prefix = generate_words(rng, 20)
    items = [generate_words(rng, length) for length in (12, 14, 18, 33, 50, 150)]
    items += [shared_prefix + generate_words(rng, 8) for _ in range(2)]
    items.append("to be or not to be is it a new or an old one".split())
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(shared_prefix),
        " ".join(items[4][:25]),
        " ".join(sorted(items[3])),
    ]
    for item in items:
        texts += [" ".join(generate_words(rng, offset) + item) for offset in range(4)]
        texts += [
            " ".join([*generate_words(rng, offset), *item, "more"])
            for offset in range(4)
        ]
    texts.append(",\n".join(items[1] + ["and"] + items[2] + items[1]).upper())
    texts.append(" ".join(["so", *items[5][:70], "changed", *items[5][71:], "end"]))
    texts.append(" ".join([*items[4][:-1], "changed"]))

    rows = [*enumerate(texts), (None, texts[-1]), (len(texts) - 1, texts[-1])]
    benchmark = [(n, " ".join(item)) for n, item in enumerate(items)] * 2 + [
        (20, None),
        (21, "?!"),
    ]
    docs = frame(spark, rows, f"{TEXT_SCHEMA}, digest string, item_id long")
    matches = records(find_contamination(docs, frame(spark, benchmark, ITEM_SCHEMA)))
    reference_scores = [
        (doc_id, n, round(best_similarity(split_words(text), item, items), 5))
        for doc_id, text in rows
        for n, item in enumerate(items)
    ]
    assert_rows(
        [
            (row["doc_id"], row["item_id"], round(row["similarity"], 5))
            for row in matches
        ],
        [row for row in reference_scores if row[2] >= 0.8],
    )


def generate_edited_variants(rng, item):
    """Yield variants with one word substituted, inserted or deleted, or with one end truncated."""
    for pos in rng.sample(range(len(item)), 4):
        yield [*item[:pos], "changed", *item[pos + 1 :]]
        yield [*item[:pos], "added", *item[pos:]]
        yield [*item[:pos], *item[pos + 1 :]]
    for trim_length in (1, 2, len(item) // 10, len(item) // 8, len(item) // 4):
        yield from (item[trim_length:], item[:-trim_length])


def test_edited_item_detection_matches_brute_force(spark):
    rng = random.Random(4)
    shared_prefix = generate_words(rng, 12)
    items = [
        generate_words(rng, length) for length in (15, 18, 26, 34, 42, 50, 51, 58, 90)
    ]
    items += [shared_prefix + generate_words(rng, length) for length in (14, 22, 38)]
    cases = [
        (
            n,
            generate_words(rng, rng.randint(20, 30))
            + variant
            + generate_words(rng, 25),
        )
        for n, item in enumerate(items)
        for variant in generate_edited_variants(rng, item)
    ]
    expected = [
        (doc_id, n)
        for doc_id, (n, words) in enumerate(cases)
        if round(best_similarity(words, items[n], items), 9) >= 0.8
    ]
    docs = make_texts_df(spark, [" ".join(words) for _, words in cases])
    benchmark = frame(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    matches = find_contamination(docs, benchmark).select("doc_id", "item_id")
    assert len(cases) / 3 < len(expected) < len(cases)
    assert_rows(matches, expected)


def test_drops_only_contaminated_rows_with_short_items_and_long_texts(spark):
    filler = " ".join(generate_words(random.Random(3), 150_000))
    clean = [
        (1, text, "x") for text in [*EDGE_CASE_TEXTS, filler, "red green", "red green"]
    ]
    contaminated = [
        (1, f"{filler} Red, green; BLUE", "x"),
        (None, "red green blue", "x"),
    ]
    docs = frame(spark, clean + contaminated, f"{TEXT_SCHEMA}, digest string")
    assert_rows(
        drop_contaminated(docs, frame(spark, [(None, "red green blue")], ITEM_SCHEMA)),
        clean,
    )


def test_benchmark_leaks_matches_substring_search_on_sample_data(spark, sample_dir):
    def load_normalized(table_name, id_col):
        return [
            (row[id_col], f" {' '.join(split_words(row['text']))} ")
            for row in load(sample_dir, table_name)
        ]

    docs = load_normalized("documents", "doc_id")
    items = load_normalized("benchmark", "item_id")
    expected = [
        (doc_id, n) for doc_id, text in docs for n, item in items if item in text
    ]
    assert expected
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )
