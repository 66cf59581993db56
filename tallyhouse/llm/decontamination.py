"""Benchmark contamination detection using only built-in Spark expressions.

1. Each benchmark item gets two window sizes: one just under its length, and one just under the
   run of words that an edited copy must leave intact. The SimHash fingerprint of every such window
   is added to a Hamming index.
2. Windows of all those sizes slide over each full document. The stride is small enough that at
   least one window falls inside any copy of an item, and one inside any intact run.
3. The index returns every item window within the Hamming radius, giving candidate start offsets.
4. Each candidate is verified by comparing the item with the passage of the same length at that
   offset, using weighted Jaccard similarity of word shingles. Only this step confirms a match.

Text is tokenized into lowercase runs of letters and digits, so whitespace and punctuation do not
affect matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.llm.hamming import compute_window_fingerprints, join_within_radius
from tallyhouse.llm.rows import pack_row, empty_if_null, unpack_row
from tallyhouse.operators.joins import broadcast_if_small, join_aggregated
from tallyhouse.session import materialize

# Odd sizes avoid ties in the bitwise majority. Longer items use many windows of the largest size.
WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 15, 23, 31, 47)

_MAX_STRIDE = 4
_SHORT_WORD_BYTES = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output has ``key``, ``item_id``, and the best passage's ``similarity``, zero-based
    ``start_word`` and candidate Hamming ``distance``. Ties go to the earliest passage. A shingle
    that occurs in ``m`` of the ``n`` items has IDF weight ``ln(1 + n / m)``, with ``m = 1`` for
    unseen shingles, so wording shared by many items contributes little. An item shorter than
    ``shingle_words`` is treated as a single shingle.

    Texts that are null or have no words never match, nor do items consisting of a single word of
    up to three bytes. Keys and item IDs are passed through and may be null. Duplicate documents
    produce duplicate rows, while duplicate items are counted once. Other columns are ignored. The
    result is empty if either input is empty.
    """
    texts = docs.select(F.col(text).alias("text"))
    matches = _find_matches_by_digest(
        texts, benchmark, shingle_words, min_similarity, radius
    )
    doc_digests = docs.select(
        F.col(key).alias("key"), _text_digest(text).alias("digest")
    )
    return doc_digests.join(matches, "digest").select(
        F.col("key").alias(key), "item_id", "similarity", "start_word", "distance"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 7,
    text: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    texts = docs.select(F.col(text).alias("text"))
    matches = _find_matches_by_digest(
        texts, benchmark, shingle_words, min_similarity, radius
    )
    return unpack_row(
        pack_row(docs, digest=_text_digest(text)).join(matches, "digest", "left_anti")
    )


def _find_matches_by_digest(
    texts: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_similarity: float,
    radius: int,
) -> DataFrame:
    """Return verified matches keyed by text ``digest``, so duplicate texts are verified once."""
    if shingle_words < 1 or radius < 0 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Shingles need a word, the radius is from 0, the similarity up to 1."
        )
    tokenized = benchmark.select("item_id", _words("text").alias("words")).filter(
        _stable_hash_count() > 0
    )
    items = materialize(
        tokenized.distinct().withColumn("item", F.monotonically_increasing_id())
    )
    spans = F.array(
        _stable_hash_count(), _min_intact_hash_run(shingle_words, min_similarity)
    )
    passages = _extract_passages(texts, _find_candidates(texts, items, spans, radius))
    scored = _compute_similarities(passages, items, shingle_words)
    verified = scored.filter(F.col("similarity") >= min_similarity)

    match_info = F.struct("similarity", "start_word", "distance")
    best_match = F.max_by(
        match_info, F.struct("similarity", -F.col("start_word"))
    ).alias("best")
    matches = materialize(
        verified.groupBy("digest", "item")
        .agg(best_match)
        .join(items.select("item", "item_id"), "item")
        .select("digest", "item_id", "best.*")
    )
    return broadcast_if_small(matches, matches.count())


def _find_candidates(
    texts: DataFrame, items: DataFrame, spans: Column, radius: int
) -> DataFrame:
    """Look up candidate matches (``digest``, ``item``, ``start_word``) in the Hamming index.

    ``spans`` holds, for each item, the lengths of the hash runs that must be detected. Windows for
    the first span are matched within ``radius``. The other spans are known to be intact, so their
    windows only need an exact match.
    """
    max_span = F.lit(WINDOW_SIZES[-1] + _MAX_STRIDE)
    spans = F.transform(spans, lambda span: F.least(span, max_span))
    lengths = [
        row[0] for row in items.select(F.explode(spans)).distinct().collect()
    ] or [1]
    stride = max(1, min(_MAX_STRIDE, min(lengths) // 3))
    size_by_span = {
        n: max(size for size in WINDOW_SIZES if size + stride - 1 <= n) for n in lengths
    }
    sizes = sorted(set(size_by_span.values()))

    size_map = F.map_from_arrays(
        F.lit(list(size_by_span)), F.lit(list(size_by_span.values()))
    )
    hashed_items = items.select(
        "item",
        F.size("words").alias("length"),
        _stable_hash_count().alias("firm"),
        F.transform(spans, lambda span: size_map[span]).alias("own_sizes"),
        _word_hashes(),
    )
    targets = (
        materialize(compute_window_fingerprints(hashed_items, sizes, stride=1))
        .filter(F.array_contains("own_sizes", F.col("size")))
        .filter(F.col("start") + F.col("size") <= F.col("firm"))
    )

    tokenized = texts.select(
        _text_digest("text").alias("digest"), _words("text").alias("words")
    )
    hashed_texts = tokenized.select("digest", _word_hashes())
    windows = compute_window_fingerprints(hashed_texts, sizes, stride)
    is_full_span = F.col("size") == F.col("own_sizes")[0]
    hits = join_within_radius(
        windows, targets.filter(is_full_span), radius, targets.filter(~is_full_span)
    )
    hits = materialize(hits.select("digest", "start", "size", "target", "distance"))
    item_offsets = targets.withColumnsRenamed(
        {"fingerprint": "target", "start": "start_in_item"}
    )
    start_word = F.greatest(F.col("start") - F.col("start_in_item"), F.lit(0)).alias(
        "start_word"
    )
    return materialize(
        hits.join(item_offsets, ["size", "target"])
        .groupBy("digest", "item", "length", start_word)
        .agg(F.min("distance").alias("distance"))
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the passage ``words`` to each candidate, tokenizing each distinct text only once."""
    location = F.struct("item", "length", "start_word", "distance")
    locations = materialize(
        candidates.groupBy("digest").agg(F.collect_list(location).alias("places"))
    )
    candidate_texts = (
        texts.withColumn("digest", _text_digest("text"))
        .join(
            broadcast_if_small(locations.select("digest"), locations.count()),
            "digest",
            "left_semi",
        )
        .distinct()
    )
    return (
        candidate_texts.join(locations, "digest")
        .select("digest", _words("text").alias("words"), "places")
        .select("digest", "words", F.inline("places"))
        .withColumn("words", F.slice("words", F.col("start_word") + 1, F.col("length")))
    )


def _compute_similarities(
    passages: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each passage's weighted Jaccard ``similarity`` to its item over shingle multisets."""
    num_items = items.count()
    passage_keys = ("digest", "item", "start_word", "distance")

    def idf_weight(item_frequency: Column) -> Column:
        # Scale to integer millionths so that sums do not depend on aggregation order.
        return F.round(F.log1p(num_items / item_frequency) * 1e6).cast("long")

    item_shingles = _count_shingles(items, ["item"], shingle_words, "in_item")
    weights = materialize(
        item_shingles.groupBy("shingle").agg(idf_weight(F.count("*")).alias("weight"))
    )
    item_weights = (
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(F.sum(F.col("weight") * F.col("in_item")).alias("item_weight"))
    )
    passage_shingles = _count_shingles(
        passages, passage_keys, shingle_words, "in_passage"
    )
    shingle_weight = F.coalesce("weight", idf_weight(F.lit(1)))
    overlaps = (
        join_aggregated(
            passage_shingles.join(weights, "shingle", "left"),
            item_shingles,
            ["item", "shingle"],
            "left",
        )
        .groupBy(*passage_keys)
        .agg(
            F.sum(shingle_weight * F.col("in_passage")).alias("passage_weight"),
            F.sum(
                shingle_weight * F.least("in_passage", zero_if_null("in_item"))
            ).alias("shared"),
        )
    )
    union_weight = F.col("item_weight") + F.col("passage_weight") - F.col("shared")
    return join_aggregated(overlaps, item_weights, ["item"]).withColumn(
        "similarity", F.col("shared") / union_weight
    )


def _count_shingles(
    df: DataFrame, group_cols: list[str], shingle_words: int, count_col: str
) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    shingle = F.array_join(F.slice("words", F.col("first"), shingle_words), " ").alias(
        "shingle"
    )
    exploded = df.withColumn("first", F.explode(starts))
    return exploded.groupBy(*group_cols, shingle).agg(F.count("*").alias(count_col))


def _words(text: str) -> Column:
    return F.array_remove(
        F.split(F.lower(empty_if_null(text)), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def _word_hashes() -> Column:
    """Return one hash per element of ``words``.

    Short words are hashed together with the next word. Otherwise the most frequent words would
    give all windows similar fingerprints.
    """

    def hash_word(word: Column, index: Column) -> Column:
        return F.xxhash64(word, F.when(_is_short_word(word), F.get("words", index + 1)))

    return F.transform("words", hash_word).alias("hashes")


def _stable_hash_count() -> Column:
    """Return the number of an item's word hashes that do not depend on the text after it."""
    return F.size("words") - _is_short_word(F.try_element_at("words", F.lit(-1))).cast(
        "int"
    )


def _min_intact_hash_run(shingle_words: int, min_similarity: float) -> Column:
    """Return the length of the run of item hashes guaranteed to be intact in any matching passage.

    Shingles introduced by an edit have the maximum weight, so the fraction of item shingles lost
    must be below ``1 - min_similarity``. Each break in the item loses at least
    ``shingle_words - 1`` shingles, which bounds the number of runs the rest can be split into.
    """
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    max_lost = F.greatest(
        F.ceil(F.round(num_shingles * (1 - min_similarity), 9)) - 1, F.lit(0)
    )
    max_runs = F.floor(max_lost / max(shingle_words - 1, 1)) + 1
    run_words = F.ceil((num_shingles - max_lost) / max_runs) + shingle_words - 1
    # Exclude the last word of the run, since its hash may depend on the next word.
    return (
        F.when(max_lost > 0, F.greatest(run_words - 1, F.lit(1)))
        .otherwise(_stable_hash_count())
        .cast("int")
    )


def _is_short_word(word: Column) -> Column:
    return F.octet_length(word) <= _SHORT_WORD_BYTES


def _text_digest(text: str) -> Column:
    """Return a 128-bit hex digest of the text."""
    return F.concat(
        *(F.lpad(F.hex(F.xxhash64(F.lit(seed), text)), 16, "0") for seed in (1, 2))
    )
