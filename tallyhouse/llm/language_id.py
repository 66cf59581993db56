"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a high-dimensional random vector of +1/-1 values. An n-gram is encoded by
binding its letters: each vector is rotated by its position, then they are multiplied element-wise.
A text's profile is the sum (bundle) of its n-gram vectors, and a language's prototype is the sum
of its texts' profiles. The predicted language is the one whose prototype has the highest cosine
similarity to the text's profile.

Letter vectors are derived by hashing the code point, so no vocabulary needs to be fitted. All sums
are integers, so the model does not depend on how the corpus is partitioned.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_text_chunks
from tallyhouse.llm.rows import pack_row, empty_if_null, unpack_row

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_SPACE_CODE_POINT = ord(" ")
_CHUNK_BYTES = 2**19
_CHUNK_TEXTS = 256
_NGRAM_BATCH_SIZE = 512
_COUNTS_AT_ONCE = 2**22


@dataclass(frozen=True)
class ProfileConfig:
    """Text encoding parameters: vector dimensionality, n-gram length and random seed."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 8 or self.dimensions % 8 or self.gram_letters < 1:
            raise ValueError(
                "Dimensions are a multiple of 8, and an n-gram has a letter or more."
            )

    def profiles(
        self, texts: list[str], group_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one profile per text, or per-group sums given a (groups, texts) ``group_mask``.

        Text is lowercased, combining marks on a letter (accents, vowel signs) count as letters,
        and each run of other characters collapses to one space. Each n-gram is weighted by the
        bit length of its count, so a repeated word cannot dominate the profile.
        """
        code_points, text_ids = _extract_code_points(
            texts, padding=self.gram_letters - 1
        )
        letter_ids, alphabet = _factorize(code_points)
        ngram_ids, starts = self._grams(
            letter_ids, code_points != _SPACE_CODE_POINT, len(alphabet)
        )
        ngram_offsets = np.zeros(ngram_ids.max(initial=-1) + 1, np.int64)
        ngram_offsets[ngram_ids] = starts

        letter_vectors = self._letter_vectors(alphabet)
        rotated = [
            np.roll(letter_vectors, position, axis=1)
            for position in range(self.gram_letters)
        ]
        sums = np.zeros(
            (len(texts if group_mask is None else group_mask), self.dimensions),
            np.float32,
        )
        for id_slice, weights in _iter_ngram_weights(
            text_ids[starts], ngram_ids, len(texts)
        ):
            ngram_vectors = rotated[0][letter_ids[ngram_offsets[id_slice]]]
            for position in range(1, self.gram_letters):
                ngram_vectors *= rotated[position][
                    letter_ids[ngram_offsets[id_slice] + position]
                ]
            if group_mask is not None:
                weights = group_mask.astype(np.float32) @ weights
            sums += weights @ ngram_vectors.astype(np.float32)
        return sums.astype(np.float64)

    def _grams(
        self, letter_ids: np.ndarray, is_letter: np.ndarray, alphabet_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and start offsets of n-grams with a letter. Equal n-grams share an ID."""
        num_ngrams = max(len(letter_ids) - self.gram_letters + 1, 0)
        codes = np.zeros(num_ngrams, np.int64)
        has_letter = np.zeros(num_ngrams, bool)
        for position in range(self.gram_letters):
            # Three code points fit in an int64; beyond that, factorize first to avoid overflow.
            if position >= 3:
                codes = _factorize(codes)[0].astype(np.int64)
            codes = codes * alphabet_size + letter_ids[position : position + num_ngrams]
            has_letter |= is_letter[position : position + num_ngrams]
        starts = np.flatnonzero(has_letter)
        return _factorize(codes[starts])[0], starts

    def _letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        hash_bytes = b"".join(
            hashlib.shake_128(b"%d %d" % (self.seed, letter)).digest(
                self.dimensions // 8
            )
            for letter in alphabet.tolist()
        )
        bits = np.unpackbits(np.frombuffer(hash_bytes, np.uint8)).view(np.int8)
        return (2 * bits - 1).reshape(-1, self.dimensions)


@dataclass(frozen=True)
class LanguagePrototypes:
    """A fitted model with one row of ``vectors`` for each of the sorted ``languages``."""

    space: ProfileConfig
    languages: tuple[str, ...]
    vectors: np.ndarray

    def identify(self, text: str | Column = "text") -> Column:
        """Return a struct of the nearest language (``lang_pred``) and its cosine ``score``.

        Ties go to the first language in sorted order, and negative scores are clipped to 0. Returns
        ``und`` and 0 if the text is null or has no letters, or if the model is empty.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        config = self.space
        languages = np.array(self.languages)
        unit_prototypes = _l2_normalize(self.vectors)

        @F.arrow_udf("lang_pred string, score double")
        def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in _iter_chunks(texts):
                    profiles = config.profiles(texts[chunk].to_pylist())
                    similarities = (_l2_normalize(profiles) @ unit_prototypes.T).round(
                        9
                    )
                    nearest = languages[similarities.argmax(axis=1)]
                    predictions = np.where(profiles.any(axis=1), nearest, UNDETERMINED)
                    yield pa.StructArray.from_arrays(
                        [predictions, similarities.max(axis=1).clip(0, 1)],
                        ["lang_pred", "score"],
                    )

        return nearest_language(empty_if_null(text))


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    config: ProfileConfig = ProfileConfig(),
) -> LanguagePrototypes:
    """Fit one prototype per label by summing the profiles of its texts.

    Rows with a null label or no letters are ignored, and duplicate rows count each time. Profiles
    are pre-aggregated within each partition, so a dominant language does not cause skew. To bound
    the model size, more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """

    def sum_profiles_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(config.dimensions, np.int64))
        for batch in batches:
            for chunk in _iter_chunks(batch["text"]):
                labels = batch["label"][chunk].dictionary_encode()
                group_mask = (
                    np.arange(len(labels.dictionary))[:, None]
                    == labels.indices.to_numpy()
                )
                vectors = config.profiles(batch["text"][chunk].to_pylist(), group_mask)
                for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                    sums[language] += vector.astype(np.int64)
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"label": [language], "vector": [vector]})

    labelled = (
        docs.select(F.col(label).cast("string"), F.col(text))
        .toDF("label", "text")
        .dropna()
    )
    ordered_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    prototypes = (
        labelled.mapInArrow(sum_profiles_by_label, "label string, vector array<long>")
        .select("label", F.posexplode("vector"))
        .groupBy("label", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("label")
        .agg(ordered_totals.alias("vector"))
        .orderBy("label")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has over {MAX_LANGUAGES} values, so it names no languages."
        )
    vectors = np.array([row.vector for row in prototypes], np.float64).reshape(
        -1, config.dimensions
    )
    return LanguagePrototypes(config, tuple(row.label for row in prototypes), vectors)


def with_language(
    docs: DataFrame, model: LanguagePrototypes, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names."""
    return unpack_row(
        pack_row(docs, found=model.identify(text)).select("*", "found.*"),
        "lang_pred",
        "score",
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguagePrototypes,
    min_score: float,
    full_length: int = 1,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` in a known language.

    Very short texts score low in every language, so the threshold is scaled down proportionally
    for texts shorter than ``full_length`` characters. An empty model cannot score texts, so in
    that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    threshold = min_score * F.least(F.length(text) / full_length, F.lit(1.0))
    scored = pack_row(docs, found=model.identify(text), floor=threshold)
    is_confident = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= F.col("floor")
    )
    return unpack_row(scored.filter(is_confident))


def _iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` limited by bytes and rows to keep the n-gram count matrix small."""
    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        for start in range(chunk.start, chunk.stop, _CHUNK_TEXTS):
            yield slice(start, min(start + _CHUNK_TEXTS, chunk.stop))


def _iter_ngram_weights(
    text_ids: np.ndarray, ngram_ids: np.ndarray, num_texts: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of n-gram IDs, each with its (texts, n-grams) weight matrix.

    In scripts with thousands of letters nearly all n-grams are distinct, so they are counted in
    blocks to limit memory use.
    """
    num_distinct = ngram_ids.max(initial=-1) + 1
    block_size = max(_COUNTS_AT_ONCE // num_texts, 1)
    for offset in range(0, num_distinct, block_size):
        width = min(block_size, num_distinct - offset)
        flat_indices = text_ids * width + (ngram_ids - offset)
        if width < num_distinct:
            flat_indices = flat_indices[
                (ngram_ids >= offset) & (ngram_ids < offset + width)
            ]
        counts = np.bincount(flat_indices, minlength=num_texts * width).reshape(
            num_texts, width
        )
        weights = np.frexp(counts.astype(np.float32))[1].astype(np.float32)
        for start in range(0, width, _NGRAM_BATCH_SIZE):
            stop = min(start + _NGRAM_BATCH_SIZE, width)
            yield slice(offset + start, offset + stop), weights[:, start:stop]


def _extract_code_points(
    texts: list[str], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalized texts, and the text index of each.

    Each text gets ``padding`` spaces on both sides, so no n-gram with a letter spans two texts.
    """
    lowered = [f"{text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    is_letter = _is_word_char(code_points)
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    ends = np.searchsorted(keep_indices, np.cumsum([len(text) for text in lowered]))
    spaces = np.full(padding, _SPACE_CODE_POINT, code_points.dtype)
    parts = [
        part[:-1]
        for part in np.split(
            np.where(is_letter, code_points, _SPACE_CODE_POINT)[keep_indices], ends[:-1]
        )
    ]
    padded = np.concatenate(
        [segment for part in parts for segment in (spaces, part, spaces)]
    )
    return padded, np.repeat(
        np.arange(len(texts)), [len(part) + 2 * padding for part in parts]
    )


def _is_word_char(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks attached to a letter."""
    is_present = np.bincount(code_points) > 0
    category_lookup = np.zeros(len(is_present), np.uint8)
    for code_point in np.flatnonzero(is_present).tolist():
        category_lookup[code_point] = ord(unicodedata.category(chr(code_point))[0])
    categories = category_lookup[code_points]
    if (is_mark := categories == ord("M")).any():
        categories = categories[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_points))))
        ]
    return categories == ord("L")


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the integer codes and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
