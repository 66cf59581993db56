"""A hierarchical Pitman-Yor bigram model (Teh, 2006), for scoring documents by perplexity.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. All share one parent, the root, whose customers are their tables; the root's
base distribution is uniform over the vocabulary plus one unknown word. A blocked Gibbs sampler
resamples the seating, and a token's probability is the mean of its predictive probabilities under
the last few samples.

Nothing is pruned, and neither words nor (context, word) pairs are broadcast. Words are
hash-partitioned into *shards*, and pairs into a square grid of *blocks*, with the context selecting
the row and the word the column. To limit skew, a frequent word is thus spread over a whole row or
column, and a frequent pair is pre-aggregated before any shuffle. In each sweep, blocks resample
their pairs and emit per-word counts; shards aggregate those counts, resample the root and send back
updated rates. A pair seen once always has one table, so it is excluded from the sweeps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tallyhouse.llm import seating
from tallyhouse.llm.batches import iter_equal_runs, splitmix64_mix, iter_text_chunks
from tallyhouse.llm.parcels import (
    INTEGER,
    INTEGERS,
    LIST,
    MESSAGE_SCHEMA,
    REAL,
    WORD,
    MessageType,
    Records,
    dispatch_messages,
    dispatch_cogrouped,
    filter_by_type,
    take,
    words_from_buffer,
)
from tallyhouse.llm.rows import empty_if_null
from tallyhouse.session import IterationCheckpointer, short_lived_shuffles

# INTEGERS columns hold one value per retained sample, newest first. "Joiners" are customers seated
# at an existing table, so tables = customers - joiners, and rare words have no joiners. "hosted"
# counts the joiners with a word as their context, and "served" those with it as the next word.
PAIRS = MessageType("pairs", {"context": WORD, "word": WORD, "count": INTEGER})
SEATED_PAIRS = MessageType("seated_pairs", {**PAIRS.columns, "tables": INTEGERS})
WORD_COUNTS = MessageType("counts", {"word": WORD, "count": INTEGER})
JOINER_COUNTS = MessageType(
    "joiners", {"word": WORD, "block": INTEGER, "hosted": INTEGER, "served": INTEGER}
)
WORD_STATS = MessageType(
    "words",
    {
        "word": WORD,
        "count": INTEGER,
        "hosted": INTEGERS,
        "served": INTEGERS,
        "tables": INTEGERS,
    },
)
RATES = MessageType("rates", {"word": WORD, "opening": REAL, "mass": REAL})
TOKENS = MessageType("tokens", {"context": WORD, "word": WORD, "ids": LIST})
WORD_REQUESTS = MessageType("requests", {"word": WORD, "block": INTEGER})
SCORE_SUMS = MessageType(
    "sums", dict.fromkeys(("id", "n_tokens", "n_known", "base_score", "score"), INTEGER)
)

_CHUNK_BYTES = 6 * 2**20
_BLOCK_BYTES = 16 * 2**20
_SMALL_BLOCK_BYTES = 2**20
_TARGET_BLOCK_COUNT = 64
_PAIR_BATCH_SIZE = 2**17
# Tokens of the same pair share a record, up to this limit, which bounds the size of a batch.
_TOKENS_PER_RECORD = 16
# Log probabilities are summed in fixed point at this resolution, so sums are order-independent.
_LOG_PROB_RESOLUTION = 2.0**-32


@dataclass(frozen=True)
class SamplerConfig:
    """Prior strengths, the number of Gibbs sweeps, and the number of final samples to average."""

    context_strength: float = 30.0
    root_strength: float = 1.0
    sweeps: int = 6
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.context_strength, self.root_strength) <= 0:
            raise ValueError("Strengths must be above 0.")
        if not 1 <= self.samples <= self.sweeps:
            raise ValueError("From one to all of the sweeps can be kept as samples.")


class RootTotals(NamedTuple):
    """Totals over the whole vocabulary after a sweep."""

    tokens: float = 0
    words: float = 0
    customers: float = 0
    tables: float = 0
    mass: float = 0


@dataclass(frozen=True)
class WordModel:
    """A fitted model. ``parcels`` is checkpointed to shared storage; the other fields are small.

    ``totals`` has one entry per retained sample. ``lanes`` maps each skewed block to the number of
    salt buckets (lanes) that its scoring is split across.
    """

    sampler: SamplerConfig
    side: int
    totals: tuple[RootTotals, ...]
    lanes: Mapping[int, int]
    parcels: DataFrame

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score documents, whether or not seen in training, and return one row per ``key``.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` those seen in training.
        ``score`` is the log10 probability, ``perplexity`` is ``10 ** (-score / n_tokens)``, and
        ``base_score`` is the log10 probability under an add-one smoothed unigram baseline.

        Null text is treated as empty. Rows with the same integer ``key`` are summed, and rows with
        a null key are dropped. Other columns are ignored; empty input gives an empty result.
        """
        keyed_texts = docs.select(
            F.col(key).cast("long"), empty_if_null(text).cast("binary")
        )
        emit_tokens = partial(_emit_tokens, self.side, self.lanes)
        # The tokens are shuffled once and read twice: to request word statistics, then to score.
        tokens = (
            keyed_texts.toDF("id", "text")
            .dropna()
            .mapInArrow(emit_tokens, MESSAGE_SCHEMA)
            .repartition("address")
        )
        requests = dispatch_messages(tokens, partial(_request_word_stats, self.side))
        word_stats = dispatch_messages(
            requests.unionByName(filter_by_type(self.parcels, WORD_STATS)),
            _emit_word_stats,
        )
        scorer = _Scorer(self.sampler, self.side, self.totals)
        partial_sums = dispatch_cogrouped(
            tokens, word_stats.unionByName(self._pairs_by_lane()), scorer.score_block
        )
        doc_sums = partial_sums.groupBy("address").applyInArrow(
            _aggregate_scores, ", ".join(f"{name} long" for name in SCORE_SUMS.columns)
        )
        score = F.col("score") * _LOG_PROB_RESOLUTION
        return doc_sums.select(
            F.col("id").alias(key),
            "n_tokens",
            "n_known",
            (F.col("base_score") * _LOG_PROB_RESOLUTION).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    @property
    def train_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.totals[0].tokens)

    def _pairs_by_lane(self) -> DataFrame:
        """Replicate each block's pairs to all of its salt buckets."""
        blocks = filter_by_type(self.parcels, PAIRS, SEATED_PAIRS)
        if not self.lanes:
            return blocks
        entries = ", ".join(
            f"{block}L, {num_lanes}" for block, num_lanes in self.lanes.items()
        )
        lane = F.expr(
            f"explode(sequence(0, nvl(try_element_at(map({entries}), address), 1) - 1))"
        )
        address = F.col("address") + F.col("lane").cast("long") * self.side**2
        return (
            blocks.withColumn("lane", lane).withColumn("address", address).drop("lane")
        )


def fit_word_model(
    docs: DataFrame,
    text: str = "text",
    sampler: SamplerConfig = SamplerConfig(),
    side: int | None = None,
) -> WordModel:
    """Fit a model on every token of ``docs``: each text's ASCII-lowercased words and an end token.

    Words are split on ASCII whitespace. Null text is treated as empty, and duplicate rows are all
    counted. With empty input, every token is the unknown word and has probability 1. The grid has
    ``side ** 2`` blocks, by default of at most 16 MB of text each. The result is deterministic for
    the same texts, ``sampler`` and ``side``, regardless of input partitioning or task retries.
    """
    texts = docs.select(empty_if_null(text).cast("binary").alias("text"))
    if side is None:
        side = _choose_grid_size(
            texts.select(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        )

    with short_lived_shuffles(docs.sparkSession):
        pairs = texts.mapInArrow(partial(_emit_pair_counts, side), MESSAGE_SCHEMA)
        initial_blocks = IterationCheckpointer(["kind"]).advance(
            dispatch_messages(pairs, partial(_init_block, sampler, side))
        )
        checkpointer = IterationCheckpointer(["kind"])
        initial_shards = dispatch_messages(
            filter_by_type(initial_blocks, WORD_COUNTS, JOINER_COUNTS),
            partial(_init_shard, sampler),
        )
        state = checkpointer.advance(
            initial_shards.unionByName(filter_by_type(initial_blocks, SEATED_PAIRS))
        )
        history = [_compute_root_totals(state)]
        for sweep_number in range(1, sampler.sweeps + 1):
            sweep = _GibbsSweep(sampler, side, sweep_number, history[0])
            resampled = dispatch_messages(
                filter_by_type(state, SEATED_PAIRS, RATES), sweep.reseat_contexts
            )
            root_inputs = resampled.unionByName(filter_by_type(state, WORD_STATS))
            state = checkpointer.advance(
                dispatch_messages(root_inputs, sweep.reseat_root)
            )
            history.insert(0, _compute_root_totals(state))

    mean_block_tokens = max(history[0].tokens / side**2, 1)
    lane_count = (
        F.round(F.col("totals")[0] / mean_block_tokens).cast("int").alias("lanes")
    )
    skewed_blocks = (
        filter_by_type(initial_blocks, SEATED_PAIRS)
        .select("address", lane_count)
        .filter("lanes > 1")
        .collect()
    )
    model_state = filter_by_type(initial_blocks, PAIRS).unionByName(
        filter_by_type(state, SEATED_PAIRS, WORD_STATS)
    )
    return WordModel(
        sampler,
        side,
        tuple(history[: sampler.samples]),
        dict(skewed_blocks),
        model_state,
    )


def _choose_grid_size(text_bytes: int) -> int:
    """Size the grid so blocks fit in memory. Small corpora use smaller blocks for parallelism."""
    num_blocks = max(
        text_bytes / _BLOCK_BYTES,
        min(text_bytes / _SMALL_BLOCK_BYTES, _TARGET_BLOCK_COUNT),
    )
    return math.ceil(math.sqrt(num_blocks))


def _compute_root_totals(state: DataFrame) -> RootTotals:
    sums = (
        F.sum(F.col("totals")[i].cast("decimal(38,9)"))
        for i in range(len(RootTotals._fields))
    )
    return RootTotals(
        *(
            float(total or 0)
            for total in filter_by_type(state, WORD_STATS).select(*sums).first()
        )
    )


def _emit_pair_counts(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            vocabulary, contexts, words, _ = _tokenize(batch["text"][chunk])
            pair_keys, counts = np.unique(
                contexts * len(vocabulary) + words, return_counts=True
            )
            blocks, pairs = _assign_blocks(
                side, vocabulary, *np.divmod(pair_keys, len(vocabulary))
            )
            yield from PAIRS.pack(blocks, {**pairs, "count": counts}).to_batches()


def _init_block(
    sampler: SamplerConfig, side: int, block: int, parcels: pa.Table
) -> Iterator[pa.Table]:
    """Aggregate a block's pairs, initialize the seating of repeated ones, and emit word counts."""
    received = PAIRS.unpack(parcels)
    vocabulary, contexts, words = _factorize(received["context"], received["word"])
    pair_keys, indices = np.unique(
        contexts * len(vocabulary) + words, return_inverse=True
    )
    counts = _sum_by_index(indices, received["count"], len(pair_keys))
    contexts, words = np.divmod(pair_keys, len(vocabulary))
    pairs = {
        "context": vocabulary.take(contexts),
        "word": vocabulary.take(words),
        "count": counts,
    }
    yield PAIRS.pack(block, take(pairs, np.flatnonzero(counts == 1)))

    repeated = take(pairs, np.flatnonzero(counts > 1))
    tables = np.ceil(repeated["count"] ** seating.DISCOUNT).astype(np.int64)
    yield from _emit_block_state(
        side, block, {**repeated, "tables": np.tile(tables[:, None], sampler.samples)}
    )
    word_counts = {
        "word": vocabulary,
        "count": _sum_by_index(words, counts, len(vocabulary)),
    }
    yield _pack_for_shards(
        WORD_COUNTS,
        side,
        block,
        take(word_counts, np.flatnonzero(word_counts["count"])),
    )


def _init_shard(
    sampler: SamplerConfig, shard: int, parcels: pa.Table
) -> Iterator[pa.Table]:
    """Aggregate a shard's word counts and sample its root seating from one table per word."""
    word_counts = WORD_COUNTS.unpack(parcels)
    vocabulary, indices = _factorize(word_counts["word"])
    zeros = np.zeros((len(vocabulary), sampler.samples), np.int64)
    counts = _sum_by_index(indices, word_counts["count"], len(vocabulary))
    word_stats = {
        "word": vocabulary,
        "count": counts,
        "hosted": zeros,
        "served": zeros,
        "tables": zeros + 1,
    }
    rng = np.random.default_rng([sampler.seed, 0, 1, shard])
    return _resample_root_seating(
        rng, sampler, shard, word_stats, JOINER_COUNTS.unpack(parcels), seating.DISCOUNT
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Each address has its own seeded RNG, so task retries are deterministic."""

    sampler: SamplerConfig
    side: int
    number: int
    before: RootTotals

    def reseat_contexts(self, block: int, parcels: pa.Table) -> Iterator[pa.Table]:
        pairs = SEATED_PAIRS.unpack(parcels)
        rates = RATES.unpack(parcels)
        contexts, words = _lookup_indices(
            rates["word"], pairs["context"], pairs["word"]
        )
        rate = rates["opening"][contexts] * rates["mass"][words] / self.before.mass
        rng = self._generator(0, block)
        tables = seating.sample_table_counts(
            rng, pairs["count"], pairs["tables"][:, 0], rate
        )
        return _emit_block_state(
            self.side,
            block,
            {**pairs, "tables": _shift_in_sample(tables, pairs["tables"])},
        )

    def reseat_root(self, shard: int, parcels: pa.Table) -> Iterator[pa.Table]:
        # The root has a single new-table rate, so every shard samples it with the same seed.
        new_table_rate = seating.sample_new_table_rates(
            self._generator(2, 0), self.before.tables, self.sampler.root_strength
        )
        rate = new_table_rate / (self.before.words + 1)
        word_stats = WORD_STATS.unpack(parcels)
        joiner_counts = JOINER_COUNTS.unpack(parcels)
        yield from _resample_root_seating(
            self._generator(1, shard),
            self.sampler,
            shard,
            word_stats,
            joiner_counts,
            rate,
        )
        yield SEATED_PAIRS.among(parcels)

    def _generator(self, stream_id: int, address: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampler.seed, self.number, stream_id, address]
        )


def _emit_block_state(side: int, block: int, pairs: Records) -> Iterator[pa.Table]:
    """Emit a block's seating, and send each word's hosted and served counts to its shard."""
    yield SEATED_PAIRS.pack(block, pairs, [pairs["count"].sum()])
    vocabulary, contexts, words = _factorize(pairs["context"], pairs["word"])
    joiner_counts = pairs["count"] - pairs["tables"][:, 0]
    hosted, served = (
        _sum_by_index(indices, joiner_counts, len(vocabulary))
        for indices in (contexts, words)
    )
    yield _pack_for_shards(
        JOINER_COUNTS,
        side,
        block,
        {"word": vocabulary, "hosted": hosted, "served": served},
    )


def _resample_root_seating(
    rng: np.random.Generator,
    sampler: SamplerConfig,
    shard: int,
    word_stats: Records,
    joiner_counts: Records,
    rate: float,
) -> Iterator[pa.Table]:
    """Resample a shard's root seating, and send new rates to the blocks that sent joiner counts."""
    (indices,), counts = (
        _lookup_indices(word_stats["word"], joiner_counts["word"]),
        word_stats["count"],
    )
    joiner_sums = {
        name: _sum_by_index(indices, joiner_counts[name], len(counts))
        for name in ("hosted", "served")
    }
    customers = counts - joiner_sums["served"]
    tables = seating.sample_table_counts(
        rng, customers, np.minimum(word_stats["tables"][:, 0], customers), rate
    )
    rates = {
        "word": word_stats["word"],
        "opening": seating.sample_new_table_rates(
            rng, counts - joiner_sums["hosted"], sampler.context_strength
        ),
        "mass": seating.sample_dish_masses(rng, customers, tables, rate),
    }
    samples = {
        name: _shift_in_sample(sample, word_stats[name])
        for name, sample in {**joiner_sums, "tables": tables}.items()
    }
    totals = RootTotals(
        counts.sum(), len(counts), customers.sum(), tables.sum(), rates["mass"].sum()
    )
    yield WORD_STATS.pack(shard, {**word_stats, **samples}, totals)
    yield RATES.pack(joiner_counts["block"], take(rates, indices))


def _emit_tokens(
    side: int, lanes: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lane_counts = np.ones(side**2, np.int64)
    lane_counts[list(lanes)] = list(lanes.values())
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            vocabulary, contexts, words, lengths = _tokenize(batch["text"][chunk])
            pair_keys = contexts * len(vocabulary) + words
            order = np.argsort(pair_keys)
            ids = np.repeat(batch["id"][chunk].to_numpy(), lengths)[order]
            blocks, pairs = _assign_blocks(
                side, vocabulary, contexts[order], words[order]
            )
            addresses = (
                blocks + side**2 * (_hash_ids(ids) % lane_counts[blocks])
                if lanes
                else blocks
            )
            is_record_start = _is_run_start(pair_keys[order]) | _is_run_start(addresses)
            is_record_start[::_TOKENS_PER_RECORD] = True
            record_starts = np.flatnonzero(is_record_start)
            id_lists = pa.LargeListArray.from_arrays(
                np.append(record_starts, len(ids)), ids
            )
            tokens = {**take(pairs, record_starts), "ids": id_lists}
            yield from TOKENS.pack(addresses[record_starts], tokens).to_batches()


def _request_word_stats(
    side: int, address: int, parcels: pa.Table
) -> Iterator[pa.Table]:
    batches = _iter_token_batches(parcels, "context", "word")
    unique_words = [pc.unique(words) for batch in batches for words in batch.values()]
    yield _pack_for_shards(
        WORD_REQUESTS,
        side,
        address,
        {"word": pc.unique(pa.chunked_array(unique_words)).sort()},
    )


def _emit_word_stats(shard: int, parcels: pa.Table) -> Iterator[pa.Table]:
    word_stats = WORD_STATS.unpack(parcels)
    requests = WORD_REQUESTS.unpack(parcels)
    (indices,) = _lookup_indices(word_stats["word"], requests["word"])
    is_known = indices < len(word_stats["word"])
    yield WORD_STATS.pack(
        requests["block"][is_known], take(word_stats, indices[is_known])
    )


@dataclass(frozen=True)
class _Scorer:
    """The model parameters that every scoring task needs."""

    sampler: SamplerConfig
    side: int
    totals: tuple[RootTotals, ...]

    def score_block(self, address: int, parcels: pa.Table) -> Iterator[pa.Table]:
        """Score a block's tokens and emit partial sums, partitioned by document ID."""
        word_stats, singletons, repeated = (
            message_type.unpack(parcels)
            for message_type in (WORD_STATS, PAIRS, SEATED_PAIRS)
        )
        vocabulary = word_stats.pop("word")
        num_samples = self.sampler.samples
        # Lookup misses get the index one past the end, which points to an appended row of zeros.
        word_stats = {
            name: _append_zero_row(values) for name, values in word_stats.items()
        }
        pair_columns = (
            pa.concat_arrays([singletons[name], repeated[name]])
            for name in ("context", "word")
        )
        shape = (len(vocabulary) + 1,) * 2
        lookup_pairs = _make_index_lookup(
            np.ravel_multi_index(_lookup_indices(vocabulary, *pair_columns), shape)
        )
        counts = _append_zero_row(
            np.concatenate([singletons["count"], repeated["count"]])
        )
        singleton_tables = np.ones((len(singletons["count"]), num_samples), np.int64)
        tables = _append_zero_row(
            np.concatenate(
                [singleton_tables, repeated["tables"].reshape(-1, num_samples)]
            )
        )

        yield parcels.slice(0, 0)
        for tokens in _iter_token_batches(parcels):
            vocab_indices = _lookup_indices(
                vocabulary, tokens["context"], tokens["word"]
            )
            pair_indices = lookup_pairs(np.ravel_multi_index(vocab_indices, shape))
            context, word = (take(word_stats, indices) for indices in vocab_indices)
            probs = self._mean_predictive(
                context, word, counts[pair_indices], tables.take(pair_indices, axis=0)
            )
            baseline_probs = (word["count"] + 1) / (
                self.totals[0].tokens + self.totals[0].words + 1
            )
            ids = tokens["ids"].flatten().to_numpy()
            occurrences = tokens["ids"].value_lengths().to_numpy()
            sums = _sum_by_id(
                {
                    "id": ids,
                    "n_tokens": np.ones_like(ids),
                    "n_known": np.sign(word["count"]).repeat(occurrences),
                    "base_score": _to_fixed_point_log(baseline_probs).repeat(
                        occurrences
                    ),
                    "score": _to_fixed_point_log(probs).repeat(occurrences),
                }
            )
            yield SCORE_SUMS.pack(_hash_ids(sums["id"]) % self.side**2, sums)

    def _mean_predictive(
        self, context: Records, word: Records, count: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability, averaged over the retained samples (one per column)."""
        root = RootTotals(*np.array(self.totals).T)
        root_probs = seating.predictive_probability(
            word["count"][:, None] - word["served"],
            word["tables"],
            root.customers,
            root.tables,
            self.sampler.root_strength,
            parent=1 / (root.words + 1),
        )
        customers = context["count"][:, None]
        return seating.predictive_probability(
            count[:, None],
            tables,
            customers,
            customers - context["hosted"],
            self.sampler.context_strength,
            parent=root_probs,
        ).mean(axis=1)


def _aggregate_scores(parcels: pa.Table) -> pa.Table:
    return pa.table(_sum_by_id(SCORE_SUMS.unpack(parcels)))


def _iter_token_batches(parcels: pa.Table, *column_names: str) -> Iterator[Records]:
    token_messages = TOKENS.among(parcels)
    for batch_slice in iter_equal_runs(
        np.cumsum(token_messages["records"].to_numpy()) // _PAIR_BATCH_SIZE
    ):
        yield TOKENS.unpack(token_messages[batch_slice], *column_names)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, list[int]]:
    """Return the vocabulary, each token's context and word indices, and the token count per text.

    The empty word is the end token of every text, and so also the first context of the next one.
    """
    lines = [
        b"\n".join([*text.lower().split(), b"", b""]) for text in texts.to_pylist()
    ]
    vocabulary, words = _factorize(words_from_buffer(b"".join(lines)))
    return vocabulary, np.roll(words, 1), words, [text.count(b"\n") for text in lines]


def _assign_blocks(
    side: int, vocabulary: pa.Array, contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, Records]:
    """Return the block of each pair, and the pairs as dictionary-encoded word columns."""
    buckets = _hash_words(vocabulary) % side
    columns = (
        pa.DictionaryArray.from_arrays(indices, vocabulary)
        for indices in (contexts, words)
    )
    return buckets[contexts] * side + buckets[words], dict(
        zip(("context", "word"), columns)
    )


def _pack_for_shards(
    message_type: MessageType, side: int, block: int, records: Records
) -> pa.Table:
    shards = _hash_words(records["word"]) % side**2
    return message_type.pack(shards, {**records, "block": np.full(len(shards), block)})


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh32_intdigest, words.to_numpy(zero_copy_only=False)), np.int64
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return splitmix64_mix(ids.view(np.uint64)).view(np.int64)


def _factorize(*columns: pa.Array) -> tuple[pa.Array | np.ndarray, ...]:
    """Return the sorted distinct values of equal-length columns, then each column as indices."""
    encoded = pa.concat_arrays(columns).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    indices = ranks[encoded.indices.to_numpy()]
    return encoded.dictionary.take(order), *np.split(indices, len(columns))


def _lookup_indices(vocabulary: pa.Array, *columns: pa.Array) -> list[np.ndarray]:
    """Map equal-length columns to indices in ``vocabulary``, using its length for misses."""
    indices = pc.index_in(pa.chunked_array(columns), vocabulary).fill_null(
        len(vocabulary)
    )
    return np.split(indices.to_numpy(), len(columns))


def _make_index_lookup(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup like ``_lookup_indices`` for distinct integer keys, sorted once for reuse."""
    order = np.append(np.argsort(keys), len(keys))
    sorted_keys = np.append(keys, np.iinfo(np.int64).max)[order]

    def lookup(queries: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(sorted_keys, queries)
        return np.where(sorted_keys[positions] == queries, order[positions], len(keys))

    return lookup


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _sum_by_id(records: Records) -> Records:
    ids, indices = _factorize(pa.array(records["id"]))
    sums = {
        name: _sum_by_index(indices, records[name], len(ids))
        for name in records
        if name != "id"
    }
    return {"id": ids.to_numpy(), **sums}


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _shift_in_sample(new_sample: np.ndarray, samples: np.ndarray) -> np.ndarray:
    return np.column_stack([new_sample, samples[:, :-1]])


def _append_zero_row(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])


def _to_fixed_point_log(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probs) / _LOG_PROB_RESOLUTION).astype(np.int64)
