"""Corpus-level queries that run each operator with its production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import token_counts as tokens
from tallyhouse.llm.chat_format import ChatTemplate, format_conversations
from tallyhouse.llm.chat_layouts import with_turns
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_id import fit_language_model, with_language
from tallyhouse.llm.language_model import fit_word_model
from tallyhouse.llm.mixing import plan_mix, weight_round_robin, word_count
from tallyhouse.llm.rows import empty_if_null
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.vector_search import build_index, quantize
from tallyhouse.llm.warc import write_archive
from tallyhouse.session import new_scratch_dir, materialize

NUM_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)

_ROW_OVERHEAD_BYTES = 16


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count each document's tokens and how many characters fit within ``limit`` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokens.with_prefix_tokens(
        docs, model_path or tokens.default_model_path()
    ).select(
        "doc_id",
        F.octet_length(empty_if_null("text")).cast("long").alias("n_bytes"),
        tokens.token_count().alias("n_tokens"),
        (tokens.token_count() > limit).alias("over_limit"),
        tokens.max_prefix_length(limit).cast("long").alias("chars_within_limit"),
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a word-level language model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_word_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing by row count as recorded in ``law``."""
    text_bytes = empty_if_null("text").cast("binary")
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(materialize(doc_stats), shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash of three-word shingles differs in at most three bits."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each id divisible by ``every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = quantize("embedding", 256)
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    hits = build_index(embeddings, "vec_id", vector).search(
        queries, k, "vec_id", vector, skip_own=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def formatted_conversations(
    spark: SparkSession, data_dir: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation as training text, with a mask over the assistant's turns."""
    conversations = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(
        with_turns(conversations, F.to_variant_object(F.struct("*"))), template
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using prototypes trained on two of three folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in scratch storage by default) and return its digests."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return write_archive(pages, archive_dir or new_scratch_dir(spark, "warc")).digests()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with one row per document and item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Reweight the sources at the same total size and report the words sampled per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_mix(doc_sizes, weight_round_robin(weights), F.col("size")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
