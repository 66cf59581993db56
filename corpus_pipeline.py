"""Corpus pipeline that turns raw documents into shuffled training shards.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the output of the previous one. That output is checkpointed as Parquet in the
shared directory, so losing an executor only requires recomputing part of one stage.

Every stage except the last returns the ``documents`` columns and drops any others. Empty input
produces empty output, texts may be of any length, and all columns are nullable.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language_id import filter_by_language_score, fit_language_model
from tallyhouse.llm.mixing import mix_sources, weight_round_robin, word_count
from tallyhouse.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.session import IterationCheckpointer, build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A text that shares no n-grams with a language has a cosine similarity of 0 +/- 0.022.
MIN_LANGUAGE_SCORE = 0.06
# Texts shorter than this use a lower score threshold.
FULL_SCORE_MIN_LENGTH = 40


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus languages.

    The model is fitted on rows with a ``lang`` label. If no row is labelled, every text that
    contains a letter is kept.
    """
    docs = docs.select(*COLUMNS)
    return filter_by_language_score(
        docs, fit_language_model(docs), MIN_LANGUAGE_SCORE, FULL_SCORE_MIN_LENGTH
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_corpus_table(spark, data_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their id."""
    return mix_sources(
        docs.select(*COLUMNS), weight_round_robin(SOURCE_WEIGHTS), word_count()
    )


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, separately for each copy of a document."""
    return assign_shards(docs.select(*COLUMNS), NUM_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, apply_stage in STAGES:
        docs = checkpointer.advance(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
