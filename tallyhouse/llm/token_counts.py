"""Exact token counts for every prefix of a text.

The counts are stored in an array column, so token budget checks and truncation are plain column
expressions that never call the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, iter_text_chunks
from tallyhouse.llm.prefix_tables import PrefixTokenCounter
from tallyhouse.llm.rows import empty_if_null

PREFIX_TOKENS = "prefix_tokens"

_CHUNK_BYTES = 3 * 2**20


def default_model_path(name: str = "piece_bpe_32k.model") -> str:
    """Return the path of a model under the directory in the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_prefix_tokens(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` characters.

    ``model_path`` must be a SentencePiece BPE model that does not normalize text. BOS and EOS
    tokens are not counted, and special token strings are treated as ordinary text. Null or empty
    text gives ``[0]``. Rows are processed independently, with no shuffle, and an existing
    ``prefix_tokens`` column is replaced. The array takes four bytes per character.
    """
    model_bytes = _read_file(docs.sparkSession, model_path)

    @F.arrow_udf("array<int>")
    def count_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixTokenCounter(model_bytes)
        for texts in batches:
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
                yield to_list_array(counter.tables(texts[chunk].to_pylist()))

    return docs.withColumn(PREFIX_TOKENS, count_prefix_tokens(empty_if_null(text)))


def token_count() -> Column:
    """Return the token count of the full text."""
    return F.element_at(PREFIX_TOKENS, -1).cast("long")


def prefix_token_count(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, clamped to the text length."""
    end = F.least(F.greatest(F.lit(num_chars), F.lit(0)), F.size(PREFIX_TOKENS) - 1)
    return F.get(PREFIX_TOKENS, end.cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or 0 if none fits.

    Counts can decrease as a word is completed, so a shorter prefix may still exceed the budget.
    """
    valid_lengths = F.transform(
        PREFIX_TOKENS, lambda count, length: F.when(count <= budget, length)
    )
    max_length = F.coalesce(F.array_max(valid_lengths), F.lit(0))
    return F.when(token_count() <= budget, F.size(PREFIX_TOKENS) - 1).otherwise(
        max_length
    )


def truncate_to_budget(budget: Column | int, text: str = "text") -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return F.substring(text, 1, max_prefix_length(budget))


def _read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file from local disk or, if ``path`` is a URL, any Spark-supported storage."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()
