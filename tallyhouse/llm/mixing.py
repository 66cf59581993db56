"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source, and a source's sampling rate is its target divided by its size.
A document is emitted ``floor(rate)`` times, plus once more if the hash of its ID, scaled to [0, 1),
is below the fractional part of the rate. Sampling is thus deterministic across reruns and retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import zero_if_null
from tallyhouse.llm.rows import pack_row, empty_if_null, unpack_row
from tallyhouse.operators.joins import broadcast_if_small, join_aggregated
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.session import materialize

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a non-negative ``weight`` column to a DataFrame of ``source`` and ``source_size``."""


def word_count(text: str | Column = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(empty_if_null(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def weight_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources, including null, get ``default``."""
    _validate_weights([*weights.values(), default])
    entries = chain.from_iterable(
        (F.lit(name), F.lit(float(w))) for name, w in weights.items()
    )
    weight = (
        F.try_element_at(F.create_map(*entries), F.col("source"))
        if weights
        else F.lit(None)
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [F.col("source").asc_nulls_last()], "rank")
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(w) for w in weights])[index]
        ).drop("rank")

    return assign_weights


def compute_sampling_rates(
    sizes: DataFrame, weighting: Weighting, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` per ``source`` from the ``size`` column.

    ``budget`` times the total size is allocated to the sources by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed by weight until no target
    exceeds its cap. Each iteration collects only one row, so this scales to any number of sources.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError(
            "The budget cannot be negative, and the highest rate must be above 0."
        )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = weighting(materialize(source_sizes))
    size = F.col("source_size")
    weight = F.col("weight")

    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= size * max_rate
        num_sources, num_capped, total_size, capped_size, uncapped_weight = (
            sources.select(
                F.count("*"),
                F.count_if(is_capped),
                zero_if_null(F.sum(size)),
                zero_if_null(F.sum(F.when(is_capped, size))),
                F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))),
            ).first()
        )
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (total_size * budget - capped_size * max_rate) / float(uncapped_weight),
        )
        prev_num_capped = num_capped

    target = F.least(weight * size_per_weight, size * max_rate)
    rate = (
        F.when(size == 0, 0.0).when(is_capped, float(max_rate)).otherwise(target / size)
    )
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return broadcast_if_small(rates, num_sources)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    budget: float = 1.0,
    max_rate: float = 3.0,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies``, and its source's ``source_size`` and ``target``.

    A null ``size`` counts as 0, and a source of size 0 gets no copies. Null is treated as a regular
    source. Rows with the same ``key``, including null, get the same random draw. Empty input gives
    an empty result, and existing columns with the same names as the added ones are overwritten.
    """
    sizes = docs.select(
        F.col(source).alias("source"), zero_if_null(size).cast("long").alias("size")
    )
    rates = compute_sampling_rates(sizes, weighting, budget, max_rate)
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"mix {seed}"), F.col(key)), 11) / 2.0**53
    )
    joined = join_aggregated(
        pack_row(docs, source=F.col(source), draw=draw), rates, ["source"]
    )
    base_copies = F.floor("rate")
    copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long")
    return unpack_row(
        joined.withColumn("copies", copies), "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    budget: float = 1.0,
    max_rate: float = 3.0,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its ``copies`` count from ``plan_mix``."""
    packed = pack_row(docs, key=F.col(key), source=F.col(source), size=size)
    plan = plan_mix(
        packed, weighting, F.col("size"), budget, max_rate, "key", "source", seed
    )
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return unpack_row(plan.withColumn("copy", F.explode(repeats)))


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("There must be a weight, and none may be negative.")
