"""Apply a log of order line events to stock, with the same result as sequential processing.

A rejected insert consumes no stock, so a later, smaller one may still be accepted, and the stock
an update consumes depends on which earlier inserts were accepted. A running sum cannot express
this: each product's events must be replayed in order. Products are independent, so Spark replays
them in parallel.

A hot product has too many events for one task. Its log is split into slices, which are replayed
in parallel from estimated start states. The estimates are then corrected using the results of
earlier slices, and only slices whose start state changed are replayed again. At convergence,
every slice starts in the end state of the previous one, so the result is exact. Each iteration
finalises at least one more slice. A few iterations usually suffice, because a correction
propagates unchanged when stock is ample, and low stock runs out regardless of its starting level.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.operators.slices import (
    SLICE_COLUMN,
    preceding_rows_window,
    slice_groups,
    with_preceding_sum,
)
from tallyhouse.session import IterationCheckpointer, checkpoint

# Action codes: the operation an event applies to its line set.
ADD, RESIZE, TOUCH = 0, 1, 2
_UNLIMITED_STOCK = 2**62

_SLICE_KEY = ["product_id", SLICE_COLUMN]
_LINE_SET_KEY = [*_SLICE_KEY, "line_set"]
_START_STATE_COLUMNS = ["_stock", "_lines", "_units"]
_REPLAY_INPUT_COLUMNS = [*_LINE_SET_KEY, *_START_STATE_COLUMNS, "action", "_qty"]
_REPLAY_OUTPUT_COLUMNS = ["lines_affected", "units_taken", "stock_after"]


def allocate_stock_to_inserts(inserts: DataFrame) -> DataFrame:
    """Insert-only variant of :func:`apply_stock_events` for ``product_id, seq, qty, stock_qty``.

    Every insert before a product's first shortfall is accepted, so a running sum handles those.
    Only the inserts from the first shortfall onwards are replayed.
    """
    with_demand = checkpoint(
        with_preceding_sum(inserts, ["product_id"], "seq", "qty", "_asked")
    )
    remaining_stock = F.col("stock_qty") - F.col("_asked")
    exceeds_stock = is_true(F.col("qty") > remaining_stock)
    output_columns = zip(
        _REPLAY_OUTPUT_COLUMNS, (F.lit(1), F.col("qty"), remaining_stock - F.col("qty"))
    )
    accepted = with_demand.filter(~exceeds_stock).select(
        *inserts.columns,
        *(value.cast("long").alias(name) for name, value in output_columns),
    )

    pending = with_demand.filter(exceeds_stock)
    stock_at_shortfall = pending.groupBy("product_id").agg(
        F.max(remaining_stock).alias("stock_qty")
    )
    to_replay = join_aggregated(
        pending.withColumnRenamed("stock_qty", "_opening"),
        stock_at_shortfall,
        ["product_id"],
    )
    constants = {"action": ADD, "line_set": "", "stored_lines": 0, "stored_units": 0}
    replayed = apply_stock_events(
        to_replay.withColumns({name: F.lit(v) for name, v in constants.items()})
    )
    return accepted.union(
        replayed.withColumn("stock_qty", F.col("_opening")).select(*accepted.columns)
    )


def apply_stock_events(events: DataFrame) -> DataFrame:
    """Add ``lines_affected``, ``units_taken`` and ``stock_after`` to every event.

    ``events`` must have the following columns; any others are passed through.

    * ``product_id`` and ``stock_qty``, its stock before the first event (null if untracked).
    * ``seq``, the event order.
    * ``line_set``, a string key shared by a product's events that target the same lines, with
      ``stored_lines`` and ``stored_units``, the size of that set before the first event.
    * ``action`` and ``qty``. ``ADD`` adds a line to the set if the stock covers ``qty``. ``RESIZE``
      sets every line in the set to ``qty`` and adjusts stock by the difference, without checking
      availability. ``TOUCH`` only counts the lines in the set.
    """
    prepared = events.withColumns(
        {
            "_qty": zero_if_null("qty"),
            "_stock": F.coalesce("stock_qty", F.lit(_UNLIMITED_STOCK)),
            "_lines": F.col("stored_lines").cast("long"),
            "_units": F.col("stored_units").cast("long"),
        }
    )
    rows, hot = slice_groups(prepared, ["product_id"], ["seq"])
    if hot is not None:
        start_states = _resolve_start_states(hot.select("seq", *_REPLAY_INPUT_COLUMNS))
        rows = rows.unionByName(_with_start_state(hot, start_states))
    tracked_stock = F.when(F.col("stock_qty").isNotNull(), F.col("stock_after"))
    replayed = _walk(rows).withColumn("stock_after", tracked_stock)
    return replayed.select(*events.columns, *_REPLAY_OUTPUT_COLUMNS)


def _walk(rows: DataFrame) -> DataFrame:
    """Replay each slice's events in order, from the start state stored on its rows."""

    # Nested so that it is pickled by value: executors do not need this package installed.
    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_slice_key = None
        stock = 0
        line_set_sizes = {}
        for batch in batches:
            inputs = (
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in _REPLAY_INPUT_COLUMNS
            )
            lines_affected, units_taken, stock_levels = outputs = [], [], []
            for (
                product_id,
                slice_id,
                line_set,
                start_stock,
                lines,
                units,
                action,
                qty,
            ) in zip(*inputs):
                if (product_id, slice_id) != current_slice_key:
                    current_slice_key = (product_id, slice_id)
                    stock = start_stock
                    line_set_sizes = {}
                lines, units = line_set_sizes.get(line_set) or (lines, units)
                if action == ADD:
                    affected = 1 if qty <= stock else 0
                    lines, taken = lines + affected, affected * qty
                else:
                    affected = lines
                    taken = lines * qty - units if action == RESIZE else 0
                stock -= taken
                line_set_sizes[line_set] = (lines, units + taken)
                lines_affected.append(affected)
                units_taken.append(taken)
                stock_levels.append(stock)
            for name, values in zip(_REPLAY_OUTPUT_COLUMNS, outputs):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    schema = StructType(
        [
            *rows.schema,
            *(StructField(name, LongType()) for name in _REPLAY_OUTPUT_COLUMNS),
        ]
    )
    sorted_rows = rows.repartition(*_SLICE_KEY).sortWithinPartitions(*_SLICE_KEY, "seq")
    return sorted_rows.mapInArrow(replay_partition, schema)


def _with_start_state(rows: DataFrame, start_states: DataFrame) -> DataFrame:
    return rows.drop(*_START_STATE_COLUMNS).join(
        start_states.select(*_LINE_SET_KEY, *_START_STATE_COLUMNS), _LINE_SET_KEY
    )


def _resolve_start_states(hot: DataFrame) -> DataFrame:
    """Iterate until the start state of every slice and line set of the hot products converges."""
    stale_events = _estimate_start_states(hot)
    cached_effects = None
    checkpointer = IterationCheckpointer()
    while True:
        effects = _summarize_slice_effects(_walk(stale_events))
        if cached_effects is not None:
            effects = effects.unionByName(cached_effects)
        start_states = checkpointer.advance(_corrected(checkpointer.advance(effects)))
        if start_states.filter("_stale").isEmpty():
            return start_states
        stale_events = _with_start_state(hot, start_states.filter("_stale"))
        cached_effects = start_states.filter(~F.col("_stale")).drop("_stale")


def _estimate_start_states(hot: DataFrame) -> DataFrame:
    """Estimate each slice's start stock, assuming earlier inserts were filled until it ran out."""
    prior_demand = (
        hot.groupBy(*_SLICE_KEY)
        .agg(F.sum(F.when(F.col("action") == ADD, F.col("_qty"))).alias("_asked"))
        .withColumn(
            "_asked",
            zero_if_null(
                F.sum("_asked").over(
                    preceding_rows_window(["product_id"], SLICE_COLUMN)
                )
            ),
        )
    )
    remaining_stock = F.greatest(
        F.col("_stock") - F.col("_asked"), F.least("_stock", F.lit(0))
    )
    return (
        hot.join(prior_demand, _SLICE_KEY)
        .withColumn("_stock", remaining_stock)
        .drop("_asked")
    )


def _summarize_slice_effects(replayed: DataFrame) -> DataFrame:
    """Aggregate replay results per slice and line set, keeping the assumed start state."""
    is_add = F.col("action") == ADD
    is_resize = F.col("action") == RESIZE
    is_accepted = F.col("lines_affected") == 1
    return replayed.groupBy(*_LINE_SET_KEY, *_START_STATE_COLUMNS).agg(
        F.count_if(is_add & is_accepted).alias("_added"),
        F.sum(F.when(is_add & is_accepted, F.col("_qty"))).alias("_granted"),
        F.sum(F.when(is_add & ~is_accepted, F.col("_qty"))).alias("_refused"),
        F.sum("units_taken").alias("_taken"),
        F.max_by("_qty", F.when(is_resize, F.col("seq"))).alias("_resized_to"),
    )


def _corrected(effects: DataFrame) -> DataFrame:
    """Recompute start states from earlier slices, and flag slices that changed as ``_stale``."""
    propagated = _propagate_line_set_sizes(effects).join(
        _propagate_stock(effects), _SLICE_KEY
    )
    has_changed = F.greatest(
        *(F.col(f"_new{name}") != F.col(name) for name in _START_STATE_COLUMNS)
    )
    flagged = propagated.withColumn(
        "_stale", F.bool_or(has_changed).over(Window.partitionBy(*_SLICE_KEY))
    )
    return flagged.drop(*_START_STATE_COLUMNS).withColumnsRenamed(
        {f"_new{name}": name for name in _START_STATE_COLUMNS}
    )


def _propagate_stock(effects: DataFrame) -> DataFrame:
    """Return ``_new_stock`` per slice: the stock expected to remain after all earlier slices.

    A slice that accepted all or none of its inserts is assumed to consume the same units from any
    start stock. A slice that ran out of stock is assumed to end at the same level, clamped to the
    range between accepting all and none of its inserts.
    """

    def compute_start_stock(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by(SLICE_COLUMN)
        stock_levels = [slices["_stock"][0].as_py()]
        for row in slices.to_pylist()[:-1]:
            lower_bound = stock_levels[-1] - row["most_taken"]
            upper_bound = stock_levels[-1] - row["least_taken"]
            stock_levels.append(min(max(row["end"], lower_bound), upper_bound))
        return slices.select(_SLICE_KEY).append_column(
            "_new_stock", pa.array(stock_levels, pa.int64())
        )

    units_taken = F.sum("_taken")
    units_accepted = F.sum("_granted")
    units_rejected = F.sum("_refused")
    has_stockout = units_accepted.isNotNull() & units_rejected.isNotNull()
    slices = effects.groupBy(*_SLICE_KEY, "_stock").agg(
        (F.col("_stock") - units_taken).alias("end"),
        (units_taken - F.when(has_stockout, units_accepted).otherwise(0)).alias(
            "least_taken"
        ),
        (units_taken + F.when(has_stockout, units_rejected).otherwise(0)).alias(
            "most_taken"
        ),
    )
    schema = StructType(
        [*slices.select(*_SLICE_KEY).schema, StructField("_new_stock", LongType())]
    )
    return slices.groupBy("product_id").applyInArrow(compute_start_stock, schema)


def _propagate_line_set_sizes(effects: DataFrame) -> DataFrame:
    """Add ``_new_lines`` and ``_new_units``: a line set's size after all earlier slices.

    A slice's final unit count is the units of the lines it added plus those of the lines it
    inherited. Inherited units are unchanged unless the slice resized the set.
    """
    preceding_window = preceding_rows_window(["product_id", "line_set"], SLICE_COLUMN)
    inherited_units = F.coalesce(F.col("_lines") * F.col("_resized_to"), "_units")
    added_units = F.col("_units") + F.col("_taken") - inherited_units
    start_lines = F.coalesce(
        F.first("_lines").over(preceding_window)
        + F.sum("_added").over(preceding_window),
        "_lines",
    )
    resize_baseline = F.col("_new_lines") * F.col("_resized_to") - F.col("_own_before")
    base_units = F.coalesce(
        F.last(resize_baseline, ignorenulls=True).over(preceding_window),
        F.first("_units").over(preceding_window),
        "_units",
    )
    return (
        effects.withColumns(
            {
                "_new_lines": start_lines,
                "_own_before": zero_if_null(F.sum(added_units).over(preceding_window)),
            }
        )
        .withColumn("_new_units", base_units + F.col("_own_before"))
        .drop("_own_before")
    )
