"""Apply batches of order line requests as if they ran one at a time, in ``seq`` order.

``requests`` has one row per ``seq``, with the arguments ``order_id``, ``product_id``, ``qty``,
``unit_price`` and ``discount``, which are null when omitted. The (order, product) key is not
unique, and a request affects every line that matches it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.joins import KeyBloomFilter, join_aggregated
from tallyhouse.operators.slices import with_last_preceding
from tallyhouse.operators.stock import (
    ADD,
    RESIZE,
    TOUCH,
    allocate_stock_to_inserts,
    apply_stock_events,
)
from tallyhouse.session import checkpoint, run_concurrently, materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
DELETE_ORDER = "delete_order"
GET = "get"
CHANGE_TYPES = (INSERT, UPDATE, DELETE, DELETE_ORDER)

ORDER_PRODUCT_KEY = ["order_id", "product_id"]
_UPDATABLE_COLUMNS = ["qty", "unit_price", "discount"]
# Sentinel seq for lines stored before the batch, so they sort ahead of every request.
_MIN_SEQ = -(2**62)


class OrderTables(NamedTuple):
    """Input tables for a batch. Lines and headers of orders it does not reference may be omitted.

    ``products`` has each ``list_price`` and current ``stock_qty``, null if stock is not tracked.
    Lookups read ``all_lines`` if it is given. ``lines`` then needs only the lines that the batch
    may update or delete.
    """

    lines: DataFrame
    headers: DataFrame
    products: DataFrame
    all_lines: DataFrame | None = None


class OrderChanges(NamedTuple):
    """The result of a batch of requests. A table that the batch cannot modify is ``None``.

    ``outcomes`` has every request, with ``lines_affected`` and a ``reason`` that is null unless
    it was rejected. ``kept_lines`` has the stored lines after updates and deletes. ``new_lines``
    has the lines to append, with the ``request_seq`` that inserted them and no ``line_id`` yet.
    ``stock`` has the products whose stock level changed, and ``answers`` has the lookup results.
    """

    outcomes: DataFrame
    kept_lines: DataFrame | None = None
    new_lines: DataFrame | None = None
    stock: DataFrame | None = None
    headers: DataFrame | None = None
    answers: DataFrame | None = None


def is_request_type(*request_types: str) -> Column:
    """Return a predicate that matches requests of the given types."""
    return F.col("request_type").isin(*request_types)


def origin_columns() -> tuple[Column, Column]:
    """Return ``origin`` and ``origin_id``: ``stored`` and the line id, or ``request`` and its seq."""
    origin = F.when(F.col("request_seq").isNull(), "stored").otherwise("request")
    return origin.alias("origin"), F.coalesce("request_seq", "line_id").alias(
        "origin_id"
    )


def validate_inserts(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``list_price`` and ``stock_qty``, and a ``reason`` to invalid inserts."""
    product_lookup = products.select(
        "product_id", "list_price", "stock_qty", F.lit(True).alias("_known")
    )
    rejection_reason = (
        F.when(F.col("order_id").isNull(), "missing_order")
        .when(~is_true(F.col("qty") >= 1), "bad_quantity")
        .when(F.col("_known").isNull(), "unknown_product")
    )
    enriched = requests.join(product_lookup, "product_id", "left")
    return enriched.withColumn(
        "reason", F.when(is_request_type(INSERT), rejection_reason)
    ).drop("_known")


def insert_lines(tables: OrderTables, requests: DataFrame) -> OrderChanges:
    """Insert a line per request and deduct its stock, unless that would make stock negative."""
    products = tables.products
    validated = checkpoint(validate_inserts(requests, products))
    processed = checkpoint(
        _with_outcome(
            allocate_stock_to_inserts(validated.filter(F.col("reason").isNull()))
        )
    )
    return OrderChanges(
        outcomes=_union_invalid_requests(processed, validated),
        new_lines=_build_new_lines(_get_accepted_inserts(processed)),
        stock=_apply_stock_movements(products, processed),
    )


def update_lines(tables: OrderTables, requests: DataFrame) -> OrderChanges:
    """Apply each request's non-null values and adjust stock, without checking availability."""
    lines = tables.lines
    products = tables.products
    requests = checkpoint(requests)
    patches = materialize(
        _get_latest_patches(requests).join(
            _aggregate_order_product_totals(lines), ORDER_PRODUCT_KEY
        )
    )
    added_units = F.col("stored_lines") * F.col("_new_qty") - F.col("stored_units")
    matches = patches.select(
        *ORDER_PRODUCT_KEY, F.col("stored_lines").alias("lines_affected")
    )
    return OrderChanges(
        outcomes=_reject_unmatched(
            requests.join(matches, ORDER_PRODUCT_KEY, "left"), "no_such_line"
        ),
        kept_lines=_apply_patches(lines, patches),
        stock=_apply_stock_movements(
            products, patches.withColumn("units_taken", added_units)
        ),
    )


def delete_lines(tables: OrderTables, requests: DataFrame) -> OrderChanges:
    """Delete the lines of each requested (order, product) key. Only its first request matches."""
    lines = tables.lines
    requests = checkpoint(requests)
    first_requests = requests.groupBy(*ORDER_PRODUCT_KEY).agg(F.min("seq").alias("seq"))
    deleted = materialize(
        first_requests.join(_aggregate_order_product_totals(lines), ORDER_PRODUCT_KEY)
    )
    matches = deleted.select("seq", F.col("stored_lines").alias("lines_affected"))
    return OrderChanges(
        outcomes=_reject_unmatched(
            requests.join(matches, "seq", "left"), "no_such_line"
        ),
        kept_lines=lines.join(deleted, ORDER_PRODUCT_KEY, "left_anti").select(
            *lines.columns
        ),
    )


def delete_orders(tables: OrderTables, requests: DataFrame) -> OrderChanges:
    """Delete each requested order and all its lines. Lines without a header are kept."""
    lines = tables.lines
    headers = tables.headers
    requests = checkpoint(requests)
    first_requests = requests.groupBy("order_id").agg(F.min("seq").alias("seq"))
    deleted = materialize(first_requests.join(headers.select("order_id"), "order_id"))
    line_counts = (
        lines.join(deleted, "order_id").groupBy("seq").agg(F.count("*").alias("_lines"))
    )
    matches = deleted.join(line_counts, "seq", "left").select(
        "seq", zero_if_null("_lines").alias("lines_affected")
    )
    return OrderChanges(
        outcomes=_reject_unmatched(
            requests.join(matches, "seq", "left"), "no_such_order"
        ),
        kept_lines=lines.join(deleted, "order_id", "left_anti").select(*lines.columns),
        headers=headers.join(deleted, "order_id", "left_anti").select(*headers.columns),
    )


def get_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the order's lines for each lookup, or a single ``not_found`` row."""
    lookups = requests.select("seq", "order_id")
    # An inner join can split a skewed order across tasks, which an outer join cannot.
    found = lookups.join(lines, "order_id")
    missing = join_aggregated(
        lookups, lines.select("order_id").distinct(), ["order_id"], "left_anti"
    )
    return found.withColumn("outcome", F.lit("found")).unionByName(
        missing.withColumn("outcome", F.lit("not_found")), allowMissingColumns=True
    )


def replay_requests(
    tables: OrderTables, requests: DataFrame, serve: bool = False
) -> OrderChanges:
    """Apply a mixed log of inserts, updates, line deletes and order deletes.

    Deletes neither restore stock nor block later inserts. Only stock requires sequential
    processing. Once the accepted inserts are known, a line is kept if it was created after the
    last delete that covers it, and each column takes the latest value set by a subsequent update.
    If ``serve`` is true, also resolve lookups and remove the headers of deleted orders.
    """
    lines, headers, products, all_lines = tables
    is_missing_key = (F.col("order_id").isNull() & ~is_request_type(GET)) | (
        F.col("product_id").isNull() & ~is_request_type(DELETE_ORDER, GET)
    )
    validated = checkpoint(
        validate_inserts(requests, products).withColumn(
            "reason", F.coalesce("reason", F.when(is_missing_key, "no_such_line"))
        )
    )
    valid_changes = validated.filter(
        F.col("reason").isNull() & is_request_type(*CHANGE_TYPES)
    )
    stored_totals = materialize(_aggregate_order_product_totals(lines))
    # Replay invalid requests as no-op events to capture the stock level at their seq.
    is_tracked = F.col("stock_qty").isNotNull()
    noop_values = {
        "action": TOUCH,
        "line_set": "",
        "stored_lines": 0,
        "stored_units": 0,
    }
    noop_events = validated.filter(
        F.col("reason").isNotNull() & is_tracked
    ).withColumns({name: F.lit(value) for name, value in noop_values.items()})
    events = checkpoint(
        _build_line_events(valid_changes, stored_totals).unionByName(noop_events)
    )
    processed = checkpoint(_with_outcome(apply_stock_events(events)))

    inserts = _get_accepted_inserts(processed)
    order_deletes = valid_changes.filter(is_request_type(DELETE_ORDER))
    # Expand order deletes into line deletes so that lines, the largest table, is joined only once.
    last_deletes = order_deletes.groupBy("order_id").agg(F.max("seq").alias("seq"))
    line_keys = stored_totals.select(*ORDER_PRODUCT_KEY).union(
        inserts.select(*ORDER_PRODUCT_KEY)
    )
    expanded_deletes = join_aggregated(
        line_keys, last_deletes, ["order_id"]
    ).withColumn("request_type", F.lit(DELETE))
    edits = valid_changes.filter(is_request_type(UPDATE, DELETE)).unionByName(
        expanded_deletes, allowMissingColumns=True
    )
    patches, order_delete_outcomes = run_concurrently(
        lines.sparkSession,
        [
            lambda: materialize(_get_latest_patches(edits)),
            lambda: _resolve_order_deletes(valid_changes, stored_totals, inserts),
        ],
    )
    outcomes = _union_invalid_requests(processed, validated.filter(~is_tracked))
    changes = OrderChanges(
        outcomes=outcomes.unionByName(order_delete_outcomes, allowMissingColumns=True),
        kept_lines=_apply_patches(lines, patches),
        new_lines=_build_new_lines(_apply_patches(inserts, patches, born=F.col("seq"))),
        stock=_apply_stock_movements(products, processed),
    )
    if not serve:
        return changes
    lookups = validated.filter(is_request_type(GET))
    lookup_outcomes = lookups.withColumn("lines_affected", F.lit(0))
    return changes._replace(
        outcomes=changes.outcomes.unionByName(
            lookup_outcomes, allowMissingColumns=True
        ),
        headers=headers.join(order_deletes.select("order_id"), "order_id", "left_anti"),
        answers=_resolve_lookups(
            lookups, valid_changes, lines if all_lines is None else all_lines, inserts
        ),
    )


def flag_late_requests(pending: DataFrame, applied: DataFrame) -> DataFrame:
    """Add ``is_late``: whether an ``applied`` request with a higher seq changed the same lines.

    Inserts do not conflict with each other, so a later insert never makes another insert late.
    """
    changes = applied.filter(is_request_type(*CHANGE_TYPES))
    latest_by_order = changes.groupBy("order_id").agg(
        F.max("seq").alias("_order_changed"),
        F.max(_seq_if_type(DELETE_ORDER)).alias("_order_deleted"),
    )
    latest_by_key = changes.groupBy(*ORDER_PRODUCT_KEY).agg(
        F.max("seq").alias("_pair_changed"),
        F.max(_seq_if_type(UPDATE, DELETE)).alias("_pair_edited"),
    )
    last_conflict_seq = (
        F.when(is_request_type(DELETE_ORDER, GET), F.col("_order_changed"))
        .when(is_request_type(INSERT), F.greatest("_pair_edited", "_order_deleted"))
        .otherwise(F.greatest("_pair_changed", "_order_deleted"))
    )
    joined = join_aggregated(
        join_aggregated(pending, latest_by_order, ["order_id"], "left"),
        latest_by_key,
        ORDER_PRODUCT_KEY,
        "left",
    )
    return joined.select(
        *pending.columns, is_true(last_conflict_seq > F.col("seq")).alias("is_late")
    )


def _resolve_order_deletes(
    changes: DataFrame, stored_totals: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Return the order deletes with ``lines_affected``, counting each line for its first delete."""
    order_deletes = changes.filter(is_request_type(DELETE_ORDER))
    create_events = stored_totals.select(
        *ORDER_PRODUCT_KEY, F.lit(_MIN_SEQ).alias("seq"), "stored_lines"
    ).union(inserts.select(*ORDER_PRODUCT_KEY, "seq", F.lit(1)))
    delete_events = changes.filter(is_request_type(DELETE, DELETE_ORDER)).select(
        *ORDER_PRODUCT_KEY, "seq", "request_type"
    )
    timeline = create_events.unionByName(delete_events, allowMissingColumns=True)
    reversed_timeline = checkpoint(
        timeline.join(order_deletes, "order_id", "semi").withColumn(
            "_age", -F.col("seq")
        )
    )
    reversed_timeline = with_last_preceding(
        reversed_timeline,
        ["order_id"],
        "_age",
        {"_by_order": _seq_if_type(DELETE_ORDER)},
    )
    line_events = reversed_timeline.filter(~is_true(is_request_type(DELETE_ORDER)))
    deleted_counts = (
        with_last_preceding(
            line_events, ORDER_PRODUCT_KEY, "_age", {"_by_pair": _seq_if_type(DELETE)}
        )
        .filter(~is_true(F.col("_by_pair") < F.col("_by_order")))
        .groupBy(F.col("_by_order").alias("seq"))
        .agg(F.sum("stored_lines").alias("_removed"))
    )
    return order_deletes.join(deleted_counts, "seq", "left").withColumn(
        "lines_affected", zero_if_null("_removed")
    )


def _resolve_lookups(
    lookups: DataFrame, changes: DataFrame, lines: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Return the order's lines as of each lookup's ``seq``, or a single ``not_found`` row."""
    seq = F.col("seq")
    created_seq = F.col("_born")
    line_columns = [*ORDER_PRODUCT_KEY, *_UPDATABLE_COLUMNS]
    order_filter = KeyBloomFilter(lookups, ["order_id"])
    changes, lines, inserts = (
        order_filter.split(df)[0] for df in (changes, lines, inserts)
    )
    all_lines = lines.select(
        *line_columns, *origin_columns(), F.lit(_MIN_SEQ).alias("_born")
    ).union(inserts.select(*line_columns, F.lit("request"), seq, seq))
    order_events = _with_last_order_delete(
        lookups.unionByName(changes.filter(is_request_type(DELETE_ORDER)))
    )
    candidate_lines = (
        order_events.filter(is_request_type(GET))
        .select("seq", "order_id", "_order_emptied")
        .join(all_lines, "order_id")
        .filter((created_seq < seq) & ~is_true(F.col("_order_emptied") > created_seq))
    )
    edits = changes.filter(is_request_type(UPDATE, DELETE)).select(
        "seq", "request_type", *line_columns
    )
    patch_columns = {"_deleted_at": _seq_if_type(DELETE)}
    for name in _UPDATABLE_COLUMNS:
        is_set = is_request_type(UPDATE) & F.col(name).isNotNull()
        patch_columns |= {
            f"_{name}_at": F.when(is_set, seq),
            f"_new_{name}": F.when(is_set, F.col(name)),
        }
    timeline = materialize(candidate_lines.unionByName(edits, allowMissingColumns=True))
    lines_with_patches = with_last_preceding(
        timeline, ORDER_PRODUCT_KEY, "seq", patch_columns
    ).filter(created_seq.isNotNull())
    found = checkpoint(
        _apply_joined_patches(lines_with_patches, created_seq).selectExpr(
            "seq",
            "order_id",
            "'found' AS outcome",
            "origin",
            "origin_id",
            *line_columns[1:],
        )
    )
    missing = lookups.join(found, "seq", "left_anti").selectExpr(
        "seq", "order_id", "'not_found' AS outcome"
    )
    return found.unionByName(missing, allowMissingColumns=True)


def _seq_if_type(*request_types: str) -> Column:
    return F.when(is_request_type(*request_types), F.col("seq"))


def _with_last_order_delete(requests: DataFrame) -> DataFrame:
    keyed_requests = requests.filter(F.col("order_id").isNotNull())
    return with_last_preceding(
        keyed_requests,
        ["order_id"],
        "seq",
        {"_order_emptied": _seq_if_type(DELETE_ORDER)},
    )


def _build_line_events(requests: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Build stock events. ``line_set`` identifies a key's lines since they were last deleted."""
    events = _with_last_order_delete(requests).filter(~is_request_type(DELETE_ORDER))
    events = with_last_preceding(
        events, ORDER_PRODUCT_KEY, "seq", {"_pair_emptied": _seq_if_type(DELETE)}
    )
    last_delete_seq = F.greatest("_order_emptied", "_pair_emptied")
    action = F.when(is_request_type(INSERT), ADD).when(
        is_request_type(UPDATE) & F.col("qty").isNotNull(), RESIZE
    )
    return join_aggregated(events, stored_totals, ORDER_PRODUCT_KEY, "left").select(
        *requests.columns,
        action.otherwise(TOUCH).alias("action"),
        F.concat_ws(":", "order_id", last_delete_seq).alias("line_set"),
        zero_if_null(F.when(last_delete_seq.isNull(), F.col("stored_lines"))).alias(
            "stored_lines"
        ),
        zero_if_null(F.when(last_delete_seq.isNull(), F.col("stored_units"))).alias(
            "stored_units"
        ),
    )


def _aggregate_order_product_totals(lines: DataFrame) -> DataFrame:
    """Count stored lines and units per (order, product) key, aggregating before the shuffle."""
    return lines.groupBy(*ORDER_PRODUCT_KEY).agg(
        F.count("*").alias("stored_lines"), F.sum("qty").alias("stored_units")
    )


def _get_latest_patches(requests: DataFrame) -> DataFrame:
    """Return each key's last delete seq, and the seq and value of each column's last update."""
    aggregations = [F.max(_seq_if_type(DELETE)).alias("_deleted_at")]
    for name in _UPDATABLE_COLUMNS:
        update_seq = F.when(
            is_request_type(UPDATE) & F.col(name).isNotNull(), F.col("seq")
        )
        aggregations += [
            F.max(update_seq).alias(f"_{name}_at"),
            F.max_by(name, update_seq).alias(f"_new_{name}"),
        ]
    return requests.groupBy(*ORDER_PRODUCT_KEY).agg(*aggregations)


def _apply_patches(
    lines: DataFrame, patches: DataFrame, born: Column | None = None
) -> DataFrame:
    """Apply the deletes and updates in ``patches``.

    If ``born``, the seq that created the line, is given, only later changes apply.
    """
    patched = _apply_joined_patches(
        lines.join(patches, ORDER_PRODUCT_KEY, "left"), born
    )
    if "line_total" in lines.columns:
        is_unchanged = F.greatest(
            *(f"_{name}_at" for name in _UPDATABLE_COLUMNS)
        ).isNull()
        line_total = F.when(is_unchanged, F.col("line_total")).otherwise(_line_total())
        patched = patched.withColumn("line_total", line_total)
    return patched.select(*lines.columns)


def _apply_joined_patches(lines: DataFrame, born: Column | None) -> DataFrame:
    """Like :func:`_apply_patches`, for lines that already have their patch columns."""

    def should_apply(seq_column: str) -> Column:
        change_seq = F.col(seq_column)
        return change_seq.isNotNull() if born is None else is_true(change_seq > born)

    updated_columns = {
        name: F.when(should_apply(f"_{name}_at"), F.col(f"_new_{name}")).otherwise(
            F.col(name)
        )
        for name in _UPDATABLE_COLUMNS
    }
    return lines.filter(~should_apply("_deleted_at")).withColumns(updated_columns)


def _with_outcome(processed: DataFrame) -> DataFrame:
    """Set ``reason`` on requests that affected no lines, and fill defaults on accepted inserts."""
    is_rejected = F.col("lines_affected") == 0
    is_accepted_insert = is_request_type(INSERT) & ~is_rejected
    reason = F.when(is_rejected & is_request_type(INSERT), "no_stock").when(
        is_rejected, "no_such_line"
    )
    return processed.withColumns(
        {
            "reason": F.coalesce("reason", reason),
            "unit_price": F.coalesce(
                "unit_price", F.when(is_accepted_insert, F.col("list_price"))
            ),
            "discount": F.coalesce(
                "discount", F.when(is_accepted_insert, 0).cast("decimal(5,2)")
            ),
        }
    )


def _union_invalid_requests(processed: DataFrame, validated: DataFrame) -> DataFrame:
    invalid = validated.filter(F.col("reason").isNotNull()).withColumn(
        "lines_affected", F.lit(0)
    )
    return processed.unionByName(invalid, allowMissingColumns=True)


def _reject_unmatched(requests: DataFrame, reason: str) -> DataFrame:
    is_unmatched = F.col("lines_affected").isNull()
    return requests.withColumns(
        {
            "reason": F.when(is_unmatched, reason),
            "lines_affected": zero_if_null("lines_affected"),
        }
    )


def _get_accepted_inserts(processed: DataFrame) -> DataFrame:
    accepted = processed.filter(is_request_type(INSERT) & F.col("reason").isNull())
    return accepted.select("seq", *ORDER_PRODUCT_KEY, *_UPDATABLE_COLUMNS)


def _build_new_lines(inserts: DataFrame) -> DataFrame:
    return inserts.withColumnRenamed("seq", "request_seq").withColumn(
        "line_total", _line_total()
    )


def _line_total() -> Column:
    return (
        F.col("unit_price") * F.col("qty") * (1 - zero_if_null("discount"))
    ).try_cast(MONEY_TYPE)


def _apply_stock_movements(products: DataFrame, movements: DataFrame) -> DataFrame:
    deductions = movements.groupBy("product_id").agg(
        F.sum("units_taken").alias("units_taken")
    )
    remaining_qty = F.col("stock_qty") - F.col("units_taken")
    changed_products = products.join(deductions, "product_id").filter(
        remaining_qty != F.col("stock_qty")
    )
    return changed_products.select("product_id", remaining_qty.alias("stock_qty"))
