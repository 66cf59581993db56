"""Jobs that apply request batches to the order header, order line and stock tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.jobs.requests import RequestLog
from tallyhouse.operators import order_lines
from tallyhouse.operators.joins import KeyBloomFilter
from tallyhouse.operators.order_lines import (
    CHANGE_TYPES,
    DELETE,
    DELETE_ORDER,
    GET,
    INSERT,
    ORDER_PRODUCT_KEY,
    UPDATE,
    OrderChanges,
    OrderTables,
    is_request_type,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.splits import PartitionSubset, PartitionSpec
from tallyhouse.sources.tables import (
    STOCK_TABLE,
    register_raw_table,
    read_current,
    read_table,
)
from tallyhouse.sources.warehouse import Warehouse, create_empty_df

LINES = "order_lines"
HEADERS = "order_headers"
LOOKUPS = "order_lookups"
REQUEST_LOG = RequestLog("applied_order_requests", "refused_order_requests")

_LAST_LINE_ID = "last_line_id"
_LOG_COLUMNS = (
    "seq",
    "requested_at",
    "request_type",
    "order_id",
    "product_id",
    "qty",
    "unit_price",
    "discount",
)
_OUTCOME_SCHEMA = """
    seq bigint, order_id bigint, outcome string, origin string, origin_id bigint, product_id bigint,
    qty int, unit_price decimal(19,4), discount decimal(5,2)"""

_Operator = Callable[[OrderTables, DataFrame], OrderChanges]


class OrderBook:
    """Maintains a warehouse's orders, lines and stock, seeded from the raw tables in ``data_dir``.

    Each write method filters a batch to its request types, skips already processed requests, and
    commits the changed tables atomically with the request log, so they stay consistent if the job
    is interrupted. A request is rejected as ``late`` if a later request of those types has already
    changed its lines. Only the order id partitions that a batch references are read and rewritten,
    and within those, only the rows it may change or look up are joined to it.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.warehouse = warehouse
        self._data_dir = data_dir
        if LINES not in warehouse or HEADERS not in warehouse:
            partition_spec = PartitionSpec.by_range(
                read_table(warehouse.spark, data_dir, HEADERS), "order_id"
            )
            register_raw_table(
                warehouse, data_dir, LINES, partition_spec, added="request_seq bigint"
            )
            register_raw_table(warehouse, data_dir, HEADERS, partition_spec)

    def lines(self) -> DataFrame:
        """Return the order lines. ``request_seq`` identifies the inserting request, if any."""
        return self.warehouse.read(LINES)

    def headers(self) -> DataFrame:
        """Return the order headers."""
        return self.warehouse.read(HEADERS)

    def products(self) -> DataFrame:
        """Return each product's ``list_price`` and current ``stock_qty``."""
        products = read_current(self.warehouse, self._data_dir, "products")
        return products.select(
            "product_id", "list_price", F.col("stock_qty").cast("long")
        )

    def request_log(self) -> DataFrame:
        """Return all processed requests, with ``lines_affected`` and any rejection ``reason``."""
        return REQUEST_LOG.read(self.warehouse)

    def lookups(self) -> DataFrame:
        """Return all lookup results: one row per matching line, or one explaining a miss."""
        if LOOKUPS in self.warehouse:
            return self.warehouse.read(LOOKUPS)
        return create_empty_df(
            self.warehouse.spark, StructType.fromDDL(_OUTCOME_SCHEMA)
        )

    def insert(self, requests: DataFrame) -> None:
        """Append lines with new ids and decrement stock. Existing lines are not rewritten."""
        self._apply(order_lines.insert_lines, requests, [INSERT])

    def update(self, requests: DataFrame) -> None:
        """Apply partial updates to lines and adjust stock by the change in quantity."""
        self._apply(order_lines.update_lines, requests, [UPDATE])

    def delete(self, requests: DataFrame) -> None:
        """Delete lines by order and product. Stock is not restored."""
        self._apply(order_lines.delete_lines, requests, [DELETE])

    def delete_orders(self, requests: DataFrame) -> None:
        """Delete orders and their lines, including orders whose header ``replay`` left in place."""
        self._finish_order_deletes(requests, [HEADERS, LINES])
        self._apply(order_lines.delete_orders, requests, [DELETE_ORDER])

    def replay(self, requests: DataFrame) -> None:
        """Apply all four change types to lines and stock, in order. Headers are not modified."""
        self._apply(order_lines.replay_requests, requests, CHANGE_TYPES)

    def serve(self, requests: DataFrame) -> None:
        """Apply requests like ``replay``, but also delete order headers and serve lookups.

        Each lookup's point-in-time result, as of its ``seq``, is appended to ``order_lookups``.
        """
        self._finish_order_deletes(requests, [HEADERS])
        self._apply(
            partial(order_lines.replay_requests, serve=True),
            requests,
            [*CHANGE_TYPES, GET],
        )

    def _apply(
        self, operator: _Operator, requests: DataFrame, request_types: Sequence[str]
    ) -> None:
        warehouse = self.warehouse
        pending = REQUEST_LOG.pending(
            warehouse,
            requests.filter(is_request_type(*request_types)).select(*_LOG_COLUMNS),
        )
        if pending is None:
            return
        pending, late_outcomes = self._set_late_aside(pending, request_types)
        lines, headers = self._concerned(pending, request_types)
        all_lines = warehouse.read(LINES, lines.parts)
        tables = OrderTables(lines.rows, headers.rows, self.products(), all_lines)
        changes = operator(tables, pending)

        outcomes = _to_log_rows(changes.outcomes).unionByName(
            _to_log_rows(late_outcomes)
        )
        replace = {}
        append = REQUEST_LOG.entries(outcomes)
        marks = {}
        if changes.kept_lines is not None:
            replace[LINES] = lines.holding(changes.kept_lines)
        if changes.headers is not None:
            replace[HEADERS] = headers.holding(changes.headers)
        if changes.stock is not None:
            replace[STOCK_TABLE] = self._with_levels(changes.stock)
        if changes.answers is not None:
            late_lookups = late_outcomes.filter(is_request_type(GET)).selectExpr(
                "seq", "order_id", "reason AS outcome"
            )
            append[LOOKUPS] = changes.answers.unionByName(
                late_lookups, allowMissingColumns=True
            )
        if changes.new_lines is not None:
            inserted_lines, marks[_LAST_LINE_ID] = self._with_line_ids(
                changes.new_lines
            )
            if LINES in replace:
                replace[LINES] = lines.holding(
                    changes.kept_lines.unionByName(inserted_lines)
                )
            else:
                append[LINES] = inserted_lines
        partition_specs = {
            STOCK_TABLE: PartitionSpec.by_hash(warehouse.spark, "product_id")
        }
        warehouse.commit(
            replace=replace, append=append, marks=marks, split_by=partition_specs
        )

    def _concerned(
        self, pending: DataFrame, request_types: Sequence[str]
    ) -> tuple[PartitionSubset, PartitionSubset]:
        """Return the batch's line and header partitions, splitting off rows it cannot modify.

        Inserts and lookups modify no existing rows, and only order deletes affect rows outside
        their own (order, product) key.
        """
        lines = self.warehouse.section(LINES, pending)
        headers = PartitionSubset(
            self.warehouse.read(HEADERS, lines.parts), lines.parts
        )
        bloom_filters = []
        if DELETE_ORDER in request_types:
            bloom_filters.append(
                KeyBloomFilter(
                    pending.filter(is_request_type(DELETE_ORDER)), ["order_id"]
                )
            )
            headers = headers.divided(*bloom_filters[0].split(headers.rows))
        if {UPDATE, DELETE} & {*request_types}:
            bloom_filters.append(
                KeyBloomFilter(
                    pending.filter(is_request_type(UPDATE, DELETE)), ORDER_PRODUCT_KEY
                )
            )
        if bloom_filters:
            lines = lines.divided(
                *bloom_filters[0].split(lines.rows, *bloom_filters[1:])
            )
        return lines, headers

    def _set_late_aside(
        self, pending: DataFrame, request_types: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the requests that can still be applied, and rejection outcomes for late ones."""
        late_requests = pending.limit(0)
        if REQUEST_LOG.applied in self.warehouse:
            applied_since = REQUEST_LOG.applied_after(self.warehouse, pending).filter(
                is_request_type(*request_types)
            )
            if not applied_since.isEmpty():
                flagged = checkpoint(
                    order_lines.flag_late_requests(pending, applied_since)
                )
                pending, late_requests = (
                    flagged.filter(condition).drop("is_late")
                    for condition in ("NOT is_late", "is_late")
                )
        stock_levels = self.products().select(
            "product_id", F.col("stock_qty").alias("stock_after")
        )
        rejection_cols = {"reason": F.lit("late"), "lines_affected": F.lit(0)}
        return pending, late_requests.join(
            stock_levels, "product_id", "left"
        ).withColumns(rejection_cols)

    def _finish_order_deletes(self, requests: DataFrame, tables: Sequence[str]) -> None:
        """Remove from ``tables`` the orders deleted by ``replay``, which leaves their headers."""
        if REQUEST_LOG.applied not in self.warehouse:
            return
        applied_deletes = self.warehouse.read(REQUEST_LOG.applied).filter(
            is_request_type(DELETE_ORDER)
        )
        matched_deletes = applied_deletes.join(
            requests.filter(is_request_type(DELETE_ORDER)), "seq", "left_semi"
        )
        order_ids = materialize(matched_deletes.select("order_id"))
        remaining_ids = materialize(
            self.warehouse.section(HEADERS, order_ids)
            .of_keys(order_ids)
            .select("order_id")
        )
        if not remaining_ids.isEmpty():
            subsets = {
                name: self.warehouse.section(name, remaining_ids) for name in tables
            }
            self.warehouse.commit(
                replace={
                    name: subset.with_keys_replaced(remaining_ids, subset.rows.limit(0))
                    for name, subset in subsets.items()
                }
            )

    def _with_levels(self, stock_updates: DataFrame) -> PartitionSubset:
        """Return the affected stock partitions with ``stock_updates`` upserted."""
        if STOCK_TABLE not in self.warehouse:
            return PartitionSubset(stock_updates)
        stock_updates = materialize(stock_updates)
        return self.warehouse.section(STOCK_TABLE, stock_updates).with_keys_replaced(
            stock_updates.select("product_id"), stock_updates
        )

    def _with_line_ids(self, new_lines: DataFrame) -> tuple[DataFrame, int]:
        """Assign line ids and return the lines in the table schema, with the last id assigned.

        Ids of deleted lines are never reused.
        """
        last_line_id = self.warehouse.mark(_LAST_LINE_ID)
        if last_line_id is None:
            raw_lines = read_table(self.warehouse.spark, self._data_dir, LINES)
            last_line_id = raw_lines.select(F.max("line_id")).first()[0] or 0
        numbered_lines = with_row_number(new_lines, ["request_seq"], "line_id")
        lines_with_ids = numbered_lines.withColumn(
            "line_id", F.col("line_id") + last_line_id
        )
        conformed_lines = self.warehouse.read(LINES, parts=()).unionByName(
            lines_with_ids, allowMissingColumns=True
        )
        return conformed_lines, last_line_id + numbered_lines.count()


def _to_log_rows(outcomes: DataFrame) -> DataFrame:
    stock_after = (
        F.col("stock_after") if "stock_after" in outcomes.columns else F.lit(None)
    )
    lines_affected = F.col("lines_affected").cast("long")
    return outcomes.select(
        *_LOG_COLUMNS,
        lines_affected,
        stock_after.cast("long").alias("stock_after"),
        "reason",
    )
