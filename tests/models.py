"""Sequential reference implementations of the order-dependent jobs, used as test oracles."""

from __future__ import annotations

import math
from collections import defaultdict


def deduplicate_and_sort(requests: list[dict]) -> list[dict]:
    """Return the requests deduplicated and sorted by ``seq``."""
    by_seq = {request["seq"]: request for request in requests}
    return [by_seq[seq] for seq in sorted(by_seq)]


class ReferenceOrderBook:
    """In-memory model of order lines and stock that applies requests sequentially."""

    def __init__(self, lines: list[dict], products: list[dict]):
        self.orders = defaultdict(list)
        for line in lines:
            self.orders[line["order_id"]].append(
                {**line, "origin": ("stored", line["line_id"])}
            )
        self.prices = {
            product["product_id"]: product["list_price"] for product in products
        }
        self.stock = {
            product["product_id"]: product["stock_qty"] for product in products
        }
        self.refused = {}
        self.removed = {}
        self.answers = []

    def take_all(self, requests: list[dict]) -> ReferenceOrderBook:
        for request in deduplicate_and_sort(requests):
            if request["request_type"] in (
                "insert",
                "update",
                "delete",
                "delete_order",
            ):
                if not getattr(self, f"_{request['request_type']}")(request):
                    self.refused[request["seq"]] = self.stock.get(request["product_id"])
            elif request["request_type"] == "get":
                self._get(request)
        return self

    def final_lines(self) -> list[tuple]:
        columns = ("order_id", "product_id", "qty", "unit_price", "discount")
        return [
            (
                *line["origin"],
                *(line[name] for name in columns),
                self.stock.get(line["product_id"]),
            )
            for lines in self.orders.values()
            for line in lines
        ]

    def _get(self, request: dict) -> None:
        columns = ("product_id", "qty", "unit_price", "discount")
        lines = self.orders[request["order_id"]]
        matches = [
            ("found", *line["origin"], *(line[name] for name in columns))
            for line in lines
        ]
        for response in matches or [("not_found", *[None] * 6)]:
            self.answers.append((request["seq"], request["order_id"], *response))

    def _insert(self, request: dict) -> bool:
        product_id = request["product_id"]
        qty = request["qty"]
        if (
            request["order_id"] is None
            or product_id not in self.stock
            or qty is None
            or qty < 1
        ):
            return False
        if self.stock[product_id] is not None and qty > self.stock[product_id]:
            return False
        line = {**request, "origin": ("request", request["seq"])}
        if line["unit_price"] is None:
            line["unit_price"] = self.prices[product_id]
        line["discount"] = line["discount"] or 0
        self.orders[request["order_id"]].append(line)
        self._take(product_id, qty)
        return True

    def _update(self, request: dict) -> bool:
        for line in self._named_lines(request):
            if request["qty"] is not None:
                self._take(line["product_id"], request["qty"] - line["qty"])
            for name in ("qty", "unit_price", "discount"):
                if request[name] is not None:
                    line[name] = request[name]
        return bool(self._named_lines(request))

    def _delete(self, request: dict) -> bool:
        matched_lines = self._named_lines(request)
        for line in matched_lines:
            self.orders[request["order_id"]].remove(line)
        return bool(matched_lines)

    def _delete_order(self, request: dict) -> bool:
        self.removed[request["seq"]] = len(self.orders[request["order_id"]])
        self.orders[request["order_id"]].clear()
        return request["order_id"] is not None

    def _named_lines(self, request: dict) -> list[dict]:
        lines = self.orders[request["order_id"]]
        return [line for line in lines if line["product_id"] == request["product_id"]]

    def _take(self, product_id: int, qty: int) -> None:
        if self.stock.get(product_id) is not None:
            self.stock[product_id] -= qty


def get_valid_gpa(student: dict) -> float | None:
    return (
        None if student["gpa"] is None or math.isnan(student["gpa"]) else student["gpa"]
    )


def reference_allocation(students: list[dict], subjects: list[dict]) -> list[tuple]:
    """Return ``(student_id, subject_id, preference)`` per student, with nulls if unallocated."""
    seats = {
        subject["subject_id"]: subject["remaining_seats"] or 0 for subject in subjects
    }
    results = []
    ranked_students = sorted(
        students,
        key=lambda s: (
            get_valid_gpa(s) is None,
            -(get_valid_gpa(s) or 0),
            s["student_id"],
        ),
    )
    for student in ranked_students:
        available_choices = [
            (entry["preference"], entry["subject_id"])
            for entry in student["preferences"] or []
            if entry
            and entry["preference"] is not None
            and seats.get(entry["subject_id"], 0) > 0
        ]
        preference, subject = min(available_choices, default=(None, None))
        if available_choices:
            seats[subject] -= 1
        results.append((student["student_id"], subject, preference))
    return results


def reference_subject_history(
    allotments: list[dict], requests: list[dict]
) -> list[tuple]:
    """Apply all requests and return history rows as ``(student_id, subject_id, is_valid, seq)``."""
    history = defaultdict(list)
    for row in allotments:
        history[row["student_id"]].append({**row, "seq": None})
    for request in deduplicate_and_sort(requests):
        student_id, subject_id = request["student_id"], request["subject_id"]
        if student_id is None or subject_id is None:
            continue
        current_rows = [row for row in history[student_id] if row["is_valid"]]
        if not current_rows or any(
            row["subject_id"] not in (None, subject_id) for row in current_rows
        ):
            for row in current_rows:
                row["is_valid"] = False
            history[student_id].append({**request, "is_valid": True})
    columns = ("student_id", "subject_id", "is_valid", "seq")
    return [
        tuple(row[name] for name in columns)
        for rows in history.values()
        for row in rows
    ]


def reference_subject_totals(
    allotments: list[dict], requests: list[dict]
) -> list[tuple]:
    """Return each student's request count, change count, and latest change's subject and seq."""
    request_counts = defaultdict(int)
    changes = defaultdict(list)
    for request in deduplicate_and_sort(requests):
        if request["student_id"] is not None and request["subject_id"] is not None:
            request_counts[request["student_id"]] += 1
    for student_id, subject_id, _, seq in reference_subject_history(
        allotments, requests
    ):
        if seq is not None:
            changes[student_id].append((subject_id, seq))
    return [
        (
            student_id,
            count,
            len(changes[student_id]),
            *(changes[student_id] or [(None, None)])[-1],
        )
        for student_id, count in request_counts.items()
    ]


def reference_subtree_rollup(parents: dict, weights: dict) -> list[tuple]:
    """Return ``(node, depth, root, descendants, descendant_weight)`` for each node."""
    depth_and_root = {}
    descendant_weights = defaultdict(list)
    for node in parents:
        visited, ancestor = {node}, node
        while parents[ancestor] in parents and parents[ancestor] not in visited:
            ancestor = parents[ancestor]
            visited.add(ancestor)
            descendant_weights[ancestor].append(weights[node] or 0)
        depth_and_root[node] = (
            len(visited) - 1,
            None if parents[ancestor] in visited else ancestor,
        )
    return [
        (
            node,
            *depth_and_root[node],
            len(descendant_weights[node]),
            sum(descendant_weights[node]),
        )
        for node in parents
    ]
