"""Tests for sketch error bounds and the propensity model's performance on held-out orders."""

import bisect
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.customers import approx_active_customers, repeat_order_propensity
from tallyhouse.plans.sales import approx_order_value_quantiles
from tests.support import assert_rows, load, records

CUTOFF = datetime(2020, 1, 1)
HORIZON_END = datetime(2020, 7, 1)


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def folder(request, data_root):
    is_large = request.param == "large"
    return (
        str(data_root / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def area_under_curve(scores, labels):
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    concordant_counts = [
        (bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score))
        / 2
        for score, label in zip(scores, labels)
        if label
    ]
    return sum(concordant_counts) / (len(concordant_counts) * len(negatives))


def test_approx_active_customers_is_within_five_percent(spark, folder):
    customers_by_day = defaultdict(list)
    for order in load(folder, "order_headers"):
        customers_by_day[order["order_date"].date()].append(order["customer_id"])
    rows = records(approx_active_customers(spark, folder))
    assert sorted(row["order_day"] for row in rows) == sorted(customers_by_day)
    for row in rows:
        window = [
            c
            for n in range(30)
            for c in customers_by_day.get(row["order_day"] - timedelta(n), [])
        ]
        exact_count = len(set(window))
        assert row["order_count"] == len(window)
        assert abs(row["active_customers"] - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    country_by_address = {
        row["address_id"]: row["country"] for row in load(folder, "addresses")
    }
    totals_by_country = defaultdict(list)
    for order in load(folder, "order_headers"):
        if order["total_due"] is not None:
            totals_by_country[
                country_by_address.get(order["ship_to_address_id"])
            ].append(order["total_due"])
    rows = records(approx_order_value_quantiles(spark, folder))
    assert Counter(row["country"] for row in rows) == Counter(totals_by_country.keys())
    for row in rows:
        values = sorted(totals_by_country[row["country"]])
        assert row["order_count"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for quantile, estimate in (
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ):
            assert estimate in values
            assert (
                bisect.bisect_left(values, estimate)
                <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                bisect.bisect_right(values, estimate)
                >= (quantile - 0.002) * len(values) - 1
            )


@pytest.mark.parametrize("total", ["999999999999999.9999", "-123456789012345.6789"])
def test_quantiles_preserve_decimal_precision(spark, tables, total):
    input_dir = tables(order_headers=[{"order_id": 1, "total_due": Decimal(total)}])
    assert_rows(
        approx_order_value_quantiles(spark, input_dir),
        [(None, 1, *[Decimal(total)] * 3)],
    )


def test_model_auc_meets_recent_order_count_baseline(spark, folder):
    orders = load(folder, "order_headers")

    def count_orders(start, end):
        return Counter(
            o["customer_id"] for o in orders if start <= o["order_date"] < end
        )

    rows = records(repeat_order_propensity(spark, folder))
    prior_counts = count_orders(datetime.min, CUTOFF)
    holdout_counts = count_orders(CUTOFF, HORIZON_END)
    assert_rows(
        [
            (row["customer_id"], row["prior_orders"], row["ordered_again"])
            for row in rows
        ],
        [
            (customer_id, count, customer_id in holdout_counts)
            for customer_id, count in prior_counts.items()
        ],
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    if len(rows) > 1000:
        labels = [row["ordered_again"] for row in rows]
        recent_counts = count_orders(CUTOFF - timedelta(184), CUTOFF)
        baseline_auc = area_under_curve(
            [recent_counts[row["customer_id"]] for row in rows], labels
        )
        assert area_under_curve([row["score"] for row in rows], labels) >= baseline_auc


def test_scores_ignore_orders_on_or_after_cutoff(spark, sample_dir, tables):
    def compute_scores(input_dir):
        rows = records(repeat_order_propensity(spark, input_dir))
        return {row["customer_id"]: row["score"] for row in rows}

    prior_orders = [
        order
        for order in load(sample_dir, "order_headers")
        if order["order_date"] < CUTOFF
    ]
    assert compute_scores(tables(order_headers=prior_orders)) == pytest.approx(
        compute_scores(sample_dir), abs=1e-12
    )


def test_model_learns_from_small_training_set(spark, tables):
    # Customers with fewer orders are the ones who reorder here, contrary to the usual heuristic.
    days_ago = {n: [400, 100] if n < 29 else [400, 300, 250, 200] for n in range(58)}
    days_ago |= {100: [218], 101: [218, 118, 68, 18]}
    orders = [
        {"customer_id": n, "order_date": CUTOFF - timedelta(d)}
        for n in days_ago
        for d in days_ago[n]
    ]
    rows = records(repeat_order_propensity(spark, tables(order_headers=orders)))
    scores = {row["customer_id"]: row["score"] for row in rows}
    assert scores[100] > 0.9 > 0.1 > scores[101]


def test_model_learns_from_history_shorter_than_horizon(spark, data_root, tables):
    orders = load(data_root / "sf0.1", "order_headers")
    recent_orders = [
        order for order in orders if order["order_date"] >= CUTOFF - timedelta(180)
    ]
    rows = records(repeat_order_propensity(spark, tables(order_headers=recent_orders)))
    scores, labels, prior_counts = (
        [row[name] for row in rows]
        for name in ("score", "ordered_again", "prior_orders")
    )
    assert abs(sum(scores) - sum(labels)) < 0.1 * len(rows)
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve(prior_counts, labels) - 0.02
    )
