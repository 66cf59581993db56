"""Repeat-order propensity scores, trained on order history.

The model is a logistic regression on order frequency and recency. To avoid leaking data from after
the cutoff, training uses an as-of date one horizon earlier: features come from the orders before
that date, and labels from the orders between it and the cutoff. If the history is shorter than two
horizons, its midpoint is used instead, so that both the feature and label windows have orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_literal,
    to_calendar_date,
    timestamp_ntz_literal,
)
from tallyhouse.session import checkpoint

_HALF_YEAR_DAYS = 184
_LOOKBACK_DAYS = (_HALF_YEAR_DAYS // 2, _HALF_YEAR_DAYS, 2 * _HALF_YEAR_DAYS)


def score_repeat_orders(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return ``prior_orders, ordered_again, score`` per customer with an order before ``cutoff``.

    ``orders`` has ``customer_id`` and ``order_date``. ``score`` is the probability of an order
    within ``horizon_days`` of the cutoff. ``ordered_again`` is the actual outcome; it is returned
    for evaluation only and is not used to train the model.
    """
    horizon = timedelta(days=horizon_days)
    past_orders = orders.filter(F.col("order_date") < timestamp_ntz_literal(cutoff))
    first_order_date = (
        past_orders.select(F.min(to_calendar_date("order_date"))).first()[0] or cutoff
    )
    label_days = min(horizon_days, (cutoff - first_order_date).days // 2)
    snapshots = checkpoint(
        orders.filter(F.col("order_date") < timestamp_ntz_literal(cutoff + horizon))
        .groupBy("customer_id")
        .agg(
            _customer_features(cutoff - timedelta(days=label_days), label_days).alias(
                "then"
            ),
            _customer_features(cutoff, horizon_days).alias("now"),
        )
        .filter(F.col("now.prior_orders") > 0)
    )
    examples = snapshots.select("then.*").filter(F.col("prior_orders") > 0)
    score = _fit_model(examples).alias("score")
    scoring_features = snapshots.select("customer_id", "now.*")
    return scoring_features.select(
        "customer_id", "prior_orders", "ordered_again", score
    )


def _customer_features(as_of: date, horizon_days: int) -> Column:
    """Aggregate a customer's features before ``as_of`` and ``ordered_again`` label into a struct."""
    age_days = F.datediff(date_literal(as_of), to_calendar_date("order_date"))
    prior_age_days = F.when(age_days > 0, age_days)
    return F.struct(
        F.count(prior_age_days).alias("prior_orders"),
        F.min(prior_age_days).alias("days_since_last"),
        F.max(prior_age_days).alias("days_since_first"),
        *(
            F.count_if(prior_age_days <= days).alias(f"last_{days}")
            for days in _LOOKBACK_DAYS
        ),
        F.bool_or((age_days <= 0) & (age_days > -horizon_days)).alias("ordered_again"),
    )


def _fit_model(examples: DataFrame) -> Column:
    """Fit the model and return it as a scoring expression over the feature columns.

    If all examples have the same label, no classifier can be trained, so the score is the base
    rate with Laplace (add-one) smoothing.
    """
    label = F.col("ordered_again")
    positives, negatives = examples.select(
        F.count_if(label), F.count_if(~label)
    ).first()
    if not (positives and negatives):
        return F.lit((positives + 1) / (positives + negatives + 2))

    features = [F.log1p(name) for name in examples.columns if name != "ordered_again"]
    training_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
