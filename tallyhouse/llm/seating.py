"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

The customers of a restaurant sit at tables, and each table serves one dish drawn from the parent
restaurant. Predictions depend only on the table count per dish, so the sampler marginalizes out
individual table assignments. With discount ``d`` and strength ``s``, a seating has the weight

    s (s + d) ... (s + (T - 1) d)  x  product over dishes of  S(c, t) parent(dish)^t,

where a dish has ``c`` customers at ``t`` tables, ``T`` is the sum of ``t``, and ``S`` is a
generalized Stirling number. The first factor is a moment of an auxiliary gamma variable. Given that
variable, all dishes are independent, so one restaurant can be resampled across many executors.

The discount is fixed at 0.5, for which ``S(c, t) = (2c - t - 1)! / ((t - 1)! (c - t)! 4^(c - t))``.
This makes each step exact and constant-time, even for a dish with billions of customers.
"""

from __future__ import annotations

import numpy as np

DISCOUNT = 0.5

_INNER_STEPS = 3


def sample_new_table_rates(
    rng: np.random.Generator, tables: np.ndarray, strength: float
) -> np.ndarray:
    """Sample each restaurant's rate of opening a new table, given its table count."""
    return DISCOUNT * rng.gamma(strength / DISCOUNT + tables)


def sample_table_counts(
    rng: np.random.Generator,
    customers: np.ndarray,
    tables: np.ndarray,
    rates: np.ndarray | float,
) -> np.ndarray:
    """Resample each dish's table count with probability proportional to ``S(customers, t) rate^t``.

    The factorial in the numerator is also a moment of an auxiliary gamma variable. Given that
    variable, every customer after the first opens a table with the same probability.
    """
    for _ in range(_INNER_STEPS):
        aux_gamma = rng.gamma(2 * customers - tables)
        tables = 1 + rng.binomial(customers - 1, 4 * rates / (4 * rates + aux_gamma))
    return tables


def sample_dish_masses(
    rng: np.random.Generator, customers: np.ndarray, tables: np.ndarray, rate: float
) -> np.ndarray:
    """Sample a restaurant's unnormalized distribution over dishes, given its seating.

    Each mass is a gamma term for occupied tables plus an inverse Gaussian term for unopened ones.
    """
    return rng.gamma(customers - DISCOUNT * tables) + rng.wald(
        rate, 2 * rate**2, len(customers)
    )


def predictive_probability(
    customers: np.ndarray,
    tables: np.ndarray,
    total_customers: np.ndarray,
    total_tables: np.ndarray,
    strength: float,
    parent: np.ndarray | float,
) -> np.ndarray:
    """Return the probability that the next customer gets a dish, at an existing or new table."""
    new_table_weight = strength + DISCOUNT * total_tables
    return (customers - DISCOUNT * tables + new_table_weight * parent) / (
        strength + total_customers
    )
