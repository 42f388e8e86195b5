"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables per dish, so that count
is sampled directly, for all customers of a dish at once (Buntine and Hutter, "A Bayesian View of the
Poisson-Dirichlet Process", 2012). Given a new-table weight w, the probability that c customers occupy
t tables is proportional to S(c, t) * w**t, where S is the generalized Stirling number for the discount.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from roomtide.llm.arrays import iter_group_indices, slices_by_size

# Largest customer count for which table counts are sampled using exact Stirling numbers.
EXACT_CUSTOMERS = 256
_WEIGHT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def seated_weight(self, customers, tables):
        """Return the unnormalized probability that the next customer joins an existing table for a dish."""
        return customers - self.discount * tables

    def new_table_weight(self, total_tables):
        """Return the unnormalized probability that the next customer opens a new table for any dish."""
        return self.strength + self.discount * total_tables

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count for each dish, given its customer count and new-table weight."""
        tables = np.ones_like(customers)
        for count, dish_idx in iter_group_indices(
            np.minimum(customers, EXACT_CUSTOMERS + 1).astype(np.int16)
        ):
            if count == 1:
                continue
            if count > EXACT_CUSTOMERS:
                tables[dish_idx] = self._draw_for_crowds(
                    customers[dish_idx], weights[dish_idx], rng
                )
                continue
            log_stirling = _log_stirling(self.discount)[count, 1 : count + 1, None]
            for batch_slice in slices_by_size(customers[dish_idx], _WEIGHT_BATCH_SIZE):
                batch_idx = dish_idx[batch_slice]
                logits = log_stirling + np.outer(
                    np.arange(count), np.log(weights[batch_idx])
                )
                cumulative_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
                random_values = rng.random(len(batch_idx)) * cumulative_weights[-1]
                tables[batch_idx] = 1 + (cumulative_weights < random_values).sum(axis=0)
        return tables

    def _draw_for_crowds(
        self, customers, weights, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample from a binomial approximation whose mean is taken at the generating function's saddle point."""
        discount, n_trials = self.discount, customers - 1
        # Use bisection to find the log of the saddle point's distance from 1.
        low = np.full(len(n_trials), -700.0)
        high = np.zeros(len(n_trials))
        for _ in range(60):
            distance = np.exp(mid := (low + high) / 2)
            is_below_root = (1 - distance) * (
                1 - discount + weights * distance**discount
            ) > n_trials * distance
            low = np.where(is_below_root, mid, low)
            high = np.where(is_below_root, high, mid)
        mean_extra_tables = -weights * np.expm1(discount * high) / discount
        return 1 + rng.binomial(n_trials, np.minimum(mean_extra_tables / n_trials, 1))


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) by recurrence: the next customer either opens a table or joins an existing one."""
    log_stirling = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, EXACT_CUSTOMERS):
        existing_table_term = log_stirling[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_stirling[c + 1, 1 : c + 1] = np.logaddexp(
            log_stirling[c, :c], existing_table_term
        )
        log_stirling[c + 1, c + 1] = 0
    return log_stirling
