"""Vectorized Gibbs sampling of table counts in Pitman-Yor Chinese restaurant processes.

The state is the number of customers and tables for each dish in each restaurant. Individual table assignments are
marginalized out using generalized Stirling numbers, as in Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney"
(2006), so memory use does not grow with the number of customers. Given one auxiliary Gamma variable per restaurant,
its dishes are independent, and P(t tables | c customers) is proportional to:

    S(c, t) * (discount * gamma * parent probability of the dish) ** t
"""

from dataclasses import dataclass

import numpy as np

# The conditional distribution is tabulated up to this many customers. Larger counts use a saddle-point approximation.
_MAX_TABULATED_CUSTOMERS = 256
_WEIGHT_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def table_appetite(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable given its total ``tables``, scaled by the discount."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def own_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalized probability that the next customer joins one of a dish's existing tables."""
        return customers - self.discount * tables

    def parent_mass(self, tables: np.ndarray | int) -> np.ndarray:
        """Return the unnormalized probability of opening a new table, given the restaurant's total ``tables``."""
        return self.strength + self.discount * tables

    def draw_tables(
        self, customers: np.ndarray, odds: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. ``odds`` is the scaled auxiliary variable times the parent probability."""
        tables = np.minimum(customers, 1)
        repeated = np.flatnonzero(customers > 1)
        counts = customers[repeated]
        log_odds = np.log(np.maximum(odds[repeated], 1e-300))
        stirling = log_stirling_numbers(
            self.discount, min(counts.max(initial=1), _MAX_TABULATED_CUSTOMERS)
        )
        width = 1
        while width < stirling.shape[1]:
            bucket = np.flatnonzero((counts > width) & (counts <= 2 * width))
            width = min(2 * width, stirling.shape[1])
            for batch in np.array_split(
                bucket, len(bucket) * width // _WEIGHT_BATCH_SIZE + 1
            ):
                log_weights = (
                    stirling[:, :width].T[:, counts[batch]]
                    + np.arange(width)[:, None] * log_odds[batch]
                )
                cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[repeated[batch]] += (
                    cumulative < rng.random(len(batch)) * cumulative[-1]
                ).sum(axis=0)
        frequent = repeated[counts > _MAX_TABULATED_CUSTOMERS]
        if len(frequent):
            n_trials = customers[frequent] - 1
            tables[frequent] += rng.binomial(
                n_trials, self._further_tables(n_trials, odds[frequent]) / n_trials
            )
        return tables

    def _further_tables(self, n_trials: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """Estimate the mean number of tables beyond the first, using the generating function's saddle point z."""
        low = np.full(len(n_trials), -60.0)
        high = np.zeros(len(n_trials))
        for _ in range(40):
            log_gap = (low + high) / 2
            gap, z = np.exp(log_gap), -np.expm1(log_gap)
            is_past_saddle = (
                z * (odds * gap**self.discount + 1 - self.discount) > n_trials * gap
            )
            low = np.where(is_past_saddle, log_gap, low)
            high = np.where(is_past_saddle, high, log_gap)
        return np.minimum(
            -odds * np.expm1(self.discount * high) / self.discount, n_trials
        )


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return log generalized Stirling numbers, where entry [c, t - 1] is log S(c, t) for c customers at t tables."""
    log_stirling = np.full((max_customers + 1, max_customers), -np.inf)
    tables = np.arange(1, max_customers + 1)
    log_stirling[1, 0] = 0.0
    for c in range(1, max_customers):
        log_stirling[c + 1, :c] = log_stirling[c, :c] + np.log(
            c - discount * tables[:c]
        )
        log_stirling[c + 1, 1 : c + 1] = np.logaddexp(
            log_stirling[c + 1, 1 : c + 1], log_stirling[c, :c]
        )
    return log_stirling
