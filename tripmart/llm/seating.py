"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Given a word's customer count (its observations), predictions depend only on its table count, so
individual assignments are marginalized out: c customers at t tables have weight S(c, t), a
generalized Stirling number (Buntine and Hutter, "A Bayesian View of the Poisson-Dirichlet
Process", 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
)

_TABULATED_CUSTOMERS = 1024
# Number of candidate table counts around the mode; the rest have negligible probability mass.
_CANDIDATES = 2048


def build_log_stirling_ratio(
    discount: float,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that computes log(S(c, t + 1) / S(c, t)) for 1 <= t < c.

    Small customer counts use a lookup table. Larger ones use a saddle-point approximation that is
    accurate to about 1%.
    """
    size = _TABULATED_CUSTOMERS
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, size):
        log_s[c + 1, 1 : c + 1] = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1:] = np.logaddexp(log_s[c + 1, 1:], log_s[c, :-1])
    # Table sizes have the generating function f(z) = 1 - (1 - z)^d, where z determines the mean.
    log_1mz = -np.logaddexp(0, np.linspace(-30, 30 / (1 - discount), 20_000))
    log_f = np.log(-np.expm1(discount * log_1mz))
    log_z = np.log(-np.expm1(log_1mz))
    log_mean = np.log(discount) + log_z + (discount - 1) * log_1mz - log_f

    def log_ratio(customer_counts: np.ndarray, table_counts: np.ndarray) -> np.ndarray:
        ratios = np.empty(len(table_counts))
        is_tabulated = customer_counts <= size
        c = customer_counts[is_tabulated]
        t = table_counts[is_tabulated]
        ratios[is_tabulated] = log_s[c, t + 1] - log_s[c, t]
        c = customer_counts[~is_tabulated]
        t = table_counts[~is_tabulated]
        ratios[~is_tabulated] = np.interp(np.log(c / t), log_mean, log_f) - np.log(
            discount * t
        )
        return ratios

    return log_ratio


@dataclass(frozen=True)
class PitmanYorProcess:
    """The Pitman-Yor prior shared by all contexts at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount lies between 0 and 1, and the strength is positive"
            )

    def predict(
        self,
        word_counts: tuple,
        context_totals: tuple,
        parent_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return a word's probability from its own and its context's (customers, tables) counts."""
        discounted_counts = word_counts[0] - self.discount * word_counts[1]
        new_table_weight = self.strength + self.discount * context_totals[1]
        return (discounted_counts + new_table_weight * parent_probs) / (
            self.strength + context_totals[0]
        )

    def reseat(
        self,
        customer_counts: np.ndarray,
        other_table_counts: np.ndarray,
        parent_probs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample per-word table counts given the context's other tables and parent probability."""
        log_ratio = build_log_stirling_ratio(self.discount)

        def log_odds(word_idx: np.ndarray, table_counts: np.ndarray) -> np.ndarray:
            """Return the log odds of ``table_counts + 1`` versus ``table_counts``."""
            new_table_weight = self.strength + self.discount * (
                other_table_counts[word_idx] + table_counts
            )
            return log_ratio(customer_counts[word_idx], table_counts) + np.log(
                new_table_weight * parent_probs[word_idx]
            )

        frequent_idx = np.flatnonzero(customer_counts > _CANDIDATES)
        low = np.ones_like(frequent_idx)
        high = customer_counts[frequent_idx] - 1
        while (low < high).any():
            mid = (low + high) // 2
            is_increasing = log_odds(frequent_idx, mid) > 0
            low = np.where(is_increasing, mid + 1, low)
            high = np.where(is_increasing, high, mid)
        table_counts = np.minimum(customer_counts, 1)
        table_counts[frequent_idx] = np.clip(
            low - _CANDIDATES // 2, 1, customer_counts[frequent_idx] - _CANDIDATES + 1
        )

        resample_idx = np.flatnonzero(customer_counts > 1)
        n_candidates = np.minimum(customer_counts[resample_idx], _CANDIDATES)
        for chunk in chunk_slices(n_candidates, 1 << 17):
            group_ids = segment_ids(n_candidates[chunk])
            group_starts = lengths_to_offsets(n_candidates[chunk])[:-1]
            word_idx, candidates = resample_idx[chunk][group_ids], concat_ranges(
                table_counts[resample_idx[chunk]], n_candidates[chunk]
            )
            log_weights = np.cumsum(log_odds(word_idx, np.maximum(candidates - 1, 1)))
            log_weights -= np.log(rng.standard_exponential(len(log_weights)))
            is_sampled = (
                log_weights == np.maximum.reduceat(log_weights, group_starts)[group_ids]
            )
            table_counts[word_idx[is_sampled]] = candidates[is_sampled]
        return table_counts
