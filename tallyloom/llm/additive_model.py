"""A generalised additive model with pairwise interactions, for binary classification with 0/1 labels.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Each feature and each selected feature pair has a lookup table indexed by bin. Shallow trees
are fitted to the terms by cyclic gradient boosting and accumulated into their tables. A row's log odds
are the intercept plus the sum of its table lookups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallyloom.llm.classifiers import sigmoid

Term = tuple[int, ...]

_BINS = 64
_LEARNING_RATE = 0.05
_SMOOTHING = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``edges`` holds bin edges per feature; ``tables`` holds log odds by bin per feature or pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(
            sum(
                self.contributions(features).values(),
                np.full(len(features), self.intercept),
            )
        )

    def contributions(self, features: np.ndarray) -> dict[Term, np.ndarray]:
        """Return each term's contribution to each row's log odds."""
        bins = _bin_features(features, self.edges)
        return {
            term: table[tuple(bins[list(term)])] for term, table in self.tables.items()
        }


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, num_pairs: int = 6, num_rounds: int = 60
) -> AdditiveModel:
    """Fit main effects, then the ``num_pairs`` pairs that best explain the residuals. With no rows, predict 0.5."""
    edges = [_compute_bin_edges(values) for values in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    booster = _Booster(_bin_features(features, edges), labels, intercept)
    nonconstant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    tables = booster.boost(
        [(feature,) for feature in nonconstant_features], _fit_interval_tree, num_rounds
    )
    ranked_pairs = sorted(
        combinations(nonconstant_features, 2),
        key=lambda pair: -_compute_quadrant_stats(booster.histogram(pair))[1].max(),
    )
    return AdditiveModel(
        edges,
        intercept,
        tables
        | booster.boost(ranked_pairs[:num_pairs], _fit_quadrant_tree, num_rounds),
    )


class _Booster:
    """Boosting state: the binned training rows, their labels and their current log odds."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, intercept: float) -> None:
        self._bins, self._labels = bins, labels
        self._log_odds = np.full(len(labels), intercept)

    def boost(
        self,
        terms: list[Term],
        fit_tree: Callable[[np.ndarray], np.ndarray],
        num_rounds: int,
    ) -> dict[Term, np.ndarray]:
        """Fit one tree per term in each round, so that correlated features share their effect."""
        tables = {term: np.zeros((_BINS,) * len(term)) for term in terms}
        for term in terms * num_rounds:
            update = _LEARNING_RATE * fit_tree(self.histogram(term))
            tables[term] += update
            self._log_odds += update.ravel()[self._cells(term)]
        return tables

    def histogram(self, term: Term) -> np.ndarray:
        """Sum the residuals (negative gradients) and their variances (Hessians) per cell of a term's table."""
        cells = self._cells(term)
        probs = sigmoid(self._log_odds)
        stats = (self._labels - probs, probs * (1 - probs))
        return np.reshape(
            [np.bincount(cells, stat, _BINS ** len(term)) for stat in stats],
            (2, *[_BINS] * len(term)),
        )

    def _cells(self, term: Term) -> np.ndarray:
        return (
            self._bins[term[0]]
            if len(term) == 1
            else self._bins[term[0]] * _BINS + self._bins[term[1]]
        )


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a single-feature tree using the best split at each node, and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    if not depth or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _leaf_value(total))
    left_sums = histogram.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(_gain(left_sums) + _gain(total - left_sums))
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.split(histogram, [split], axis=1)
        ]
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features, and return the leaf value for each cell."""
    sums, gains = _compute_quadrant_stats(histogram)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    bins = np.arange(_BINS)
    return _leaf_value(sums[:, :, row, column])[
        2 * (bins[:, None] > row) + (bins > column)
    ]


def _compute_quadrant_stats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the four quadrant sums and their total gain for every pair of split points."""
    upper_left = histogram.cumsum(axis=1).cumsum(axis=2)
    upper = upper_left[:, :, -1:]
    left = upper_left[:, -1:, :]
    total = upper_left[:, -1:, -1:]
    sums = np.stack(
        [
            upper_left,
            upper - upper_left,
            left - upper_left,
            total - upper - left + upper_left,
        ],
        axis=1,
    )
    return sums, _gain(sums).sum(axis=0)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _SMOOTHING)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place edges midway between adjacent values, at uniform quantiles and the widest gaps, where classes separate."""
    unique_values, counts = np.unique(values, return_counts=True)
    gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[: _BINS // 4]
    quantile_indices = np.searchsorted(
        counts.cumsum(),
        np.linspace(0, len(values), _BINS - len(gap_indices), endpoint=False)[1:],
    )
    split_indices = np.union1d(
        gap_indices, quantile_indices[quantile_indices < len(unique_values) - 1]
    )
    return (unique_values[split_indices] + unique_values[split_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T, strict=True)
        ]
    )
