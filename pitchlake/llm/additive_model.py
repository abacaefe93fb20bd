"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are discretized into bins. Each model term is a lookup table over the bins of one or two
features. A row's log-odds are the intercept plus its contribution from each term.
"""

from itertools import combinations
from typing import Self

import numpy as np

Term = tuple[int, ...]

# L2 regularization added to each leaf's Hessian to shrink updates for leaves with few samples.
_L2_PENALTY = 1.0


class AdditiveModel:
    """Binary classifier with per-feature bin ``edges``, an ``intercept`` and per-term tables."""

    def __init__(self, edges: list[np.ndarray], intercept: float):
        self.edges, self.intercept = edges, intercept
        self.tables: dict[Term, np.ndarray] = {}

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_bins: int = 64,
        pairs: int = 8,
        num_rounds: int = 80,
        learning_rate: float = 0.1,
    ) -> Self:
        """Boost the main effects, then the ``pairs`` interactions that best fit the residuals.

        With an empty training set, the model always predicts 0.5.
        """
        edges = [_compute_bin_edges(column, max_bins) for column in features.T]
        model = cls(
            edges, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        binned = model._binned(features)
        feature_indices = range(len(edges))
        model._boost(
            [(feature,) for feature in feature_indices],
            binned,
            labels,
            num_rounds,
            learning_rate,
        )

        probs = model.probabilities(features)
        gains = {
            pair: _fit_interaction_tree(
                model._totals(pair, model._cells(pair, binned), labels, probs)
            )[0]
            for pair in combinations(feature_indices, 2)
        }
        top_pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
        model._boost(top_pairs, binned, labels, num_rounds // 2, learning_rate)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        return _sigmoid(self._log_odds(self._binned(features)))

    def _binned(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def _shape(self, term: Term) -> tuple[int, ...]:
        return tuple(len(self.edges[feature]) + 1 for feature in term)

    def _cells(self, term: Term, binned: list[np.ndarray]) -> np.ndarray:
        return np.ravel_multi_index(
            [binned[feature] for feature in term], self._shape(term)
        )

    def _log_odds(self, binned: list[np.ndarray]) -> np.ndarray:
        contributions = (
            table.take(self._cells(term, binned)) for term, table in self.tables.items()
        )
        return sum(contributions, np.full(len(binned[0]), self.intercept))

    def _totals(
        self,
        term: Term,
        cell_indices: np.ndarray,
        labels: np.ndarray,
        probs: np.ndarray,
    ) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the log loss per cell of a term's table."""
        shape = self._shape(term)
        derivatives = [labels - probs, probs * (1 - probs)]
        return np.stack(
            [
                np.bincount(cell_indices, d, np.prod(shape)).reshape(shape)
                for d in derivatives
            ]
        )

    def _boost(
        self,
        terms: list[Term],
        binned: list[np.ndarray],
        labels: np.ndarray,
        num_rounds: int,
        learning_rate: float,
    ) -> None:
        """Run cyclic gradient boosting, adding one shallow tree to each term's table per round."""
        log_odds = self._log_odds(binned)
        cell_indices = {term: self._cells(term, binned) for term in terms}
        for term in terms * num_rounds:
            histograms = self._totals(
                term, cell_indices[term], labels, _sigmoid(log_odds)
            )
            tree = (
                _fit_main_effect_tree(histograms)
                if len(term) == 1
                else _fit_interaction_tree(histograms)[1]
            )
            self.tables[term] = self.tables.get(term, 0) + learning_rate * tree
            log_odds += learning_rate * tree.take(cell_indices[term])


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint between adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    lower_indices = np.unique(
        distinct.searchsorted(quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_split_gain(*leaves: np.ndarray) -> np.ndarray:
    return sum(gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in leaves)


def _compute_leaf_values(
    histograms: np.ndarray, leaf_indices: np.ndarray
) -> np.ndarray:
    gradient, hessian = (
        np.bincount(leaf_indices.ravel(), hist.ravel()) for hist in histograms
    )
    return (gradient / (hessian + _L2_PENALTY))[leaf_indices]


def _fit_main_effect_tree(histograms: np.ndarray) -> np.ndarray:
    """Fit the best tree with two splits on one feature and return its value per bin."""
    cumulative = histograms.cumsum(axis=1)
    low, high = np.triu_indices(histograms.shape[1])
    leaves = (
        cumulative[:, low],
        cumulative[:, high] - cumulative[:, low],
        cumulative[:, -1:] - cumulative[:, high],
    )
    best = _compute_split_gain(*leaves).argmax()
    return _compute_leaf_values(
        histograms, np.searchsorted([low[best], high[best]], range(histograms.shape[1]))
    )


def _fit_interaction_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features; return its gain and cell values."""
    cumulative = histograms.cumsum(axis=1).cumsum(axis=2)
    row_prefix = cumulative[:, :, -1:]
    col_prefix = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    gains = _compute_split_gain(
        cumulative,
        row_prefix - cumulative,
        col_prefix - cumulative,
        total - row_prefix - col_prefix + cumulative,
    )
    splits = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return gains.max(), _compute_leaf_values(
        histograms, 2 * (rows > splits[0]) + (columns > splits[1])
    )
