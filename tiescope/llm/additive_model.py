"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The model is a sum of lookup tables: one over the bins of each feature, and one over the bins of
each selected feature pair. Tables are trained by cyclic boosting. Each round iterates over the tables,
fits a shallow tree to the current residuals using that table's features, and adds the tree to the table,
scaled by the learning rate. Inference needs only table lookups, and each table can be plotted directly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Added to each leaf's Hessian sum to shrink updates for leaves with few samples.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for feature binning, interaction selection and boosting."""

    bins: int = 256
    rounds: int = 100
    pairs: int = 8
    pair_bins: int = 32
    pair_rounds: int = 30
    learning_rate: float = 0.05


class Term(NamedTuple):
    """A lookup ``table`` of log-odds with one axis per feature and bin boundaries given by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model whose log-odds are the ``intercept`` plus one entry from each term's table."""

    intercept: float
    terms: list[Term]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix ``X``."""
        contributions = (term.table.ravel()[term.cells(X)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(X), self.intercept)))


def fit_additive_model(
    X: np.ndarray, y: np.ndarray, params: BoostingParams | None = None
) -> AdditiveModel:
    """Fit a model to feature matrix ``X`` and labels ``y`` in [0, 1]. With no rows, it always predicts 0.5."""
    params = params or BoostingParams()
    intercept = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if not len(X):
        return AdditiveModel(intercept, [])
    logits = np.full(len(X), intercept)
    main_effects = [
        _empty_term({feature: _bin_edges(values, params.bins)})
        for feature, values in enumerate(X.T)
    ]
    _boost(
        main_effects,
        _fit_univariate_tree,
        X,
        y,
        logits,
        params.rounds,
        params.learning_rate,
    )
    interactions = _select_interactions(X, y, logits, params)
    _boost(
        interactions,
        lambda sums: _fit_bivariate_tree(sums)[1],
        X,
        y,
        logits,
        params.pair_rounds,
        params.learning_rate,
    )
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, each midway between a quantile and the next larger distinct value."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(num_bins) / num_bins, method="lower"),
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _empty_term(edges: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(edges),
        tuple(edges.values()),
        np.zeros([len(feature_edges) + 1 for feature_edges in edges.values()]),
    )


def _gradients_and_hessians(
    y: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    probabilities = _sigmoid(logits)
    return y - probabilities, probabilities * (1 - probabilities)


def _gradient_histograms(
    cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray], table: np.ndarray
) -> np.ndarray:
    """Sum gradients and Hessians per cell into an array of shape ``(2, *table.shape)``."""
    return np.stack(
        [
            np.bincount(cells, values, table.size).reshape(table.shape)
            for values in grad_hess
        ]
    )


def _boost(
    terms: list[Term],
    fit_tree: Callable,
    X: np.ndarray,
    y: np.ndarray,
    logits: np.ndarray,
    rounds: int,
    rate: float,
) -> None:
    """Add one tree per round to each term's table, updating the tables and ``logits`` in place."""
    cells_per_term = [term.cells(X) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_per_term):
            step = rate * fit_tree(
                _gradient_histograms(
                    cells, _gradients_and_hessians(y, logits), term.table
                )
            )
            term.table[...] += step
            logits += step.ravel()[cells]


def _select_interactions(
    X: np.ndarray, y: np.ndarray, logits: np.ndarray, params: BoostingParams
) -> list[Term]:
    """Return empty terms for the feature pairs where a shallow tree has the highest gain on main-effect residuals."""
    edges = [_bin_edges(values, params.pair_bins) for values in X.T]
    bin_indices = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, X.T)
    ]
    grad_hess = _gradients_and_hessians(y, logits)

    def interaction_gain(term: Term) -> float:
        first, second = term.features
        return _fit_bivariate_tree(
            _gradient_histograms(
                bin_indices[first] * term.table.shape[1] + bin_indices[second],
                grad_hess,
                term.table,
            )
        )[0]

    candidates = [
        _empty_term({feature: edges[feature] for feature in pair})
        for pair in combinations(range(len(edges)), 2)
    ]
    return sorted(candidates, key=interaction_gain, reverse=True)[: params.pairs]


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain of splitting the histograms after each bin along the last axis."""
    left = np.cumsum(sums, axis=-1)
    return sum(
        side[0] ** 2 / (side[1] + _L2_REGULARIZATION)
        for side in (left, left[..., -1:] - left)
    )


def _fit_univariate_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree to one feature's histograms and return the leaf value for each bin."""
    num_bins = sums.shape[1]
    split = int(_split_gains(sums).argmax()) + 1 if depth else num_bins
    if split == num_bins:
        return np.full(num_bins, sums[0].sum() / (sums[1].sum() + _L2_REGULARIZATION))
    return np.append(
        _fit_univariate_tree(sums[:, :split], depth - 1),
        _fit_univariate_tree(sums[:, split:], depth - 1),
    )


def _fit_bivariate_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree that splits on one feature, then each child on the other."""
    trees = []
    for histograms in (sums, sums.swapaxes(1, 2)):
        left = np.cumsum(histograms, axis=1)
        children = (left, left[:, -1:] - left)
        gains = sum(_split_gains(child).max(axis=-1) for child in children)
        split = int(gains.argmax())
        values = np.repeat(
            [_fit_univariate_tree(child[:, split], 1) for child in children],
            [split + 1, len(gains) - split - 1],
            axis=0,
        )
        trees.append((gains[split], values if histograms is sums else values.T))
    return max(trees, key=lambda tree: tree[0])
