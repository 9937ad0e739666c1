"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

The log-odds are a sum of lookup table entries, with one table per feature and one per selected feature pair.
The tables are fitted by cyclic boosting: each is updated in turn with a shrunken shallow tree over its bins.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Added to each leaf's Hessian sum to shrink leaves with few rows towards zero.
_L2_PENALTY = 2.0

Term = tuple[int, ...]
"""The indices of the one or two features that index a lookup table."""


@dataclass(frozen=True)
class AdditiveModel:
    """A model defined by per-feature bin ``edges`` and ``tables`` of log-odds contributions per bin or bin pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index for every feature. A value on an edge belongs to the lower bin."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 48,
    n_pairs: int = 8,
    n_cycles: int = 60,
    learning_rate: float = 0.15,
) -> AdditiveModel:
    """Boost the main effects, rank all feature pairs by their gain on the residuals, then boost the top pairs.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        intercept, [_bin_edges(column, n_bins) for column in features.T], {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_shape(term: Term) -> tuple[int, ...]:
        return tuple(len(model.edges[feature]) + 1 for feature in term)

    def get_cell_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [bins[feature] for feature in term], get_shape(term)
        )

    def boost(terms: list[Term]) -> None:
        for term, cell_indices in [
            (term, get_cell_indices(term)) for term in terms
        ] * n_cycles:
            step = (
                learning_rate
                * _fit_shallow_tree(
                    cell_indices,
                    get_shape(term),
                    *_log_likelihood_derivatives(labels, log_odds)
                )[0]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            np.add(log_odds, step.ravel()[cell_indices], out=log_odds)

    boost([(feature,) for feature in range(len(bins))])
    derivatives = _log_likelihood_derivatives(labels, log_odds)
    gains = {
        pair: _fit_shallow_tree(get_cell_indices(pair), get_shape(pair), *derivatives)[
            1
        ]
        for pair in combinations(range(len(bins)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:n_pairs])
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges, half at quantiles and half evenly spaced to cover the gaps between clusters."""
    if not len(values):
        return np.empty(0)
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        np.concatenate([np.quantile(values, fractions), low + (high - low) * fractions])
    )


def _log_likelihood_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _fit_shallow_tree(
    cell_indices: np.ndarray, shape: tuple[int, ...], *derivatives: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the best shallow tree and return its Newton step for every table cell, along with its gain.

    A single-feature tree has two splits and three leaves. A pairwise tree has one split per feature and four leaves.
    """
    histograms = np.array(
        [
            np.bincount(cell_indices, derivative, np.prod(shape)).reshape(shape)
            for derivative in derivatives
        ]
    )
    cumulative = histograms.cumsum(axis=1)
    if len(shape) == 1:
        splits = np.arange(shape[0])
        low = cumulative[:, np.minimum.outer(splits, splits)]
        high = cumulative[:, np.maximum.outer(splits, splits)]
        leaf_sums = np.array([low, high - low, cumulative[:, -1:, None] - high])
    else:
        cumulative = cumulative.cumsum(axis=2)
        rows = cumulative[:, :, -1:]
        columns = cumulative[:, -1:, :]
        total = cumulative[:, -1:, -1:]
        leaf_sums = np.array(
            [
                cumulative,
                rows - cumulative,
                columns - cumulative,
                total - rows - columns + cumulative,
            ]
        )
    steps = leaf_sums[:, 0] / (leaf_sums[:, 1] + _L2_PENALTY)
    gains = (steps * leaf_sums[:, 0]).sum(axis=0)
    first_split, second_split = np.unravel_index(gains.argmax(), gains.shape)
    bin_indices = np.indices(shape)
    leaf_indices = len(shape) * (bin_indices[0] > first_split) + (
        bin_indices[-1] > second_split
    )
    return steps[leaf_indices, first_split, second_split], float(
        gains[first_split, second_split]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
