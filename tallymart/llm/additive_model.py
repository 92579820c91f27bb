"""A generalised additive classifier with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of table lookups, with one table per feature and per selected feature pair.
The tables are trained by cyclic gradient boosting of shallow trees on binned features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 128
# Number of adjacent bins per feature that are merged in a pairwise interaction table.
PAIR_COARSENING = 8

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for boosting.

    Attributes:
        cycles: maximum number of trees per term. Training stops early if no split gains enough.
        pairs: number of pairwise interaction terms.
        min_gain: minimum deviance reduction required for a split, to avoid fitting noise.
        ridge: L2 regularisation on leaf values.
    """

    cycles: int = 150
    pairs: int = 6
    learning_rate: float = 0.1
    min_gain: float = 3.0
    ridge: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin ``edges`` and log-odds ``tables`` by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "AdditiveModel":
        """Fit on a feature matrix and 0/1 labels. With no training rows, the model predicts 0.5."""
        edges = [_bin_edges(values) for values in features.T]
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        trainer = _BoostingTrainer(_bins(features, edges), labels, intercept, params)
        tables = trainer.boost([(feature,) for feature in range(len(edges))])
        pairs = sorted(
            combinations(range(len(edges)), 2), key=trainer.promise, reverse=True
        )
        return cls(edges, intercept, tables | trainer.boost(pairs[: params.pairs]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        bins = _bins(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_cell_indices(bins, term))
        return _sigmoid(log_odds)


class _BoostingTrainer:
    """Boosting state: the binned training data and its current predicted log-odds."""

    def __init__(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        params: BoostingParams,
    ):
        self._bins = bins
        self._labels = labels
        self._boosting = params
        self._log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term]) -> dict[Term, np.ndarray]:
        """Fit the terms round-robin in small steps, so no term absorbs effects shared by others."""
        tables = {term: np.zeros(_term_shape(term)) for term in terms}
        for _ in range(self._boosting.cycles):
            has_converged = True
            for term, table in tables.items():
                fit_tree = self._steps if len(term) == 1 else self._quadrants
                tree = fit_tree(self._histogram(term))
                if np.ptp(tree):
                    step = self._boosting.learning_rate * tree
                    table += step
                    self._log_odds += step.take(_cell_indices(self._bins, term))
                    has_converged = False
            if has_converged:
                break
        return tables

    def promise(self, pair: Term) -> float:
        """Return a pair's interaction strength: the gain of its best split into quadrants."""
        return self._quadrant_gains(self._histogram(pair)).max()

    def _histogram(self, term: Term) -> np.ndarray:
        """Sum the residuals and their variances (Hessians) for each cell of a term's table."""
        probs = _sigmoid(self._log_odds)
        cells = _cell_indices(self._bins, term)
        shape = _term_shape(term)
        moments = (self._labels - probs, probs * (1 - probs))
        sums = [np.bincount(cells, moment, np.prod(shape)) for moment in moments]
        return np.reshape(sums, (2, *shape))

    def _steps(self, histogram: np.ndarray, depth: int = 2) -> np.ndarray:
        """Fit a greedy tree on one feature and return each bin's leaf value (a Newton step)."""
        total = histogram.sum(axis=1)
        left = histogram.cumsum(axis=1)[:, :-1]
        gains = (
            self._worth(left) + self._worth(total[:, None] - left) - self._worth(total)
        )
        if not depth or gains.max(initial=0) <= self._boosting.min_gain:
            return self._leaf(histogram)
        children = np.split(histogram, [gains.argmax() + 1], axis=1)
        return np.concatenate([self._steps(child, depth - 1) for child in children])

    def _quadrants(self, histogram: np.ndarray) -> np.ndarray:
        """Fit a tree on a feature pair. Splits are chosen jointly, as neither may help alone."""
        gains = self._quadrant_gains(histogram)
        # Four leaves add three degrees of freedom, so require the gain of three splits.
        if gains.max() <= 3 * self._boosting.min_gain:
            return self._leaf(histogram)
        row, column = np.unravel_index(gains.argmax(), gains.shape)
        halves = (
            np.dsplit(half, [column + 1]) for half in np.hsplit(histogram, [row + 1])
        )
        return np.block(
            [[self._leaf(quadrant) for quadrant in half] for half in halves]
        )

    def _quadrant_gains(self, histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:]
        total = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
        return sum(map(self._worth, quadrants)) - self._worth(total)

    def _leaf(self, histogram: np.ndarray) -> np.ndarray:
        residual, variance = histogram.reshape(2, -1).sum(axis=1)
        return np.full(
            histogram.shape[1:], residual / (variance + self._boosting.ridge)
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._boosting.ridge)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, placed at midpoints between consecutive distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, features.T)]
    )


def _term_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // PAIR_COARSENING,) * 2


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(bins[list(term)] // PAIR_COARSENING, _term_shape(term))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
