"""A generalised additive classifier with pairwise interactions, trained by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Features are binned, and shallow single-feature trees are summed into one lookup table per
feature. The feature pairs that best explain the residuals are then fitted in the same way.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Feature indices: one for a main effect, two for a pairwise interaction.
Term = tuple[int, ...]

EDGES_PER_SCALE = 32
LEARNING_RATE = 0.1
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 2.0
TREE_DEPTH = 2


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose log-odds are the intercept plus one binned table lookup per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_features, n_rows)."""
        return np.stack(
            [edges.searchsorted(x) for edges, x in zip(self.edges, features.T)]
        )

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return _sigmoid(logits)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, cycles: int = 40, pairs: int = 6
) -> AdditiveModel:
    """Fit 0/1 labels with ``cycles`` boosting rounds each for main effects and interactions."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(
        [_compute_bin_edges(values) for values in features.T], intercept, {}
    )
    booster = _Booster(model, features, labels)
    feature_indices = range(features.shape[1])
    booster.boost([(index,) for index in feature_indices], cycles)
    booster.boost(
        booster.strongest(list(itertools.combinations(feature_indices, 2)), pairs),
        cycles,
    )
    return model


class _Booster:
    """Updates a model's lookup tables with Newton steps on the logistic loss."""

    def __init__(self, model: AdditiveModel, features: np.ndarray, labels: np.ndarray):
        self.model = model
        self.labels = labels
        self.bins = model.bins(features)
        self.logits = np.full(len(labels), model.intercept)
        self.chances = _sigmoid(self.logits)

    def boost(self, terms: Sequence[Term], cycles: int) -> None:
        for term in list(terms) * cycles:
            step = LEARNING_RATE * _fit_tree(
                self._histograms(term), TREE_DEPTH // len(term)
            )
            self.model.tables[term] = self.model.tables.get(term, 0) + step
            self.logits += step[tuple(self.bins[list(term)])]
            self.chances = _sigmoid(self.logits)

    def strongest(self, terms: Sequence[Term], k: int) -> list[Term]:
        return sorted(
            terms, key=lambda term: -_find_best_split(self._histograms(term))[0]
        )[:k]

    def _histograms(self, term: Term) -> np.ndarray:
        """Sum the residuals and their variances (Hessians) for each cell of the term's table."""
        shape = [len(self.model.edges[index]) + 1 for index in term]
        cells = np.ravel_multi_index(self.bins[list(term)], shape)
        weights = (self.labels - self.chances, self.chances * (1 - self.chances))
        return np.stack(
            [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights]
        )


def _fit_tree(histograms: np.ndarray, max_depth: int) -> np.ndarray:
    """Fit a tree and return the leaf value for each cell.

    Each level splits every axis once, provided the gain exceeds the threshold.
    """
    residuals, hessians = histograms
    values = np.full(
        residuals.shape, residuals.sum() / (hessians.sum() + LEAF_L2_PENALTY)
    )
    gain, splits = _find_best_split(histograms) if max_depth else (0, ())
    if gain > MIN_GAIN * (2**residuals.ndim - 1):
        for region in itertools.product(
            *((slice(split), slice(split, None)) for split in splits)
        ):
            values[region] = _fit_tree(
                histograms[(slice(None), *region)], max_depth - 1
            )
    return values


def _find_best_split(histograms: np.ndarray) -> tuple[float, Sequence[int]]:
    """Return the best split's gain and, for each axis, the first bin to the right of the split."""
    regions = [histograms]
    for axis in range(1, histograms.ndim):
        left_sums = [region.cumsum(axis) for region in regions]
        regions = [
            *left_sums,
            *(region.take([-1], axis) - region for region in left_sums),
        ]
    scores = sum(
        residuals**2 / (hessians + LEAF_L2_PENALTY) for residuals, hessians in regions
    )
    # Splits within a run of empty bins tie, so pick the middle one to maximise the margin.
    best = np.argwhere(scores == scores.max())
    return scores.max() - scores.flat[-1], best[len(best) // 2] + 1


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges, for dense regions, with equal-width edges, to isolate outliers."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, EDGES_PER_SCALE, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
