"""Gradient-boosted decision trees that correct baseline log odds. Each is a complete binary tree in heap layout."""

from dataclasses import dataclass

import numpy as np

from tastegrid.llm.learning import sigmoid

N_BINS = 32


@dataclass(frozen=True)
class GradientBoosting:
    """Hyperparameters for Newton boosting with logistic loss on binned features."""

    n_trees: int = 30
    depth: int = 4
    step_size: float = 0.3
    ridge: float = 5.0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble.

    At node n of tree t, a row goes to child 2n + 1 if feature `columns[t, n]` exceeds `thresholds[t, n]`, else to 2n.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        log_odds: np.ndarray,
        params: GradientBoosting,
    ) -> "BoostedTrees":
        """Fit additive corrections to `log_odds`. Empty input produces an empty ensemble."""
        shape = params.n_trees if len(targets) else 0, 1 << params.depth
        trees = cls(np.zeros(shape, dtype=np.int64), np.zeros(shape), np.zeros(shape))
        if not len(targets):
            return trees
        bin_edges = np.quantile(
            features, np.linspace(0, 1, N_BINS), axis=0, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ],
            dtype=np.uint8,
        )
        for columns, thresholds, leaves in zip(
            trees.columns, trees.thresholds, trees.leaves
        ):
            probabilities = sigmoid(log_odds)
            residuals, hessians = targets - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(targets), dtype=np.int64)
            for width in (1 << level for level in range(params.depth)):
                column, split_bin = _best_splits(
                    bins, nodes, width, residuals, hessians, params.ridge
                )
                columns[width : 2 * width], thresholds[width : 2 * width] = (
                    column,
                    bin_edges[column, split_bin],
                )
                nodes = 2 * nodes + (
                    bins[column[nodes], np.arange(len(nodes))] > split_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = params.step_size * residual_sum / (hessian_sum + params.ridge)
            log_odds = log_odds + leaves[nodes]
        return trees

    def corrections(self, features: np.ndarray) -> np.ndarray:
        """Predict the additive log-odds correction for each row."""
        total = np.zeros(len(features))
        values = features.ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        for columns, thresholds, leaves in zip(
            self.columns, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(features), dtype=np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_starts + columns[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - len(leaves)]
        return total


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin of the left child."""
    gains = []
    for histogram_idx in (nodes * N_BINS + column for column in bins):
        residual_sum, hessian_sum = (
            np.bincount(histogram_idx, values, n_nodes * N_BINS)
            .reshape(n_nodes, N_BINS)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        right_gain = (residual_sum[:, -1:] - residual_sum) ** 2 / (
            hessian_sum[:, -1:] - hessian_sum + ridge
        )
        gains.append(residual_sum**2 / (hessian_sum + ridge) + right_gain)
    return np.divmod(np.hstack(gains).argmax(axis=1), N_BINS)
