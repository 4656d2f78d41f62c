"""Sparse feature vectors and logistic models trained on a bounded sample."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastegrid.llm.arrays import (
    list_column,
    counts_to_row_indices,
    concat_ranges,
    struct_column,
)
from tastegrid.llm.odds import sigmoid
from tastegrid.settings import DEFAULT_SEED

SPARSE_ROW_TYPE = "STRUCT<indices ARRAY<INT>, values ARRAY<FLOAT>>"


def count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a dense matrix counting the occurrences of each (row, column) pair."""
    return (
        np.bincount(rows * shape[1] + columns, minlength=shape[0] * shape[1])
        .astype(np.float32)
        .reshape(shape)
    )


def sparse_rows(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a dense matrix to a column of `SPARSE_ROW_TYPE`."""
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    indices = list_column(columns.astype(np.int32), offsets)
    values = list_column(matrix[rows, columns], offsets)
    return struct_column(indices=indices, values=values)


class Examples:
    """Training examples with sparse `features` and a `target`, the probability of the positive class."""

    def __init__(self, table: pa.Table, n_features: int):
        features = table["features"].combine_chunks()
        self.targets = table["target"].to_numpy().astype(np.float32)
        self.n_features = n_features
        self._counts = features.field("indices").value_lengths().to_numpy()
        self._starts = np.cumsum(self._counts) - self._counts
        self._indices, self._values = (
            features.field(name).flatten().to_numpy() for name in ("indices", "values")
        )

    def __len__(self) -> int:
        return len(self.targets)

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Return the dense feature matrix for the given row indices."""
        positions = concat_ranges(self._starts[rows], self._counts[rows])
        matrix = np.zeros((len(rows), self.n_features), dtype=np.float32)
        matrix[counts_to_row_indices(self._counts[rows]), self._indices[positions]] = (
            self._values[positions]
        )
        return matrix

    @property
    def log_odds(self) -> float:
        """The smoothed prior log odds of the positive class."""
        return float(np.log((self.targets.sum() + 1) / ((1 - self.targets).sum() + 1)))


@dataclass(frozen=True)
class AdamOptimizer:
    """Mini-batch Adam optimiser.

    `sparsity` is an L1 penalty measured in rows: a weight supported by fewer rows stays at zero.
    """

    n_steps: int = 400
    batch_rows: int = 512
    sparsity: float = 0.0
    seed: int = DEFAULT_SEED

    def minimise(
        self,
        examples: Examples,
        parameters: list[np.ndarray],
        learning_rates: list[float],
        gradient_fn: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
    ) -> None:
        """Update the parameters in place using `gradient_fn(features, targets)`.

        The first parameter is the bias and is not regularised.
        """
        rng = np.random.default_rng(self.seed)
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step in range(1, self.n_steps + 1 if len(examples) else 0):
            rows = rng.choice(
                len(examples), min(len(examples), self.batch_rows), replace=False
            )
            grads = gradient_fn(examples.matrix(rows), examples.targets[rows])
            for parameter, lr, grad, m, v in zip(
                parameters, learning_rates, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                step_size = (
                    lr
                    * (1 - step / (self.n_steps + 1))
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )
                parameter -= step_size * m
                if parameter is not parameters[0]:
                    l1_threshold = step_size * self.sparsity / len(examples)
                    parameter -= np.clip(parameter, -l1_threshold, l1_threshold)


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression model."""

    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, optimizer: AdamOptimizer) -> "LinearModel":
        model = cls(
            np.float32([examples.log_odds]), np.zeros(examples.n_features, np.float32)
        )
        optimizer.minimise(
            examples, [model.bias, model.weights], [0.2, 0.2], model._gradients
        )
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.bias + features @ self.weights

    def _gradients(self, features: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        errors = (sigmoid(self.log_odds(features)) - targets) / len(targets)
        return [errors.sum(), errors @ features]


@dataclass(frozen=True)
class FactorizationMachine:
    """Linear model with pairwise feature interactions, weighted by the dot product of their latent factors.

    The interaction term is computed in time linear in the number of features (Rendle, ICDM 2010).
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, rank: int, optimizer: AdamOptimizer
    ) -> "FactorizationMachine":
        factors = (
            np.random.default_rng(optimizer.seed)
            .normal(0, 0.05, (examples.n_features, rank))
            .astype(np.float32)
        )
        model = cls(
            np.float32([examples.log_odds]),
            np.zeros(examples.n_features, np.float32),
            factors,
        )
        optimizer.minimise(
            examples,
            [model.bias, model.weights, model.factors],
            [0.2, 0.2, 0.03],
            model._gradients,
        )
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        interactions = ((features @ self.factors) ** 2).sum(axis=1) - features**2 @ (
            self.factors**2
        ).sum(axis=1)
        return self.bias + features @ self.weights + interactions / 2

    def _gradients(self, features: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        errors = (sigmoid(self.log_odds(features)) - targets) / len(targets)
        all_pairs_grad = features.T @ (errors[:, None] * (features @ self.factors))
        return [
            errors.sum(),
            errors @ features,
            all_pairs_grad - (errors @ features**2)[:, None] * self.factors,
        ]
