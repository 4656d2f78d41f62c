"""Estimate the accuracy of heuristic labellers from their agreement alone (Dawid and Skene, 1979)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

from tastegrid.llm.odds import logit, sigmoid

# Prior accuracy of each labeller, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 20
# Correlated labellers agree more often than they are correct, so accuracy is capped below 1.
ACCURACY_RANGE = 0.5, 0.99
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """Weak supervision model with one accuracy per labeller. Votes are 1, -1 or 0 (abstain)."""

    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        labellers: Sequence[str],
        patterns: Sequence[Sequence[int]],
        counts: Sequence[int],
    ) -> "LabelModel":
        """Fit accuracies by expectation-maximisation over vote patterns and their counts.

        A single vote carries no information about accuracy, so only patterns with at least two votes are used.
        """
        votes = np.reshape(patterns, (-1, len(labellers)))
        weights = np.array(counts, dtype=float) * (np.count_nonzero(votes, axis=1) > 1)
        accuracies = np.full(len(labellers), PRIOR_ACCURACY)
        for _ in range(MAX_ITERATIONS):
            p_positive = sigmoid(votes @ logit(accuracies))
            n_correct = (weights * p_positive) @ (votes > 0) + (
                weights * (1 - p_positive)
            ) @ (votes < 0)
            estimates = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
                weights @ (votes != 0) + PRIOR_VOTES
            )
            accuracies, previous = estimates.clip(*ACCURACY_RANGE), accuracies
            if np.abs(accuracies - previous).max() < 1e-9:
                break
        return cls(dict(zip(labellers, accuracies.tolist())))

    @property
    def weights(self) -> np.ndarray:
        """The contribution of each labeller's vote to the log odds of the positive label."""
        return logit(np.array(list(self.accuracies.values())))

    def posterior(self, votes: Column) -> Column:
        """Return the probability of the positive label, given an array of votes."""
        log_odds = sum(
            votes[index] * weight for index, weight in enumerate(self.weights.tolist())
        )
        return 1 / (1 + exp(-log_odds))
