"""Conversions between probabilities and log odds."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probabilities / (1 - probabilities))
