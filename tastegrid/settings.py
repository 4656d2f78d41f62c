"""Training hyperparameters, with the defaults of the standard factorisation job."""

from dataclasses import dataclass

DEFAULT_SEED = 42
DEFAULT_RANK = 10
BASELINE_RANK = 20
TRAIN_FRACTION = 0.7
DEFAULT_TOP_K = 10


@dataclass(frozen=True)
class AlsSettings:
    """Alternating least squares settings. Regularisation is scaled by each vector's rating count."""

    rank: int = DEFAULT_RANK
    iterations: int = 10
    penalty_weight: float = 0.02
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.penalty_weight <= 0:
            raise ValueError(
                f"Rank, iterations and penalty weight must be positive: {self}"
            )


@dataclass(frozen=True)
class SgdSettings:
    """Settings for SGD with a fixed learning rate. The seed controls initialisation and the train/test split."""

    rank: int = DEFAULT_RANK
    epochs: int = 10
    step_size: float = 0.001
    penalty_weight: float = 0.05
    seed: int = DEFAULT_SEED
    train_share: float = TRAIN_FRACTION

    def __post_init__(self) -> None:
        if self.rank < 1 or self.epochs < 1 or self.step_size <= 0:
            raise ValueError(f"Rank, epochs and step size must be positive: {self}")
        if self.penalty_weight < 0:
            raise ValueError(f"The penalty weight must not be negative: {self}")
        if not 0 < self.train_share <= 1:
            raise ValueError(
                f"The training share must be above 0 and at most 1: {self}"
            )

    @property
    def split(self) -> tuple[float, int]:
        """The (training fraction, seed) arguments for the random split."""
        return self.train_share, self.seed

    @property
    def step(self) -> tuple[float, float]:
        """The (learning rate, regularisation weight) arguments for executor-side routines."""
        return self.step_size, self.penalty_weight


@dataclass(frozen=True)
class DescentSettings:
    """Full-batch gradient descent settings.

    Each step increments a vector by `step_size` times the mean, over its ratings, of
    `error * other_vector - penalty_weight * vector`.
    """

    steps: int = 10
    step_size: float = 0.1
    penalty_weight: float = 0.05

    def __post_init__(self) -> None:
        if self.steps < 1 or self.step_size <= 0:
            raise ValueError(f"Steps and step size must be positive: {self}")
