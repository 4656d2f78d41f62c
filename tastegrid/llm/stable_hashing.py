"""Euclidean p-stable LSH for unit vectors (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004)."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tastegrid.llm.arrays import mix64
from tastegrid.settings import DEFAULT_SEED

# Projections and unit vectors are quantized to this step for hashing. This makes their dot products
# exact, so every task assigns a vector to the same buckets regardless of hardware.
QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class StableHashing:
    """LSH parameters. Each hash is floor((dot(a, v) + b) / width), with Gaussian `a` and uniform `b`.

    A table's bucket key combines several hashes. `width` is in units of the maximum distance allowed by
    `min_cosine`. The number of tables keeps the false negative rate at the threshold within `miss_rate`.
    Each additional hash per table makes random collisions 2.5 times rarer at the cost of 25% more
    tables; `sized_for` adds as many as the dataset needs. `crowd` and `block_vectors` only tune how
    large buckets are processed.
    """

    min_cosine: float = 0.93
    hashes_per_table: int = 12
    width: float = 4.0
    miss_rate: float = 1e-3
    seed: int = DEFAULT_SEED
    crowd: int = 8
    block_vectors: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                f"The cosine and the miss rate must lie between 0 and 1: {self}"
            )

    @property
    def n_tables(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(_collision_probability(self.width) ** self.hashes_per_table))
        )

    def sized_for(self, n_vectors: int) -> "StableHashing":
        """Return a copy with enough hashes per table for a dataset of `n_vectors` vectors.

        A vector is then expected to share a bucket with at most about one unrelated vector. The number
        of tables scales accordingly, so the false negative rate is the same at any dataset size.
        """
        orthogonal_collision_prob = _collision_probability(
            self.width * math.sqrt(1 - self.min_cosine)
        )
        required_hashes = math.ceil(
            math.log(max(1, n_vectors), 1 / orthogonal_collision_prob)
        )
        return replace(
            self, hashes_per_table=max(self.hashes_per_table, required_hashes)
        )


def _collision_probability(width: float) -> float:
    """Return the probability that two vectors collide on one hash, for a bucket `width` times their distance."""
    return math.erf(width / math.sqrt(2)) + math.sqrt(2 / math.pi) / width * math.expm1(
        -width * width / 2
    )


class HashTables:
    """Random projections for all LSH tables, generated once per vector dimension and cached."""

    def __init__(self, settings: StableHashing):
        self._hashing = settings
        self._drawn: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each table."""
        projections, shifts, multipliers = self._draw(unit_vectors.shape[1])
        width = self._hashing.width * math.sqrt(2 - 2 * self._hashing.min_cosine)
        bins = np.floor(
            (
                np.round(unit_vectors / QUANTIZATION_STEP)
                * QUANTIZATION_STEP
                @ projections
            )
            / width
            + shifts
        ).astype(np.int64)
        return mix64(
            (
                (2 * bins.view(np.uint64).reshape(-1, *multipliers.shape) + 1)
                * multipliers
            ).sum(axis=2)
        )

    def _draw(self, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dim not in self._drawn:
            rng = np.random.default_rng([self._hashing.seed, dim])
            shape = self._hashing.n_tables, self._hashing.hashes_per_table
            projections = (
                np.round(rng.normal(size=(dim, math.prod(shape))) / QUANTIZATION_STEP)
                * QUANTIZATION_STEP
            )
            multipliers = rng.integers(1 << 64, size=shape, dtype=np.uint64)
            self._drawn[dim] = projections, rng.random(math.prod(shape)), multipliers
        return self._drawn[dim]


class UnitVectors:
    """A column of non-zero vectors of any dimensions, L2-normalized in double precision."""

    def __init__(self, column: pa.Array):
        self.lengths = column.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        values = column.flatten().to_numpy().astype(np.float64)
        # Scaling by the largest component first keeps the squares from overflowing.
        values /= np.repeat(
            np.maximum.reduceat(np.abs(values), self.starts), self.lengths
        )
        self.values = values / np.repeat(
            np.sqrt(np.add.reduceat(values * values, self.starts)), self.lengths
        )

    def by_length(self, rows: slice) -> list[np.ndarray]:
        """Group row indices by vector dimension, so that each group can be read as a matrix."""
        return [
            rows.start + np.flatnonzero(self.lengths[rows] == dim)
            for dim in set(self.lengths[rows].tolist())
        ]

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        return self.values[self.starts[rows, None] + np.arange(self.lengths[rows[0]])]
