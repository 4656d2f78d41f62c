"""Batched solver for many small ridge regression problems.

Each id's problem is stored as sufficient statistics (`sums`): its rating count, followed by the row-major
upper triangle of outer(z, z) summed over its ratings, where z is the fixed factor vector with the rating
appended. Partial sums can be merged by addition.
"""

import numpy as np

ROWS_IN_CACHE = 8192


def n_sums(rank: int) -> int:
    return 1 + (rank + 1) * (rank + 2) // 2


def accumulate_normal_equations(
    groups: np.ndarray,
    fixed_factors: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Compute sufficient statistics for groups 0, 1, ... from the rating counts and totals of `fixed_factors[rows]`."""
    order = np.argsort(groups, kind="stable")
    degrees = np.bincount(groups)
    offsets = np.cumsum(degrees) - degrees
    upper = np.flatnonzero(np.triu(np.ones((fixed_factors.shape[1] + 1,) * 2)))
    sums = np.empty((len(degrees), 1 + len(upper)))
    sums[:, 0] = np.bincount(groups, counts)
    # Process groups with the same number of entries in batched matrix multiplications.
    for degree in np.unique(degrees):
        same_degree = np.flatnonzero(degrees == degree)
        for batch in np.array_split(
            same_degree,
            1 + len(same_degree) * (degree + fixed_factors.shape[1]) // ROWS_IN_CACHE,
        ):
            entries = order[offsets[batch, None] + np.arange(degree)]
            z = np.dstack(
                [fixed_factors[rows[entries]], totals[entries] / counts[entries]]
            )
            products = (z * counts[entries, None]).transpose(0, 2, 1) @ z
            sums[batch, 1:] = products.reshape(-1, z.shape[2] ** 2)[:, upper]
    return sums


def build_augmented_matrices(
    sums: np.ndarray, rank: int, penalty_weight: float
) -> np.ndarray:
    """Build each problem's augmented matrix [A | b], with the L2 penalty scaled by the rating count."""
    sums_index = np.zeros((rank + 1, rank + 1), dtype=np.intp)
    upper = np.triu_indices(rank + 1)
    sums_index[upper] = sums_index.T[upper] = np.arange(1, n_sums(rank))
    system = sums.take(sums_index[:rank], axis=1)
    system[:, range(rank), range(rank)] += penalty_weight * np.maximum(sums[:, :1], 1)
    return system


def solve(sums: np.ndarray, rank: int, penalty_weight: float) -> np.ndarray:
    """Solve each ridge regression problem. A problem with no ratings yields the zero vector."""
    vectors = []
    for chunk in np.array_split(sums, 1 + len(sums) * rank // ROWS_IN_CACHE):
        system = build_augmented_matrices(chunk, rank, penalty_weight)
        vectors.append(
            np.linalg.solve(system[:, :, :rank], system[:, :, rank:])[:, :, 0]
        )
    return np.concatenate(vectors)
