"""Per-shard update steps for the sharded gradient descent trainers."""

import numpy as np

from tastegrid.kernels.descent import apply_sgd_updates
from tastegrid.kernels.pairs import sum_vectors
from tastegrid.kernels.shards import StepResult, Shard


def stay(shard: Shard) -> StepResult:
    """Return the user vectors unchanged (a no-op step)."""
    return StepResult(shard.p)


def full_gradient(shard: Shard, step_size: float, penalty_weight: float) -> StepResult:
    """Take a full-batch gradient step on this shard's ratings.

    Each row of partial sums holds the updated vector times its rating count, followed by that count.
    The update is linear in the mean gradient, so the weighted mean over shards equals a step on all ratings.
    """
    pairs = shard.pairs
    errors = pairs.n * pairs.residuals(shard.p, shard.q)

    def compute_sums(
        factors: np.ndarray, idx: np.ndarray, other: np.ndarray, other_idx: np.ndarray
    ) -> np.ndarray:
        n = np.bincount(idx, pairs.n)[:, None]
        neg_gradient = sum_vectors(idx, len(factors), other, other_idx, errors)
        return np.hstack(
            [n * factors + step_size * (neg_gradient - penalty_weight * n * factors), n]
        )

    user_sums = compute_sums(shard.p, pairs.users, shard.q, pairs.items)
    item_sums = compute_sums(shard.q, pairs.items, shard.p, pairs.users)
    return StepResult(user_sums[:, :-1] / user_sums[:, -1:], user_sums, item_sums)


def sgd_epoch(shard: Shard, step_size: float, penalty_weight: float) -> StepResult:
    """Run one SGD epoch over the user-item pairs and return the per-replica statistics `merge_copies` needs."""
    plan = shard.plan
    p = shard.p.copy()
    q = shard.q.copy()
    apply_sgd_updates(p, q, plan, step_size, penalty_weight)

    def compute_sums(
        old: np.ndarray,
        new: np.ndarray,
        idx: np.ndarray,
        other: np.ndarray,
        other_idx: np.ndarray,
    ) -> np.ndarray:
        other_sums = sum_vectors(
            idx,
            len(old),
            np.column_stack([other, (other * other).sum(axis=1)]),
            other_idx,
        )
        n_updates = np.bincount(idx, minlength=len(old))
        return np.column_stack(
            [old, new - old, other_sums, n_updates, n_updates**2, np.ones(len(old))]
        )

    is_shared = shard.is_shared_user[plan.users]
    user_sums = compute_sums(
        shard.p, p, plan.users[is_shared], q, plan.items[is_shared]
    )
    return StepResult(p, user_sums, compute_sums(shard.q, q, plan.items, p, plan.users))


def merge_copies(
    sums: np.ndarray, rank: int, step_size: float, penalty_weight: float
) -> np.ndarray:
    """Merge each vector's replicas, approximating the result of applying their updates sequentially.

    With few updates, the replicas' deltas are additive. With many, each replica nearly converges to the
    same optimum, so summing would overshoot and averaging is correct. Updates with a total decay rate h
    cover 1 - exp(-h) of the distance to the optimum, which gives the damping between those two cases.
    The rate is highest along the sum of the other side's vectors, so that direction is damped separately.
    """
    columns = np.hsplit(sums, np.cumsum([rank, rank, rank, 1, 1, 1]))
    (
        initial_sum,
        delta,
        other_sum,
        other_sq_norms,
        n_updates,
        n_updates_squared,
        n_replicas,
    ) = columns
    with np.errstate(all="ignore"):
        effective_replicas = n_updates**2 / n_updates_squared

        def compute_damping(rate: np.ndarray) -> np.ndarray:
            return np.where(
                rate > 0,
                np.expm1(-rate)
                / np.expm1(-rate / effective_replicas)
                / effective_replicas,
                1,
            )

        sq_norm = (other_sum * other_sum).sum(axis=1, keepdims=True)
        rate = 2 * step_size * (other_sq_norms + penalty_weight * n_updates)
        orthogonal_rate = rate - 2 * step_size * sq_norm / n_updates
        projection = np.where(
            sq_norm > 0,
            other_sum * (delta * other_sum).sum(axis=1, keepdims=True) / sq_norm,
            0,
        )
        return (
            initial_sum / n_replicas
            + compute_damping(rate) * projection
            + compute_damping(orthogonal_rate) * (delta - projection)
        )
