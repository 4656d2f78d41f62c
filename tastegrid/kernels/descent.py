"""Per-rating SGD updates over one bounded-size block of ratings.

An update changes only one user vector and one item vector. Any ordering that preserves the per-user
and per-item update order is therefore equivalent to sequential SGD.
A schedule exploits this to group updates into runs that can be applied efficiently as a batch.
"""

from typing import NamedTuple

import numpy as np

from tastegrid.kernels.pairs import Pairs

# Approximate cost of one update in an item column, relative to the NumPy calls that apply one run.
COLUMN_STEP_COST = 0.1
MAX_DOMINANT_ITEMS = 16
COLUMN_RUN_LENGTH = 128


class SgdSchedule(NamedTuple):
    """SGD updates ordered by run. A run either has no repeated user or item, or covers a single item."""

    users: np.ndarray
    items: np.ndarray
    ratings: np.ndarray
    run_ends: np.ndarray


def schedule_sequence(
    users: np.ndarray, items: np.ndarray, ratings: np.ndarray
) -> SgdSchedule:
    """Build a schedule equivalent to applying the updates in input order."""
    return _build_schedule(users, items, ratings, _assign_earliest_runs(users, items))


def schedule_matrix(pairs: Pairs, eligible: np.ndarray | bool = True) -> SgdSchedule:
    """Schedule one update per eligible pair with a non-zero total, ordered by user, then item.

    An item rated by nearly every user would force one run per user. Its column gets dedicated runs
    instead, scheduled after the columns to its left and before those to its right.
    """
    cells = np.flatnonzero(eligible & (pairs.total != 0))
    cells = cells[np.lexsort((pairs.items[cells], pairs.users[cells]))]
    users = pairs.users[cells]
    items = pairs.items[cells]
    dominant = _dominant_items(items)
    column_groups = np.searchsorted(dominant, items, "left") + np.searchsorted(
        dominant, items, "right"
    )
    runs = np.zeros(len(cells), dtype=np.int64)
    next_run = 0
    for group in np.unique(column_groups):
        indices = np.flatnonzero(column_groups == group)
        if group % 2 == 1:
            runs[indices] = next_run + np.arange(len(indices)) // COLUMN_RUN_LENGTH
        else:
            runs[indices] = next_run + _assign_earliest_runs(
                users[indices], items[indices]
            )
        next_run = runs[indices].max() + 1
    return _build_schedule(users, items, pairs.total[cells], runs)


def apply_sgd_updates(
    p: np.ndarray,
    q: np.ndarray,
    schedule: SgdSchedule,
    step_size: float,
    penalty_weight: float,
) -> None:
    """Apply the scheduled updates in place to user factors p and item factors q.

    With step size g, penalty weight w and e = rating - dot(p, q), an update adds 2g(e q - w p) to p, and then
    2g(e p - w q) to q, using the new p and the old e.
    """
    rate = 2 * step_size
    decay = 1 - rate * penalty_weight
    all_users = schedule.users.astype(np.intp)
    all_items = schedule.items.astype(np.intp)
    # An extreme penalty would underflow a column's scale factor, so fall back to one update per run.
    ends = (
        schedule.run_ends.tolist()
        if decay >= 0.5
        else range(1, len(schedule.ratings) + 1)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        for start, end in zip([0, *ends], ends):
            users, items, ratings = (
                all_users[start:end],
                all_items[start:end],
                schedule.ratings[start:end],
            )
            user_vecs = p.take(users, 0)
            if end - start > 1 and items[0] == items[-1]:
                p[users], q[items[0]] = _apply_column_updates(
                    user_vecs, q[items[0]], ratings, rate, decay
                )
            else:
                item_vecs = q.take(items, 0)
                scaled_error = (
                    (rate * (ratings - np.vecdot(user_vecs, item_vecs)))
                    .repeat(p.shape[1])
                    .reshape(user_vecs.shape)
                )
                user_vecs *= decay
                user_vecs += scaled_error * item_vecs
                item_vecs *= decay
                item_vecs += scaled_error * user_vecs
                p[users], q[items] = user_vecs, item_vecs


def _apply_column_updates(
    user_vecs: np.ndarray,
    item_vec: np.ndarray,
    ratings: np.ndarray,
    rate: float,
    decay: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one item's updates in order, and return the updated user vectors and item vector.

    An update maps q to (decay + scaled_error^2) * q + decay * scaled_error * p, so q is always a scaled linear
    combination of its initial value and the user vectors so far. Only the scale and weights are computed sequentially.
    """
    basis = np.vstack([item_vec, user_vecs])
    weights = np.zeros(len(basis))
    weights[0] = scale = 1.0
    scales = [scale]
    for index, (dot_products, rating) in enumerate(
        zip(user_vecs @ basis.T, ratings.tolist()), 1
    ):
        scaled_error = rate * (rating - scale * float(dot_products.dot(weights)))
        scale *= decay + scaled_error * scaled_error
        weights[index] = decay * scaled_error / scale
        scales.append(scale)
    scales = np.array(scales)[:, None]
    item_states = scales * np.cumsum(weights[:, None] * basis, axis=0)
    scaled_errors = scales[1:] * weights[1:, None] / decay
    return decay * user_vecs + scaled_errors * item_states[:-1], item_states[-1]


def _build_schedule(
    users: np.ndarray, items: np.ndarray, ratings: np.ndarray, runs: np.ndarray
) -> SgdSchedule:
    order = np.argsort(runs, kind="stable")
    return SgdSchedule(
        users[order], items[order], ratings[order], np.cumsum(np.bincount(runs))
    )


def _assign_earliest_runs(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Assign each update to the earliest run after all previous updates to its user and item."""
    next_user_run, next_item_run = (
        [0] * (int(indices.max()) + 1) for indices in (users, items)
    )
    runs = []
    for user, item in zip(users.tolist(), items.tolist()):
        run = max(next_user_run[user], next_item_run[item])
        next_user_run[user] = next_item_run[item] = run + 1
        runs.append(run)
    return np.array(runs)


def _dominant_items(items: np.ndarray) -> np.ndarray:
    """Return the most frequently rated items, choosing the cutoff that minimises the estimated time per pass."""
    counts = np.bincount(items)
    items_by_count = np.argsort(-counts, kind="stable")
    counts = np.append(counts[items_by_count], 0)[: MAX_DOMINANT_ITEMS + 1]
    column_steps = np.cumsum(counts) - counts
    estimated_runs = np.arange(1, len(counts) + 1) * counts
    return np.sort(
        items_by_count[: np.argmin(COLUMN_STEP_COST * column_steps + estimated_runs)]
    )
