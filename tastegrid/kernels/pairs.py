"""Sparse array representation of a bounded-size block of the rating matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PAIRS_IN_CACHE = 4096


class Pairs(NamedTuple):
    """Distinct user-item pairs with the count, sum and sum of squared deviations of their ratings; see `pair_moments`.

    `users` and `items` index into the sorted `user_ids` and `item_ids`, and into the rows of the
    corresponding factor matrices.
    """

    user_ids: np.ndarray
    item_ids: np.ndarray
    users: np.ndarray
    items: np.ndarray
    n: np.ndarray
    total: np.ndarray
    spread: np.ndarray

    def residuals(self, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Return each pair's mean rating minus its prediction."""
        residuals = self.total / self.n
        for start in range(0, len(residuals), PAIRS_IN_CACHE):
            chunk = slice(start, start + PAIRS_IN_CACHE)
            residuals[chunk] -= np.einsum(
                "nk,nk->n", p.take(self.users[chunk], 0), q.take(self.items[chunk], 0)
            )
        return residuals

    def squared_errors(self, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors over each pair's ratings."""
        return self.spread + self.n * self.residuals(p, q) ** 2

    def subset(self, selection: np.ndarray) -> tuple["Pairs", np.ndarray, np.ndarray]:
        """Return the selected pairs and boolean masks of the users and items they contain."""
        has_user, users = _compact_indices(self.users[selection], len(self.user_ids))
        has_item, items = _compact_indices(self.items[selection], len(self.item_ids))
        moments = (values[selection] for values in (self.n, self.total, self.spread))
        return (
            Pairs(
                self.user_ids[has_user], self.item_ids[has_item], users, items, *moments
            ),
            has_user,
            has_item,
        )


def index_pairs(table: pa.Table) -> Pairs:
    """Build `Pairs` from a table of (user_id, item_id, n, total, spread) rows."""
    user_ids, users = np.unique(table["user_id"].to_numpy(), return_inverse=True)
    item_ids, items = np.unique(table["item_id"].to_numpy(), return_inverse=True)
    int_arrays = (
        _downcast_counts(values) for values in (users, items, table["n"].to_numpy())
    )
    return Pairs(
        user_ids,
        item_ids,
        *int_arrays,
        table["total"].to_numpy(),
        table["spread"].to_numpy()
    )


def sum_vectors(
    groups: np.ndarray,
    n_groups: int,
    vectors: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the weighted sum of `vectors[rows]` for each group."""
    columns = np.ascontiguousarray(vectors.T)
    sums = [
        np.bincount(groups, weights * column.take(rows), n_groups) for column in columns
    ]
    return np.column_stack(sums).astype(np.float64, copy=False)


def _compact_indices(indices: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the referenced rows, and the indices renumbered to skip unreferenced rows."""
    is_referenced = np.bincount(indices, minlength=n_rows) > 0
    return is_referenced, (np.cumsum(is_referenced) - 1).astype(indices.dtype)[indices]


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast to the smallest integer dtype that fits, since the values are sent to a task on every pass."""
    return counts.astype(np.min_scalar_type(counts.max()))
