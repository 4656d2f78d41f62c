"""Naive single-machine reference implementations used to verify the Spark jobs."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np

from tastegrid.settings import AlsSettings, SgdSettings
from tests.support import Rating, Vectors


@cache
def uniform(*parts: object) -> float:
    return (
        int(hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()[:8], 16) / 2**32
    )


def split(
    ratings: Sequence[Rating], train_fraction: float = 0.7, seed: int = 42
) -> tuple[list[Rating], list[Rating]]:
    train, test = [], []
    for row in ratings:
        (train if uniform("split", seed, *row[:2]) < train_fraction else test).append(
            row
        )
    return train, test


def untrained(
    ratings: Sequence[Rating], rank: int = 10, seed: int = 42
) -> tuple[dict, dict]:
    return tuple(
        {
            key: [uniform(label, seed, key, k) for k in range(rank)]
            for key in {row[column] for row in ratings}
        }
        for column, label in enumerate("PQ")
    )


def select_rated_vectors(
    ratings: Sequence[Rating], users: Vectors, items: Vectors
) -> tuple[dict, dict]:
    return {user: users[user] for user, _, _ in ratings}, {
        item: items[item] for _, item, _ in ratings
    }


def filter_scorable(
    ratings: Iterable[Rating], users: Vectors, items: Vectors
) -> list[Rating]:
    return [row for row in ratings if row[0] in users and row[1] in items]


def predictions(
    ratings: Sequence[Rating], users: Vectors, items: Vectors
) -> list[tuple]:
    return [
        (*row, sum(x * y for x, y in zip(users[row[0]], items[row[1]])))
        for row in ratings
    ]


def mse(ratings: Sequence[Rating], users: Vectors, items: Vectors) -> float:
    return float(
        np.mean([(row[2] - row[3]) ** 2 for row in predictions(ratings, users, items)])
    )


def variance(ratings: Sequence[Rating]) -> float:
    return float(np.var([rating for _, _, rating in ratings]))


def objective(
    ratings: Sequence[Rating], users: Vectors, items: Vectors, penalty_weight: float
) -> float:
    norms = sum(
        x * x for user, item, _ in ratings for x in (*users[user], *items[item])
    )
    return float(len(ratings) * mse(ratings, users, items) + penalty_weight * norms)


def sequential_sgd(
    ratings: Iterable[Rating],
    users: Vectors,
    items: Vectors,
    settings: SgdSettings = SgdSettings(),
) -> tuple[dict, dict]:
    """Return the vectors after one gradient step per rating. The item update uses the updated user vector."""

    def apply_gradient(
        vector: Sequence[float], other: Sequence[float], error: float
    ) -> list[float]:
        return [
            x + learning_rate * (error * y - penalty_weight * x)
            for x, y in zip(vector, other)
        ]

    learning_rate = 2 * settings.step_size
    penalty_weight = settings.penalty_weight
    users, items = dict(users), dict(items)
    for user, item, rating in ratings:
        error = rating - sum(x * y for x, y in zip(users[user], items[item]))
        users[user] = apply_gradient(users[user], items[item], error)
        items[item] = apply_gradient(items[item], users[user], error)
    return users, items


def sgd_epochs(
    train: Sequence[Rating],
    users: Vectors,
    items: Vectors,
    settings: SgdSettings = SgdSettings(),
) -> Iterator[tuple[Vectors, Vectors]]:
    """Yield the vectors before training and after each epoch."""
    sums = defaultdict(float)
    for user, item, rating in train:
        sums[user, item] += rating
    nonzero_entries = sorted((*pair, total) for pair, total in sums.items() if total)
    yield users, items
    for _ in range(settings.epochs):
        users, items = sequential_sgd(nonzero_entries, users, items, settings)
        yield users, items


def fit_users(
    ratings: Iterable[Rating], items: Vectors, penalty_weight: float = 0.02
) -> dict:
    """Fit each user's vector by ordinary least squares on their ratings, augmented with L2 penalty rows."""
    rows_by_user = defaultdict(list)
    for user, item, rating in ratings:
        if item in items:
            rows_by_user[user].append([*items[item], rating])
    fitted = {}
    for user, rows in rows_by_user.items():
        rank = len(rows[0]) - 1
        system = np.vstack(
            [rows, np.sqrt(penalty_weight * len(rows)) * np.eye(rank, rank + 1)]
        )
        fitted[user] = np.linalg.lstsq(system[:, :rank], system[:, rank], rcond=None)[
            0
        ].tolist()
    return fitted


def fit_items(
    ratings: Iterable[Rating], users: Vectors, penalty_weight: float = 0.02
) -> dict:
    return fit_users(transposed(ratings), users, penalty_weight)


def als(
    ratings: Sequence[Rating], items: Vectors, settings: AlsSettings = AlsSettings()
) -> tuple[dict, dict]:
    for _ in range(settings.iterations):
        users = fit_users(ratings, items, settings.penalty_weight)
        items = fit_items(ratings, users, settings.penalty_weight)
    return users, items


def transposed(ratings: Iterable[Rating]) -> list[Rating]:
    return [(item, user, rating) for user, item, rating in ratings]


def full_gradient_step(
    ratings: Sequence[Rating], users: Vectors, items: Vectors
) -> dict:
    """Return the user vectors after one step of size 0.1 with penalty weight 0.05."""
    deltas = defaultdict(list)
    for user, item, rating, prediction in predictions(ratings, users, items):
        deltas[user].append(
            [
                (rating - prediction) * q - 0.05 * p
                for p, q in zip(users[user], items[item])
            ]
        )
    return {
        **users,
        **{
            user: (users[user] + 0.1 * np.mean(terms, axis=0)).tolist()
            for user, terms in deltas.items()
        },
    }


def top_k_matches(
    queries: Vectors,
    candidates: Vectors,
    excluded: Iterable[tuple],
    k: int = 10,
    decimals: int | None = None,
) -> list[tuple]:
    """Return the top `k` (query id, rank, candidate id, score) rows per query by scoring and sorting all pairs."""
    excluded_by_query = defaultdict(list)
    for query_id, candidate_id, *_ in excluded:
        excluded_by_query[query_id].append(candidate_id)
    ids = np.array(list(candidates))
    matrix = np.array(list(candidates.values()))
    rows = []
    for query_id, vector in queries.items():
        scores = (matrix * vector).sum(axis=1)
        order = np.lexsort(
            (ids, -(scores if decimals is None else scores.round(decimals)))
        )
        top_indices = order[~np.isin(ids[order], excluded_by_query[query_id])][:k]
        rows += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_indices, 1)
        ]
    return rows


def normalise_vectors(vectors: Vectors) -> dict:
    return {
        key: np.divide(vector, np.linalg.norm(vector))
        for key, vector in vectors.items()
        if any(vector)
    }


def neighbour_lists(vectors: Vectors, of: Iterable[int] | None = None) -> list[tuple]:
    unit_vectors = normalise_vectors(vectors)
    queries = unit_vectors if of is None else {key: unit_vectors[key] for key in of}
    return top_k_matches(
        queries, unit_vectors, zip(unit_vectors, unit_vectors), decimals=9
    )
