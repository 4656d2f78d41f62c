"""Check that rated pairs are shuffled to tiles once, with heavily duplicated pairs deduplicated first."""

import numpy as np
import pytest

from tastegrid.operators.recommend import recommend_top_k
from tastegrid.operators.search import partially_deduplicate
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    measured_stages,
    make_model,
    make_ratings_df,
    collect_rows,
)

USERS = dict(enumerate(np.random.default_rng(1).normal(size=(2000, 10)).tolist(), 1))
ITEMS = dict(enumerate(np.random.default_rng(2).normal(size=(30, 10)).tolist(), 1))
RATINGS = [(user, item, 3.0) for user in USERS for item in ITEMS if (user + item) % 2]
EDGE_CASE_RATINGS = [
    (None, 1, 3.0),
    (1, None, 3.0),
    (None, None, 3.0),
    (5000, 1, 3.0),
    (1, 5000, 3.0),
    *RATINGS[:200],
]
HOT_USER_RATINGS = [(7, item, 3.0) for item in ITEMS] * 1000


@pytest.mark.parametrize(
    "extra",
    [EDGE_CASE_RATINGS, EDGE_CASE_RATINGS + HOT_USER_RATINGS],
    ids=["few_repeats", "guest_account"],
)
def test_most_rated_pairs_are_shuffled_once(spark, extra):
    users, items = make_model(spark, USERS, ITEMS)
    with measured_stages(spark) as stages:
        recommendations = collect_rows(
            recommend_top_k(items, users, make_ratings_df(spark, RATINGS + extra))
        )
    rated_pairs = [(item, user) for user, item, _ in RATINGS + extra if user and item]
    assert_same_rows(recommendations, slow.top_k_matches(ITEMS, USERS, rated_pairs))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * len(RATINGS)


@pytest.mark.parametrize(
    "ratings",
    [
        [],
        RATINGS * 2,
        RATINGS + HOT_USER_RATINGS,
        RATINGS + EDGE_CASE_RATINGS[:3] * 5000,
    ],
    ids=["empty", "all_twice", "guest_account", "many_nulls"],
)
def test_partial_deduplication_keeps_all_pairs_and_few_duplicates(spark, ratings):
    pairs = make_ratings_df(spark, ratings).drop("rating")
    deduplicated = collect_rows(
        partially_deduplicate(pairs, make_model(spark, USERS, ITEMS).users)
    )
    assert set(deduplicated) == {row[:2] for row in ratings}
    assert len(deduplicated) <= 1.2 * len(set(deduplicated))
