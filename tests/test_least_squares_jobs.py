"""Tests for ALS and fold-in jobs: exact results for fixed initial factors, property checks for random ones."""

import math
from collections import Counter

import numpy as np
import pytest

from tastegrid.errors import EmptyInputError
from tastegrid.plans import common_sql, least_squares
from tastegrid.settings import AlsSettings
from tests import brute_force as slow
from tests import made_up_tables
from tests.support import assert_same_rows, collect_rows, collect_vectors


def test_factors_cover_every_id_and_minimise_the_loss(spark, data, sample):
    users, items = collect_vectors(least_squares.als_factors(spark, data.path))
    assert users.keys() == {user for user, _, _ in data.ratings}
    optimal_items = slow.fit_items(data.ratings, users)
    assert items.keys() == optimal_items.keys()
    np.testing.assert_allclose(
        [items[item] for item in optimal_items], list(optimal_items.values()), atol=1e-8
    )
    assert (
        data is not sample
        or slow.mse(data.ratings, users, items) < slow.variance(data.ratings) / 3
    )


def test_predictions_cover_all_ratings_and_match_for_duplicate_pairs(spark, awkward):
    rows = collect_rows(
        least_squares.als_predictions(spark, awkward.path, AlsSettings(iterations=2))
    )
    assert_same_rows([row[:3] for row in rows], awkward.ratings)
    assert len({(*row[:2], row[3]) for row in rows}) == len({row[:2] for row in rows})
    assert np.mean([(row[2] - row[3]) ** 2 for row in rows]) < slow.variance(
        awkward.ratings
    )


def test_in_sample_mse_includes_join_fanout_from_duplicate_pairs(spark, sample):
    ratings = sample.file_ratings
    row = least_squares.als_train_evaluate(spark, sample.path).first()
    assert row.n_ratings == len(ratings)
    assert row.n_joined == sum(
        n * n for n in Counter(rating[:2] for rating in ratings).values()
    )
    assert row.rating_variance == pytest.approx(slow.variance(ratings), rel=1e-10)
    assert 0 < row.mse < row.rating_variance / 3
    pair_counts = Counter(rating[:2] for rating in ratings)
    joined_ratings = [
        rating for rating in ratings for _ in range(pair_counts[rating[:2]])
    ]
    reference_factors = slow.als(ratings, slow.untrained(ratings, seed=7)[1])
    assert row.mse == pytest.approx(
        slow.mse(joined_ratings, *reference_factors), rel=0.3
    )


@pytest.mark.parametrize(
    "job",
    [
        least_squares.als_factors,
        least_squares.als_train_evaluate,
        least_squares.als_time_backtest,
        least_squares.als_cross_validation,
    ],
)
def test_training_raises_on_empty_input(spark, empty, job):
    with pytest.raises(EmptyInputError):
        job(spark, empty.path)


def test_backtest_beats_mean_baseline_on_holdout(spark, sample):
    sorted_ratings = sample.query(
        f"WITH {common_sql.VALID_RATINGS_CTE} SELECT * FROM used WHERE rated_at IS NOT NULL ORDER BY rated_at"
    )
    cutoff = sorted_ratings[math.ceil(7 * len(sorted_ratings) / 10) - 1][3]
    train = [row[:3] for row in sorted_ratings if row[3] <= cutoff]
    rows = collect_rows(least_squares.als_time_backtest(spark, sample.path))
    assert_same_rows(
        [row[:4] for row in rows],
        slow.filter_scorable(sorted_ratings[len(train) :], *slow.untrained(train, 1)),
    )
    train_mean = np.mean([row[2] for row in train])
    assert sum((row[2] - row[4]) ** 2 for row in rows) < sum(
        (row[2] - train_mean) ** 2 for row in rows
    )


def test_backtest_does_not_leak_holdout_ratings(spark, awkward, tmp_path):
    settings = AlsSettings(iterations=2)
    before = collect_rows(
        least_squares.als_time_backtest(spark, awkward.path, settings).drop("rating")
    )
    holdout_start = min(row[2] for row in before)
    perturbed = [
        (
            user,
            item,
            (
                rating + 1
                if rating is not None and rated_at and rated_at >= holdout_start
                else rating
            ),
            rated_at,
        )
        for user, item, rating, rated_at in made_up_tables.generate_edge_case_rows()[
            "ratings"
        ]
    ]
    after = least_squares.als_time_backtest(
        spark, made_up_tables.write(tmp_path, {"ratings": perturbed}), settings
    )
    assert_same_rows(after.drop("rating"), before)


def test_users_with_events_are_refitted_and_upserted_idempotently(
    spark, data, tmp_path
):
    active_users = {user for user, item, _ in data.events if item in data.items}
    refitted = slow.fit_users(
        (row for row in data.ratings + data.events if row[0] in active_users),
        data.items,
    )
    expected = [
        (
            user,
            k,
            value,
            (
                "kept"
                if user not in refitted
                else "updated" if user in data.users else "inserted"
            ),
        )
        for user, vector in {**data.users, **refitted}.items()
        for k, value in enumerate(vector)
    ]
    for _ in range(2):
        assert_same_rows(
            least_squares.fold_in_users(spark, data.path, str(tmp_path)), expected
        )


def test_new_items_are_fitted_to_stored_user_factors(spark, data):
    new_item_ratings = [
        row
        for row in data.ratings + data.events
        if row[0] in data.users and row[1] not in data.items
    ]
    counts = Counter(item for _, item, _ in new_item_ratings)
    expected = [
        (item, k, value, counts[item])
        for item, vector in slow.fit_items(new_item_ratings, data.users).items()
        for k, value in enumerate(vector)
    ]
    assert_same_rows(least_squares.fold_in_new_items(spark, data.path), expected)


@pytest.mark.parametrize(
    "job", [least_squares.fold_in_users, least_squares.fold_in_new_items]
)
def test_fold_in_returns_no_rows_for_empty_input(spark, empty, job):
    assert job(spark, empty.path).isEmpty()
