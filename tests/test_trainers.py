"""Tests for the trainers, using low size limits to exercise large-scale code paths on small data."""

import math
from dataclasses import replace

import numpy as np
import pytest
from tastegrid.kernels.arrays import unpack
from tastegrid.settings import AlsSettings, DescentSettings, SgdSettings
from tastegrid.sources.tables import Tables
from tastegrid.training.batch_descent import train_batch_gradient_descent
from tastegrid.training.free_order_sgd import train_unordered_sgd
from tastegrid.training.online_sgd import apply_events
from tastegrid.training.shards import Shards
from tests import brute_force as slow
from tests.support import (
    assert_same_vectors,
    make_model,
    make_ratings_df,
    collect_vectors,
)

SMALL_SHARD_PAIRS = 40


def test_small_shards_split_hot_users(spark, awkward):
    ratings = make_ratings_df(spark, awkward.ratings)
    assert Shards(ratings, max_shard_pairs=SMALL_SHARD_PAIRS).has_shared_users
    assert not Shards(ratings).has_shared_users


def test_batch_gradient_descent_with_users_split_across_shards(spark, awkward):
    initial_model = Tables(spark, awkward.path).model()
    model, _ = train_batch_gradient_descent(
        make_ratings_df(spark, awkward.ratings),
        initial_model,
        DescentSettings(steps=1),
        SMALL_SHARD_PAIRS,
    )
    scorable_ratings = slow.filter_scorable(
        awkward.ratings, awkward.users, awkward.items
    )
    users = slow.full_gradient_step(scorable_ratings, awkward.users, awkward.items)
    items = slow.full_gradient_step(
        slow.transposed(scorable_ratings), awkward.items, awkward.users
    )
    assert_same_vectors(model.components(), users, items)


def test_unordered_sgd_handles_user_and_item_skew(spark):
    rng = np.random.default_rng(3)
    pairs = [
        *((1, n) for n in range(2, 4000)),
        *((n, 1) for n in range(2, 4000)),
        *rng.integers(2, 400, (4000, 2)),
    ]
    ratings = [
        (int(user), int(item), float(rng.integers(4, 11) / 2)) for user, item in pairs
    ]
    settings = SgdSettings(epochs=3)
    model, losses = train_unordered_sgd(
        make_ratings_df(spark, ratings), settings, max_shard_pairs=800
    )
    trained_factors = collect_vectors(model.components())
    assert losses[-1].mse == pytest.approx(slow.mse(ratings, *trained_factors))
    *_, sequential_factors = slow.sgd_epochs(
        ratings, *slow.untrained(ratings), settings
    )
    assert slow.mse(ratings, *trained_factors) == pytest.approx(
        slow.mse(ratings, *sequential_factors), rel=0.05
    )


def test_online_sgd_is_independent_of_slice_size(spark, awkward):
    initial_factors = slow.untrained(awkward.events)
    events = Tables(spark, awkward.path).events()
    model = make_model(spark, *initial_factors)
    updated = apply_events(events, model.vectors(), max_slice_events=100)
    assert_same_vectors(
        model.with_vectors(updated).components(),
        *slow.sequential_sgd(awkward.events, *initial_factors)
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: AlsSettings(penalty_weight=0),
        lambda: SgdSettings(rank=0),
        lambda: DescentSettings(steps=-1),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError, match="must"):
        make()
