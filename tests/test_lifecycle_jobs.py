"""Tests for the learning curve and model promotion against an exact single-node reference."""

import pytest

from tastegrid.errors import DivergenceError
from tastegrid.plans import lifecycle
from tastegrid.settings import AlsSettings, SgdSettings
from tests import brute_force as slow
from tests.support import assert_same_rows

ALS = AlsSettings(iterations=2)


def test_learning_curve_matches_reference_at_each_train_fraction(spark, awkward):
    als = AlsSettings(iterations=2, penalty_weight=0.1)
    sgd = SgdSettings(epochs=2, penalty_weight=0.2)
    fractions = 1e-9, 0.6
    (_, test), initial_factors, expected = (
        slow.split(awkward.file_ratings, 0.6),
        slow.untrained(awkward.file_ratings),
        [],
    )
    for fraction in fractions:
        train, _ = slow.split(awkward.file_ratings, fraction)
        *_, sgd_factors = slow.sgd_epochs(train, *initial_factors, sgd)
        als_factors = [
            untrained | fitted
            for untrained, fitted in zip(
                initial_factors, slow.als(train, initial_factors[1], als)
            )
        ]
        expected.append(
            (
                fraction,
                len(train),
                len(test),
                slow.mse(test, *sgd_factors),
                slow.mse(test, *als_factors),
            )
        )
    assert_same_rows(
        lifecycle.learning_curve(spark, awkward.path, fractions, als, sgd), expected
    )


def test_learning_curve_raises_on_divergence(spark, awkward):
    with pytest.raises(DivergenceError):
        lifecycle.learning_curve(
            spark, awkward.path, [0.7], sgd=SgdSettings(step_size=5.0)
        )
