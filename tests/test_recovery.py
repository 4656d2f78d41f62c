"""Check that training results are unaffected by repeated loss of shuffle output."""

import pytest
from tastegrid.sources.tables import Tables
from tastegrid.training.online_sgd import apply_events
from tests import brute_force as slow
from tests.support import assert_same_vectors, losing_shuffle_output, make_model


def test_online_sgd_recovers_from_lost_shuffle_output(spark, awkward):
    initial_factors = slow.untrained(awkward.events)
    model = make_model(spark, *initial_factors)
    with losing_shuffle_output(spark):
        updated = apply_events(Tables(spark, awkward.path).events(), model.vectors())
    assert_same_vectors(
        model.with_vectors(updated).components(),
        *slow.sequential_sgd(awkward.events, *initial_factors)
    )
