"""Tests that scheduled SGD updates match sequential SGD. These tests do not use Spark."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels.descent import (
    apply_sgd_updates,
    schedule_matrix,
    schedule_sequence,
)
from tastegrid.kernels.pairs import index_pairs
from tastegrid.settings import SgdSettings
from tests import brute_force as slow

rating_strategy = st.integers(-2, 10).map(lambda half_stars: half_stars / 2)
updates_strategy = st.lists(
    st.tuples(st.integers(0, 11), st.integers(0, 3), rating_strategy), min_size=1
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def assert_plan_matches_sequential_sgd(
    plan, updates, sgd_settings=SgdSettings(step_size=0.01)
):
    rng = np.random.default_rng(1)
    p, q = rng.random((2000, 3)), rng.random((50, 3))
    users, items = slow.sequential_sgd(
        updates, dict(enumerate(p.tolist())), dict(enumerate(q.tolist())), sgd_settings
    )
    apply_sgd_updates(p, q, plan, *sgd_settings.step)
    np.testing.assert_allclose(
        np.vstack([p, q]), [*users.values(), *items.values()], rtol=0, atol=1e-11
    )


def build_matrix_plan(cells):
    rows = [
        {"user_id": u, "item_id": i, "n": 1, "total": total, "spread": 0.0}
        for (u, i), total in cells.items()
    ]
    pairs = index_pairs(pa.Table.from_pylist(rows))
    row_major = sorted(
        zip(pairs.users.tolist(), pairs.items.tolist(), pairs.total.tolist())
    )
    return schedule_matrix(pairs), [cell for cell in row_major if cell[2]]


def test_item_update_uses_updated_user_vector():
    p = np.array([[1.0, 0.5]])
    q = np.array([[2.0, 1.0]])
    apply_sgd_updates(
        p,
        q,
        schedule_sequence(np.array([0]), np.array([0]), np.array([5.0])),
        0.05,
        0.1,
    )
    np.testing.assert_allclose([*p, *q], [[1.49, 0.745], [2.3525, 1.17625]])


@deterministic_settings
@given(updates_strategy)
def test_sequence_schedule_matches_sequential_sgd(updates):
    assert_plan_matches_sequential_sgd(
        schedule_sequence(*map(np.array, zip(*updates))), updates
    )


@deterministic_settings
@given(updates_strategy)
def test_matrix_schedule_matches_sequential_sgd(rows):
    assert_plan_matches_sequential_sgd(
        *build_matrix_plan({(user, item): rating for user, item, rating in rows})
    )


@pytest.mark.parametrize("penalty_weight", [0.0, 0.05, 24.0, 50.0])
def test_hot_items_are_scheduled_in_few_runs(penalty_weight):
    rng = np.random.default_rng(2)
    cells = {
        (user, item): rng.integers(1, 11) / 2
        for user in range(2000)
        for item in (10, 30, rng.integers(50))
    }
    plan, updates = build_matrix_plan(cells)
    assert len(plan.run_ends) < 300
    assert_plan_matches_sequential_sgd(
        plan, updates, SgdSettings(step_size=0.01, penalty_weight=penalty_weight)
    )
