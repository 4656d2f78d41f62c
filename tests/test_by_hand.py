"""Tests against hand-computed results on a tiny synthetic dataset, plus a finite-difference gradient check."""

import math
from datetime import datetime

import pytest
from tastegrid.plans import evaluating, exploring, loading
from tests import brute_force as slow
from tests import made_up_tables
from tests.support import assert_same_rows, collect_vectors

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
# The predictions are 2 for the pair (1, 1), 1 for (1, 4) and 4 for (2, 1). User 3 has no vector.
USERS = {1: [1.0, *[0.0] * 9], 2: [1.0, 2.0, *[0.0] * 8]}
ITEMS = {1: [2.0, 1.0, *[0.0] * 8], 4: [1.0, *[0.0] * 9]}
RATINGS = [(1, 1, 3.0), (1, 1, 5.0), (1, 4, 1.0), (2, 1, 2.0), (3, 4, 0.0)]
EXPECTED = {
    exploring.ratings_profile: [(5, 3, 2, 3, 4, 100 * 5 / 12)],
    exploring.matrix_cells: [(0, 0, 8.0), (0, 3, 1.0), (1, 0, 2.0)],
    exploring.matrix_sparse_rows: [
        (0, 0, 2, [0, 3], [8.0, 1.0]),
        (1, 2, 1, [0], [2.0]),
    ],
    evaluating.factor_model_mse: [(5, 4, (1 + 9 + 0 + 4) / 4)],
    evaluating.error_by_item: [
        (1, 3, 2, 10 / 3, 8 / 3, 14 / 3),
        (4, 1, 1, 1.0, 1.0, 0.0),
    ],
    evaluating.error_by_user_activity: [(1, 2, 2, 1, 4.0), (2, 1, 3, 3, 10 / 3)],
    evaluating.prediction_calibration: [
        (2, 1, 1.0, 1.0, 0.0),
        (4, 2, 2.0, 4.0, 5.0),
        (8, 1, 4.0, 2.0, 4.0),
    ],
    evaluating.regularized_objective: [(4, 14.0, 0.05 * (6 + 6 + 2 + 10), 15.2)],
    evaluating.joined_prediction_mse: [("als", 4, 1, (0 + 4 + 1 + 1) / 4)],
    loading.ratings_upsert: [
        (1, 1, 5.0, LATE, None),
        (1, 4, 4.0, LATE, 8),
        (2, 1, 2.0, LATE, None),
        (3, 4, 0.0, LATE, None),
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    rows_by_table = {
        "ratings": [(*rating, LATE) for rating in RATINGS],
        "rating_events": [(7, 1, 1, 0.5, EARLY, LATE), (8, 1, 4, 4.0, LATE, LATE)],
        "served_predictions": [
            (1, 1, 3.0, "als", EARLY),
            (1, 1, 4.0, "als", EARLY),
            (9, 9, 1.0, "als", EARLY),
        ],
        "user_factors": list(USERS.items()),
        "item_factors": list(ITEMS.items()),
    }
    return made_up_tables.write(tmp_path_factory.mktemp("tiny"), rows_by_table)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, tiny, job):
    assert_same_rows(job(spark, tiny), EXPECTED[job])


def test_gradient_matches_finite_differences(spark, tiny):
    def compute_loss(side: int, key: int, k: int, delta: float) -> float:
        model = [dict(USERS), dict(ITEMS)]
        model[side][key] = [
            value + delta * (index == k) for index, value in enumerate(model[side][key])
        ]
        return slow.objective(slow.filter_scorable(RATINGS, *model), *model, 0.05)

    for side, gradients in enumerate(
        collect_vectors(evaluating.objective_gradient(spark, tiny))
    ):
        assert len(gradients) == 2
        for key, gradient in gradients.items():
            numerical_gradient = [
                (compute_loss(side, key, k, 1e-4) - compute_loss(side, key, k, -1e-4))
                / 2e-4
                for k in range(10)
            ]
            assert gradient == pytest.approx(numerical_gradient, abs=1e-8)
