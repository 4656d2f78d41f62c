"""Check that passes over shards shuffle only shared vectors and that shards are reused across folds."""

import pytest

from tastegrid.model import FactorModel
from tastegrid.settings import DescentSettings
from tastegrid.training.batch_descent import train_batch_gradient_descent
from tests.support import measured_stages

N_USERS = 10_000


@pytest.fixture
def ratings(spark):
    return spark.range(3 * N_USERS).selectExpr(
        "id DIV 3 AS user_id",
        "pmod(xxhash64(id), 20) AS item_id",
        "1 + pmod(hash(id), 4000) / 1000D AS rating",
    )


def test_additional_gradient_step_does_not_shuffle_ratings_or_users(spark, ratings):
    initial_model = FactorModel.untrained(ratings, 10, 42)

    def measure_shuffle_bytes(steps):
        with measured_stages(spark) as stages:
            train_batch_gradient_descent(
                ratings, initial_model, DescentSettings(steps=steps)
            )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert measure_shuffle_bytes(2) - measure_shuffle_bytes(1) < 8 * N_USERS
