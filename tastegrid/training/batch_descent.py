"""Batch gradient descent, which updates all vectors at once and so does not depend on rating order."""

from functools import partial

from pyspark.sql import DataFrame

from tastegrid.functions.vectors import build_vector_expr
from tastegrid.kernels.steps import full_gradient
from tastegrid.model import FactorModel
from tastegrid.operators.scoring import filter_scorable
from tastegrid.settings import DescentSettings
from tastegrid.training.shards import (
    MAX_SHARD_PAIRS,
    Loss,
    TrainingPass,
    ShardedTraining,
    Shards,
)


def train_batch_gradient_descent(
    ratings: DataFrame,
    initial_model: FactorModel,
    settings: DescentSettings = DescentSettings(),
    max_shard_pairs: int = MAX_SHARD_PAIRS,
) -> tuple[FactorModel, list[Loss]]:
    """Refine a model on the ratings it can score; return it with the loss before and after each step.

    Vectors with no scorable rating are left unchanged.
    """
    gradient_pass = TrainingPass(
        partial(
            full_gradient,
            step_size=settings.step_size,
            penalty_weight=settings.penalty_weight,
        ),
        n_sums=initial_model.rank + 1,
        merged=build_vector_expr(
            f"sums[{{k}}] / sums[{initial_model.rank}]", initial_model.rank
        ),
    )
    shards = Shards(
        filter_scorable(ratings, initial_model), max_shard_pairs=max_shard_pairs
    )
    training = ShardedTraining(shards, initial_model.rank, initial_model.vectors())
    losses = [
        training.run(gradient_pass, f"by step {step}")
        for step in range(1, settings.steps + 1)
    ]
    trained_model, final_loss = training.finish()
    unchanged_df = initial_model.vectors().join(
        trained_model.vectors(), ["side", "id"], "left_anti"
    )
    return initial_model.with_vectors(
        trained_model.vectors().unionByName(unchanged_df)
    ), [*losses, final_loss]
