"""SGD with no fixed update order, which stays fully parallel regardless of data skew.

All shards run an epoch in parallel on local copies of the shared vectors, which are then merged.
"""

from functools import partial

from pyspark.sql import DataFrame

from tastegrid.functions.vectors import map_vector_batches
from tastegrid.kernels.steps import merge_copies, sgd_epoch
from tastegrid.model import SIDES, FactorModel, union_sides, initialize_vectors
from tastegrid.settings import SgdSettings
from tastegrid.training.shards import (
    MAX_SHARD_PAIRS,
    Loss,
    TrainingPass,
    ShardedTraining,
    Shards,
)


def train_unordered_sgd(
    ratings: DataFrame,
    settings: SgdSettings = SgdSettings(),
    max_shard_pairs: int = MAX_SHARD_PAIRS,
) -> tuple[FactorModel, list[Loss]]:
    """Train from initial vectors, processing each user-item pair with a non-zero rating sum once per epoch.

    Returns the model, and the loss before training and after each epoch.
    """
    rank = settings.rank
    step_params = {
        "step_size": settings.step_size,
        "penalty_weight": settings.penalty_weight,
    }
    n_sums = 3 * rank + 4
    merge_expr = map_vector_batches(
        partial(merge_copies, rank=rank, **step_params), "sums", n_sums
    )
    shards = Shards(ratings, with_plans=True, max_shard_pairs=max_shard_pairs)
    initial_vectors = union_sides(
        *(initialize_vectors(shards.pairs, side, rank, settings.seed) for side in SIDES)
    )
    training = ShardedTraining(shards, rank, initial_vectors)
    epoch_pass = TrainingPass(partial(sgd_epoch, **step_params), n_sums, merge_expr)
    losses = [
        training.run(epoch_pass, f"by epoch {epoch}")
        for epoch in range(1, settings.epochs + 1)
    ]
    model, final_loss = training.finish()
    return model, [*losses, final_loss]
