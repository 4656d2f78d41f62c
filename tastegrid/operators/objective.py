"""The loss that all trainers minimise: the sum over scored ratings of (rating - dot(p, q))^2 + w (|p|^2 + |q|^2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tastegrid.functions.ratings import residual, squared_error
from tastegrid.functions.vectors import build_vector_expr, squared_norm
from tastegrid.model import FactorModel
from tastegrid.operators.metrics import n_scored
from tastegrid.operators.scoring import with_vectors


def compute_loss(
    ratings: DataFrame, model: FactorModel, penalty_weight: float
) -> DataFrame:
    """Return a single row with n_scored, sse, penalty and objective (sse + penalty)."""
    squared_norms = squared_norm("p", model.rank) + squared_norm("q", model.rank)
    return (
        with_vectors(ratings, model)
        .agg(
            n_scored(),
            F.sum(squared_error()).alias("sse"),
            (penalty_weight * F.sum(squared_norms)).alias("penalty"),
        )
        .withColumn("objective", col("sse") + col("penalty"))
    )


def compute_gradients(
    ratings: DataFrame, model: FactorModel, penalty_weight: float
) -> DataFrame:
    """Compute the loss `gradient` with respect to the vector of each side and id that has a scored rating.

    Terms are summed map-side, so each task shuffles one row per id regardless of its rating count.
    """
    terms_df = with_vectors(ratings, model).select(
        expr("stack(2, 'user', user_id, p, q, 'item', item_id, q, p)").alias(
            "side", "id", "own", "other"
        ),
        residual().alias("e"),
    )
    gradient = build_vector_expr(
        f"2 * sum({penalty_weight}D * own[{{k}}] - e * other[{{k}}])", model.rank
    )
    return terms_df.groupBy("side", "id").agg(gradient.alias("gradient"))
