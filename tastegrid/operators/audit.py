"""Validate stored factor tables and their coverage of the ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from tastegrid.functions.vectors import is_valid_vector
from tastegrid.model import union_sides
from tastegrid.operators.profile import ratings_per_id


def audit_factors(
    ratings_df: DataFrame,
    user_factors_df: DataFrame,
    item_factors_df: DataFrame,
    rank: int,
) -> DataFrame:
    """Count ids and their ratings by side and vector status.

    The status is the first that applies: absent, null_vector, wrong_rank, not_finite, unrated, ok.
    Vectors are validated before the join, so only ids and validation results are shuffled.
    """
    vector_status = (
        when(col("features").isNull(), "null_vector")
        .when(size("features") != rank, "wrong_rank")
        .when(~is_valid_vector("features", rank), "not_finite")
        .otherwise("ok")
    )
    vector_status_df = union_sides(user_factors_df, item_factors_df).select(
        "side", "id", vector_status.alias("condition")
    )
    status = (
        when(col("condition").isNull(), "absent")
        .when((col("condition") == "ok") & col("n_ratings").isNull(), "unrated")
        .otherwise(col("condition"))
    )
    return (
        ratings_per_id(ratings_df)
        .join(vector_status_df, ["side", "id"], "full")
        .groupBy("side", status.alias("status"))
        .agg(
            count("*").alias("n_ids"),
            coalesce(F.sum("n_ratings"), lit(0)).alias("n_ratings"),
        )
    )
