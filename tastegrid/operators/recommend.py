"""Top-k recommendations, nearest neighbours in factor space, and ranking metrics."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    log2,
)

from tastegrid.functions.vectors import is_nonzero_vector
from tastegrid.kernels.search import COSINE, DOT, PRUNED_DOT
from tastegrid.model import PAIR_KEYS, FactorModel, Factors
from tastegrid.operators.joins import join_lookups
from tastegrid.operators.search import (
    search_curves,
    search_tiles,
    partially_deduplicate,
)
from tastegrid.settings import DEFAULT_SEED, DEFAULT_TOP_K
from tastegrid.sources.scratch import materialize


def recommend_top_k(
    queries: Factors,
    candidates: Factors,
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    exact: bool = True,
) -> DataFrame:
    """Return the k unrated candidates with the highest dot product for each query vector.

    Pass users and items to recommend items, or items and users to recommend users. The output columns
    are the query id, place, the candidate id and score. If `exact` is false, candidates that score low
    for similar queries are pruned; the returned scores are exact either way. `ratings` is read more
    than once, so materialize it first if it is expensive to compute.
    """
    # Ratings for ids without a vector exclude nothing. Dropping them bounds the number of pairs per tile.
    smaller, larger = sorted(
        (candidates, queries), key=lambda factors: factors.max_rows
    )
    rated_df = join_lookups(
        partially_deduplicate(ratings.select(*PAIR_KEYS), larger),
        [smaller.id_lookup()],
        "left_semi",
    )
    excluded_df = rated_df.select(queries.side.key, candidates.side.key).toDF(
        "id", "match_id"
    )
    top_k_df = search_tiles(
        queries, candidates, excluded_df, k, DOT if exact else PRUNED_DOT
    )
    return top_k_df.toDF(queries.side.key, "place", candidates.side.key, "score")


def nearest_neighbours(
    factors: Factors,
    k: int = DEFAULT_TOP_K,
    exact: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each non-zero vector's k nearest neighbours by cosine similarity, compared to nine decimal places.

    Exact search is O(n^2) and suits an item catalogue. Approximate search is O(n log n) and suits users.
    """
    nonzero_df = factors.table.filter(is_nonzero_vector("features"))
    vectors = factors.with_table(nonzero_df)
    if exact:
        neighbours_df = search_tiles(
            vectors,
            vectors,
            nonzero_df.selectExpr("id AS id", "id AS match_id"),
            k,
            COSINE,
        )
    else:
        neighbours_df = search_curves(vectors, k, seed)
    key = factors.side.key
    return neighbours_df.toDF(key, "place", f"similar_{key}", "cosine")


def compute_ranking_metrics(
    model: FactorModel, ratings: DataFrame, liked: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a single row with mean precision, recall and NDCG at k, using the pairs in `liked` as ground truth.

    Pairs already in `ratings` are excluded from both the recommendations and the ground truth.
    Recommendations are generated and evaluated only for users with a vector and a liked item.
    """
    relevant_df = materialize(
        liked.select(*PAIR_KEYS)
        .distinct()
        .join(ratings.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti")
    )
    liked_counts_df = relevant_df.groupBy(col("user_id").alias("id")).agg(
        count("*").alias("n_liked")
    )
    eval_users_df = materialize(model.users.table.join(liked_counts_df, "id"))
    user_factors = Factors(
        model.users.side,
        eval_users_df.drop("n_liked"),
        model.rank,
        eval_users_df.count(),
    )
    rated_df = materialize(
        join_lookups(ratings, [user_factors.id_lookup()], "left_semi").select(
            *PAIR_KEYS
        )
    )
    hits_df = (
        recommend_top_k(user_factors, model.items, rated_df, k)
        .join(relevant_df, list(PAIR_KEYS))
        .groupBy(col("user_id").alias("id"))
        .agg(
            count("*").alias("n_hits"), F.sum(1 / log2(col("place") + 1)).alias("gain")
        )
    )
    ideal_dcg_values = list(
        accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))
    )
    ideal_dcg = element_at(lit(ideal_dcg_values), least("n_liked", lit(k)).cast("int"))
    return (
        eval_users_df.join(hits_df, "id", "left")
        .fillna(0, ["n_hits", "gain"])
        .agg(
            count("*").alias("n_users"),
            coalesce(F.sum("n_hits"), lit(0)).alias("n_hits"),
            avg(col("n_hits") / k).alias(f"precision_at_{k}"),
            avg(col("n_hits") / col("n_liked")).alias(f"recall_at_{k}"),
            avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )
