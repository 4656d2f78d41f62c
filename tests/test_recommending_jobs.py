"""Tests for the top-k recommendation jobs against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tastegrid.kernels.search import COSINE, DOT
from tastegrid.operators.frames import summary_table
from tastegrid.operators.partitioning import replicate_rows
from tastegrid.operators.recommend import nearest_neighbours
from tastegrid.operators.search import search_curves, search_tiles
from tastegrid.plans import recommending
from tastegrid.sources.store import TableStore
from tests import brute_force as slow
from tests.support import assert_same_rows, make_model, collect_rows, session_settings


def group_matches_by_query(rows):
    top_k = defaultdict(list)
    for query_id, rank, match_id, score in sorted(rows):
        top_k[query_id].append((match_id, score))
        assert rank == len(top_k[query_id])
    return top_k


def assert_scores_correct_and_sorted(top_k, queries, candidates, decimals):
    for query_id, matches in top_k.items():
        assert len(dict(matches)) == len(matches)
        assert matches == sorted(
            matches, key=lambda match: (-np.round(match[1], decimals), match[0])
        )
        expected_scores = np.dot(
            [candidates[match_id] for match_id, _ in matches], queries[query_id]
        )
        np.testing.assert_allclose(
            [score for _, score in matches], expected_scores, atol=1e-12
        )


def tie_aware_recall(top_k, exact):
    return np.mean(
        [
            score >= best[-1][1] - 1e-9
            for query_id, best in exact.items()
            for _, score in top_k[query_id]
        ]
    )


def test_top_items(spark, data):
    expected = slow.top_k_matches(data.users, data.items, data.ratings)
    assert_same_rows(recommending.recommend_top_items(spark, data.path), expected)


def test_rerun_overwrites_recommendations(spark, awkward, tmp_path):
    first_run = collect_rows(
        recommending.recommend_top_items(spark, awkward.path, str(tmp_path))
    )
    recommending.recommend_top_items(spark, awkward.path, str(tmp_path))
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("recommendations"), first_run
    )


def test_top_users(spark, data):
    expected = slow.top_k_matches(data.items, data.users, slow.transposed(data.ratings))
    assert_same_rows(recommending.recommend_top_users(spark, data.path), expected)


def test_similar_items(spark, data):
    assert_same_rows(
        recommending.similar_items(spark, data.path), slow.neighbour_lists(data.items)
    )


def test_approximate_top_items_are_unrated_and_have_high_recall(spark, data):
    top_k = group_matches_by_query(
        collect_rows(recommending.approx_top_items(spark, data.path))
    )
    exact = group_matches_by_query(
        slow.top_k_matches(data.users, data.items, data.ratings)
    )
    assert {user: len(items) for user, items in top_k.items()} == {
        user: len(items) for user, items in exact.items()
    }
    assert not {(user, item) for user in top_k for item, _ in top_k[user]} & {
        row[:2] for row in data.ratings
    }
    assert_scores_correct_and_sorted(top_k, data.users, data.items, decimals=14)
    assert tie_aware_recall(top_k, exact) > 0.98


def test_approximate_similar_users_have_high_recall(spark, data):
    top_k = group_matches_by_query(
        collect_rows(recommending.approx_similar_users(spark, data.path))
    )
    unit_vectors = slow.normalise_vectors(data.users)
    assert top_k.keys() == unit_vectors.keys()
    assert all(
        len(matches) == 10 and user not in dict(matches)
        for user, matches in top_k.items()
    )
    assert_scores_correct_and_sorted(top_k, unit_vectors, unit_vectors, decimals=9)
    exact = group_matches_by_query(
        slow.neighbour_lists(data.users, of=list(unit_vectors)[:1000])
    )
    assert tie_aware_recall(top_k, exact) > 0.9


def test_ranking_quality(spark, data):
    rated_pairs = {row[:2] for row in data.ratings}
    relevant = defaultdict(set)
    for user, item, rating in data.events:
        if rating >= 4 and (user, item) not in rated_pairs and user in data.users:
            relevant[user].add(item)
    top_k = group_matches_by_query(
        slow.top_k_matches(
            {user: data.users[user] for user in relevant}, data.items, rated_pairs
        )
    )
    metrics = []
    for user, items in relevant.items():
        hit_ranks = [
            rank for rank, (item, _) in enumerate(top_k[user], 1) if item in items
        ]
        ideal_dcg = sum(
            1 / math.log2(rank + 1) for rank in range(1, min(10, len(items)) + 1)
        )
        dcg = sum(1 / math.log2(rank + 1) for rank in hit_ranks)
        metrics.append(
            (
                len(hit_ranks),
                len(hit_ranks) / 10,
                len(hit_ranks) / len(items),
                dcg / ideal_dcg,
            )
        )
    expected = (
        len(relevant),
        sum(row[0] for row in metrics),
        *np.mean(metrics, axis=0)[1:],
    )
    assert_same_rows(recommending.ranking_quality(spark, data.path), [expected])


def test_ranking_quality_on_empty_input(spark, empty):
    assert_same_rows(
        recommending.ranking_quality(spark, empty.path), [(0, 0, None, None, None)]
    )


@pytest.mark.parametrize(
    "job",
    [
        recommending.recommend_top_items,
        recommending.recommend_top_users,
        recommending.approx_top_items,
        recommending.similar_items,
        recommending.approx_similar_users,
    ],
)
def test_empty_model_returns_no_recommendations(spark, empty, job):
    assert job(spark, empty.path).isEmpty()


def test_row_replication_is_spread_across_tasks(spark):
    replicas = (
        replicate_rows(spark.range(0, 20, 1, 1), "tile", 103, "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in replicas) == [
        (item, tile) for item in range(20) for tile in range(103)
    ]
    assert max(np.bincount([row.task for row in replicas])) < 0.4 * len(replicas)


def test_curve_search_is_independent_of_shuffle_partition_count(spark):
    vectors = dict(enumerate(np.random.default_rng(6).normal(size=(900, 10)).tolist()))
    users = make_model(spark, vectors, vectors).users
    results = []
    for n_partitions in ("2", "13"):
        settings = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_settings(spark, settings):
            results.append(collect_rows(search_curves(users, 10, window_size=64)))
    assert_same_rows(*results)


@pytest.mark.parametrize(
    ("method", "max_tile_side"), [(DOT, 25), (COSINE, 25), (DOT, 8)]
)
def test_tiled_search_matches_brute_force(spark, method, max_tile_side):
    # Duplicate vectors must tie across tiles despite floating-point rounding in their dot products.
    distinct_vectors = np.random.default_rng(4).normal(size=(12, 7))
    vectors = {key: distinct_vectors[key % 12].tolist() for key in range(1, 91)}
    excluded = [
        (query_id, match_id)
        for query_id in vectors
        for match_id in vectors
        if match_id <= query_id
    ]
    factors = make_model(spark, vectors, vectors).items
    excluded_df = summary_table(spark, excluded, "id BIGINT, match_id BIGINT")
    reference_vectors, decimals = (
        (slow.normalise_vectors(vectors), 9) if method == COSINE else (vectors, None)
    )
    expected = slow.top_k_matches(
        reference_vectors, reference_vectors, excluded, decimals=decimals
    )
    assert_same_rows(
        search_tiles(factors, factors, excluded_df, 10, method, max_tile_side), expected
    )


def test_curve_search_recall_with_many_windows_and_duplicate_vectors(spark):
    points = np.random.default_rng(5).normal(size=(60_000, 10))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    neighbours = search_curves(make_model(spark, vectors, {1: [0.0] * 10}).users, 10)
    top_k = group_matches_by_query(collect_rows(neighbours))
    assert all(len(top_k[key]) == 10 for key in vectors)
    assert (
        tie_aware_recall(
            top_k,
            group_matches_by_query(slow.neighbour_lists(vectors, of=range(0, 30, 3))),
        )
        == 1
    )
    assert (
        tie_aware_recall(
            top_k,
            group_matches_by_query(slow.neighbour_lists(vectors, of=range(1, 300, 3))),
        )
        > 0.85
    )


def test_cosine_similarity_is_stable_for_extreme_norms(spark):
    vectors = {1: [3e200, 4e200], 2: [3e-200, 4e-200], 3: [4.0, 3.0]}
    neighbours = nearest_neighbours(make_model(spark, vectors, vectors).items, k=1)
    assert_same_rows(neighbours, [(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 1, 0.96)])
