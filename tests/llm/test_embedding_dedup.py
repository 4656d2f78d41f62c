"""Tests for near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.embedding_dedup import near_duplicate_vectors
from tastegrid.llm.stable_hashing import HashTables, StableHashing
from tests.llm.support import (
    max_partition_fraction,
    smallest_linked,
    sorted_rows,
    run_duckdb_query,
    table,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def test_job_matches_all_pairs_sql(spark, sample):
    expected = run_duckdb_query(sample.path, "embeddings", queries_sql.VECTOR_GROUPS)
    assert sorted_rows(queries.embedding_near_dedup(spark, sample.path)) == expected


def test_tight_and_loose_clusters_match_all_pairs(spark, no_broadcast):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(2, 16))
    cluster_specs = [(0, 0.03, 150), (0, 0.25, 80), (1, 0.3, 60), (1, 0, 30)]
    clusters = [
        centroids[idx] + noise * rng.normal(size=(n, 16))
        for idx, noise, n in cluster_specs
    ]
    vectors = rng.permutation(np.vstack([*clusters, rng.normal(size=(100, 16))]))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = smallest_linked(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (i, int(adjacency[i].sum()) - 1, root, root == i) for i, root in roots.items()
    ]
    df = table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result = near_duplicate_vectors(
        df, StableHashing(hashes_per_table=6, miss_rate=1e-8, block_vectors=40)
    )
    assert sorted_rows(result) == sorted(expected, key=repr)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng, rows = np.random.default_rng(7), []
    for pair in range(600):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.930001 if pair < 500 else 0.929999
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair, base.tolist(), 0),
            (2 * pair + 1, (5 * rotated).tolist(), 0),
        ]
    match_counts = dict(
        near_duplicate_vectors(table(spark, rows, SCHEMA))
        .select("vec_id", "n_links")
        .collect()
    )
    assert sum(match_counts[i] for i in range(1000)) >= 990
    assert not any(match_counts[i] for i in range(1000, 1200))


@pytest.mark.parametrize("n_vectors", [200, 20_000])
def test_buckets_stay_small_and_recall_high_as_data_grows(n_vectors):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(8).normal(size=(n_vectors, 128, 2))
    )[0].transpose(2, 0, 1)
    tables = HashTables(StableHashing(hashes_per_table=1).sized_for(n_vectors))
    buckets = tables.buckets(base)
    sizes = np.unique(buckets, return_counts=True)[1]
    assert sizes @ (sizes - 1) / buckets.size < 1.5
    assert (
        tables.buckets(0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal) == buckets
    ).any(axis=1).mean() >= 0.99


def test_exact_duplicates_do_not_cause_partition_skew(spark, no_broadcast):
    rows = [(i, [1.0, -0.0 if i % 2 else 0.0], 0) for i in range(3000)] + [
        (3000, [0.0, 1.0], 0),
        (3001, None, None),
    ]
    result = near_duplicate_vectors(table(spark, rows, SCHEMA))
    expected = [(i, 2999, 0, i == 0) for i in range(3000)] + [
        (i, 0, i, True) for i in (3000, 3001)
    ]
    assert sorted_rows(result) == sorted(expected, key=repr)
    assert max_partition_fraction(result) < 0.7


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 0),
        (22, [1.0, 2.0, 0.0], 0),
    ]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e200, 2e200], 0),
        (32, [1e-200, 2e-200], 0),
    ]
    matched = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert sorted_rows(near_duplicate_vectors(table(spark, rows, SCHEMA))) == sorted(
        unmatched + matched, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).isEmpty()
