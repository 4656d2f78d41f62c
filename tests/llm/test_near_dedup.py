"""Tests for SetSketch and for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tastegrid.llm.set_sketch import JointJaccardEstimator, compute_set_sketches
from tests.llm.support import (
    make_documents_df,
    max_partition_fraction,
    generate_words,
    smallest_linked,
    sorted_rows,
    run_duckdb_query,
    table,
)


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(
    texts: list[str | None], settings: NearDedupSettings
) -> list[tuple]:
    shingle_sets = [shingles(text, settings.shingle_words) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= settings.min_percent * len(a | b)
    ]
    roots = smallest_linked(range(len(texts)), edges)
    return sorted(
        ((i, len(shingle_sets[i]), root, root == i) for i, root in roots.items()),
        key=repr,
    )


def test_sketches_merge_by_elementwise_max():
    elements = np.random.default_rng(0).integers(1 << 64, size=5000, dtype=np.uint64)
    subset_sketches, (union_sketch,) = compute_set_sketches(
        elements, np.array([1, 0, 999, 4000])
    ), compute_set_sketches(elements, np.array([5000]))
    assert (subset_sketches.max(axis=0) == union_sketch).all()


@pytest.mark.parametrize(
    "only_left, shared, only_right", [(75, 850, 75), (0, 17, 3), (300, 300, 400)]
)
def test_joint_jaccard_estimate_is_accurate_and_keeps_true_pairs(
    only_left, shared, only_right
):
    union_size = only_left + shared + only_right
    n_pairs = 200
    elements = np.random.default_rng(0).integers(
        1 << 64, size=(n_pairs, union_size), dtype=np.uint64
    )
    sides = elements[:, : only_left + shared], elements[:, only_left:]
    sizes = [np.full(n_pairs, side.shape[1]) for side in sides]
    estimator = JointJaccardEstimator(
        *(
            compute_set_sketches(side.ravel(), side_sizes)
            for side, side_sizes in zip(sides, sizes)
        ),
        *sizes,
    )
    assert np.abs(estimator.most_likely - shared / union_size).mean() < 0.03
    assert estimator.may_reach(shared / union_size, 1e-4).all()
    assert not estimator.may_reach(min(1, shared / union_size + 0.3), 1e-4).any()


def test_job_matches_all_pairs_sql(spark, sample):
    expected = run_duckdb_query(sample.path, "documents", queries_sql.SHINGLE_GROUPS)
    assert sorted_rows(queries.minhash_near_dedup(spark, sample.path)) == expected


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    base_words = generate_words(rng, 100)
    chain_words = generate_words(rng, 260)
    long_doc = generate_words(rng, 90_000)
    cluster = [
        [word if rng.random() > 0.03 else f"edit{i}" for word in base_words]
        for i in range(150)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 160, 6)]
    at_threshold = [chain_words[::-1][:n] for n in (22, 19)] + [
        base_words[::-1][:n] for n in (22, 18)
    ]
    texts = [
        " ".join(words)
        for words in [
            *cluster,
            *chain,
            *at_threshold,
            long_doc,
            long_doc[5:],
            *[cluster[0]] * 100,
        ]
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "one two",
        "two one",
        "É a b",
        "é a b",
        "a a a a",
        "a a a",
    ]
    rng.shuffle(texts)
    settings = NearDedupSettings(
        shingle_words=3, min_percent=85, block_documents=25, block_shingles=20_000
    )
    assert sorted_rows(
        near_duplicate_groups(make_documents_df(spark, texts), settings)
    ) == brute_force_duplicate_groups(texts, settings)


def test_exact_duplicates_do_not_cause_partition_skew(spark, no_broadcast):
    result_df = near_duplicate_groups(
        make_documents_df(spark, ["the same few words"] * 3000 + ["others"])
    )
    expected = [(i, 1, 0, i == 0) for i in range(3000)] + [(3000, 1, 3000, True)]
    assert sorted_rows(result_df) == sorted(expected, key=repr)
    assert max_partition_fraction(result_df) < 0.7


def test_dedup_preserves_columns_repeated_rows_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A b c"),
        (None, "a b c"),
        (3, None),
        (4, None),
    ]
    docs_df = table(spark, rows, "doc_id BIGINT, text STRING")
    assert sorted_rows(drop_near_duplicates(docs_df)) == sorted_rows(
        docs_df.filter("doc_id IS DISTINCT FROM 2")
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
