"""Tests for tokenization, batching, sampling, the label model and connected components."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm.batches import iter_chunk_slices, rebatch_by_key
from tastegrid.llm.components import connected_components
from tastegrid.llm.label_model import LabelModel
from tastegrid.llm.sampling import stratified_sample
from tastegrid.llm.words import Words
from tastegrid.operators.frames import summary_table
from tests.llm.support import smallest_linked
from tests.support import session_settings


@settings(deadline=None)
@given(
    st.lists(st.text("aab\0é\u00a0 \t\n\x0b\x1c", max_size=60), min_size=1, max_size=6)
)
def test_word_split_hash_and_join_match_plain_python(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    all_tokens = [token for tokens in expected for token in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert (
        len(set(zip(all_tokens, words.hashes())))
        == len(set(all_tokens))
        == len(set(words.hashes()))
    )
    assert words.joined(np.ones(len(all_tokens), bool)).to_pylist() == [
        b" ".join(doc).decode() for doc in expected
    ]


def test_chunks_respect_size_limit_unless_single_text_exceeds_it():
    texts = pa.array(["a" * size for size in (3, 3, 3, 50, 0, 0, 0, 0, 1)])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 7, 3)] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 9),
    ]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [1, 2], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"])] == [
        [1, 1, 1, 1],
        [2, 2],
        [3, 4],
    ]


def test_stratified_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    )
    first, second = (
        stratified_sample(df.repartition(n), "id", 200).table.collect() for n in (1, 5)
    )
    assert sorted(first) == sorted(second)
    assert Counter(row.label for row in first) == {"rare": 7, "common": 200}
    assert sum(row.n_rivals for row in first) == 7 + 2990


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    model = LabelModel.fit("abcd", *np.unique(votes, axis=0, return_counts=True))
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)


def test_connected_components_handles_long_chain_and_large_star_across_partitions(
    spark, no_broadcast
):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((2**40, leaf) for leaf in range(1000, 1600)),
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            summary_table(spark, edges, "id BIGINT, parent BIGINT")
        ).table.collect()
    expected = smallest_linked({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
