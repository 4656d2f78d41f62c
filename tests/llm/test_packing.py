"""Tests for tokenization and packing: lossless round trips, and scheduling against a round-robin simulation."""

import os
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastegrid.llm import queries
from tastegrid.llm.packing import MixtureSettings, assemble_sequences, pack_documents
from tastegrid.llm.round_robin import UNIT, RoundRobin
from tastegrid.llm.tokenizing import TextEncoder, load_default_encoder
from tests.llm.support import generate_words, table

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
FRAGMENTS = [
    *"  \n\t\u00a0\u2003\x85\x1c",
    "  ",
    "'s",
    "the",
    "é",
    "漢",
    "42",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return load_default_encoder()


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(segments: list, group_col: str, offset_col: str) -> dict:
    """Assert that each group's segments are contiguous from offset 0, and return the total length per group."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        assert segment[offset_col] == lengths[segment[group_col]] and segment.length > 0
        lengths[segment[group_col]] += segment.length
    return lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_word_deduplication_preserves_token_ids(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == [
        plain_ids(text) for text in texts
    ]


def test_latin_characters_and_ascii_tokens_match_reference_tokenizer(
    encoder, plain_ids
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokens = [
        token
        for token in tokenizer.decode_batch([[n] for n in range(50_256)])
        if token.isascii()
    ]
    texts = [
        separator.join(tokens[start::500])
        for start in range(500)
        for separator in ("", "\n")
    ]
    texts += [f"a{c}b 1{c}2 !{c}? {c}{c} x {c * 9}" for c in map(chr, range(0x250))]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words here"
    (ids,) = TextEncoder(path).encode(pa.array([text])).to_pylist()
    assert (
        np.frombuffer(ids, "<u2").tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 40)), min_size=1, max_size=6),
    st.integers(1, 30),
)
def test_closed_form_schedule_matches_deficit_round_robin_simulation(queues, window):
    lengths, weights = np.array(queues).T
    emitted = np.zeros_like(lengths)
    deficits = np.zeros_like(lengths)
    output = []
    while (emitted < lengths).any():
        cumulative_weights = np.cumsum(weights * (emitted < lengths))
        deficits += np.diff(
            np.round(cumulative_weights / cumulative_weights[-1] * window * UNIT),
            prepend=0,
        ).astype(int)
        for queue, length in enumerate(lengths):
            while deficits[queue] >= UNIT and emitted[queue] < length:
                output.append(queue)
                emitted[queue], deficits[queue] = (
                    emitted[queue] + 1,
                    deficits[queue] - UNIT,
                )
    schedule = RoundRobin.over(lengths, weights, window)
    for queue in np.flatnonzero(lengths):
        positions = schedule.places(queue, np.arange(lengths[queue]))
        assert positions.tolist() == np.flatnonzero(np.equal(output, queue)).tolist()
        assert set(1 + np.flatnonzero(np.diff(positions) > 1)) <= set(
            schedule.turn_starts(queue, 0, lengths[queue])
        )


def test_job_packs_every_token_once_into_full_sequences(
    spark, sample, sample_rows, plain_ids
):
    segments = queries.sequence_packing(spark, sample.path).collect()
    ids_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 0], "<u4")
        for row in sample_rows("documents")
    }
    assert assert_contiguous(segments, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    lengths = assert_contiguous(segments, "sequence_id", "offset")
    assert (
        all(lengths[seq_id] == 1024 for seq_id in range(len(lengths) - 1))
        and lengths[len(lengths) - 1] <= 1024
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length]
        )
        assert segment.doc_tokens == len(ids_by_doc[segment.doc_id])


def test_sequences_follow_target_mixture_until_a_source_is_exhausted(
    spark, encoder, no_broadcast
):
    rng = random.Random(9)
    shares = {"web": 0.5, "books": 0.3, "code": 0.2}
    rows = [
        (
            i,
            " ".join(generate_words(rng, rng.randint(0, 40))),
            rng.choice(["web", *shares]),
        )
        for i in range(300)
    ]
    mixture = MixtureSettings(sequence_tokens=64, shares=shares)
    docs_df = table(spark, rows, SCHEMA)
    segments, repartitioned_segments = (
        pack_documents(docs_df.repartition(n), encoder, mixture).collect()
        for n in (1, 7)
    )
    assert sorted(segments) == sorted(repartitioned_segments)
    n_mixed = min(
        max(segment.sequence_id for segment in segments if segment.source == source)
        for source in shares
    )
    assert n_mixed > 100
    for source, share in shares.items():
        source_segments = [segment for segment in segments if segment.source == source]
        token_counts = np.bincount(
            [segment.sequence_id for segment in source_segments],
            [segment.length for segment in source_segments],
        )[:n_mixed]
        assert np.abs(np.cumsum(token_counts - 64 * share)).max() < 2


def test_edge_case_rows_round_trip_through_sequences(spark, encoder, plain_ids):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, "twice over", "b"),
        (3, "twice over", "b"),
        (None, "no id", "c"),
    ]
    rows.append((4, " ".join(generate_words(random.Random(10), 30_000)), "d"))
    segments_df = pack_documents(
        table(spark, rows, SCHEMA), encoder, MixtureSettings(max_queues=0)
    )
    sequences = sorted(assemble_sequences(segments_df).collect())
    assert {len(row.ids) for row in sequences} == {4096}
    token_stream = [
        int(token_id)
        for row in sequences
        for token_id in np.frombuffer(row.ids, "<u4")[: row.n_tokens]
    ]
    assert token_stream.count(0) == len(rows)
    encoded_texts = [
        list(ids) for is_text, ids in groupby(token_stream, bool) if is_text
    ]
    assert sorted(encoded_texts) == sorted(
        plain_ids(text) for _, text, _ in rows if text
    )


@pytest.mark.parametrize("n_documents, padded", [(0, []), (4, [4]), (5, [1024])])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, n_documents, padded
):
    segments_df = pack_documents(
        table(spark, [(i, "", "a") for i in range(n_documents)], SCHEMA), encoder
    )
    assert [
        len(row.ids) // 4 for row in assemble_sequences(segments_df).collect()
    ] == padded
