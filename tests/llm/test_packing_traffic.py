"""Tests that packing orders documents without shuffling their token IDs. All texts are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tastegrid.llm.packing import MixtureSettings, pack_documents
from tastegrid.llm.tokenizing import load_default_encoder
from tastegrid.operators.wide_rows import ROWS_PER_RUN, WideRows
from tests.llm.support import generate_words, table
from tests.support import measured_stages, collect_rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def encoder():
    return load_default_encoder()


@pytest.mark.parametrize(
    "odd_ids", [[], [5, None, None]], ids=["unique_ids", "repeated_ids"]
)
def test_shuffle_bytes_are_well_below_token_count(
    spark, encoder, no_broadcast, odd_ids
):
    rng = random.Random(1)
    rows = [
        (i, " ".join(generate_words(rng, 800)), rng.choice("aab"))
        for i in [*range(200), *odd_ids]
    ]
    with measured_stages(spark) as stages:
        n_tokens = (
            pack_documents(table(spark, rows, SCHEMA), encoder)
            .agg(F.sum("length"))
            .first()[0]
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < n_tokens / 4


@pytest.mark.parametrize(
    "doc_ids",
    [range(120), [*range(80), *range(20), *[None] * 20]],
    ids=["unique", "repeated"],
)
def test_queue_is_ordered_by_seeded_hash_then_content(spark, encoder, doc_ids):
    rng = random.Random(2)
    mixture = MixtureSettings(sequence_tokens=16, shares={"own": 0.3}, max_queues=0)
    texts = [None, "", *(" ".join(generate_words(rng, n)) for n in (1, 5, 5, 30))]
    docs_df = table(
        spark,
        [(i, rng.choice(texts), rng.choice(["own", "a", "b", None])) for i in doc_ids],
        SCHEMA,
    )
    hashed_df = docs_df.select(
        shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id"), 32).alias("draw"), "*"
    )
    encoded = dict(
        zip(texts, encoder.encode(pa.array([text or "" for text in texts])).to_pylist())
    )
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc in sorted(
        hashed_df.collect(),
        key=lambda doc: (doc.draw, encoded[doc.text], doc.source or ""),
    ):
        ids = [*np.frombuffer(encoded[doc.text], encoder.id_type), mixture.end_id]
        expected[doc.source == "own"] += [
            (doc.doc_id, doc.source, *token) for token in enumerate(ids)
        ]
    segments = pack_documents(docs_df.repartition(7), encoder, mixture).collect()
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        tokens = enumerate(np.frombuffer(segment.ids, "<u4"), segment.start)
        actual[segment.source == "own"] += [
            (segment.doc_id, segment.source, *token) for token in tokens
        ]
    assert actual == expected


def test_wide_rows_write_without_sort_and_attach_correctly_when_tasks_share_a_bucket(
    spark,
):
    n_rows = 20 * ROWS_PER_RUN
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with measured_stages(spark) as stages:
        wide_rows = WideRows(spark.range(0, n_rows, numPartitions=9))
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
    values_df = wide_rows.table.repartition(3, "id").withColumn(
        "doubled", 2 * col("id")
    )
    result_df = wide_rows.attach(wide_rows.table, values_df, "doubled").select(
        "id", "doubled"
    )
    assert sorted(collect_rows(result_df)) == [(n, 2 * n) for n in range(n_rows)]
