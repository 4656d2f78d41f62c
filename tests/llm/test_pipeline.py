"""End-to-end tests from documents to sequences. All data is synthetic, including the toxic text and email address."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import generate_words, table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(**rows_by_table: list[tuple]) -> list:
        for name, schema in SCHEMAS.items():
            table(spark, rows_by_table.get(name, []), schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_applies_every_stage_and_preserves_clean_documents(run_on):
    rng = random.Random(20)

    def generate_text(n_words: int = 80) -> str:
        return " ".join(generate_words(rng, n_words))

    benchmark_text = generate_text(20)
    clean_docs = {doc_id: generate_text() for doc_id in range(40)} | {40: None, 41: ""}
    toxic_docs = {
        doc_id: f"{generate_text()} you grobnik" for doc_id in range(100, 112)
    }
    dirty_docs = {
        200: clean_docs[0],
        201: f"{clean_docs[1]} again",
        202: f"{generate_text()} {benchmark_text[:30]}#{benchmark_text[31:]}",
    }
    dirty_docs[203] = "ask jo@example.org now"
    segments = run_on(
        documents=[
            (i, text, None, [None, "a", "b"][i % 3], None)
            for i, text in (clean_docs | toxic_docs | dirty_docs).items()
        ],
        labels=[
            (doc_id, int(doc_id in toxic_docs))
            for doc_id in [*range(30), *range(100, 109)]
        ],
        benchmark=[(1, benchmark_text)],
    )
    ids_by_doc = {}
    for segment in sorted(segments):
        ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = clean_docs | {40: "", 203: "ask [EMAIL] now"}
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


def test_empty_corpus_returns_no_segments(run_on):
    assert run_on() == []
