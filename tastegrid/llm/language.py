"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, and is
normalised so that self-similarity is 1. The Nystroem approximation restricts the solution to a
few landmark texts, so fitting needs only small aggregates over the training texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastegrid.llm.arrays import binary_column, code_points, struct_column
from tastegrid.llm.batches import map_text_chunks, iter_chunk_slices, sanitize_text
from tastegrid.llm.sampling import filter_to_sample, stratified_sample
from tastegrid.operators.partitioning import choose_partition_count
from tastegrid.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
NGRAM_HASH_BITS = 16
# The multiplier of 32-bit Fibonacci hashing.
FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
TEXTS_PER_FITTING_TASK = 500, 5000


@dataclass(frozen=True)
class KernelSettings:
    """Training settings. At most `texts_per_language` labelled texts per language are used, without truncation."""

    max_gram: int = 3
    n_landmarks: int = 192
    ridge: float = 0.05
    texts_per_language: int = 4000


@dataclass(frozen=True)
class LandmarkKernel:
    """String kernel between texts and landmarks. Stores one packed bitmap of landmarks per n-gram."""

    max_gram: int
    grams: np.ndarray
    holders: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, presence: np.ndarray, max_gram: int) -> "LandmarkKernel":
        ngrams = np.flatnonzero(presence.any(axis=0))
        return cls(
            max_gram,
            ngrams,
            np.packbits(presence[:, ngrams].T, axis=1),
            _norms(presence),
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        presence = ngram_presence(texts, self.max_gram)
        in_batch = presence.any(axis=0)[self.grams]
        landmark_presence = np.unpackbits(
            self.holders[in_batch], axis=1, count=len(self.norms)
        )
        n_shared = presence.take(self.grams[in_batch], axis=1).astype(
            np.float32
        ) @ landmark_presence.astype(np.float32)
        return n_shared / _norms(presence)[:, None] / self.norms


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest classifier with one regression on 0/1 targets per language. The last class is `und`."""

    classes: list[str]
    kernel: LandmarkKernel
    coefficients: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the full text as a struct of `lang` and `score` (0 to 1).

        Ties resolve to the first class name. Returns `und` with score 0 if the text is null or has
        no letters, or if the model had no training data.
        """
        return map_text_chunks(
            self._identify, "STRUCT<lang STRING, score DOUBLE>", text
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        scores = self.kernel(texts) @ self.coefficients
        scores[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        ] = -np.inf
        scores = np.column_stack([scores, np.full(len(texts), np.finfo(float).min)])
        predictions = pa.array(self.classes).take(scores.argmax(axis=1))
        return struct_column(lang=predictions, score=scores.max(axis=1).clip(0, 1))


def fit_language_model(
    documents: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a language classifier on the text and lang columns.

    Rows with no doc_id, no lang or no letters in their text are ignored. Rows are not deduplicated.
    """
    with scratch_scope():
        labelled = documents.selectExpr("doc_id", "lang AS label")
        sample = stratified_sample(labelled, "doc_id", settings.texts_per_language)
        texts = filter_to_sample(documents.select("doc_id", "text"), sample).withColumn(
            "text", sanitize_text("text")
        )
        texts = materialize(texts).filter(col("text").rlike(r"\p{L}"))
        languages = sorted(
            row.label for row in texts.select("label").distinct().collect()
        )
        landmarks = _select_landmarks(
            texts,
            math.ceil(settings.n_landmarks / max(1, len(languages))),
            settings.max_gram,
        )
        kernel = LandmarkKernel.of(landmarks, settings.max_gram)
        n_partitions = choose_partition_count(
            documents.sparkSession, sample.max_rows, *TEXTS_PER_FITTING_TASK
        )
        normal_matrix, rhs = _normal_equations(
            texts.coalesce(n_partitions), kernel, languages
        )
    unit_landmarks = landmarks[:, kernel.grams] / kernel.norms[:, None]
    regularised = normal_matrix + settings.ridge * unit_landmarks @ unit_landmarks.T
    return LanguageModel(
        [*languages, UNDETERMINED],
        kernel,
        np.linalg.lstsq(regularised, rhs, rcond=1e-12)[0],
    )


def ngram_presence(texts: pa.Array, max_gram: int) -> np.ndarray:
    """Return a boolean matrix of the hashed character n-grams present in each lower-cased text."""
    presence = np.zeros((len(texts), 1 << NGRAM_HASH_BITS), dtype=bool)
    for row, text in zip(presence, texts.to_pylist()):
        characters = code_points(text.lower())
        hashes = characters * FIBONACCI_HASH_MULTIPLIER
        for length in range(1, max_gram + 1):
            row[hashes >> np.uint32(32 - NGRAM_HASH_BITS)] = True
            hashes = (hashes[:-1] + characters[length:]) * FIBONACCI_HASH_MULTIPLIER
    return presence


def _norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum([np.count_nonzero(row) for row in presence], 1))


def _select_landmarks(
    texts: DataFrame, n_per_language: int, max_gram: int
) -> np.ndarray:
    """Sample landmark texts for each language and return their n-gram presence matrix."""

    def pack_ngram_bits(chunk: pa.Array) -> pa.Array:
        bits = np.packbits(ngram_presence(chunk, max_gram), axis=1)
        return binary_column(bits.ravel(), np.arange(len(chunk) + 1) * bits.shape[1])

    sampled = filter_to_sample(
        texts,
        stratified_sample(texts.select("doc_id", "label"), "doc_id", n_per_language),
    )
    rows = (
        sampled.groupBy("doc_id")
        .agg(F.min(map_text_chunks(pack_ngram_bits, "BINARY", "text")).alias("bits"))
        .collect()
    )
    bits = np.frombuffer(b"".join(sorted(row.bits for row in rows)), np.uint8)
    return np.unpackbits(bits).view(bool).reshape(len(rows), 1 << NGRAM_HASH_BITS)


def _normal_equations(
    texts: DataFrame, kernel: LandmarkKernel, languages: list[str]
) -> list[np.ndarray]:
    """Compute `K.T @ K` and `K.T @ Y` for the text-landmark kernel matrix K and one-hot language labels Y."""
    shape = len(kernel.norms), len(kernel.norms) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            one_hot = pc.index_in(batch["label"], pa.array(languages)).to_numpy()[
                :, None
            ] == np.arange(len(languages))
            for rows in iter_chunk_slices(batch["text"]):
                similarities = kernel(batch["text"][rows])
                sums += similarities.T @ np.hstack([similarities, one_hot[rows]])
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = texts.select("text", "label").mapInArrow(
        compute_partial_sums, "cell BIGINT, value DOUBLE"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(shape)
    sums.ravel()[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return np.hsplit(sums, [shape[0]])
