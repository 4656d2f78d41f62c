"""Weakly supervised quality scoring: weighted heuristic votes provide soft labels for a linear model."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from tastegrid.llm.arrays import (
    mix64,
    counts_to_row_indices,
    run_offsets,
    struct_column,
)
from tastegrid.llm.batches import map_text_chunks
from tastegrid.llm.label_model import LabelModel
from tastegrid.llm.learning import (
    SPARSE_ROW_TYPE,
    AdamOptimizer,
    Examples,
    LinearModel,
    count_matrix,
    sparse_rows,
)
from tastegrid.llm.odds import sigmoid
from tastegrid.llm.sampling import filter_to_sample, stratified_sample
from tastegrid.llm.words import Words, hash_ngrams
from tastegrid.sources.scratch import materialize, scratch_scope

N_FEATURES = 1 << 12
PHRASE_WORDS = 4
# A word's shape is the bitwise OR of these flags. Non-ASCII bytes are treated as caseless letters.
LOWER, UPPER, CASELESS, DIGIT, STOP, PUNCTUATION, SYMBOL, ECHO, REPEATED_PHRASE = (
    1 << bit for bit in range(9)
)
LETTER = LOWER | UPPER | CASELESS
CHARACTER_CLASSES = {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    STOP: ".!?",
    PUNCTUATION: ",;:'\"()-",
    0: string.whitespace,
}
BYTE_FLAGS = bytes(
    next(
        (flag for flag, members in CHARACTER_CLASSES.items() if chr(value) in members),
        SYMBOL if value < 128 else CASELESS,
    )
    for value in range(256)
)
WORD_RATIO_NAMES = (
    "with_symbols",
    "without_letters",
    "in_capitals",
    "with_stops",
    "echoes",
    "repeated_phrases",
    "plain",
)
WORD_RATIOS_TYPE = f"STRUCT<n_words BIGINT, {', '.join(f'{name} DOUBLE' for name in WORD_RATIO_NAMES)}>"


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The label model uses all documents; the scorer uses at most `texts_per_verdict` per class."""

    texts_per_verdict: int = 3000
    descent: AdamOptimizer = AdamOptimizer(n_steps=200, batch_rows=256, sparsity=0.2)


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed words and word shapes, and the label model that produced its training labels."""

    labellers: LabelModel
    scorer: LinearModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high-quality prose. Null text or text with no words scores 0."""
        return map_text_chunks(self._score, "DOUBLE", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        features = _hashed_features(texts)
        return pa.array(
            sigmoid(self.scorer.log_odds(features).astype(float)) * features.any(axis=1)
        )


def heuristic_votes() -> dict[str, Column]:
    """Return each labelling function's vote on a row of word ratios: 1 (good), -1 (bad) or 0 (abstain)."""

    def vote(good: str = "false", bad: str = "false") -> Column:
        return when(expr(bad), -1).when(expr(good), 1).otherwise(0)

    return {
        "symbols": vote(bad="with_symbols > 0.15"),
        "non_words": vote(bad="without_letters > 0.25"),
        "shouting": vote(bad="in_capitals > 0.4"),
        "stuttering": vote(bad="echoes > 0.3"),
        "repetition": vote(bad="repeated_phrases > 0.6"),
        "plain_words": vote(good="plain > 0.8", bad="plain < 0.6"),
        "sentences": vote(
            good="with_stops BETWEEN 0.02 AND 0.3 AND plain > 0.7",
            bad="with_stops > 0.6 AND n_words > 9",
        ),
        "run_on": vote(bad="with_stops < 0.005 AND n_words > 99"),
    }


def fit_quality_model(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the model from doc_id and text only, including duplicate rows. With empty input, every text scores 0.5."""
    labelling_functions = heuristic_votes()
    with scratch_scope():
        ratios_df = documents.select(
            "doc_id",
            map_text_chunks(_compute_word_ratios, WORD_RATIOS_TYPE, "text").alias(
                "shares"
            ),
        )
        votes = array(*labelling_functions.values()).alias("votes")
        votes_df = materialize(
            ratios_df.select("doc_id", "shares.*").select("doc_id", votes)
        )
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        label_model = LabelModel.fit(
            list(labelling_functions),
            [row.votes for row in patterns],
            [n for _, n in patterns],
        )
        targets_df = votes_df.select(
            "doc_id", label_model.posterior(col("votes")).alias("target")
        ).filter("target != 0.5")
        labelled_df = targets_df.withColumn("label", col("target") > 0.5)
        sample = stratified_sample(labelled_df, "doc_id", settings.texts_per_verdict)
        features = map_text_chunks(
            lambda texts: sparse_rows(_hashed_features(texts)), SPARSE_ROW_TYPE, "text"
        )
        train_df = (
            filter_to_sample(documents.select("doc_id", "text"), sample)
            .withColumn("features", features)
            .drop("text")
        )
        examples = Examples(train_df.toArrow().sort_by("doc_id"), N_FEATURES)
    return QualityModel(label_model, LinearModel.fit(examples, settings.descent))


def _compute_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Flag each word's character classes and whether it repeats the previous word or starts a repeated n-gram."""
    flags = np.frombuffer(words.data.tobytes().translate(BYTE_FLAGS), np.uint8)
    shapes = np.bitwise_or.reduceat(flags, words.starts).astype(np.uint64)
    row_indices = counts_to_row_indices(words.counts)
    shapes[1:][
        (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    ] |= ECHO
    ngram_starts = np.flatnonzero(
        np.arange(len(row_indices)) + PHRASE_WORDS <= words.bounds[1:][row_indices]
    )
    ngram_hashes = mix64(
        hash_ngrams(hashes, ngram_starts, PHRASE_WORDS)
        + row_indices[ngram_starts].view(np.uint64)
    )
    # Pack the position into the low bits so that an n-gram's first occurrence in a text sorts before its repeats.
    position_bits = np.uint64(len(row_indices).bit_length())
    keys = np.sort(ngram_hashes << position_bits | ngram_starts.view(np.uint64))
    shapes[
        np.delete(keys, run_offsets(keys >> position_bits)[:-1])
        & (1 << position_bits) - 1
    ] |= REPEATED_PHRASE
    return shapes


def _compute_word_ratios(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    shapes = _compute_word_shapes(words, words.hashes()).astype(np.uint16)
    row_indices = counts_to_row_indices(words.counts)
    is_uppercase = shapes & (LOWER | UPPER) == UPPER
    masks = {
        "with_symbols": shapes & SYMBOL > 0,
        "without_letters": shapes & LETTER == 0,
        "in_capitals": is_uppercase,
        "with_stops": shapes & STOP > 0,
        "echoes": shapes & ECHO > 0,
        "repeated_phrases": shapes & REPEATED_PHRASE > 0,
        "plain": (shapes & LETTER > 0)
        & (shapes & (SYMBOL | ECHO) == 0)
        & ~is_uppercase,
    }
    ratios = {
        name: np.bincount(row_indices[masks[name]], minlength=len(texts))
        / words.counts.clip(1)
        for name in WORD_RATIO_NAMES
    }
    return struct_column(n_words=words.counts, **ratios)


def _hashed_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of the relative frequency of each word hash bucket and word shape, per text."""
    words = Words.of(texts)
    hashes = words.hashes()
    n_shapes = 2 * REPEATED_PHRASE
    columns = np.concatenate(
        [
            _compute_word_shapes(words, hashes),
            n_shapes + ((hashes >> 32) * (N_FEATURES - n_shapes) >> 32),
        ]
    )
    counts = count_matrix(
        np.tile(counts_to_row_indices(words.counts), 2),
        columns.view(np.int64),
        (len(texts), N_FEATURES),
    )
    return np.sqrt(counts / words.counts.clip(1).astype(np.float32)[:, None])
