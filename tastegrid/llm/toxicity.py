"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined with
the mention of a group, where neither term is predictive alone. Term counts are log-scaled but not
normalized by text length, so benign filler does not dilute abusive content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit

from tastegrid.llm.arrays import counts_to_row_indices, run_offsets
from tastegrid.llm.batches import (
    CHUNK_ROWS,
    map_text_chunks,
    iter_chunk_slices,
    sanitize_text,
)
from tastegrid.llm.learning import (
    SPARSE_ROW_TYPE,
    AdamOptimizer,
    Examples,
    FactorizationMachine,
    count_matrix,
    sparse_rows,
)
from tastegrid.llm.odds import sigmoid
from tastegrid.llm.sampling import filter_to_sample, stratified_sample
from tastegrid.llm.words import Words
from tastegrid.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.5
TERM_BYTES = bytes(value > 127 or chr(value).isalnum() for value in range(256))
STEM_BYTES = 4, 6
# Bits reserved for a text's row index within its chunk, so it can be packed with a term hash into 64 bits.
ROW_BITS = CHUNK_ROWS.bit_length()
TERM_FILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model uses at most `texts_per_label` texts per label and their top `n_terms` terms."""

    texts_per_label: int = 10_000
    n_terms: int = 1024
    rank: int = 8
    descent: AdamOptimizer = AdamOptimizer(sparsity=0.3)


class TermVectorizer:
    """Converts texts to log-scaled term counts over a fixed vocabulary."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self._sieve = np.zeros(TERM_FILTER_SIZE, dtype=bool)
        self._sieve[terms & TERM_FILTER_SIZE - 1] = True

    def __call__(self, texts: pa.Array) -> np.ndarray:
        rows, terms = _extract_terms(texts)
        is_candidate = self._sieve[terms & TERM_FILTER_SIZE - 1]
        rows = rows[is_candidate]
        terms = terms[is_candidate]
        columns = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        in_vocabulary = self.terms[columns] == terms
        return np.log1p(
            count_matrix(
                rows[in_vocabulary],
                columns[in_vocabulary],
                (len(texts), len(self.terms)),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `correction` shifts its log odds from the sample's class prior to the true prior."""

    features: TermVectorizer
    machine: FactorizationMachine
    correction: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text scores as having no known terms."""
        return map_text_chunks(self._score, "DOUBLE", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.machine.log_odds(self.features(texts)).astype(float)
                + self.correction
            )
        )


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the documents whose doc_id has a `toxic` label of 0 or 1 in `labels_df`; other rows are ignored.

    Documents are not deduplicated. If there are no toxic examples, every text scores below the threshold.
    """
    with scratch_scope():
        valid_labels_df = labels_df.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).filter("label IN (0, 1)")
        sample = stratified_sample(valid_labels_df, "doc_id", settings.texts_per_label)
        texts_df = materialize(
            filter_to_sample(documents_df.select("doc_id", "text"), sample).withColumn(
                "text", sanitize_text("text")
            )
        )
        label_stats_df = sample.table.groupBy("label").agg(
            count("*").alias("n"), avg("n_rivals").alias("thinning")
        )
        strata = {row.label: row for row in label_stats_df.collect()}
        n_sampled = [strata[label].n if label in strata else 0 for label in (0, 1)]
        vectorizer = _select_terms_by_chi_squared(
            texts_df, *n_sampled, settings.n_terms
        )
        features_col = map_text_chunks(
            lambda chunk: sparse_rows(vectorizer(chunk)), SPARSE_ROW_TYPE, "text"
        ).alias("features")
        training_table = texts_df.select(
            "doc_id", col("label").alias("target"), features_col
        ).toArrow()
    examples = Examples(training_table.sort_by("doc_id"), len(vectorizer.terms))
    prior_correction = sum(
        (2 * label - 1) * np.log(row.thinning) for label, row in strata.items()
    )
    classifier = FactorizationMachine.fit(examples, settings.rank, settings.descent)
    return ToxicityModel(
        vectorizer, classifier, prior_correction if examples.targets.any() else -np.inf
    )


def drop_toxic(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows whose text scores below the threshold, preserving all columns."""
    return documents_df.filter(model.score("text") < THRESHOLD)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term: lowercased words, plus prefix stems that group inflected forms."""
    words = Words.of(pc.utf8_lower(texts), TERM_BYTES)
    term_groups = [words, *(words.stems(n_bytes) for n_bytes in STEM_BYTES)]
    hashes = [
        (group.hashes() >> ROW_BITS + 1).view(np.int64) ^ index
        for index, group in enumerate(term_groups)
    ]
    return np.concatenate(
        [counts_to_row_indices(group.counts) for group in term_groups]
    ), np.concatenate(hashes)


def _select_terms_by_chi_squared(
    texts_df: DataFrame, n_clean: int, n_toxic: int, n_terms: int
) -> TermVectorizer:
    """Build a vectorizer from the `n_terms` terms whose presence has the highest chi-squared score for the label."""
    partial_counts_df = texts_df.select("text", "label").mapInArrow(
        _count_terms, "term BIGINT, n BIGINT, n_toxic INT"
    )
    terms_df = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter("n > 1")
    )
    doc_freq = col("n")
    toxic_doc_freq = col("n_toxic")
    n_texts = max(1, n_clean + n_toxic)
    chi_squared = (toxic_doc_freq - doc_freq * (n_toxic / n_texts)) ** 2 / (
        doc_freq * greatest(n_texts - doc_freq, lit(1))
    )
    return TermVectorizer(
        terms_df.orderBy(chi_squared.desc(), "term")
        .limit(n_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, both overall and among toxic texts."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            rows, terms = _extract_terms(batch["text"][chunk_slice])
            packed_pairs = np.sort(terms << ROW_BITS | rows)
            terms, rows = np.divmod(
                packed_pairs[run_offsets(packed_pairs)[:-1]], 1 << ROW_BITS
            )
            offsets = run_offsets(terms)
            n_toxic = np.add.reduceat(
                batch["label"][chunk_slice].to_numpy()[rows],
                offsets[:-1],
                dtype=np.int32,
            )
            yield pa.record_batch(
                {"term": terms[offsets[:-1]], "n": np.diff(offsets), "n_toxic": n_toxic}
            )
