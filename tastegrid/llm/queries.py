"""Predefined jobs that each apply one corpus operator to a table in a data directory and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tastegrid.llm.decontamination import find_benchmark_items
from tastegrid.llm.embedding_dedup import near_duplicate_vectors
from tastegrid.llm.language import fit_language_model
from tastegrid.llm.main_text import fit_extractor
from tastegrid.llm.near_dedup import NearDedupSettings, near_duplicate_groups
from tastegrid.llm.packing import pack_documents
from tastegrid.llm.pii import BASE_ENTITY_TYPES, fit_span_classifier
from tastegrid.llm.quality import fit_quality_model
from tastegrid.llm.substring_dedup import remove_repeated_passages
from tastegrid.llm.tables import read_table
from tastegrid.llm.tokenizing import load_default_encoder
from tastegrid.llm.toxicity import THRESHOLD, fit_toxicity_model


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. A third of the documents are `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    prediction = fit_language_model(documents.filter(~held_out)).identify("text")
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group and its count of same-label vectors with cosine similarity >= 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return each document's word counts and the SHA-256 of its remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    matches_df = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches.item_id AS item_ids",
        "array_min(matches.edits) AS fewest_edits",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score (0 to 1) and whether it meets the keep threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = documents.select(
        "doc_id", fit_quality_model(documents).score("text").alias("score")
    )
    return scored_df.withColumn("kept", col("score") >= 0.5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by base type, the base spans' SHA-256, and all spans as kind:start:end."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = documents.select(
        "doc_id", fit_span_classifier(documents).spans("text").alias("found")
    )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(entity_type: str) -> Column:
        return (
            size(F.filter("found", lambda span: span["kind"] == entity_type))
            .cast("long")
            .alias(f"n_{entity_type}")
        )

    digest = sha2(format_spans(F.filter("found", lambda span: span["is_base"])), 256)
    counts = map(count_spans, BASE_ENTITY_TYPES)
    return spans_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and the CRC-32 of its token ids."""
    segments_df = pack_documents(
        read_table(spark, data_dir, "documents"), load_default_encoder(tokenizer_dir)
    )
    return segments_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. A fifth of the labels are `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        NearDedupSettings(shingle_words=3, min_percent=85),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = pages.select(
        "page_id", "url", fit_extractor(pages).main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
