"""Build packed training sequences from raw documents: filter toxicity, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tastegrid.llm.decontamination import drop_contaminated
from tastegrid.llm.near_dedup import drop_near_duplicates
from tastegrid.llm.packing import pack_documents
from tastegrid.llm.pii import fit_span_classifier
from tastegrid.llm.tables import read_table
from tastegrid.llm.tokenizing import load_default_encoder
from tastegrid.llm.toxicity import drop_toxic, fit_toxicity_model
from tastegrid.sources.scratch import RollingTable, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (80% overlap of five-word shingles).

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or edited copy of a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute n_chars. No rows are dropped, and null text stays null."""
    redacted = docs.withColumn("text", fit_span_classifier(docs).redacted("text"))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences stratified by source, and return the chunks with their token ids."""
    return pack_documents(docs, load_default_encoder())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    results = RollingTable()
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = retain(results.save(stage(spark, docs, sf_dir)))
    return docs
