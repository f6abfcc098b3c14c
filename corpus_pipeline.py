"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) and processes the previous stage's full output.
All stages but the last preserve their input columns. `run` materializes each stage's output in the
cluster's shared directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from vaultloom.llm.columns import word_count
from vaultloom.llm.jaccard import drop_near_duplicates
from vaultloom.llm.jobs import TRAINING_MIX, read
from vaultloom.llm.language import keep_known_languages, fit_language_profiles
from vaultloom.llm.mixing import resample_documents
from vaultloom.llm.packing import pack_documents
from vaultloom.llm.secret_scan import bootstrap_detector, redact_secrets
from vaultloom.llm.tokenization import Vocabulary
from vaultloom.sources.scratch import self_cleaning


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Texts that are null, empty or have no letters are dropped. A null `lang` alone drops no row.
    """
    return keep_known_languages(docs, fit_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Rows are also deduplicated by id. Rows with a null id or no words never match other documents.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust `n_chars` by the change in text length.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    text_length = coalesce(length("text"), lit(0))
    adjusted_docs = docs.withColumn("n_chars", col("n_chars") - text_length)
    redacted = redact_secrets(adjusted_docs, bootstrap_detector(docs))
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of words.

    A document sampled twice yields two identical rows. Null counts as its own source, and texts
    with no words are dropped.
    """
    return resample_documents(docs, TRAINING_MIX, word_count())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 2,048 tokens.

    Duplicate rows are each packed. A null or empty text becomes a single end-of-text token.
    """
    return pack_documents(docs, Vocabulary.default())


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


@self_cleaning
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`. No documents give no pieces."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = self_cleaning(stage)(spark, docs, sf_dir)
    return docs
