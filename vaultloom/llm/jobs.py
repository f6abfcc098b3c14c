"""Jobs that run each corpus operator on its input dataset. Every job takes (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vaultloom.llm.ball_tree import exact_top_k
from vaultloom.llm.chat import ChatTemplate, render_chats, build_speaker_chats
from vaultloom.llm.columns import word_count
from vaultloom.llm.jaccard import near_duplicate_groups
from vaultloom.llm.language import identify_languages, fit_language_profiles
from vaultloom.llm.licenses import scan_licenses
from vaultloom.llm.mixing import Mixture, Source, mix_sources
from vaultloom.llm.multi_index import approximate_top_k
from vaultloom.llm.packing import pack_documents
from vaultloom.llm.secret_scan import (
    MODEL_KIND,
    RULE_KINDS,
    bootstrap_detector,
    scan_secrets,
)
from vaultloom.llm.tokenization import Vocabulary
from vaultloom.sources.scratch import Materialized

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def alternating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 3, 1 and 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


# Target 1.5x the corpus size, with at most two epochs per source.
TRAINING_MIX = Mixture(alternating_weights, volume=1.5, max_epochs=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` for evaluation."""
    held_out = expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    profiles = fit_language_profiles(docs.where("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th embedding by fixed-point inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings, embeddings.where("vec_id % 100 = 0"), k=10, scale=1024
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th embedding by multi-index hashing."""
    embeddings = read(spark, data_dir, "embeddings")
    return approximate_top_k(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render, tokenize and mask every conversation from each participant's perspective."""
    chats = build_speaker_chats(read(spark, data_dir, "conversations"))
    template = ChatTemplate(Vocabulary.default(literal_specials=True))
    return render_chats(chats, template).drop("messages", "context")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of rule matches."""
    docs = read(spark, data_dir, "documents")

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [
        f"bigint(size(filter(secrets, s -> s.kind = '{k}'))) AS n_{k}"
        for k in RULE_KINDS
    ]
    rule_matches = f"filter(secrets, s -> s.kind <> '{MODEL_KIND}')"
    return scan_secrets(docs, bootstrap_detector(docs)).selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans(rule_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    return pack_documents(read(spark, data_dir, "documents"), Vocabulary.default())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the training mix samples from each document."""
    docs = read(spark, data_dir, "documents")
    doc_sizes = Materialized(
        docs.select("doc_id", "source", word_count().alias("size"))
    ).rows
    return mix_sources(doc_sizes, TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
