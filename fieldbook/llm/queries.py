"""The corpus operators as jobs over a folder of tables, each returning a compact digest.

Each job is a function of ``(spark, folder)`` that reads ``<folder>/<table>.parquet`` whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.llm import (
    byte_repeats, collocations, decontamination, divergence, language_model, near_duplicates, packing, personal_data,
    pieces, quality, token_counts, warc, word_repeats,
)
from fieldbook.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without byte strings of 200 that occur twice in the corpus."""
    return byte_repeats.without_repeats(_table(spark, folder, "documents")).drop("kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words found in each document, so that leaks can be removed."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("spans")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model learnt from the others and by single words."""
    return language_model.held_out_scores(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives and list the records read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 35 words that occur twice in the corpus."""
    return word_repeats.without_repeats(_table(spark, folder, "documents")).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and classifier verdict per document, to keep good text only."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data that should be redacted."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as subword piece ids, checked by decoding them."""
    return pieces.piece_encodings(_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens training would see under any context limit."""
    return token_counts.token_count_report(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and which one of each to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in their wording, and which terms set them apart."""
    return divergence.divergence_audit(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words belong together, for vocabularies and boilerplate checks."""
    return collocations.collocations(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.tokenizer_file())
