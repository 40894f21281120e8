"""Runnable corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autostar.llm import (
    collocations,
    decontaminate,
    embedding_dedup,
    exact_dedup,
    html_text,
    language,
    minhash,
    mixing,
    quality,
    token_alignment,
    token_shards,
    warc,
)
from autostar.sources.storage import load_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all sources, stored in training order; how much of each document it holds."""
    return mixing.source_mix(load_table(spark, data_dir, "documents"), stored=True)


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, read from the shards just stored."""
    return token_shards.token_shards(load_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages archived as WARC records; what reading the archives back gives."""
    return warc.archive_pages(load_table(spark, data_dir, "pages"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.extract_main_text(load_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark."""
    return decontaminate.benchmark_overlap(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return embedding_dedup.near_duplicate_embeddings(load_table(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return minhash.near_duplicate_groups(load_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and of its parts."""
    return language.document_languages(load_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and which document of each stays."""
    return exact_dedup.exact_duplicates(load_table(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations.collocations(load_table(spark, data_dir, "documents"))


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in all documents."""
    return token_alignment.align_tokens(load_table(spark, data_dir, "documents"))
