"""From raw documents to token shards, one stage after the other.

Every stage takes the documents that the stage before kept and is stored before the next
one reads it, so a run that stops can go on from the last stage that finished:

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/corpus")   # holds documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autostar.llm import decontaminate, language, minhash, mixing, token_shards
from autostar.sources.storage import load_table, new_work_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language stands out."""
    return language.keep_known_languages(docs, stored=True)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return minhash.deduplicate(docs, stored=True)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark."""
    return decontaminate.decontaminate(docs, load_table(spark, sf_dir, "benchmark"), stored=True)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share, in training order."""
    return mixing.mix_documents(docs, stored=True)


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store all documents as token sequences, in the order of the mix, and return them."""
    return token_shards.token_shards(docs, keep_order=True)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("tokens", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the last one's result."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
