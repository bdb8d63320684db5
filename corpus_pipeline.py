"""The corpus pipeline: from raw documents to the mix that a language model is trained on.

Each stage works on all that the one before it kept.  Stages are written to the shared folder and read again, so a lost
executor never sends the pipeline back to its start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from subpulse.llm import decontamination, exact_dedup, language, mixing, simhash
from subpulse.llm.tables import shared_folder, table


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose words belong to languages that the labelled ones are in."""
    return language.keep_identified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash.drop_near_copies(docs, shingle=3, radius=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of ten words with a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: documents as often as their source's target allows, numbered by `epoch`."""
    return mixing.mixed(docs)


STAGES = [
    ("language", recognised_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_fingerprints),
    ("benchmarks", without_benchmarks),
    ("mixing", weighted_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        written = f"{shared_folder(spark)}/stage-{uuid.uuid4().hex}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
