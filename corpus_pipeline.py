"""Prepare a training corpus: five stages from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm import decontamination, near_duplicates, quality, toxicity
from fleetscope.llm.queries import NEAR_BITS, SHINGLE_WORDS, packed_documents, table
from fleetscope.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are toxic with a probability of a half or more."""
    model = toxicity.toxicity_model(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality.quality_model(docs, table(spark, folder, "labels"))
    _, kept = quality.verdict(quality.quality(model), model)
    return docs.where(kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, SHINGLE_WORDS, NEAR_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that copy a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every piece of the remaining documents in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; each stage's output is stored for the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
