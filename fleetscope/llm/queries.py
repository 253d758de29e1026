"""Corpus jobs over a folder of Parquet tables: documents, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import decontamination, language_id, language_model, near_duplicates, nearest, packing, sharding, toxicity
from fleetscope.llm.samples import fold

SHARDS = 24
SEQUENCE_TOKENS, END_TOKEN = 4096, 2
TOKENIZER = "word_bpe_49k.json"
#: Words of a shingle, and the greatest number of differing fingerprint bits of near duplicates.
SHINGLE_WORDS, NEAR_BITS = 4, 4

#: Embeddings are compared in steps of 1/64; one in 20 is looked up.
EMBEDDING_STEPS, NEAREST, QUERY_SPACING = 64, 20, 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24 with equal row counts and the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
    )
    found = sharding.interleaved_shards(rows, "source", "doc_id", SHARDS)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document copies, exactly or edited."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is never learned from."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold(5) == 0, F.lit(True))
    model = toxicity.toxicity_model(docs, table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under word counts and under the neural model."""
    scored = language_model.scored_texts(table(spark, folder, "documents"), fold(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    pieces = packing.token_pieces(docs, path, END_TOKEN, SEQUENCE_TOKENS)
    keys = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(keys, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_documents(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents is never learned from."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold(4) == 2, F.lit(True))
    found = language_id.language(language_id.language_model(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings closest to every twentieth one, by exact integer inner product."""
    rows = table(spark, folder, "embeddings").select("vec_id", nearest.scaled("embedding", EMBEDDING_STEPS).alias("vector"))
    return nearest.highest_products(rows, "vec_id", "vector", F.col("vec_id") % QUERY_SPACING == 0, NEAREST)
