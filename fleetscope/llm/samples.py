"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.ranking import spread

#: Longest text that a sample takes; scoring has no such limit.
SAMPLE_CHARS = 20_000
#: Ids that pass of each slot of a label; up to this many, Spark cuts a ranking before its shuffle.
SLOT_LIMIT = 999


def fold(modulus: int) -> Column:
    """The fold of a document: CRC-32 of its id as text. A null id has no fold and is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def _first(rows: DataFrame, limit: int, *groups: str) -> DataFrame:
    """The rows of each group that come first by their hash."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy("order", "doc_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= limit).drop("rank")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, object]]:
    """At most ``per_class`` texts of each label, chosen by a hash of their ids, sorted by that hash.

    ``labels`` has ``doc_id`` and the label; a document labelled twice counts with
    the greatest label. Null labels, null ids and texts over 20,000 characters are
    left out before choosing, and so are labels of documents that docs lacks. A label's
    ids are cut to the first few in slots, within each task, before they meet. A slot holds about
    a quarter of its limit of the ids that are chosen in the end, so none of those is lost. Only the
    chosen ids, a bounded set, are broadcast to find the texts.
    """
    usable = docs.select("doc_id", "text").where(f"text IS NOT NULL AND length(text) <= {SAMPLE_CHARS}")
    own = labels.where(f"doc_id IS NOT NULL AND {label} IS NOT NULL").groupBy("doc_id").agg(F.max(label).alias("label"))
    own = own.join(usable.select("doc_id"), "doc_id", "left_semi").withColumn("order", spread("doc_id"))
    slots = own.withColumn("slot", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(-(-4 * per_class // SLOT_LIMIT))))
    chosen = _first(_first(slots, SLOT_LIMIT, "label", "slot"), per_class, "label").drop("slot")
    texts = (
        usable.join(F.broadcast(chosen), "doc_id")
        .groupBy("order", "doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return [(r["text"], r["label"]) for r in sorted(texts.collect(), key=lambda r: (r["order"], r["doc_id"]))]
