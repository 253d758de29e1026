"""Hashed byte n-grams of texts, and sums of weights over them, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.chunks import Totals, partial_rows, text_chunks, utf8

BITS = 16
BUCKETS = 1 << BITS
WIDTH = 4


def joined_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the 4 bytes from every byte on, and where each text starts and ends.

    Zero bytes stand behind a text, so none of its n-grams holds another text's bytes.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + WIDTH) - lengths - WIDTH
    data = np.frombuffer((b"\0" * WIDTH).join(texts) + b"\0" * (2 * WIDTH), np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return grams * np.uint32(2654435761) >> np.uint32(32 - BITS), starts, starts + lengths


def mean_weights(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's n-grams, for one or more columns of weights; 0 for an empty text."""
    grams, starts, ends = joined_ngrams(texts)
    sums = [np.cumsum(np.append(0.0, column[grams]))[[ends, starts]] for column in np.atleast_2d(weights.T)]
    means = np.stack([a - b for a, b in sums], axis=1) / np.maximum(ends - starts, 1)[:, None]
    return means[:, 0] if weights.ndim == 1 else means


def text_totals(texts: list[bytes]) -> np.ndarray:
    """Counts of every bucket over some texts."""
    grams, starts, ends = joined_ngrams([*texts, b""])
    edges = np.zeros(len(grams) + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.bincount(grams[np.cumsum(edges[:-1]) > 0], minlength=BUCKETS)


class NgramTotals(Totals):
    """Counts of every bucket over all texts of a partition; with ``once``, of the texts that hold it."""

    def __init__(self, once: bool):
        self.once, self.counts, self.texts = once, np.zeros(BUCKETS, np.int64), 0

    def add(self, batch: pa.RecordBatch) -> None:
        for texts in text_chunks(batch.column(0)):
            self.texts += len(texts)
            if not self.once:
                self.counts += text_totals(texts)
                continue
            grams, starts, ends = joined_ngrams(texts)
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                present = np.zeros(BUCKETS, bool)
                present[grams[a:b]] = True
                self.counts += present

    def rows(self) -> dict[str, pa.Array]:
        """The buckets that occur, and the number of texts as bucket -1."""
        used = np.flatnonzero(self.counts)
        return {
            "bucket": pa.array(np.append(used, -1).astype(np.int32)),
            "n": pa.array(np.append(self.counts[used], self.texts)),
        }


def ngram_totals(docs: DataFrame, once: bool) -> tuple[np.ndarray, int]:
    """Count every bucket over all of docs' whole texts, and the texts; only the 65,536 totals reach the driver."""
    parts = partial_rows(docs.select(utf8("text").alias("text")), lambda: NgramTotals(once), "bucket int, n long")
    totals = {r["bucket"]: r["n"] for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    counts = np.zeros(BUCKETS)
    texts = totals.pop(-1, 0)
    counts[list(totals)] = list(totals.values())
    return counts, texts
