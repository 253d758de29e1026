"""Find passages of benchmark items in training documents, also edited ones."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.alignment import MATCH, local_scores
from fleetscope.llm.chunks import Totals, partial_rows, text_chunks, utf8

#: Words of a seed, and how many seeds in a row one is chosen from.
SEED_WORDS, STRETCH = 3, 3
#: Items longer than this are searched in parts.
PART_WORDS = 96
#: A copy must keep half of a part's words, net of edits, but never more than this many.
SHARE, ENOUGH_WORDS = 0.5, 25
#: Words of items searched in one pass over the documents, about 50 MB with their seeds.
BLOCK_WORDS = 500_000
PAIRS_AT_ONCE = 512
#: Starts of an item part up to this far behind the first one belong to one passage.
NEAR_WORDS = PART_WORDS // 8

#: Letters to lower case, everything else in ASCII but digits to blanks.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words without case, punctuation or markup. Pass text in lower case for letters beyond A-Z."""
    return text.translate(PLAIN).split()


class Items:
    """A block of benchmark items as numbered words, cut into parts, with their seeds sorted for search."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(item, words_of(text.lower().encode("utf-8", "replace"))) for item, text in items]
        self.words = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, own in texts for w in own))}
        numbered = [(item, self.numbers(own)) for item, own in texts if own]
        cut = [(item, own[a : a + PART_WORDS]) for item, own in numbered for a in part_starts(len(own))]
        self.ids = [item for item, _ in cut]
        self.parts = [part for _, part in cut]
        grams = [self.grams(part) for part in self.parts]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])
        codes = np.concatenate(grams or [np.zeros(0, np.int64)])
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner, self.place = codes[order], owner[order], place[order]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; 0 for words of no item."""
        return np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """A code for the words from each place on; -1 if one of them is in no item. Short parts are one gram."""
        count, base = max(1, len(numbers) - SEED_WORDS + 1), len(self.words) + 1
        wide = np.pad(numbers, (0, max(0, SEED_WORDS - len(numbers))))
        codes, known = np.zeros(count, np.int64), np.ones(count, bool)
        for k in range(SEED_WORDS):
            codes = codes * base + wide[k : k + count]
            known &= (wide[k : k + count] > 0) | (len(numbers) < SEED_WORDS)
        return np.where(known, codes, -1)

    def keep_rare(self, documents: np.ndarray) -> None:
        """Keep, of every few seeds in a row, the one that the fewest documents hold.

        A copy with five words in a row left as they were thus still has a seed,
        however often the item was copied.
        """
        kept = np.zeros(len(self.codes), bool)
        order = np.lexsort((self.place, self.owner))
        counts, owner = documents[order], self.owner[order]
        for first in range(len(order)):
            last = min(first + STRETCH, len(order))
            stretch = np.arange(first, last)[owner[first:last] == owner[first]]
            if len(stretch) == STRETCH or first == 0 or owner[first - 1] != owner[first]:
                kept[order[stretch[np.argmin(counts[stretch])]]] = True
        self.codes, self.owner, self.place = self.codes[kept], self.owner[kept], self.place[kept]

    def hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text where seeds start, and the index of each seed there."""
        grams = self.grams(numbers)
        low, high = np.searchsorted(self.codes, grams), np.searchsorted(self.codes, grams, "right")
        at = np.flatnonzero((high > low) & (grams >= 0))
        counts = (high - low)[at]
        first = low[at] - (np.cumsum(counts) - counts)
        return np.repeat(at, counts), np.repeat(first, counts) + np.arange(counts.sum())


def part_starts(words: int) -> range:
    return range(0, max(1, words - PART_WORDS // 2), PART_WORDS // 2) if words > PART_WORDS else range(1)


class SeedDocuments(Totals):
    """How many documents of a partition hold each seed."""

    def __init__(self, items: Items):
        self.items, self.counts = items, np.zeros(len(items.codes), np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        for texts in text_chunks(batch.column(0)):
            for text in texts:
                self.counts[np.unique(self.items.hits(self.items.numbers(words_of(text)))[1])] += 1

    def rows(self) -> dict[str, pa.Array]:
        used = np.flatnonzero(self.counts)
        return {"seed": pa.array(used), "n": pa.array(self.counts[used])}


def passages(items: Items, numbers: np.ndarray) -> list[tuple[int, int]]:
    """(part, start) of the passages of a text that seeds point to.

    Starts of one part are joined while they lie near the first one, so that the
    words aligned from there on hold a copy at any of them.
    """
    at, seeds = items.hits(numbers)
    pairs = np.unique(np.stack([items.owner[seeds], at - items.place[seeds]], axis=1), axis=0)
    found: list[tuple[int, int]] = []
    for part, start in pairs.tolist():
        if not found or found[-1][0] != part or start - found[-1][1] > NEAR_WORDS:
            found.append((part, start))
    return found


def slack(words: int) -> int:
    """Words aligned on either side of a passage, for later starts and added words."""
    return NEAR_WORDS + words // 4


def text_leaks(items: Items, texts: list[bytes]) -> list[list[dict]]:
    """The items that each text copies, with the score of the best passage and the word it starts at."""
    numbers = [items.numbers(words_of(text)) for text in texts]
    found = [(doc, part, start) for doc, own in enumerate(numbers) for part, start in passages(items, own)]
    found.sort(key=lambda f: len(items.parts[f[1]]))
    best: list[dict[int, dict]] = [{} for _ in texts]
    for first in range(0, len(found), PAIRS_AT_ONCE):
        block = found[first : first + PAIRS_AT_ONCE]
        longest = max(len(items.parts[part]) for _, part, _ in block)
        sides = np.zeros((len(block), longest), np.int64), np.zeros((len(block), longest + 2 * slack(longest)), np.int64)
        for i, (doc, part, start) in enumerate(block):
            length = len(items.parts[part])
            own = numbers[doc][max(0, start - slack(length)) : max(0, start + length + slack(length))]
            sides[0][i, : len(items.parts[part])], sides[1][i, : len(own)] = items.parts[part], own
        for (doc, part, start), score in zip(block, local_scores(*sides) / MATCH, strict=True):
            words = len(items.parts[part])
            if score >= min(SHARE * words, ENOUGH_WORDS):
                leak = {"item_id": items.ids[part], "score": score / words, "word": max(0, start)}
                if leak["score"] > best[doc].get(leak["item_id"], leak | {"score": 0})["score"]:
                    best[doc][leak["item_id"]] = leak
    return [list(own.values()) for own in best]


def leaks(items: Items, text: str | Column = "text") -> Column:
    """The leaks of a block of items in whole texts, as an array; empty for null and clean texts."""
    leak = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("word", pa.int64())])

    @F.arrow_udf("array<struct<item_id: long, score: double, word: long>>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([own for part in text_chunks(texts) for own in text_leaks(items, part)], pa.list_(leak))

    return run(utf8(F.lower(text)))


def item_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, each with the seeds that are rarest in docs.

    ``benchmark`` has ``item_id`` and ``text``. Items without a word are skipped;
    repeated items count once.
    """
    texts = docs.select(utf8(F.lower("text")).alias("text"))
    block, size = [], 0

    def prepared() -> Items:
        items = Items(block)
        parts = partial_rows(texts, lambda: SeedDocuments(items), "seed long, n long")
        documents = np.zeros(len(items.codes), np.int64)
        for row in parts.groupBy("seed").agg(F.sum("n").alias("n")).collect():
            documents[row["seed"]] = row["n"]
        items.keep_rare(documents)
        return items

    rows = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().orderBy("item_id", "text")
    for row in rows.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"].split())
        if size >= BLOCK_WORDS:
            yield prepared()
            block, size = [], 0
    if block:
        yield prepared()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it copies: doc_id, item_id, score, word.

    Seeds are three-word runs of the items, chosen where they are rarest in the
    corpus. They point to passages, which are aligned with the item word by word.
    ``score`` is the share of the item's words that the copy keeps, net of changed,
    added and missing ones; from 0.5 on, or 25 words, it is a leak. ``word`` is about
    where the passage starts. Clean, null and empty documents have no row; repeated
    documents have theirs each. Without items the result is empty. Items of one or two
    words are not searched for: ordinary texts hold them too.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, word long")
    for items in item_blocks(docs, benchmark):
        each = docs.select("doc_id", F.explode(leaks(items)).alias("leak"))
        found = found.union(each.select("doc_id", "leak.item_id", "leak.score", "leak.word"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that copy no benchmark item, with all their columns."""
    kept = docs
    for items in item_blocks(docs, benchmark):
        kept = kept.where(F.size(leaks(items)) == 0)
    return kept
