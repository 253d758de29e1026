"""Log probabilities of whole texts under a neural word model and exact word counts."""

from __future__ import annotations

import copy
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.bilinear import CONTEXT, RATE, LogBilinear, Trainer
from fleetscope.llm.chunks import Totals, partial_rows, slices, text_chunks, utf8
from fleetscope.llm.store import stored

#: Words with vectors of their own: the most frequent ones, of at least so many occurrences.
OWN_WORDS, OWN_COUNT = 4_000, 50
#: All other words share outcomes by their first two bytes.
SHARED = 64
#: Most classes of outcomes; a class holds more outcomes once there are more than its square.
CLASSES = 64
#: Parts of the learned texts. After each part, the models that the tasks trained are averaged.
ROUNDS = 2
#: Words whose counts travel with the scoring code. All other counts are joined.
CARRIED_WORDS = 100_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 1_000_000
LOG_10 = float(np.log(10))


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words: runs of anything but ASCII white space."""
    return text.lower().split()


class WordCounts:
    """Counts of a partition's words. The empty word stands for the end of a text."""

    def __init__(self) -> None:
        self.counts: Counter[bytes] = Counter()

    def add(self, batch: pa.RecordBatch) -> None:
        for texts in text_chunks(batch.column(0)):
            self.counts[b""] += len(texts)
            for text in texts:
                self.counts.update(tokens(text))

    def full(self) -> bool:
        return len(self.counts) > COUNTED_WORDS

    def rows(self) -> dict[str, pa.Array]:
        return {"word": pa.array(list(self.counts), pa.binary()), "n": pa.array(list(self.counts.values()), pa.int64())}


def shared_number(word: str) -> Column:
    return F.crc32(F.expr(f"substring({word}, 1, 2)")) % SHARED


class SharedNumbers(dict):
    """The number of the shared outcome of each two-byte beginning, remembered once asked for."""

    def __missing__(self, start: bytes) -> int:
        self[start] = number = zlib.crc32(start) % SHARED
        return number


def chunk_tokens(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of some texts, an empty one after each text, and the place behind each text."""
    words: list[bytes] = []
    ends = []
    for text in texts:
        words += tokens(text)
        words.append(b"")
        ends.append(len(words))
    return words, np.array(ends)


class Vocabulary:
    """The carried words with their counts, and the outcome that stands for each word in the model.

    ``masses`` holds, for every shared outcome, the smoothed counts of its words and one for an unseen word.
    """

    def __init__(self, carried: dict[bytes, int], masses: np.ndarray):
        carried = {b"": 0} | carried
        words = sorted(carried, key=lambda w: (w != b"", -carried[w], w))
        self.numbers = {word: i for i, word in enumerate(words)}
        self.counts = np.array([carried[w] for w in words])
        self.own = 1 + int((self.counts[1 : 1 + OWN_WORDS] >= OWN_COUNT).sum())
        self.masses = masses + np.bincount(
            [zlib.crc32(w[:2]) % SHARED for w in words[self.own :]], self.counts[self.own :] + 1, minlength=SHARED
        )
        weights = np.concatenate([self.counts[: self.own] + 1, self.masses])
        classes = min(CLASSES, int(np.ceil(np.sqrt(len(weights)))))
        rank = np.empty(len(weights), np.int64)
        rank[np.argsort(-weights, kind="stable")] = np.arange(len(weights))
        places = -(-len(weights) // classes)
        #: Own words first, then the shared outcomes. Neighbours by frequency lie in different classes.
        self.outcomes = rank % classes * places + rank // classes
        self.shares = np.zeros(classes * places)
        self.shares[self.outcomes] = weights / weights.sum()
        self.shares = self.shares.reshape(classes, places)
        self.starts = SharedNumbers()
        rest = [self.own + self.starts[w[:2]] for w in words[self.own :]]
        #: By a carried word's number, the number of its own or shared outcome. The last place is for other words.
        self.found = np.array([*range(self.own), *rest, -1])

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number among the carried ones, -1 for others, and the number of its own or shared outcome."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        found = self.found[numbers]
        others = np.flatnonzero(numbers < 0)
        found[others] = np.fromiter((self.starts[words[i][:2]] for i in others.tolist()), np.int64, len(others)) + self.own
        return numbers, found

    def contexts(self, outcomes: np.ndarray) -> np.ndarray:
        """The outcomes before each one, nearest first. Before a text lie ends only."""
        end, columns = self.outcomes[0], []
        for back in range(1, CONTEXT + 1):
            column = np.concatenate([np.full(back, end), outcomes])[: len(outcomes)]
            columns.append(np.where(columns[-1] == end, end, column) if columns else column)
        return np.stack(columns, axis=1)


class Learner(Totals):
    """A task's copy of the model, trained on its texts."""

    def __init__(self, words: Vocabulary, model: LogBilinear, rate: float):
        self.words, self.trainer, self.seen = words, Trainer(copy.deepcopy(model), rate), 0

    def add(self, batch: pa.RecordBatch) -> None:
        for texts in text_chunks(batch.column(0)):
            outcomes = self.words.outcomes[self.words.find(chunk_tokens(texts)[0])[1]]
            self.trainer.learn(self.words.contexts(outcomes), outcomes)
            self.seen += len(outcomes)

    def rows(self) -> dict[str, pa.Array]:
        weights = self.trainer.model.flat() if self.seen else np.zeros(0)
        return {
            "cell": pa.array(np.arange(len(weights), dtype=np.int32)),
            "weight": pa.array(weights.astype(np.float64)),
            "seen": pa.array(np.full(len(weights), self.seen)),
        }


def trained(texts: DataFrame, words: Vocabulary) -> LogBilinear:
    """A model trained on all texts (text, part), each once.

    In every round each task trains on its texts of one part, from the last round's
    mean. Its weights count by the tokens that it saw. The model depends slightly on how
    the texts are split into tasks.
    """
    model = LogBilinear(words.shares)
    for part in range(ROUNDS):
        rate = RATE * (1 - 0.9 * part / ROUNDS)
        cells = partial_rows(
            texts.where(F.col("part") == part).select("text"), lambda: Learner(words, model, rate), "cell int, weight double, seen long"
        )
        mean = cells.groupBy("cell").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).toArrow()
        if mean.num_rows:
            model.load(mean["weight"].to_numpy()[np.argsort(mean["cell"].to_numpy())])
    return model


def least_carried(counts: DataFrame) -> int:
    """The least count that at most ``CARRIED_WORDS`` words reach, from a histogram of counts to three digits."""
    digits = F.greatest(F.length(F.col("n").cast("string")) - 3, F.lit(0))
    rounded = F.col("n") - F.col("n") % F.pow(F.lit(10), digits).cast("long")
    least, words = 2**62, 0
    for row in sorted(counts.groupBy(rounded.alias("n")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        words += row["words"]
        if words > CARRIED_WORDS or row["n"] < 1:
            break
        least = row["n"]
    return least


def scored_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every row of docs (doc_id, text), learning from the rows for which ``learned`` holds.

    Returns doc_id, learned, n_tokens, n_known, train_tokens, base_score and score.
    A text's tokens are its words and one end. ``base_score`` is the log10
    probability under word counts with one added to each, unseen words counting as
    one word. ``score`` is the neural model's. Frequent words have vectors of their own.
    The others share outcomes, and the probability of a shared outcome is divided among
    its words by the same smoothed counts. Both sum to 1 over all words.

    Counts and training cover all learned texts. The counts of the most frequent words, at most
    100,000, travel with the code; rarer words are joined, so the vocabulary may grow without bound.
    A null text is empty and scores its end only. Repeated rows are scored each.
    Without learned texts every word is unknown.
    """
    marked = docs.select("doc_id", utf8("text").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    training = marked.where("learned").select("text", F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).alias("part"))
    parts = partial_rows(training.select("text"), WordCounts, "word binary, n long")
    counts = stored(parts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    first = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    train_tokens, vocabulary = first[0] or 0, first[1]
    least = least_carried(counts)
    carried = {bytes(r["word"]): r["n"] for r in counts.where((F.col("n") >= least) | (F.col("word") == b"")).collect()}
    joined = counts.where((F.col("n") < least) & (F.col("word") != b"")).groupBy(shared_number("word").alias("number"))
    masses = np.ones(SHARED)
    for row in joined.agg(F.sum(F.col("n") + 1).alias("n")).collect():
        masses[row["number"]] += row["n"]
    words = Vocabulary(carried, masses)
    scorer = Scorer(words, trained(training, words))

    rows = stored(marked.mapInArrow(scorer.run, Scorer.SCHEMA).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = rows.select("row", F.explode("rare").alias("word"))
    found = rare.join(counts.withColumnRenamed("n", "c"), "word").groupBy("row").agg(
        F.count("c").alias("known"), F.sum(F.log(F.col("c") + 1)).alias("logs")
    )
    more = F.coalesce("logs", F.lit(0.0))
    spread = float(np.log(train_tokens + vocabulary + 1))
    return rows.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        ((F.col("log_counts") + more - F.col("n_tokens") * spread) / LOG_10).alias("base_score"),
        ((F.col("neural") + more) / LOG_10).alias("score"),
    )


class Scorer:
    """What a text's score takes from the carried counts and the neural model; other words are listed as rare."""

    SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, log_counts double, neural double, rare array<binary>"

    def __init__(self, words: Vocabulary, model: LogBilinear):
        self.words, self.model = words, model
        self.counts = np.append(words.counts, 0)  # the last place is for other words
        self.logs, self.log_masses = np.log(self.counts + 1), np.log(words.masses)

    def token_values(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's count, log smoothed count and log probability. Words not carried count as unseen."""
        known = self.words
        numbers, found = known.find(words)
        counts, logs = self.counts[numbers], self.logs[numbers]
        outcomes = known.outcomes[found]
        neural = self.model.log_probabilities(known.contexts(outcomes), outcomes)
        shared = np.flatnonzero(found >= known.own)
        neural[shared] += logs[shared] - self.log_masses[found[shared] - known.own]
        return counts, logs, neural

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = [len(t.as_py()) for t in batch.column(1)]
            for start, stop in slices(sizes):
                part = batch.slice(start, stop - start)
                words, ends = chunk_tokens(part.column(1).to_pylist())
                counts, logs, neural = self.token_values(words)
                begins = np.concatenate([[0], ends[:-1]])
                missing = np.flatnonzero(counts == 0)
                listed = pa.array([words[i] for i in missing], pa.binary())
                cuts = np.searchsorted(missing, np.append(begins, len(words))).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column(0),
                        "learned": part.column(2),
                        "n_tokens": pa.array(ends - begins),
                        "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), begins)),
                        "log_counts": pa.array(np.add.reduceat(logs, begins)),
                        "neural": pa.array(np.add.reduceat(neural, begins)),
                        "rare": pa.ListArray.from_arrays(pa.array(cuts), listed),
                    }
                )
