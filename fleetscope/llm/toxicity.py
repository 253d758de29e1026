"""Toxicity scores of whole documents from overlapping windows of words."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.chunks import text_chunks, utf8
from fleetscope.llm.recurrent import BLANK, GRAM_BUCKETS, HIDDEN, WORD_BUCKETS, Network, sigmoid
from fleetscope.llm.samples import labelled_sample

#: Words of a window and between two starts: any 13 words in a row lie whole in one window.
WINDOW, STRIDE = 24, 12
#: Documents of each label that the network is fitted on.
SAMPLE_PER_LABEL = 1000
#: Words that a worker remembers. With those of one more chunk they take about 40 MB.
CACHED_WORDS = 80_000
TOXIC, CLEAN = 1, 0
#: Windows of each label in a training step.
BATCH = 96


class WordFeatures:
    """The feature buckets of many words: each word itself, and its 4- and 5-byte runs with both ends marked."""

    def __init__(self, words: list[str]):
        bare = [(w.strip(string.punctuation) or w).encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, bare), np.int64, len(bare)) + 2
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"<" + b"><".join(bare) + b">\0\0\0\0", np.uint8).astype(np.uint32)
        left = np.repeat(ends, lengths) - np.arange(ends[-1])
        four = data[:-4] | data[1:-3] << 8 | data[2:-2] << 16 | data[3:-1] << 24
        five = four * np.uint32(2654435761) ^ data[4:] * np.uint32(40503)
        buckets = np.empty((ends[-1], 3), np.int32)
        for column, grams in ((1, four), (2, five)):
            buckets[:, column] = WORD_BUCKETS + (grams * np.uint32(2246822519) >> np.uint32(18))
        buckets[ends - lengths, 0] = [zlib.crc32(w) % WORD_BUCKETS for w in bare]
        given = np.stack([np.zeros(len(left), bool), left >= 4, left >= 5], axis=1)
        given[ends - lengths, 0] = True
        self.flat = buckets[given]
        self.counts = np.add.reduceat(given.sum(axis=1), ends - lengths)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features of some of the words, one after another, and how many each has."""
        counts = self.counts[words]
        first = (np.cumsum(self.counts) - self.counts)[words] - (np.cumsum(counts) - counts)
        return self.flat[np.repeat(first, counts) + np.arange(counts.sum())], counts


def window_starts(words: int) -> np.ndarray:
    """Starts of the overlapping windows over a text; the last one ends with the text."""
    last = max(0, words - WINDOW)
    return np.append(np.arange(0, last, STRIDE), last)


def text_windows(numbers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of texts whose word numbers follow one another, with each window's text and start.

    A text without words has one window of blanks, number 0.
    """
    starts = [window_starts(n) for n in lengths]
    owner = np.repeat(np.arange(len(lengths)), [len(s) for s in starts])
    start = np.concatenate(starts)
    local = start[:, None] + np.arange(WINDOW)
    inside = local < lengths[owner][:, None]
    begins = (np.cumsum(lengths) - lengths)[owner][:, None]
    windows = np.where(inside, np.append(numbers, 0)[np.where(inside, local + begins, -1)], 0)
    return windows.astype(np.int32), owner, start


class ToxicityModel:
    """The fitted network, with a cache of what each word adds to its gates."""

    def __init__(self, network: Network, scale: float = 1.0, shift: float = 0.0):
        self.network, self.scale, self.shift = network, scale, shift
        self.forget()

    def __getstate__(self) -> tuple:
        return self.network.weights, self.scale, self.shift

    def __setstate__(self, state: tuple) -> None:
        self.network = Network.__new__(Network)
        self.network.weights, self.scale, self.shift = state
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1 << 12, 6 * HIDDEN), np.float32)
        self.table[0] = self.network.gates(self.network.weights["features"][[BLANK]])[0]

    def _numbers(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.rows))
        if new:
            first = len(self.rows) + 1
            while first + len(new) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[first : first + len(new)] = gate_table(self.network, WordFeatures(new))
            self.rows.update(zip(new, range(first, first + len(new)), strict=True))
        return np.fromiter(map(self.rows.__getitem__, words), np.int32, len(words))

    def logits(self, texts: list[str]) -> np.ndarray:
        """The greatest window logit of each text; minus infinity without words."""
        if len(self.rows) > CACHED_WORDS:
            self.forget()
        words = [text.lower().split() for text in texts]
        lengths = np.array([len(own) for own in words])
        windows, owner, _ = text_windows(self._numbers([w for own in words for w in own]), lengths)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owner, window_logits(self.network, self.table, windows))
        best[lengths == 0] = -np.inf
        return best

    def scores(self, texts: list[str]) -> np.ndarray:
        logits = self.logits(texts)
        worded = np.isfinite(logits)
        return np.where(worded, sigmoid(self.scale * np.where(worded, logits, 0) + self.shift), 0.0)


def gate_table(network: Network, features: WordFeatures) -> np.ndarray:
    """What each word adds to the gates, a bounded number of words at a time."""
    numbers = np.arange(len(features.counts))
    parts = (features.of(numbers[i : i + (1 << 14)]) for i in range(0, len(numbers), 1 << 14))
    return np.concatenate([network.gates(network.inputs(*part)) for part in parts])


def window_logits(network: Network, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.concatenate([network.logits(table, windows[i : i + 2048], 0) for i in range(0, len(windows), 2048)])


def feature_evidence(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How strongly the presence of each feature speaks for toxic documents."""
    counts = np.zeros((2, BLANK + 1))
    for features, label in zip(docs, toxic, strict=True):
        counts[int(label), features] += 1
    clean, bad = counts
    ratio = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / ((1 - toxic).sum() + 1))
    return bad * np.maximum(ratio, 0)


def fit_toxicity(sample: list[tuple[str, int]], seed: int = 0) -> ToxicityModel:
    """Fit the network on labelled texts.

    Labels belong to documents, but a toxic document has only a few toxic places.
    The first windows to learn from are those that hold the words whose features
    set toxic documents apart most. Then the network chooses: in every toxic
    document the windows it scores highest, and the same in clean documents, as
    the hardest examples of clean text. Last, a line maps a document's greatest
    logit to a probability. Without both labels in the sample, every score is 0.
    """
    texts = [text for text, _ in sample if text.strip()]
    toxic = np.array([float(label) for text, label in sample if text.strip()])
    network, random = Network(seed), np.random.default_rng(seed)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(network, 0.0, -40.0)

    words = [text.lower().split() for text in texts]
    lengths = np.array([len(own) for own in words])
    vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for own in words for w in own))}
    numbers = np.array([vocabulary[w] for own in words for w in own])
    windows, owner, _ = text_windows(numbers, lengths)
    features = WordFeatures(["", *vocabulary])
    features.flat[: features.counts[0]] = BLANK

    def learn(chosen: np.ndarray, steps: int, rate: float) -> None:
        labels = toxic[owner[chosen]].astype(np.float32)
        sides = [chosen[labels == side] for side in (CLEAN, TOXIC)]
        for step in range(steps):
            batch = np.concatenate([random.choice(side, BATCH) for side in sides])
            used, places = np.unique(np.append(0, windows[batch]), return_inverse=True)
            decay = rate * (1 - 0.9 * step / steps)
            network.train(*features.of(used), places[1:].reshape(-1, WINDOW), np.repeat(np.float32([0, 1]), BATCH), 0, decay)

    documents = np.split(numbers, np.cumsum(lengths)[:-1])
    evidence = feature_evidence([np.unique(features.of(np.unique(own))[0]) for own in documents], toxic)
    strength = np.maximum.reduceat(evidence[features.flat], np.cumsum(features.counts) - features.counts)
    strength[0] = 0
    marked = strength[windows].max(axis=1)
    greatest = np.zeros(len(texts))
    np.maximum.at(greatest, owner, marked)
    chosen = np.flatnonzero((toxic[owner] == CLEAN) | (marked >= 0.5 * greatest[owner]))
    learn(chosen, 240, 0.02)
    for _ in range(2):
        table = gate_table(network, features)
        order = np.lexsort((-window_logits(network, table, windows), owner))
        hardest = order[np.searchsorted(owner[order], np.arange(len(texts)))]
        learn(np.concatenate([chosen[toxic[owner[chosen]] == CLEAN][::8], hardest]), 90, 0.01)
    model = ToxicityModel(network)
    model.scale, model.shift = fit_line(model.logits(texts), toxic)
    return model


def fit_line(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic regression on one input, slightly regularised, by Newton's method."""
    centre, spread = logits.mean(), logits.std() + 1e-6
    x = np.stack([(logits - centre) / spread, np.ones_like(logits)], axis=1)
    line = np.zeros(2)
    for _ in range(30):
        p = sigmoid(x @ line)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (p - labels) + 0.1 * line)
    return float(line[0] / spread), float(line[1] - line[0] * centre / spread)


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The probability, from 0 to 1, that a whole text is toxic; 0 for null and blank texts."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        parts = ([t.decode("utf-8", "replace") for t in part] for part in text_chunks(texts))
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part) for part in parts)]), pa.float64())

    return run(utf8(text))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents among docs, at most 1,000 of each label.

    ``labels`` has ``doc_id`` and ``toxic``; filter it to what may be learned from.
    """
    return fit_toxicity(labelled_sample(docs, labels, "toxic", SAMPLE_PER_LABEL))
