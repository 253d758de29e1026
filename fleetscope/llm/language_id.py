"""Language of whole texts from TF-IDF character n-grams and a sparse linear model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.chunks import text_chunks, utf8
from fleetscope.llm.ngrams import BUCKETS, joined_ngrams, mean_weights, ngram_totals
from fleetscope.llm.samples import labelled_sample

#: Documents of each language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: Settings of the follow-the-regularised-leader updates: rate, its offset, and both penalties.
RATE, OFFSET, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.1
PASSES = 3


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the weight of each n-gram bucket for each of them, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    temperature: float


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def vectors(texts: list[bytes], rarity: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's n-gram buckets and their frequency in the text times their rarity."""
    grams, starts, ends = joined_ngrams(texts)
    found = (np.unique(grams[a:b], return_counts=True) for a, b in zip(starts, ends, strict=True))
    return [(used, counts * rarity[used] / max(1, counts.sum())) for used, counts in found]


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression by per-coordinate FTRL with an elastic net; returns weights and prior.

    The lasso keeps a weight at exactly 0 until its gradients outweigh it, so most stay 0.
    """
    lead, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))
    order = np.random.default_rng(0)

    def solved(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return -np.sign(z) * np.maximum(np.abs(z) - LASSO, 0) / ((OFFSET + np.sqrt(squares[at])) / RATE + RIDGE)

    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, values = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            weights = solved(at)
            error = softmax(values @ weights)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope * slope
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * weights
            squares[at] = grown
    weights = solved(slice(None))
    return weights[:-1], weights[-1]


def calibrated(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, from 0.05 to 20, under which held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 61)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def fit_language_model(sample: list[tuple[str, str]], documents: np.ndarray, total: int) -> LanguageModel:
    """Fit on (text, language) pairs; ``documents`` counts the texts of the corpus that hold each bucket.

    Single lines are learned from as well as whole texts, so that short texts are
    known too. Every fifth text is kept back for the temperature.
    """
    languages = sorted({language for _, language in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    rarity = np.log((1 + total) / (1 + documents)) + 1
    known = {language: i for i, language in enumerate(languages)}
    pieces = [
        (piece.lower().encode("utf-8", "replace"), known[language], i % 5 == 4)
        for i, (text, language) in enumerate(sample)
        for piece in (text, *text.split("\n")[:3])
    ]
    rows = vectors([p for p, _, _ in pieces], 30 * rarity)
    labels = np.array([label for _, label, _ in pieces], int)
    back = np.array([held for _, _, held in pieces], bool)
    fitted = np.flatnonzero(~back)
    weights, prior = follow_the_leader([rows[i] for i in fitted], labels[fitted], len(languages))
    logits = np.array([values @ weights[at] + prior for (at, values), held in zip(rows, back, strict=True) if held])
    table = (weights * (30 * rarity)[:, None]).astype(np.float32)
    return LanguageModel(languages, table, prior, calibrated(logits.reshape(-1, len(languages)), labels[back]))


def language_model(docs: DataFrame, learned: Column) -> LanguageModel:
    """Fit on the documents of docs (doc_id, text, lang) for which ``learned`` holds.

    Document frequencies come from all of them, the weights from at most 1,000 of each language.
    """
    known = docs.where(learned & F.col("lang").isNotNull()).select("doc_id", "lang", F.lower("text").alias("text"))
    documents, total = ngram_totals(known, once=True)
    return fit_language_model(labelled_sample(known, known, "lang", SAMPLE_PER_LANGUAGE), documents, total)


def language(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of ``lang`` and its probability ``score`` for whole texts.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if nothing was learned.
    """
    column = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_chunks(texts):
            if not model.languages:
                names += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
                continue
            shares = softmax((mean_weights(part, model.weights) + model.prior) / model.temperature)
            names += [model.languages[i] for i in shares.argmax(axis=1)]
            scores += shares.max(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), run(utf8(F.lower(column)))).otherwise(nothing)
