"""Find licence notices in files and let folders pass their licence on."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.chunks import Totals, partial_rows, text_chunks, utf8
from fleetscope.llm.decontamination import words_of
from fleetscope.llm.license_texts import DECIDING, GRANTING, TEXTS, phrases
from fleetscope.llm.store import stored

#: Least cosine between a stretch of a text and a notice.
SIMILAR = 0.7
#: Words at the start of a licence text that a text is searched for.
OPENING_WORDS = 16
#: LICENSE, COPYING.LESSER, LICENSE-APACHE-2.0.txt, MIT-LICENSE, UNLICENSE and the like, but no program files.
LICENSE_FILES = (
    r"(?i)(^|/)((mit|bsd|apache|l?gpl)[-_]|un)?(licen[cs]e|copying)([-_]([a-z0-9]+|\d[\d.]*\d))*"
    r"(\.(txt|text|md|markdown|rst|html?|rtf|adoc|lesser|mit|bsd|apache|l?gpl))?$"
)
#: A folder of this name holds the texts of the licences of the folder above it.
SHARED_TEXTS = r"(^|/)LICENSES$"


class TermDocuments(Totals):
    """How many texts of a partition hold each term."""

    def __init__(self, terms: list[bytes]):
        self.terms, self.texts = dict.fromkeys(terms, 0), 0

    def add(self, batch: pa.RecordBatch) -> None:
        for texts in text_chunks(batch.column(0)):
            self.texts += len(texts)
            for text in texts:
                for term in self.terms.keys() & set(words_of(text)):
                    self.terms[term] += 1

    def rows(self) -> dict[str, pa.Array]:
        names = pa.array([b"", *self.terms], pa.binary())
        return {"term": names, "n": pa.array([self.texts, *self.terms.values()], pa.int64())}


@dataclass(frozen=True)
class Template:
    """A notice, or the first words of a licence text with the ``whole`` of it, as term numbers."""

    license: str
    rank: int
    terms: np.ndarray
    counts: np.ndarray
    length: int
    norm: float
    needed: frozenset[bytes]
    barred: frozenset[int]
    whole: np.ndarray | None = None


@dataclass(frozen=True)
class Notices:
    """The templates, the numbers and weights of their terms, and by telling term the templates that may match.

    Weight 0 is that of all other words: the median of the terms'.
    """

    templates: list[Template]
    numbers: dict[bytes, int]
    rarity: np.ndarray
    telling: dict[bytes, list[int]]


def notices(files: DataFrame) -> Notices:
    """Weigh the templates' terms by how rare they are in all of the files' texts."""
    plain = lambda text: words_of(text.lower().encode())
    lines = list({tuple(words): (own, rank, words, None) for own, rank, line in phrases() for words in [plain(line)]}.values())
    lines += [(own, 1, plain(text)[:OPENING_WORDS], plain(text)) for own, text in TEXTS.items()]
    terms = sorted({term for *_, words, whole in lines for term in whole or words})
    parts = partial_rows(files.select(utf8("text").alias("text")), lambda: TermDocuments(terms), "term binary, n long")
    documents = {bytes(r["term"]): r["n"] for r in parts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = documents.pop(b"", 0)
    own_rarity = [float(np.log((1 + total) / (1 + documents.get(term, 0))) + 1) for term in terms]
    rarity = np.array([np.median(own_rarity), *own_rarity])
    numbers = {term: i + 1 for i, term in enumerate(terms)}
    deciding, templates, telling = {w.encode() for w in DECIDING}, [], {}
    granting = {w.encode() for w in GRANTING}
    for i, (name, rank, words, whole) in enumerate(lines):
        own, counts = np.unique([numbers[w] for w in words], return_counts=True)
        weights = counts * rarity[own]
        norm = float(np.sqrt((weights**2).sum()))
        needed = frozenset() if whole else frozenset(deciding.intersection(words) and (deciding | granting).intersection(words) or words)
        barred = frozenset() if whole else frozenset(numbers[w] for w in deciding.difference(words) if w in numbers)
        text = np.array([numbers[w] for w in whole]) if whole else None
        templates.append(Template(name, rank, own, counts, len(words), norm, needed, barred, text))
        if needed:
            named = [w for w in needed if w in deciding and not w.isdigit()] or needed
            telling.setdefault(max(named, key=lambda w: (rarity[numbers[w]], w)), []).append(i)
            continue
        left = 1.0
        for k in np.argsort(-weights, kind="stable"):
            if left < SIMILAR**2:  # the terms left can't reach the limit by themselves
                break
            telling.setdefault(terms[own[k] - 1], []).append(i)
            left -= (weights[k] / norm) ** 2
    return Notices(templates, numbers, rarity, telling)


def cosine(rarity: np.ndarray, one: np.ndarray, other: np.ndarray) -> float:
    """The cosine of two runs of term numbers; words of no template are alike only in weight."""
    sides = [np.bincount(side, minlength=len(rarity)) * rarity for side in (one, other)]
    norms = [np.sqrt((side[1:] ** 2).sum() + side[0] * rarity[0]) for side in sides]
    return float(sides[0][1:] @ sides[1][1:] / (norms[0] * norms[1]))


def best_stretch(known: Notices, template: Template, numbers: np.ndarray) -> tuple[float, int]:
    """The greatest cosine of a template with a stretch of its length in a text, and where the first such stretch starts."""
    length, squares = min(template.length, len(numbers)), known.rarity**2
    shared = np.zeros(len(squares))
    shared[template.terms] = template.counts * squares[template.terms]
    sums = [np.cumsum(np.append(0.0, values[numbers])) for values in (shared, squares)]
    product, least = (s[length:] - s[:-length] for s in sums)
    bound = product / (np.sqrt(least) * template.norm)  # repeated words only lower the cosine
    places = np.flatnonzero(bound >= SIMILAR - 1e-9)
    best, start = 0.0, -1
    for place in places[np.argsort(-np.round(bound[places], 9), kind="stable")]:
        if bound[place] <= best + 1e-9:
            break
        counts = Counter(numbers[place : place + length].tolist())
        if not template.barred.isdisjoint(counts) or not all(known.numbers[w] in counts for w in template.needed):
            continue
        norm = np.sqrt(sum((n if term == 0 else n * n) * squares[term] for term, n in counts.items()))
        value = float(product[place] / (norm * template.norm))
        if value > best + 1e-9:
            best, start = value, int(place)
    return best, start


def best_notice(known: Notices, text: bytes) -> tuple[str | None, float]:
    """The licence whose notice is most like a stretch of the text, and their cosine; None below the limit.

    Of equally like notices the first in the text counts, then the longest. Licences
    whose texts begin alike are told apart by all of the text that follows.
    """
    words = words_of(text)
    present = known.telling.keys() & set(words)
    if not present:
        return None, 0.0
    own = set(words)
    likely = sorted({i for term in present for i in known.telling[term] if known.templates[i].needed <= own})
    numbers = np.fromiter((known.numbers.get(w, 0) for w in words), np.int64, len(words))
    best, found = None, (None, 0.0)
    for i in likely:
        template = known.templates[i]
        value, start = best_stretch(known, template, numbers)
        if value < SIMILAR:
            continue
        whole = 0.0
        if template.whole is not None:
            rest = numbers[start : start + len(template.whole)]
            whole = round(cosine(known.rarity, rest, template.whole[: len(numbers) - start]), 6)
        order = (template.rank, round(value, 6), -start, template.length, whole)
        if best is None or order > best:
            best, found = order, (template.license, min(1.0, value))
    return found


def notice(known: Notices, text: str | Column = "text") -> Column:
    """A struct of ``license`` and ``similarity`` for whole texts; null and 0 where nothing in them is a notice."""

    @F.arrow_udf("struct<license: string, similarity: double>")
    def run(texts: pa.Array) -> pa.Array:
        found = [best_notice(known, t) for part in text_chunks(texts) for t in part]
        names, values = pa.array([f for f, _ in found], pa.string()), pa.array([v for _, v in found], pa.float64())
        return pa.StructArray.from_arrays([names, values], names=["license", "similarity"])

    return run(utf8(F.lower(text)))


def folder(path: str) -> Column:
    """The folder of a path; empty at the top."""
    return F.regexp_replace(F.coalesce(path, F.lit("")), r"/?[^/]*$", "")


def ancestors(path: str) -> Column:
    """A folder and all folders above it, with their depth."""
    names = F.when(F.col(path) == "", F.array().cast("array<string>")).otherwise(F.split(path, "/"))
    levels = F.sequence(F.lit(0), F.size(names))
    return F.transform(levels, lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(names, 1, n), "/").alias("above")))


def license_scan(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """The licence of every file of files (key, path, text).

    Returns key, path, license, similarity, basis and licensed_by. A file with a
    notice of its own has basis ``notice``. Any other takes the licence of the
    nearest folder at or above its own that holds a licence file with a notice:
    basis ``folder``, and ``licensed_by`` names that folder. Files without either
    have null there. Files in a folder named LICENSES are licence files of the folder above
    it and yield to those that lie there. Of several licence files in a folder the clearest notice
    counts, then the first name. A null path lies at the top; null and empty texts
    have no notice. Repeated rows each get a row.
    """
    own = notice(notices(files))
    found = stored(files.select(F.col(key), "path", own.alias("own")).select(key, "path", "own.*", folder("path").alias("folder")), "notices")
    shared = F.col("folder").rlike(SHARED_TEXTS)
    sources = found.where((shared | F.col("path").rlike(LICENSE_FILES)) & F.col("license").isNotNull()).select(
        F.regexp_replace("folder", SHARED_TEXTS, "").alias("above"), F.struct(~shared, "similarity", "license").alias("clearness"), "license"
    )
    given = sources.groupBy("above").agg(F.max_by("license", "clearness").alias("given"))
    above = found.select("folder").distinct().select("folder", F.inline(ancestors("folder")))
    nearest = above.join(given, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "given")).alias("from"))
    rows, alone = found.join(nearest, "folder", "left"), F.col("license").isNotNull()
    return rows.select(
        key,
        "path",
        F.coalesce("license", "from.given").alias("license"),
        "similarity",
        F.when(alone, "notice").when(F.col("from").isNotNull(), "folder").alias("basis"),
        F.when(~alone, F.col("from.above")).alias("licensed_by"),
    )
