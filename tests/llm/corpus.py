"""Small corpora, made up for the tests, with odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "er", "on", "th", "an", "re"], "de": ["sch", "ein", "ung", "der", "ich", "zu", "keit"]}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def documents(spark, extra_columns: bool = False):
    """60 documents, and: null, empty and blank texts, null columns, a repeated row, a repeated id and a long text."""
    rows = [(i, prose(i, 80, lang := ("en", "de")[i % 2]), lang, f"s{i % 3 % 2}", 1) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "s0", 0), (62, " \n\t ", "de", "s1", 4), rows[5], rows[5]]
    rows += [(7, prose(99, 50), "en", "s0", 1), (None, prose(98, 50), "en", "s0", 1), (63, prose(97, 60_000), "en", None, 1)]
    rows += [(64, "x" * 300_000, "en", "s0", 1), (65, "ÄÖ é ́ 中文 😀 \x1c end", "en", "s0", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    if extra_columns:
        names = ("score", "shard", "slot", "length", "start", "fp", "root", "key", "label", "word", "_order", "learned", "kept")
        frame = frame.selectExpr("*", *(f"'own' AS {name}" for name in names))
    return frame


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
