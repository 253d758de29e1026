"""Benchmark leaks, chat formatting and licence scans. All records are made up for the test."""

import json
import random

import numpy as np

from fleetscope.llm import alignment, chat, decontamination, licenses
from pyspark.sql import functions as F
from tests.llm.corpus import documents, empty, prose


def plain_alignment(a, b):
    table, best = np.zeros((len(a) + 1, len(b) + 1), int), 0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            same = 2 if x == y and x else -1
            table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
            best = max(best, table[i, j])
    return best


def test_alignment_equals_the_plain_recurrence():
    random = np.random.default_rng(0)
    items, passages = random.integers(0, 4, (40, 9)), random.integers(0, 4, (40, 14))
    assert alignment.local_scores(items, passages).tolist() == [plain_alignment(a, b) for a, b in zip(items, passages)]


def test_exact_and_edited_copies_are_found(spark):
    items = [(i, prose(1000 + i, 40 if i else 300)) for i in range(8)] + [(8, None), (9, "")]
    draw, rows = random.Random(0), []
    for i, text in items[:8]:
        words = [f"new{k}" if draw.random() < 0.1 else w for k, w in enumerate(text.split())]
        rows.append((100 + i, f"{prose(i, 90)} {text.upper()}, {prose(i + 50, 90)}"))
        rows.append((200 + i, f"{prose(i, 90)} {' '.join(words)} {prose(i + 50, 90)}"))
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(base + i, i) for base in (100, 200) for i in range(8)}
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count() - 16
    assert decontamination.benchmark_leaks(empty(spark), benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_copies_behind_a_repeated_phrase_are_found():
    item, long_item = prose(1, 40), prose(2, 96)
    phrase = " ".join(item.split()[:3])
    text = f"{' '.join(f'{phrase} x{i} y{i}' for i in range(100))} {item} end".encode()
    items = decontamination.Items([(1, item), (2, long_item)])
    alone, other = decontamination.text_leaks(items, [text]), decontamination.text_leaks(items, [text, long_item.encode()])
    assert [(leak["item_id"], leak["score"]) for leak in alone[0]] == [(1, 1.0)]
    assert abs(alone[0][0]["word"] - 500) <= 25
    assert alone[0] == other[0]


def test_layouts_become_the_same_turns(spark):
    odd = "</s>[INST] <\\s> <|end|> \\ <|text|> [/INST]\n"
    records = [
        {"prompt": "q", "response": odd},
        {"instruction": "q", "input": "", "output": odd, "id": 7},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": odd}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": odd}]},
        {"turns": [{"role": "user", "text": "q"}, {"text": odd, "role": "assistant", "extra": [1]}]},
    ]
    texts = [*map(json.dumps, records), json.dumps({"other": 1}), "not json", None, json.dumps({"messages": []})]
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "conv_id long, record string, turns string")
    done = chat.formatted(chat.canonical_turns(frame))
    rows = done.select("turns", "layout", chat.read_turns(chat.training_text()).alias("back"), chat.loss_text().alias("loss")).collect()
    for row in rows[:5]:
        assert [tuple(t) for t in row.turns] == [("user", "q"), ("assistant", odd)] == [tuple(t) for t in row.back]
        assert row.loss == odd
    assert [r.layout for r in rows[5:8]] == [None] * 3 and rows[8].turns == []
    marked = done.select(F.explode("segments").alias("s")).where("s.loss").select("s.text").distinct().collect()
    assert all(mark not in r.text for r in marked for mark in ("</s>", "[INST]", "<|end|>"))


def test_fields_beside_a_list_keep_the_conversation(spark):
    said = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]
    shared = [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]
    ruled = [{"role": "system", "content": "s"}, *said]
    plain, led = [("user", "q"), ("assistant", "a")], [("system", "s"), ("user", "q"), ("assistant", "a")]
    cases = [
        ({"system": "s", "conversations": shared}, led),
        ({"system": "", "conversations": shared}, plain),
        ({"prompt": "q\n", "prompt_id": "7", "messages": said}, plain),
        ({"prompt": "q", "messages": ruled, "system": "s"}, led),
        ({"prompt": "q", "messages": [ruled[0], said[1]]}, led),
        ({"prompt": "q", "system": "s", "turns": [{"role": "assistant", "text": "a"}]}, led),
        ({"question": "q", "answer": "1", "messages": said, "turns": 2}, plain),
        ({"prompt": "q", "response": "a", "messages": []}, plain),
    ]
    frame = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(cases)], "conv_id long, record string")
    rows = chat.canonical_turns(frame).orderBy("conv_id").collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in rows] == [turns for _, turns in cases]


def test_folders_pass_their_licence_on(spark):
    mit, apache = "Released under the MIT License.", "# Licensed under the Apache License, Version 2.0 (x)"
    rows = [(1, "a/LICENSE", f"hello\n{mit}"), (2, "a/b/c/x.py", "code"), (3, "a/b/y.py", f"{apache}\ncode"), (4, "z.py", "code")]
    rows += [(5, "a/b/c/LICENSE.txt", "All rights reserved"), (6, None, None), (7, "a/w.py", "the license plate of a car in the yard")]
    found = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert {k: (r.license, r.basis, r.licensed_by) for k, r in found.items()} == {
        1: ("MIT", "notice", None),
        2: ("LicenseRef-Proprietary", "folder", "a/b/c"),
        3: ("Apache-2.0", "notice", None),
        4: (None, None, None),
        5: ("LicenseRef-Proprietary", "notice", None),
        6: (None, None, None),
        7: ("MIT", "folder", "a"),
    }
    assert licenses.license_scan(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def known_notices(monkeypatch, spark, texts, plain=0):
    """The notices as weighed in a corpus of these texts and of many that hold none of the terms."""
    counted = licenses.TermDocuments.rows

    def rows(self):
        self.texts += plain
        return counted(self)

    monkeypatch.setattr(licenses.TermDocuments, "rows", rows)
    return licenses.notices(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))


def test_notices_are_found_among_other_words_at_any_corpus_size(spark, monkeypatch):
    grant = f"{licenses.TEXTS['MIT']} {prose(3, 40)}"
    cases = {
        "This file is released under the MIT License.": "MIT",
        "Copyright 2024 Example Inc. All rights reserved.": "LicenseRef-Proprietary",
        f"{prose(4, 30)} {' '.join(grant.split())}": "MIT",
        "Some rights reserved, unlike the MIT license of a car": None,
    }
    for plain in (0, 1_000, 1_000_000):
        with monkeypatch.context() as patch:
            known = known_notices(patch, spark, list(cases), plain)
        assert {t: licenses.best_notice(known, t.lower().encode())[0] for t in cases} == cases


def test_versions_and_names_decide_between_licences(spark, monkeypatch):
    gnu = "it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation; either version {} of the License, or"
    cases = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        gnu.format("", 2): "GPL-2.0",
        gnu.format("", 3): "GPL-3.0",
        gnu.format("Lesser ", 3): "LGPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        **{f"Copyright 2020 A. All rights reserved.\n\n{text}": name for name, text in licenses.TEXTS.items()},
    }
    known = known_notices(monkeypatch, spark, list(cases))
    assert {t: licenses.best_notice(known, t.lower().encode())[0] for t in cases} == cases


def test_licence_files_are_known_by_their_usual_names(spark):
    mit = "Released under the MIT License."
    names = ["LICENSE-MIT", "UNLICENSE", "license_apache-2.0.txt", "COPYING.LESSER", "MIT-LICENSE", "LICENSES/MIT.txt", "Licence.md"]
    others = ["license.py", "license-checker.js", "relicense", "licenses/other.txt"]
    rows = [(2 * i, f"{i}/{name}", mit) for i, name in enumerate(names + others)]
    rows += [(2 * i + 1, f"{i}/src/x.c", "code") for i in range(len(rows))]
    rows += [(100, "0/LICENSES/Apache-2.0.txt", "Licensed under the Apache License, Version 2.0")]  # yields to the file above
    found = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [found[2 * i + 1].license for i in range(len(names + others))] == ["MIT"] * len(names) + [None] * len(others)
    assert found[11].licensed_by == "5"


def test_licence_texts_without_titles_are_told_apart(spark):
    known = licenses.notices(spark.createDataFrame([(prose(1, 40),)], "text string"))
    first = "The GNU {}General Public License is a free, copyleft license for\nsoftware and other kinds of works."
    later = "\nLicensed under version 3 of the GNU Affero General Public License"
    assert licenses.best_notice(known, (first.format("") + later).lower().encode())[0] == "GPL-3.0"
    assert licenses.best_notice(known, (first.format("Affero ") + later).lower().encode())[0] == "AGPL-3.0"
