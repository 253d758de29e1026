"""The manifest tree against a plain recomputation of every level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import manifest as M
from tests.llm.corpus import documents, empty

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def plain_tree(nodes, fanout):
    """The top node, and every node's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for path, i in zip(paths, at):
            run = runs[i // fanout]
            path.append(("".join(run[: i % fanout]), "".join(run[i % fanout + 1 :])))
        at = [i // fanout for i in at]
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def plain_manifest(rows, fanout):
    """(key, leaf, subroot, root, proof) of every row, nulls and lesser values first."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        groups.setdefault(row.lang, []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf(r) for r in groups[name]], fanout) for name in names}
    root, above = plain_tree([trees[name][0] for name in names], fanout)
    return [
        (row.doc_id, leaf(row), trees[name][0], root, tuple(path + up))
        for name, up in zip(names, above)
        for row, path in zip(groups[name], trees[name][1])
    ]


@pytest.mark.parametrize(("fanout", "block"), [(2, 1024), (2, 4), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, block):
    """Small blocks make the tree as deep as that of a huge table."""
    monkeypatch.setattr(M, "BLOCK_NODES", block)
    docs = documents(spark, extra_columns=True).withColumns({c: F.lit("own") for c in ("group", "position", "size", "leaf", "_id")})
    leaves = docs.withColumn("leaf", M.row_digest(*COLUMNS)).withColumn("altered", F.when(F.col("doc_id") % 5 == 0, F.sha2("text", 256)))
    found = M.manifest(leaves, "lang", "doc_id", found="altered", fanout=fanout).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_manifest(docs.collect(), fanout)))
    for row in found:
        altered = row.doc_id is not None and row.doc_id % 5 == 0 and row.doc_id != 60
        assert (row.folded_root != row.root) == altered


def test_no_rows_and_one_row(spark):
    columns = ("lang", "doc_id", M.row_digest(*COLUMNS).alias("leaf"))
    assert M.manifest(empty(spark).select(*columns), "lang", "doc_id").count() == 0
    one = M.manifest(documents(spark).where("doc_id = 60").select(*columns), "lang", "doc_id").first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof == []
