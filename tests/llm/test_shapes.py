"""Sharding, packing and near duplicates against brute force, on a corpus with odd rows."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from fleetscope.llm import components, near_duplicates as nd, packing, sharding, tokens
from tests.llm.corpus import documents, empty, prose

TOKENIZER = f"{os.environ.get('TOKENIZER_DIR', '')}/word_bpe_49k.json"


def test_shards_are_even_and_keep_the_mixture(spark):
    docs = documents(spark, extra_columns=True)
    found = sharding.interleaved_shards(docs.drop("text"), "source", "doc_id", 7).toPandas()
    assert len(found) == docs.count()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in found.groupby("shard"))
    mixture = found.assign(source=found.source.fillna("-")).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1) <= 2).all()
    assert sharding.interleaved_shards(empty(spark), "source", "doc_id", 7).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_packing_runs_place_every_piece_once(seed):
    draw = random.Random(seed)
    histogram = Counter(draw.choice([draw.randint(1, 64), 64, 40, 3]) for _ in range(draw.choice([1, 50, 3000])))
    spans = {}
    for length, first, last, sequence, copies, offset in packing.packing_runs(histogram, 64):
        for rank in range(first, last):
            at = offset + (rank - first) % copies * length
            spans.setdefault(sequence + (rank - first) // copies, []).append((at, at + length, length, rank))
    placed = [(length, rank) for own in spans.values() for _, _, length, rank in own]
    assert sorted(placed) == sorted((k, r) for k, n in histogram.items() for r in range(n))
    for own in spans.values():
        own.sort()
        assert own[0][0] == 0 and own[-1][1] <= 64
        assert all(a[1] == b[0] for a, b in zip(own, own[1:]))


@pytest.mark.parametrize("plain", [False, True])
def test_ids_are_the_tokenizers_own(monkeypatch, plain):
    """Marks, composed letters, special tokens and a tiny cache; all texts are made up."""
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    texts = ["", "  ", "a <|endoftext|> b", "x<|endoftext|>y. <|EndOfText|>", "Ünï. e\u0301. İ. \u0958. don't it's 3rd 1,000.50! ... a\tb\r\nc\x0bd",
             "ΑΣ. ΣΑΣ, ßẞ ǅ. 中文。 😀! \u1100\u1161. ﬁ. ①.", "x" * 5000, *(prose(i, 30) for i in range(20))]
    tokenizer, own = Tokenizer.from_file(TOKENIZER), tokens.WordTokens(TOKENIZER, plain)
    tokenizer.encode_special_tokens = plain
    for stretch in (texts, texts[5:], texts[:3]):
        ids, ends = own.ids(pa.array(["cut off", *stretch]).slice(1))
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in stretch]


def test_packed_ids_give_back_every_document(spark):
    docs = documents(spark, extra_columns=True)
    pieces = packing.token_pieces(docs, TOKENIZER, 2, 4096)
    placed = packing.packed(pieces, 4096).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        for at in range(0, len(ids), 4096):
            expected[row.doc_id, at, tuple(ids[at : at + 4096])] += 1
    assert expected == Counter((r.doc_id, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in placed)
    assert packing.packed(packing.token_pieces(empty(spark), TOKENIZER, 2, 4096), 4096).count() == 0


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    docs = documents(spark, extra_columns=True)
    rows = nd.near_duplicate_groups(docs, 4, 4).collect()
    texts = docs.where("doc_id != 63 OR doc_id IS NULL").collect()
    assert Counter((r.doc_id, plain_fingerprint(r.text)) for r in texts) == Counter(
        (r.doc_id, r.fp % 2**64) for r in rows if r.doc_id != 63
    )
    assert {r.component_id for r in rows if r.doc_id in (60, 61, 62)} == {60}
    kept = nd.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.root for r in rows})
    assert nd.without_near_duplicates(empty(spark), 4, 4).count() == 0


def test_links_connect_like_all_pairs(spark):
    """Dense groups, chains and noise: the components equal those of a full comparison."""
    draw = random.Random(1)
    values = {0}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                value ^= 1 << bit
    values = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    roots = values.view(np.int64).copy()
    for _ in range(len(values)):
        lower = np.where(near, roots, 2**63 - 1).min(axis=1)
        if (lower == roots).all():
            break
        roots = lower
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    found = {r.node: r.root for r in components.smallest_reachable(nd.near_links(frame, 4)).collect()}
    assert [found.get(int(v), int(v)) for v in values.view(np.int64)] == roots.tolist()
