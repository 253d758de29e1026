"""Near-duplicate documents by SimHash fingerprints and chains of nearly equal segments."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.chunks import text_chunks, utf8
from fleetscope.llm.components import smallest_reachable
from fleetscope.llm.store import stored

SEED = 42
#: Members of one bucket that are compared in one go; larger buckets are split into tiles.
TILE = 8192
#: Members of a bucket up to which whole buckets are compared side by side.
SMALL = 64
#: Size of the bitmap of ids.
ID_BITS = 1 << 26


def fingerprint(data: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    Words are lower-cased (A-Z) and joined by single spaces. A text of fewer words
    than ``shingle`` is one shingle. A bit is set if it is set in over half of the
    shingles' XXH64 hashes, repeated shingles included.
    """
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle, len(words)) - 1 :] - 1
    first = np.concatenate([[0], ends[: len(last) - 1]])
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return majority(np.array(hashes, "<u8"))


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle: int) -> Column:
    """The fingerprint of whole texts as a signed long; null and blank texts give 0."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle) for part in text_chunks(texts) for t in part]
        return pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())

    return run(utf8(text))


def segment_widths(bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the bits + 1 segments of a 64-bit fingerprint."""
    cuts = [64 * i // (bits + 1) for i in range(bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def chain_keys(fingerprint_column: str, bits: int) -> Column:
    """The bucket keys of a fingerprint: one segment, and half of the segment after it.

    Among bits + 1 segments on a ring, two fingerprints within ``bits`` differences
    have a chain of consecutive segments whose first k segments differ in at most
    k * bits / (bits + 1) bits, for every k. So the first segment is equal and the
    first two differ in one bit at most, which leaves one half of the second equal.
    """
    value, segments, keys = F.col(fingerprint_column), segment_widths(bits), []
    for i, (shift, width) in enumerate(segments):
        after, wide = segments[(i + 1) % len(segments)]
        own = F.shiftrightunsigned(value, shift).bitwiseAND((1 << width) - 1)
        for half, (start, size) in enumerate(((after, wide // 2), (after + wide // 2, wide - wide // 2))):
            part = F.shiftrightunsigned(value, start).bitwiseAND((1 << size) - 1)
            tag = F.lit(2 * i + half)
            keys.append(F.shiftleft(F.shiftleft(own, wide).bitwiseOR(part), 8).bitwiseOR(tag))
    return F.array(*keys)


def linked(differences: np.ndarray, first: int, bits: int) -> np.ndarray:
    """Indexes of the XORs of at most ``bits`` bits that have a chain from segment ``first`` on.

    A chain must keep every prefix within its proportional budget. Each segment
    prunes what is left, and only full chains reach the Hamming check.
    """
    segments = segment_widths(bits)
    at, total = np.arange(len(differences)), np.zeros(len(differences), np.int64)
    for k in range(1, len(segments)):
        shift, width = segments[(first + k - 1) % len(segments)]
        total = total + np.bitwise_count((differences[at] >> np.uint64(shift)) & np.uint64((1 << width) - 1))
        viable = total * len(segments) <= k * bits
        at, total = at[viable], total[viable]
    return at[np.bitwise_count(differences[at]) <= bits]


def bucket_links(values: np.ndarray, first: int, bits: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links that chains from segment ``first`` find in a bucket.

    Every member is compared with all that no link has reached yet, so a dense
    group costs few comparisons a member, and at most one link a member is
    returned, never all pairs.
    """
    rest = values
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = linked(rest ^ at, first, bits)
            if len(near):
                reached, rest = rest[near], np.delete(rest, near)
                frontier.extend(reached)
                yield from ((int(at), int(x)) for x in reached)


def batch_links(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """The links of many buckets; ``values`` holds their members one bucket after another.

    Small buckets of one size are compared together, member against member at
    the same distance, to find those that hold any link at all. Nearly all hold none.
    """
    firsts, live = (keys & 255) // 2, sizes > SMALL
    for first, size in set(zip(firsts[~live].tolist(), sizes[~live].tolist(), strict=True)):
        alike = np.flatnonzero((firsts == first) & (sizes == size))
        members = values[starts[alike][:, None] + np.arange(size)]
        for apart in range(1, size):
            xor = members[:, apart:] ^ members[:, :-apart]
            live[alike[linked(xor.ravel(), first, bits) // xor.shape[1]]] = True
    return [
        link
        for i in np.flatnonzero(live).tolist()
        for link in bucket_links(values[starts[i] : starts[i] + sizes[i]], int(firsts[i]), bits)
    ]


def near_links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within ``bits`` bits would.

    A bucket larger than a tile is split by hash, and every pair of its parts is
    compared in a row of its own, so no bucket has to fit one task.
    """
    keyed = fingerprints.select("fp", F.explode(chain_keys("fp", bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = keyed.join(sizes, "key").withColumn("parts", F.expr(f"(n + {TILE} - 1) div {TILE}"))
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    tiles = parts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    buckets = (
        tiles.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("fps"))
        .where("size(fps) > 1")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
            found = batch_links(batch.column(0).to_numpy(), ends[:-1], np.diff(ends), values, bits)
            links = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    return buckets.select("key", "fps").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """Return (doc_id, fp, component_id, root) for every row of docs.

    Documents link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links and ``root`` the
    smallest fingerprint. Equal fingerprints are grouped before any comparison. Null, empty and blank texts
    have fingerprint 0 and link like any other. Repeated rows each get a row. A
    group without any doc_id has a null component. Only ``doc_id`` and ``text``
    are read, so other columns may have any names.
    """
    prints = stored(docs.select("doc_id", simhash("text", shingle).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = stored(smallest_reachable(near_links(distinct, bits)), "fingerprint-roots")
    members = distinct.join(roots, distinct.fp == roots.node, "left").withColumn("root", F.coalesce("root", "fp"))
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = members.join(names, "root").select("fp", "component_id", "root")
    return prints.join(components, "fp").select("doc_id", "fp", "component_id", "root")


def id_bit(column: str = "doc_id") -> Column:
    """A place from 1 to ID_BITS for an id."""
    return F.pmod(F.xxhash64(column), F.lit(ID_BITS)) + 1


def may_hold(ids: DataFrame) -> Callable[[str], Column]:
    """A test that is true for all of the ids (doc_id) and for few others.

    It is a bitmap of 8 MB, whatever the number of ids.
    """
    bit = id_bit()
    parts = ids.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(ID_BITS // 8, np.uint8)
    for row in parts.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part

    @F.arrow_udf("boolean")
    def test(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False) - 1
        return pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda column: test(id_bit(column))


def without_near_duplicates(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id.

    If several rows of a group have that doc_id, or none has one, the first by text
    stays. All columns are kept.

    Most documents are the only one of their group. Those are told by a small bitmap
    of all other ids and stay where they are. Only the rest are shuffled and
    compared with the kept ones exactly.
    """
    groups = stored(near_duplicate_groups(docs, shingle, bits), "duplicate-groups")
    rows = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("component_id"))
    doubtful = may_hold(rows.where("doc_id IS NOT NULL AND (n > 1 OR doc_id != component_id)"))("doc_id")
    alone = docs.where(F.col("doc_id").isNotNull() & ~doubtful)
    chosen = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_id"), F.col("fp").alias("_fp"), "root").distinct()
    whole = F.struct(*docs.columns).alias("doc")  # keeps the documents' columns apart from the ones joined
    rest = docs.where(F.col("doc_id").isNull() | doubtful).select(whole, simhash("text", shingle).alias("print"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_fp"))
    row = F.struct(F.xxhash64("doc.text").alias("order"), "doc")
    first = rest.join(chosen, same).groupBy("root").agg(F.min(row).alias("row"))
    return alone.union(first.select("row.doc.*"))
