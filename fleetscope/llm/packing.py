"""Pack tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.chunks import give_back_memory, slices
from fleetscope.llm.ranking import ranked, spread
from fleetscope.llm.store import stored
from fleetscope.llm.tokens import WordTokens

#: Text that is tokenized at once; a longer text is alone.
STRETCH_BYTES = 2 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
RUNS = "length long, first long, last long, sequence long, copies long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, plain_markers: bool = False) -> DataFrame:
    """Tokenize every text, add ``end_id``, and cut it into pieces of at most ``capacity`` ids.

    A row has the document's id, the piece's start, length and ids (little-endian
    unsigned 32-bit) and the document's token count. Texts are taken whole; a null
    or empty text is the single id ``end_id``. Only ``doc_id`` and ``text`` are read,
    so other columns may have any names. Repeated rows are tokenized each. Strings of special
    tokens inside a text become those tokens, unless ``plain_markers`` is set.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer, plain_markers)
        for batch in batches:
            if not len(batch):
                continue
            for first, last in slices(pc.binary_length(batch["text"]).to_pylist(), STRETCH_BYTES):
                part = batch.slice(first, last - first)
                ids, ends = words.ids(part["text"])
                flat, start = memoryview(ids.astype("<u4", copy=False).tobytes()), 0
                out: dict[str, list] = {name: [] for name in ("doc_id", "start", "length", "ids", "doc_tokens")}
                for doc_id, stop in zip(part["doc_id"].to_pylist(), (4 * ends).tolist(), strict=True):
                    own, start = bytes(flat[start:stop]) + end, stop
                    for at in range(0, len(own), step):
                        piece = own[at : at + step]
                        for name, value in zip(out, (doc_id, at // 4, len(piece) // 4, piece, len(own) // 4), strict=True):
                            out[name].append(value)
                types = {"ids": pa.binary()}
                yield pa.RecordBatch.from_pydict({k: pa.array(v, types.get(k, pa.int64())) for k, v in out.items()})
        del words
        give_back_memory()

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(cut, PIECES)


def packing_runs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Shortest-pack-first packing of a histogram of lengths.

    Lengths are placed from the longest to the shortest. Each goes into the packs
    that are shortest so far, many packs of one pattern at a time; new packs are
    opened when it fits nowhere. A pattern is a contiguous run of sequences, so
    the result is a list of runs ``(length, first, last, sequence, copies, offset)``:
    the pieces of that length ranked first to last - 1 go into consecutive
    sequences from ``sequence``, ``copies`` of them side by side from ``offset``.
    """
    runs, packs, sequences = [], [], 0  # packs: a heap of (used, first sequence, sequences)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, first, count = heapq.heappop(packs)
                if left < count:
                    heapq.heappush(packs, (used, first + left, count - left))
                    count = left
                copies = min((capacity - used) // length, left // count)
                if packs:  # until the next pattern is the shorter one
                    copies = min(copies, max(1, -((used - packs[0][0]) // length)))
            else:
                copies = min(capacity // length, left)
                used, first, count = 0, sequences, left // copies
                sequences += count
            runs.append((length, rank, rank + copies * count, first, copies, used))
            heapq.heappush(packs, (used + copies * length, first, count))
            rank, left = rank + copies * count, left - copies * count
    return runs


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Only the histogram of lengths, at most ``capacity`` rows, reaches the driver.
    Packing gives each length a list of runs, and a piece finds its place in them
    by its rank among the pieces of its length. All columns given are shuffled, so
    pass keys rather than ids. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = stored(pieces.select(*names, spread("doc_id", "start").alias("_order")), "pack-pieces")
    histogram = {r["length"]: r["count"] for r in order.groupBy("length").count().collect()}
    runs = spark.createDataFrame(packing_runs(histogram, capacity), RUNS)
    ranks = ranked(order, ["length"], "_order", names).alias("p")
    place = (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("last"))
    return ranks.join(F.broadcast(runs.alias("r")), (F.col("p.length") == F.col("r.length")) & place).select(
        *(F.col(f"p.{c}") for c in names),
        F.expr("sequence + (_rank - first) div copies").alias("sequence_id"),
        F.expr("offset + (_rank - first) % copies * r.length").alias("offset"),
    )


def write_sequences(pieces: DataFrame, places: DataFrame, path: str) -> None:
    """Write the packed sequences themselves: each sequence's ids in order, joined to one value.

    ``places`` is :func:`packed` of the same pieces. At most ``capacity`` ids meet in a row.
    """
    keys = ["doc_id", "start"]
    parts = pieces.select(*keys, "ids").join(places.select(*keys, "sequence_id", "offset"), keys)
    sequences = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b"").cast("binary"), lambda joined, part: F.concat(joined, part["ids"]))
    sequences.select("sequence_id", ids.alias("ids")).write.parquet(path)
