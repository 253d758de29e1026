"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.store import stored

#: Queries and candidates that a task scores at once, and the bins of a histogram.
QUERY_BLOCK, CANDIDATE_BLOCK, BINS = 512, 4096, 256
#: Below every score; marks a query's own row.
NO_SCORE = np.iinfo(np.int64).min
BLOCK = "ids binary, vectors binary, width long, lows binary, wants binary"


def scaled(vector: str, factor: int) -> Column:
    """A vector's components times ``factor``, rounded down; null if it is null or holds null, NaN or an infinity.

    Components must stay below 2^26 in size after scaling, so that sums fit 64 bits; other vectors become null too.
    """
    components = F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * factor) < 2.0**26, F.lit(False)))
    return F.when(usable, F.transform(components, lambda x: x.cast("int")))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, vector, low, want) in blocks of at most ``size``, each one row of plain arrays. Shorter vectors get zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                vectors = part["vector"]
                lengths = np.diff(vectors.offsets.to_numpy())
                width = int(lengths.max())
                matrix = np.zeros((len(part), width), "<i4")
                matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
                numbers = [part[c].to_numpy(zero_copy_only=False).astype("<i8").tobytes() for c in ("id", "low", "want")]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([numbers[0]], pa.binary()), "vectors": pa.array([matrix.tobytes()], pa.binary()),
                    "width": [width], "lows": pa.array([numbers[1]], pa.binary()), "wants": pa.array([numbers[2]], pa.binary()),
                })

    return stored(rows.select("id", "vector", "low", "want").mapInArrow(pack, BLOCK), "vector-blocks")


def _scores(queries: np.ndarray, candidates: np.ndarray, bound: int) -> np.ndarray:
    """All inner products as 64-bit integers. Floating point is exact while no sum can exceed its mantissa."""
    width = min(queries.shape[1], candidates.shape[1])
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return (queries[:, :width].astype(kind) @ candidates[:, :width].T.astype(kind)).astype(np.int64)


def _pairs(queries: DataFrame, candidates: DataFrame, step: Callable, schema: str, bound: int) -> DataFrame:
    """Run ``step(scores, query ids, candidate ids, lows, wants)`` for every query block against every candidate block.

    The blocks meet, not the rows, and each pair of blocks gives at most ``want`` rows a query.
    """
    names = [f.split()[0] for f in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                numbers = {k: np.frombuffer(row[k].as_buffer(), "<i8") for k in ("ids", "lows", "wants", "own")}
                blocks = [np.frombuffer(row[v].as_buffer(), "<i4").reshape(len(numbers[k]), row[w].as_py())
                          for k, v, w in (("ids", "vectors", "width"), ("own", "others", "breadth"))]
                scores = _scores(*blocks, bound)
                scores[numbers["ids"][:, None] == numbers["own"]] = NO_SCORE
                columns = step(scores, numbers["ids"], numbers["own"], numbers["lows"], numbers["wants"])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    others = candidates.selectExpr("ids AS own", "vectors AS others", "width AS breadth")
    return queries.crossJoin(others).mapInArrow(score, schema)


def _bins(width: int) -> Callable:
    """Counts of the scores in each bin above a query's low, from the top until ``want`` are counted."""

    def count(scores, queries, _, lows, wants):
        bins = (scores - lows[:, None]) // width
        bins[(bins < 0) | (bins >= BINS) | (scores == NO_SCORE)] = BINS
        bins += np.arange(len(queries))[:, None] * (BINS + 1)
        counts = np.bincount(bins.ravel(), minlength=len(queries) * (BINS + 1)).reshape(-1, BINS + 1)[:, :BINS]
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, at = np.nonzero((counts > 0) & (above < wants[:, None]))
        return queries[query], at, counts[query, at]

    return count


def _winners(scores, queries, candidates, lows, wants):
    """The scores above a query's kth value, and of those equal to it the ``want`` smallest ids."""
    order = np.argsort(candidates, kind="stable")
    scores = scores[:, order]
    equal = scores == lows[:, None]
    equal &= np.cumsum(equal, axis=1) <= wants[:, None]
    query, at = np.nonzero((scores > lows[:, None]) | equal)
    return queries[query], candidates[order][at], scores[query, at]


def highest_products(rows: DataFrame, key: str, vector: str, is_query: Column, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products with all other rows: ``query_id``, ``rank``, the key and ``score``.

    ``vector`` holds integers (see :func:`scaled`). Queries are the rows where ``is_query``
    holds, in blocks against blocks of all rows. Every round scores all pairs and counts the scores
    of each query in bins; summed over all blocks, they show the bin that holds the kth value, and the
    next round divides that bin. Once a bin is a single value, the scores above it and the smallest keys at it are
    the result, equal scores by the smaller key. Fewer than ``k`` others give fewer rows. Rows without key or
    vector take no part; keys should be unique, since rows with the query's key count as its own.
    """
    usable = stored(
        rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
            F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
        ),
        "vectors",
    )
    square = F.aggregate("vector", F.lit(0).cast("decimal(38,0)"), lambda s, x: (s + x.cast("decimal(20,0)") * x).cast("decimal(38,0)"))
    bound = int(usable.agg(F.max(square)).first()[0] or 0)  # no inner product is larger than the largest square
    none = F.lit(0).cast("long")
    candidates = _packed(usable.select("id", "vector", none.alias("low"), none.alias("want")), CANDIDATE_BLOCK)
    queries = usable.where("asks").select("id", "vector", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("want"))
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    while width:
        counts = _pairs(_packed(queries, QUERY_BLOCK), candidates, _bins(width), "query long, bin long, n long", bound)
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        bins = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("above", F.sum("n").over(down) - F.col("n"))
        # The lowest bin that is still wanted holds the kth value, or the last one if there are fewer.
        reached = bins.join(queries.select(F.col("id").alias("query"), "want"), "query").where("above < want")
        place = reached.groupBy("query").agg(F.min(F.struct("bin", "above")).alias("at"))
        queries = stored(
            queries.join(place, F.col("id") == F.col("query")).select(
                "id", "vector", (F.col("low") + F.col("at.bin") * width).alias("low"), (F.col("want") - F.col("at.above")).alias("want")
            ),
            "narrowed-queries",
        )
        width //= BINS
    found = _pairs(_packed(queries, QUERY_BLOCK), candidates, _winners, "query_id long, id long, score long", bound)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
