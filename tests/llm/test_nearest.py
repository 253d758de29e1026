"""Exact search against sorting all products."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import nearest as N

SCHEMA = "vec_id long, vector array<float>"


def vectors():
    """Random vectors, 80 equal ones, and: a null vector, components that are null, NaN or infinite, an empty and a short vector."""
    draw = random.Random(5)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(8)]) for i in range(200)]
    rows += [(i, [0.5] * 8) for i in range(300, 380)]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] * 8, [1e30] * 8, [], [1.0, -1.0]]
    return rows + [(500 + 10 * i, v) for i, v in enumerate(odd)] + [(None, [0.1] * 8)]


def plain_search(rows, factor, k):
    usable = [(i, [math.floor(factor * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v)]
    for query, a in usable:
        if query % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != query)
            yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize(("factor", "k", "blocks"), [(64, 20, (512, 4096)), (64, 3, (7, 11)), (30_000, 5, (7, 50)), (64, 1000, (50, 70))])
def test_search_equals_sorting(spark, monkeypatch, factor, k, blocks):
    monkeypatch.setattr(N, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(N, "CANDIDATE_BLOCK", blocks[1])
    frame = spark.createDataFrame(vectors(), SCHEMA)
    rows = [(r.vec_id, r.vector) for r in frame.collect()]  # as 32-bit floats
    scaled = frame.select("vec_id", N.scaled("vector", factor).alias("vector"), F.lit(9).alias("id"), F.lit("own").alias("low"))
    found = N.highest_products(scaled, "vec_id", "vector", F.col("vec_id") % 10 == 0, k)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(rows, factor, k))


def test_search_without_rows_or_others(spark):
    for rows in ([], [(10, [1.0])], [(11, [1.0])]):
        frame = spark.createDataFrame(rows, SCHEMA).withColumn("vector", N.scaled("vector", 64))
        assert N.highest_products(frame, "vec_id", "vector", F.col("vec_id") % 10 == 0, 3).count() == 0
