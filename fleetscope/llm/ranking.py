"""Exact ranks within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def ranked(rows: DataFrame, groups: list[str], order: str, ties: list[str]) -> DataFrame:
    """Add ``_rank`` (from 0, by ``order`` then ``ties``) and ``_total`` within each group.

    ``order`` is a long from 0 to 2^63 - 1, spread evenly. Its highest bits cut
    every group into 4096 buckets: rows are numbered within their bucket, and the
    bucket's start comes from a running sum over the bucket counts. A group that
    holds most of the table is therefore ranked by thousands of tasks. The group
    columns must not be null.
    """
    keys = [*groups, "_bucket"]
    rows = rows.withColumn("_bucket", F.shiftright(F.col(order), 63 - BUCKET_BITS).cast("int"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(group).alias("_total"),
    )
    inside = Window.partitionBy(*keys).orderBy(order, *ties)
    numbered = rows.withColumn("_row", F.row_number().over(inside) - 1)
    return (
        numbered.join(starts, keys)
        .withColumn("_rank", F.col("_start") + F.col("_row"))
        .drop("_bucket", "_row", "_start")
    )


def spread(*columns: str, seed: int = 0) -> Column:
    """A seeded hash of the columns as an ``order`` for :func:`ranked`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)
