"""Rows numbered in a stated order, within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.store import stored


def in_order(rows: DataFrame, keys: list[str], ties: tuple[str, ...] = ()) -> DataFrame:
    """Rows sorted by ``keys``, then ``ties``, over the whole table, with ``_id`` rising in that order.

    Range partitions split a group that holds most of the table. The rows are
    stored, so every later step sees the same numbers. Gaps lie only between
    partitions: ``_id >> 33`` is the partition. Samples of ``keys`` reach the
    driver to find the ranges; long texts belong in ``ties``.
    """
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, *ties)
    return stored(ordered.withColumn("_id", F.monotonically_increasing_id()), "in-order")


def numbered(rows: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """Add ``_position`` (from 0, by ``keys``) and ``_size`` within each group; null is a group too.

    Rows are counted per group and partition, a small table, whose running sums
    give every partition's first position.
    """
    placed = in_order(rows, [group, *keys]).withColumn("_part", F.shiftright("_id", 33))
    counts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_group", "_at",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("_size"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at"))
    # Stored, so that its size is known and the planner can choose the join by it.
    return placed.join(stored(starts, "starts"), same).select(
        *rows.columns, (F.col("_id") + F.col("_shift")).alias("_position"), "_size"
    )
