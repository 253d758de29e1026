"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.store import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a long, b long), return (node, root): the smallest node reachable from each.

    Alternates two steps until nothing changes. First every node links its larger
    neighbours to the smallest of its neighbours and itself, then its smaller
    ones. The links shrink to one star per component in about log(n) rounds. A
    node's neighbours are never gathered: their minimum is aggregated, then joined
    back. Repeated links and links to oneself are harmless; without links the
    result is empty.
    """
    links = stored(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = _summary(links)
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        larger = _to_least(both, both.where("b > a")).distinct()
        smaller = _to_least(larger, larger).union(_least(larger)).where("a > b")
        links = stored(smaller.distinct(), "links")
        after = _summary(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _least(neighbours: DataFrame) -> DataFrame:
    """Each node a with the smallest of itself and its neighbours."""
    return neighbours.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))


def _to_least(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link every moved neighbour b of a to the smallest of a and a's neighbours."""
    least = _least(neighbours).withColumnRenamed("b", "m")
    return moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _summary(links: DataFrame) -> tuple:
    """Count and hash sum of a link set, equal for equal sets."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
