"""Top-k reports over the small per-vehicle serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(table: DataFrame, metric: str, k: int = 5, key: str = "vehicle_id") -> DataFrame:
    """The ``k`` rows with the highest ``metric`` (nulls last), ties by ``key`` ascending.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition; the rank is numbered over those k rows only.
    """
    order = [F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = table.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *table.columns)


def first_by_key(table: DataFrame, n: int = 10, key: str = "vehicle_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (compared by code point)."""
    return table.orderBy(F.col(key).asc_nulls_last()).limit(n)
