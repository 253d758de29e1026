"""Compare the live buckets with the raw archive, each envelope counted once, and store corrected buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.exact_mean import mean_half_up
from fleetscope.operators import ingest as I
from fleetscope.operators import live_tables as LT
from fleetscope.settings import DEFAULT_LIMITS, DEFAULT_RETENTION, DEFAULT_WINDOWS, Limits, Retention, Windows
from fleetscope.sources.envelopes import ENVELOPE_COLUMNS
from fleetscope.sources.snapshots import latest_snapshot, mark_ready, new_snapshot
from fleetscope.streaming import tables as T


def _means(side: str) -> list[Column]:
    return [
        F.col("reading_count").alias(f"{side}_count"),
        mean_half_up("speed_total", "reading_count").alias(f"{side}_avg_speed"),
        mean_half_up("health_sum", "reading_count").alias(f"{side}_health"),
    ]


def reconcile_buckets(spark: SparkSession, live_root: str, corrected_root: str, limits: Limits = DEFAULT_LIMITS,
                      windows: Windows = DEFAULT_WINDOWS, retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """One row per bucket with its live and its true count, mean speed and mean health.

    A redelivered envelope counts each time in the live buckets. The true side is recomputed
    from the archive, one reading per seq, and published as a corrected bucket table.
    """
    delivered = I.ingest_readings(T.archive(spark, live_root).select(*ENVELOPE_COLUMNS))
    snapshot = new_snapshot(corrected_root)
    # Stored once: the buckets and their top readings are both derived from it.
    delivered.dropDuplicates(["seq"]).write.parquet(f"{snapshot}/readings")
    once = spark.read.parquet(f"{snapshot}/readings")
    LT.bucket_table(once, limits, windows, retention).write.parquet(f"{snapshot}/buckets")
    mark_ready(spark, snapshot)
    true = spark.read.parquet(f"{snapshot}/buckets").select("bucket_id", *_means("true"))
    live = T.latest_bucket_totals(spark, live_root).select("bucket_id", *_means("live"))
    return live.join(true, "bucket_id", "left").select(
        "bucket_id",
        *[f"{side}_{figure}" for figure in ("count", "avg_speed", "health") for side in ("live", "true")],
        (F.col("live_count") != F.coalesce("true_count", F.lit(0))).alias("differs"),
    )


def corrected_buckets(spark: SparkSession, corrected_root: str) -> DataFrame:
    """The newest corrected bucket table."""
    snapshot = latest_snapshot(spark, corrected_root)
    if snapshot is None:
        raise FileNotFoundError(corrected_root)
    return spark.read.parquet(f"{snapshot}/buckets").select(*LT.BUCKET_TABLE_COLUMNS)
