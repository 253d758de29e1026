"""Retention of the live tables: publish them compacted, without rows whose lifetime has passed.

Each run writes a compacted base snapshot that covers every micro-batch (or
bucket version) stored so far and records the last one it covers; readers
merge that base with what arrived later. Nothing already stored is deleted,
and a run that fails halfway is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import live_tables as LT
from fleetscope.settings import DEFAULT_RETENTION, Retention
from fleetscope.sources.snapshots import mark_ready, new_snapshot
from fleetscope.streaming import tables as T
from fleetscope.streaming.layout import LiveLayout, newest_number


def _publish(spark: SparkSession, root: str, name: str, table: DataFrame, through: int, alive_after: int) -> str:
    snapshot = new_snapshot(LiveLayout(root).table(f"{name}_base"))
    table.write.mode("errorifexists").parquet(f"{snapshot}/table")
    covered = spark.createDataFrame([(through, alive_after)], "through bigint, alive_after bigint")
    covered.coalesce(1).write.mode("errorifexists").parquet(f"{snapshot}/through")
    mark_ready(spark, snapshot)
    return snapshot


def apply_telemetry_retention(spark: SparkSession, root: str, as_of: int,
                              retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """Rewrite the telemetry table as of ``as_of``: one row per key, expired rows gone.

    Each row's expiry stamp already carries the telemetry lifetime.
    """
    through = newest_number(spark, LiveLayout(root).table("telemetry"))
    if through < 0:
        return T.telemetry(spark, root)
    current = LT.latest_per_second(T.telemetry_rows(spark, root, through))
    kept = LT.telemetry_retention(current.select(*LT.TELEMETRY_COLUMNS), as_of)
    snapshot = _publish(spark, root, "telemetry", kept, through, as_of - retention.telemetry_ttl_s)
    return spark.read.parquet(f"{snapshot}/table")


def apply_bucket_retention(spark: SparkSession, root: str, as_of: int,
                           retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """Rewrite the bucket table as of ``as_of``: buckets past their lifetime gone.

    A bucket lives as long as any of its parts was updated in time.
    """
    through = newest_number(spark, LiveLayout(root).table("buckets"), "version")
    if through < 0:
        return T.published_bucket_table(spark, root)
    parts = T.latest_bucket_parts(spark, root, through)
    updated = parts.groupBy("bucket_id").agg((F.max("last_ingest_s") + F.lit(retention.bucket_ttl_s)).alias("expires_at"))
    kept = parts.join(LT.bucket_retention(updated, as_of), "bucket_id", "left_semi").select(*T.PART_COLUMNS)
    _publish(spark, root, "buckets", kept, through, as_of - retention.bucket_ttl_s)
    return T.published_bucket_table(spark, root, retention=retention)
