"""Repair of buckets that the watermarked bucket stream missed readings for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import bucket_of
from fleetscope.operators import buckets as B
from fleetscope.operators import ingest as I
from fleetscope.operators import live_tables as LT
from fleetscope.settings import DEFAULT_LIMITS, DEFAULT_STREAM, DEFAULT_WINDOWS, Limits, StreamSettings, Windows
from fleetscope.sources.envelopes import ENVELOPE_COLUMNS
from fleetscope.streaming import tables as T
from fleetscope.streaming.layout import LiveLayout, batch_folder, newest_number


def buckets_to_repair(spark: SparkSession, root: str) -> DataFrame:
    """Buckets whose stored reading count falls short of the readings delivered for them.

    The rows query counts every valid reading per bucket whatever its
    lateness; the bucket stream drops readings behind its watermark. Exactly
    the buckets that lost a reading differ. Buckets that retention removed
    (their last reading arrived more than a lifetime before the retention
    moment) stay removed. Both sides are one small row per bucket (per
    arrival date on the left).
    """
    delivered = (
        T.bucket_counts(spark, root)
        .groupBy("bucket_id")
        .agg(F.sum("reading_count").alias("delivered_count"), F.max("last_ingest_s").alias("last_ingest_s"))
    )
    removed = T.alive_after(spark, root, "buckets")
    if removed is not None:
        delivered = delivered.where(F.col("last_ingest_s") > F.lit(removed))
    stored = T.latest_bucket_totals(spark, root).select("bucket_id", F.col("reading_count").alias("stored_count"))
    joined = delivered.join(stored, "bucket_id", "left")
    return joined.where(
        F.col("stored_count").isNull() | (F.col("stored_count") != F.col("delivered_count"))
    ).select("bucket_id")


def repair_late_buckets(spark: SparkSession, root: str, limits: Limits = DEFAULT_LIMITS,
                        windows: Windows = DEFAULT_WINDOWS, stream: StreamSettings = DEFAULT_STREAM) -> int:
    """Recompute the buckets that missed readings from the raw archive and store them.

    Only the archive's arrival-date partitions that hold readings of those
    buckets are scanned: the list of those dates (one entry per calendar
    day, so always short) filters the partition column, which Spark prunes
    while planning. Stream updates have even version numbers; repaired rows go
    to the odd number behind the newest one, so neither can overwrite the
    other. Several repairs without a stream update between them share it.
    Returns the number of buckets repaired.
    """
    affected = buckets_to_repair(spark, root).persist()
    try:
        repaired = affected.count()
        if not repaired:
            return 0
        counts = T.bucket_counts(spark, root)
        dates = [
            row.ingest_date
            for row in counts.join(affected, "bucket_id", "left_semi").select("ingest_date").distinct().collect()
        ]
        raw = T.archive(spark, root).where(F.col("ingest_date").isin(dates)).select(*ENVELOPE_COLUMNS)
        readings = I.readings_of(I.classify_envelopes(raw)).withColumn(
            "bucket_id", bucket_of("epoch_s", windows.bucket_seconds)
        )
        touched = readings.join(affected, "bucket_id", "left_semi").drop("bucket_id")
        part = B.vehicle_part(stream.bucket_parts).alias("part")
        fixed = LT.bucket_state_with_expiry(touched, limits, windows, (part,)).select(*T.PART_COLUMNS)
        buckets = LiveLayout(root).table("buckets")
        newest = newest_number(spark, buckets, "version")
        version = newest if newest % 2 else newest + 1
        fixed.write.mode("append").parquet(batch_folder(buckets, version, "version"))
        return repaired
    finally:
        affected.unpersist()
