"""The live path's stored tables, defined over readings.

These functions say what the telemetry, alert and bucket tables hold. The
streaming job applies them per micro-batch and merges on read; applied to a
batch of all readings they give the same final tables, which is how the
streaming job is tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import scoring as S
from fleetscope.functions.cleaning import bucket_of
from fleetscope.functions.exact_mean import SUM_TYPE
from fleetscope.operators import buckets as B
from fleetscope.settings import DEFAULT_LIMITS, DEFAULT_RETENTION, DEFAULT_WINDOWS, Limits, Retention, Windows

TELEMETRY_COLUMNS = (
    "vehicle_id",
    "epoch_s",
    "seq",
    "event_time",
    "speed",
    "rpm",
    "engine_load",
    "maf",
    "latitude",
    "longitude",
    "health_score",
    "ingest_s",
    "expires_at",
)
ALERT_COLUMNS = ("vehicle_id", "epoch_s", "seq", "alert")
VEHICLE_COLUMNS = (
    "vehicle_id",
    "seen_s",
    "seq",
    "latitude",
    "longitude",
    "speed",
    "rpm",
    "engine_load",
    "health_score",
)
BUCKET_TABLE_COLUMNS = B.METRIC_COLUMNS + ("top_speeds", "expires_at")


def scored_telemetry(readings: DataFrame, limits: Limits = DEFAULT_LIMITS,
                     retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """Readings with health score and expiry stamp, before the per-second upsert."""
    return readings.select(
        "vehicle_id",
        "epoch_s",
        "seq",
        "event_time",
        "speed",
        "rpm",
        "engine_load",
        "maf",
        "latitude",
        "longitude",
        S.health_score(limits).alias("health_score"),
        "ingest_s",
        (F.col("ingest_s") + F.lit(retention.telemetry_ttl_s)).alias("expires_at"),
    )


def latest_per_second(telemetry: DataFrame) -> DataFrame:
    """One row per (vehicle, second): the delivery with the greatest seq.

    ``max_by`` is an ordinary aggregate, so it combines partially before the
    shuffle; redelivered copies (same seq, same columns) collapse into one.
    """
    rest = [c for c in TELEMETRY_COLUMNS if c not in ("vehicle_id", "epoch_s")]
    latest = telemetry.groupBy("vehicle_id", "epoch_s").agg(
        F.max_by(F.struct(*rest), F.col("seq")).alias("row")
    )
    return latest.select("vehicle_id", "epoch_s", *[F.col(f"row.{c}").alias(c) for c in rest])


def telemetry_table(readings: DataFrame, limits: Limits = DEFAULT_LIMITS,
                    retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    return latest_per_second(scored_telemetry(readings, limits, retention))


def vehicle_sightings(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Readings with the second a vehicle was seen: its own clock, or the arrival if that came first."""
    seen = F.least("epoch_s", "ingest_s").alias("seen_s")
    return readings.select("*", seen, S.health_score(limits).alias("health_score")).select(*VEHICLE_COLUMNS)


def latest_per_vehicle(sightings: DataFrame) -> DataFrame:
    """One row per vehicle: where it was seen last, the greater seq winning within a second."""
    rest = VEHICLE_COLUMNS[1:]
    latest = sightings.groupBy("vehicle_id").agg(F.max_by(F.struct(*rest), F.struct("seen_s", "seq")).alias("row"))
    return latest.select("vehicle_id", *[F.col(f"row.{c}").alias(c) for c in rest])


def alert_rows(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """One row per reading and broken limit; every delivery keeps its alerts."""
    return readings.select("vehicle_id", "epoch_s", "seq", F.explode(S.alert_names(limits)).alias("alert"))


def bucket_state_with_expiry(readings: DataFrame, limits: Limits = DEFAULT_LIMITS, windows: Windows = DEFAULT_WINDOWS,
                             keys: tuple[Column, ...] = ()) -> DataFrame:
    """Bucket state plus the latest arrival among the bucket's readings, split by further ``keys``."""
    timed = readings.where(F.col("epoch_s").isNotNull())
    return (
        timed.groupBy(bucket_of("epoch_s", windows.bucket_seconds).alias("bucket_id"), *keys)
        .agg(*B.bucket_state_aggs(limits), F.max("ingest_s").alias("last_ingest_s"))
        .withColumn("active_vehicle_ids", F.array_sort("active_vehicle_ids"))
    )


def rank_top_candidates(candidates: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Rank per-batch top-n candidates again into each bucket's overall top n.

    Exact: every reading in a bucket's overall top n is in the top n of the
    micro-batch that delivered it.
    """
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("bucket_id").orderBy(*B.top_order())).cast("int")
    )
    return ranked.where(F.col("rank") <= windows.top_n).select(*B.TOP_COLUMNS)


def bucket_table_from_state(state: DataFrame, top: DataFrame,
                            retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """The stored bucket row: metrics, nested top readings and the expiry stamp.

    One projection of the state, joined once to the nested top readings by
    bucket. The exact decimal totals are kept beside the published doubles so
    that windows rolled up from stored buckets stay exact.
    """
    zero = F.lit(0).cast(SUM_TYPE)
    empty_top = F.array().cast(f"array<{B.TOP_ENTRY}>")
    joined = state.join(B.nest_top_speeds(top), "bucket_id", "left")
    return joined.select(
        "bucket_id",
        B.bucket_key("bucket_id").alias("bucket_key"),
        F.col("reading_count").cast("bigint").alias("reading_count"),
        F.coalesce("speed_total", zero).cast("double").alias("speed_sum"),
        F.coalesce("rpm_total", zero).cast("double").alias("rpm_sum"),
        F.coalesce("load_total", zero).cast("double").alias("load_sum"),
        F.col("health_sum").cast("bigint").alias("health_sum"),
        F.col("high_rpm_count").cast("bigint").alias("high_rpm_count"),
        F.col("high_load_count").cast("bigint").alias("high_load_count"),
        F.array_sort("active_vehicle_ids").alias("active_vehicle_ids"),
        F.coalesce("top_speeds", empty_top).alias("top_speeds"),
        (F.col("last_ingest_s") + F.lit(retention.bucket_ttl_s)).cast("bigint").alias("expires_at"),
        "speed_total",
        "rpm_total",
        "load_total",
    )


def bucket_table(readings: DataFrame, limits: Limits = DEFAULT_LIMITS, windows: Windows = DEFAULT_WINDOWS,
                 retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """The final bucket table computed in one batch over all readings."""
    state = bucket_state_with_expiry(readings, limits, windows)
    return bucket_table_from_state(state, B.bucket_top_speeds(readings, windows), retention)


def telemetry_retention(telemetry: DataFrame, as_of: int) -> DataFrame:
    """Telemetry rows still alive at ``as_of`` (expiring exactly then is gone)."""
    return telemetry.where(F.col("expires_at") > F.lit(as_of))


def bucket_retention(table: DataFrame, as_of: int) -> DataFrame:
    """Buckets updated within their lifetime of ``as_of``."""
    return table.where(F.col("expires_at") > F.lit(as_of))
