"""Per-reading scores, alerts and flags, and their per-vehicle roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import scoring as S
from fleetscope.functions.exact_mean import exact_sum, mean_half_up
from fleetscope.settings import DEFAULT_LIMITS, DEFAULT_TIERS, Limits, TieredLimits

READING_VIEW = ("vehicle_id", "recorded_at", "speed", "rpm", "engine_load")


def with_health_score(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    return readings.withColumn("health_score", S.health_score(limits))


def with_tiered_health_score(readings: DataFrame, tiers: TieredLimits = DEFAULT_TIERS) -> DataFrame:
    return readings.withColumn("tiered_health_score", S.tiered_health_score(tiers))


def health_scores(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Each reading with its flat-penalty health score."""
    return readings.select(*READING_VIEW, S.health_score(limits).alias("health_score"))


def tiered_health_scores(readings: DataFrame, tiers: TieredLimits = DEFAULT_TIERS) -> DataFrame:
    """Each reading with the producer's tiered health score."""
    return readings.select(*READING_VIEW, S.tiered_health_score(tiers).alias("tiered_health_score"))


def threshold_alerts(readings: DataFrame, limits: Limits = DEFAULT_LIMITS,
                     columns: tuple[str, ...] = READING_VIEW) -> DataFrame:
    """One row per reading and broken limit (0 to 3 per reading), as a generator."""
    return readings.select(*columns, F.explode(S.alert_names(limits)).alias("alert"))


def status_flags(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Each reading marked active, high-rpm and high-load; never null."""
    return readings.select(
        *READING_VIEW,
        S.is_active().alias("is_active"),
        S.is_high_rpm(limits).alias("is_high_rpm"),
        S.is_high_load(limits).alias("is_high_load"),
    )


def vehicle_alert_counts(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per non-null vehicle and alert type, the number of readings that broke the limit."""
    alerts = threshold_alerts(readings.where(F.col("vehicle_id").isNotNull()), limits, ("vehicle_id",))
    return alerts.groupBy("vehicle_id", "alert").agg(F.count(F.lit(1)).alias("alert_count"))


def vehicle_health_profile(readings: DataFrame, limits: Limits = DEFAULT_LIMITS,
                           tiers: TieredLimits = DEFAULT_TIERS) -> DataFrame:
    """Per non-null vehicle: readings, exact mean and minimum of both health scores."""
    scored = readings.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        S.health_score(limits).alias("health_score"),
        S.tiered_health_score(tiers).alias("tiered_health_score"),
    )
    return scored.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        mean_half_up(exact_sum("health_score"), F.count("health_score")).alias("avg_health"),
        F.min("health_score").alias("min_health"),
        mean_half_up(exact_sum("tiered_health_score"), F.count("tiered_health_score")).alias("avg_tiered_health"),
    )
