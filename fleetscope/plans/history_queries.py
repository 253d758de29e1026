"""Queries over the historical export, ``<tables_dir>/history_readings.parquet``.

Jobs that store tables write them under a fresh folder of the session's work
root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import buckets as B
from fleetscope.operators import events as E
from fleetscope.operators import history as H
from fleetscope.operators import ingest as I
from fleetscope.operators import leaderboards as L
from fleetscope.operators import scoring as SC
from fleetscope.operators import trips as TR
from fleetscope.operators import vehicle_reports as VR
from fleetscope.plans.history_job import maintain_serving_by_day, run_history_job, serving_view
from fleetscope.session import new_work_dir
from fleetscope.sources.envelopes import envelopes_path, read_envelopes
from fleetscope.sources.history import history_path, read_history


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history(spark, history_path(tables_dir))


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir)


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.record_count(_readings(spark, tables_dir))


def distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.distinct_vehicles(_readings(spark, tables_dir))


def vehicle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.vehicle_count(_readings(spark, tables_dir))


def approx_vehicle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_vehicle_count(_readings(spark, tables_dir))


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fleet_summary(_readings(spark, tables_dir))


def daily_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.daily_fleet_summary(_readings(spark, tables_dir))


def vehicle_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.vehicle_profile(_readings(spark, tables_dir))


def vehicle_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.vehicle_stats(_readings(spark, tables_dir))


def overspeed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings above the limit; the raw pre-filter lets Parquet skip the rest."""
    limit = H.DEFAULT_LIMITS.speed
    readings = read_history(spark, history_path(tables_dir), prefilter=F.col("speed") > F.lit(limit))
    return H.overspeed_readings(readings)


def vehicle_overspeed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    limit = H.DEFAULT_LIMITS.speed
    readings = read_history(spark, history_path(tables_dir), prefilter=F.col("speed") > F.lit(limit))
    return H.vehicle_overspeed_count(readings)


def serving_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.first_by_key(vehicle_profile(spark, tables_dir), 10)


def top_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_k(vehicle_profile(spark, tables_dir), "avg_speed")


def top_max_rpm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_k(vehicle_profile(spark, tables_dir), "max_rpm")


def top_avg_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_k(vehicle_profile(spark, tables_dir), "avg_engine_load")


def top_overspeed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_k(vehicle_profile(spark, tables_dir), "overspeed_events")


def health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.health_scores(_readings(spark, tables_dir))


def tiered_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.tiered_health_scores(_readings(spark, tables_dir))


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.threshold_alerts(_readings(spark, tables_dir))


def status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.status_flags(_readings(spark, tables_dir))


def vehicle_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.vehicle_alert_counts(_readings(spark, tables_dir))


def vehicle_health_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.vehicle_health_profile(_readings(spark, tables_dir))


def history_bucket_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute fleet buckets over the historical export, as the live path keeps them."""
    return B.metrics_from_state(B.bucket_state(_readings(spark, tables_dir))).drop("bucket_key")


def build_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.build_events(_readings(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the keyed JSON events to a fresh folder under the work root and return them."""
    messages = E.publish_events(E.build_events(_readings(spark, tables_dir)))
    out = new_work_dir(spark, "published-events")
    E.write_events(messages, out)
    return spark.read.schema("key string, value string").json(out)


def history_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the history job into a fresh work folder; return the stored serving table."""
    work = new_work_dir(spark, "history-job")
    return run_history_job(spark, _readings(spark, tables_dir), work).serving


def top_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the serving table with the history job, then read it back for the dashboard view."""
    work = new_work_dir(spark, "history-view")
    run_history_job(spark, _readings(spark, tables_dir), work)
    _serving, top = serving_view(spark, work)
    return top


def serving_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintain_serving_by_day(spark, _readings(spark, tables_dir), new_work_dir(spark, "serving-merge"))


def unified_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = I.ingest_readings(read_envelopes(spark, envelopes_path(tables_dir)))
    return E.unified_readings(_readings(spark, tables_dir), stream)


def stream_vehicle_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving-table profile computed from the stream's valid readings."""
    return H.vehicle_profile(I.ingest_readings(read_envelopes(spark, envelopes_path(tables_dir))))


def idling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VR.idling_report(_readings(spark, tables_dir))


def trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VR.trip_profile(_readings(spark, tables_dir))


def vehicle_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.vehicle_avg_speed(_readings(spark, tables_dir))


def vehicle_max_rpm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.vehicle_max_rpm(_readings(spark, tables_dir))


def vehicle_avg_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.vehicle_avg_load(_readings(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VR.alert_episodes(_readings(spark, tables_dir))


def vehicle_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.vehicle_daily_profile(_readings(spark, tables_dir))


def fleet_health_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fleet health over the export, rolled up from its per-minute bucket state."""
    return B.health_trend(B.bucket_state(_readings(spark, tables_dir)))


def speeding_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VR.speeding_hotspots(_readings(spark, tables_dir))


def trip_fuel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.trip_fuel_report(_readings(spark, tables_dir))


def driver_behaviour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.driver_behaviour_report(_readings(spark, tables_dir))
