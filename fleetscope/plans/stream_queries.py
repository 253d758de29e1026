"""Batch queries over the delivered envelopes, ``<tables_dir>/stream_envelopes.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import buckets as B
from fleetscope.operators import history as H
from fleetscope.operators import ingest as I
from fleetscope.operators import serving as SV
from fleetscope.sources.history import history_path, read_history
from fleetscope.sources.envelopes import envelopes_path, read_envelopes


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, envelopes_path(tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid stream readings of a tables folder."""
    return I.ingest_readings(_envelopes(spark, tables_dir))


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.decode_envelopes(_envelopes(spark, tables_dir))


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.validate_required(_envelopes(spark, tables_dir))


def coerce_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.coerce_fields(_envelopes(spark, tables_dir))


def normalize_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.normalize_epoch(_envelopes(spark, tables_dir))


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings(spark, tables_dir)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.ingest_rejects(_envelopes(spark, tables_dir))


def ingest_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.ingest_tally(_envelopes(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.late_arrivals(readings(spark, tables_dir))


def assign_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.assign_buckets(readings(spark, tables_dir))


def bucket_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bucket_metrics(readings(spark, tables_dir))


def bucket_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bucket_active_vehicles(readings(spark, tables_dir))


def bucket_top_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bucket_top_speeds(readings(spark, tables_dir))


def rolling_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.rolling_metrics(readings(spark, tables_dir))


def window_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.window_active_vehicles(readings(spark, tables_dir))


def approx_bucket_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.approx_bucket_active_vehicles(readings(spark, tables_dir))


def approx_window_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.approx_window_active_vehicles(readings(spark, tables_dir))


def rolling_vs_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rolling window of the stream against the historical fleet means."""
    rolling = B.rolling_metrics(readings(spark, tables_dir))
    fleet = H.fleet_summary(read_history(spark, history_path(tables_dir)))
    return SV.rolling_vs_historical(rolling, fleet)
