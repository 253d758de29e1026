"""Notifications for broken limits: one per vehicle, limit and quiet time, in place of one per reading."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import scoring as S
from fleetscope.settings import ALERT_HIGH_RPM, ALERT_SPEEDING, DEFAULT_LIMITS, DEFAULT_STREAM, Limits

NOTIFICATION_COLUMNS = (
    "seq",
    "alert",
    "vehicle_id",
    "epoch_s",
    "ingest_s",
    "value",
    "latitude",
    "longitude",
    "held_back_count",
)
#: With ``is_memory`` a row is what is known of a vehicle and limit: the seq of its last alert,
#: the arrival of its last notification and the alerts held back since.
SCHEMA = (
    "seq bigint, alert string, vehicle_id string, epoch_s bigint, ingest_s bigint, value double, "
    "latitude double, longitude double, held_back_count bigint, is_memory boolean"
)


def fresh_alerts(readings: DataFrame, limits: Limits = DEFAULT_LIMITS, old_news_s: int = DEFAULT_STREAM.old_news_s) -> DataFrame:
    """One row per reading and broken limit, with the value that broke it, unless it arrived over ``old_news_s`` late."""
    value = F.when(F.col("alert") == ALERT_SPEEDING, F.col("speed")).when(F.col("alert") == ALERT_HIGH_RPM, F.col("rpm"))
    alerts = readings.where(F.col("ingest_s") - F.col("epoch_s") <= old_news_s).select("*", F.explode(S.alert_names(limits)).alias("alert"))
    return alerts.select(
        "seq", "alert", "vehicle_id", "epoch_s", "ingest_s", value.otherwise(F.col("engine_load")).alias("value"),
        "latitude", "longitude", F.lit(0).cast("bigint").alias("held_back_count"), F.lit(False).alias("is_memory"),
    )


def latest_memory(rows: DataFrame) -> DataFrame:
    """The newest memory row of every vehicle and limit."""
    rest = [c for c in rows.columns if c not in ("vehicle_id", "alert")]
    newest = rows.where("is_memory").groupBy("vehicle_id", "alert").agg(F.max_by(F.struct(*rest), "seq").alias("row"))
    return newest.select(*[c if c in ("vehicle_id", "alert") else F.col(f"row.{c}") for c in rows.columns])


def notified(alerts: DataFrame, memory: DataFrame, quiet_s: int = DEFAULT_STREAM.quiet_s, keep_all: bool = False) -> DataFrame:
    """The alerts to send, and new memory rows of the vehicles and limits that had alerts (of all with ``keep_all``).

    An alert is held back if it arrives less than ``quiet_s`` after the last notification
    of its vehicle and limit. Whether one is sent depends on the one sent before, so
    each vehicle's alerts are read in the order of their seq, as a sorted stream that is never
    held in memory. Alerts up to the last seq seen are copies and change nothing.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        touched = False
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["vehicle_id"], row["alert"]) != (known.get("vehicle_id"), known.get("alert")):
                    found += [known] * touched
                    known, touched = row | {"is_memory": True, "held_back_count": 0, "ingest_s": None, "seq": None}, False
                if row["is_memory"]:
                    known, touched = row, keep_all
                elif known["seq"] is None or row["seq"] > known["seq"]:
                    touched, sent_s, held = True, known["ingest_s"], known["held_back_count"]
                    if sent_s is None or row["ingest_s"] - sent_s >= quiet_s:
                        found.append(row | {"held_back_count": held})
                        sent_s, held = row["ingest_s"], -1
                    known = known | {"seq": row["seq"], "ingest_s": sent_s, "held_back_count": held + 1}
            yield pa.RecordBatch.from_pylist(found, batch.schema)
            schema = batch.schema
        if touched:
            yield pa.RecordBatch.from_pylist([known], schema)

    rows = alerts.unionByName(memory).repartition("vehicle_id", "alert")
    ordered = rows.sortWithinPartitions("vehicle_id", "alert", F.desc("is_memory"), "seq")
    return ordered.mapInArrow(choose, SCHEMA)
