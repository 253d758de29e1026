"""The producer side: historical readings as typed events and keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.scoring import tiered_health_score
from fleetscope.settings import DEFAULT_TIERS, EVENT_SOURCE, EVENT_TYPE, TieredLimits

EVENT_COLUMNS = (
    "vehicle_id",
    "trip",
    "epoch_s",
    "latitude",
    "longitude",
    "speed",
    "rpm",
    "maf",
    "engine_load",
    "health_score",
    "event_type",
    "source",
)

# Event column -> JSON member name, in the order the producer writes them.
JSON_MEMBERS = (
    ("vehicle_id", "vehicleId"),
    ("trip", "trip"),
    ("epoch_s", "timestamp"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("speed", "speed"),
    ("rpm", "rpm"),
    ("maf", "maf"),
    ("engine_load", "engineLoad"),
    ("health_score", "healthScore"),
    ("event_type", "eventType"),
    ("source", "source"),
)

# Key of an event whose vehicle id is missing, as the producer writes it.
MISSING_KEY = "nan"


def build_events(readings: DataFrame, tiers: TieredLimits = DEFAULT_TIERS) -> DataFrame:
    """Cleaned readings as events: event time, tiered health score and constant tags."""
    return readings.select(
        "vehicle_id",
        "trip",
        "epoch_s",
        "latitude",
        "longitude",
        "speed",
        "rpm",
        "maf",
        "engine_load",
        tiered_health_score(tiers).alias("health_score"),
        F.lit(EVENT_TYPE).alias("event_type"),
        F.lit(EVENT_SOURCE).alias("source"),
    )


def publish_events(events: DataFrame) -> DataFrame:
    """Events as ``key``/``value`` messages: the vehicle id and a JSON object.

    Null members are left out of the JSON. The key is what a message broker
    partitions on; Spark itself need not shuffle by it, so a hot vehicle
    never lands in one task.
    """
    value = F.to_json(F.struct(*[F.col(column).alias(member) for column, member in JSON_MEMBERS]))
    key = F.coalesce(F.col("vehicle_id"), F.lit(MISSING_KEY))
    return events.select(key.alias("key"), value.alias("value"))


def write_events(messages: DataFrame, path: str, fmt: str = "json", options: dict | None = None) -> None:
    """Write keyed messages to a folder (or, with a broker connector, a topic)."""
    writer = messages.write.mode("append").format(fmt)
    for name, value in (options or {}).items():
        writer = writer.option(name, value)
    writer.save(path)


def unified_readings(history: DataFrame, stream: DataFrame) -> DataFrame:
    """One reading table from the cleaned export and the valid stream readings."""
    columns = ("vehicle_id", "epoch_s", "speed", "rpm", "engine_load", "maf", "latitude", "longitude")
    past = history.select(F.lit("history").alias("source"), F.lit(None).cast("bigint").alias("seq"), *columns)
    live = stream.select(F.lit("stream").alias("source"), F.col("seq"), *columns)
    return past.unionByName(live)
