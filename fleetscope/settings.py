"""Analytic settings, as frozen dataclasses with the application's defaults."""

from __future__ import annotations

from dataclasses import dataclass

# The eight payload members a stream reading must carry, in the order in
# which missing ones are reported.
REQUIRED_FIELDS = (
    "vehicleId",
    "timestamp",
    "speed",
    "rpm",
    "engineLoad",
    "maf",
    "latitude",
    "longitude",
)

# Payload member name -> reading column, for the six measures.
MEASURE_FIELDS = (
    ("speed", "speed"),
    ("rpm", "rpm"),
    ("engineLoad", "engine_load"),
    ("maf", "maf"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
)

MEASURE_COLUMNS = tuple(column for _, column in MEASURE_FIELDS)

# Reject reasons, in the order of precedence: the first that applies wins.
REJECT_REASONS = (
    "malformed",
    "missing_fields",
    "bad_vehicle_id",
    "bad_timestamp",
    "bad_number",
)

# Alert names raised by the three limits.
ALERT_SPEEDING = "SPEEDING"
ALERT_HIGH_RPM = "HIGH_RPM"
ALERT_HIGH_ENGINE_LOAD = "HIGH_ENGINE_LOAD"

# Constant tags that the producer puts on every event.
EVENT_TYPE = "telemetry"
EVENT_SOURCE = "fleet-producer"

# Any measure of this magnitude or more is sensor garbage and is treated as
# missing, like NaN and infinity.
MAGNITUDE_LIMIT = 1e14

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# Spark timestamp can hold.
MIN_EPOCH_S = -62135596800
MAX_EPOCH_S = 253402300799

# Timestamps above this are taken as milliseconds.
MILLIS_THRESHOLD = 10**12


@dataclass(frozen=True)
class Limits:
    """Strict alert limits and the flat health-score penalties."""

    speed: float = 120.0
    rpm: float = 5000.0
    engine_load: float = 90.0
    idle_rpm: float = 700.0
    speed_penalty: int = 20
    rpm_penalty: int = 30
    load_penalty: int = 30
    idle_penalty: int = 10


@dataclass(frozen=True)
class TieredLimits:
    """Warning and critical tiers of the producer's health score."""

    speed_critical: float = 120.0
    speed_warning: float = 100.0
    rpm_critical: float = 5000.0
    rpm_warning: float = 4000.0
    load_critical: float = 90.0
    load_warning: float = 75.0
    speed_critical_penalty: int = 20
    speed_warning_penalty: int = 10
    rpm_critical_penalty: int = 30
    rpm_warning_penalty: int = 15
    load_critical_penalty: int = 20
    load_warning_penalty: int = 10


@dataclass(frozen=True)
class Driving:
    """Hard driving in km/h per second, petrol's figures, and how long a stretch of a trip is."""

    hard_rate: float = 10.0
    air_fuel_ratio: float = 14.7
    fuel_grams_per_litre: float = 745.0
    stretch_s: int = 3600


@dataclass(frozen=True)
class Windows:
    """Bucket width, rolling-window length and result sizes."""

    bucket_seconds: int = 60
    rolling_buckets: int = 5
    top_n: int = 5
    recent_alerts: int = 20


@dataclass(frozen=True)
class Retention:
    """Lifetimes, in seconds, of stored telemetry and buckets."""

    telemetry_ttl_s: int = 86400
    bucket_ttl_s: int = 7200


@dataclass(frozen=True)
class StreamSettings:
    """Live-job settings.

    ``watermark_s`` bounds how long the bucket aggregation keeps a minute
    open; readings later than that are repaired from the archive.
    ``max_clock_lead_s`` keeps readings whose clocks run far ahead of their
    arrival out of the watermark, so one bad clock cannot close every open
    minute; their buckets are repaired the same way. ``bucket_parts`` is the
    number of parts in which a minute's state is kept, so that none holds the
    whole fleet; keep it for the life of a checkpoint. A vehicle is silent
    when it was last seen more than ``silent_s`` ago. After a notification,
    further alerts of the same kind and vehicle are held back for ``quiet_s``;
    alerts that arrive more than ``old_news_s`` late are not sent at all.
    """

    watermark_s: int = 7200
    max_clock_lead_s: int = 600
    max_files_per_trigger: int | None = None
    bucket_parts: int = 32
    silent_s: int = 300
    quiet_s: int = 300
    old_news_s: int = 300


DEFAULT_LIMITS = Limits()
DEFAULT_TIERS = TieredLimits()
DEFAULT_DRIVING = Driving()
DEFAULT_WINDOWS = Windows()
DEFAULT_RETENTION = Retention()
DEFAULT_STREAM = StreamSettings()
