"""Readers of the live job's stored tables, merging micro-batch folders on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.exact_mean import SUM_TYPE
from fleetscope.operators import buckets as B
from fleetscope.operators import ingest as I
from fleetscope.operators import live_tables as LT
from fleetscope.settings import DEFAULT_RETENTION, DEFAULT_STREAM, DEFAULT_WINDOWS, Retention, Windows
from fleetscope.sources.envelopes import ENVELOPE_COLUMNS
from fleetscope.sources.snapshots import latest_snapshot
from fleetscope.streaming import layout as folders
from fleetscope.streaming.layout import LiveLayout, generation_folders

# A bucket's state is stored in parts, each with the readings of some of the vehicles.
PART_COLUMNS = (
    "bucket_id",
    "part",
    "reading_count",
    "speed_total",
    "rpm_total",
    "load_total",
    "health_sum",
    "high_rpm_count",
    "high_load_count",
    "active_vehicle_ids",
    "last_ingest_s",
)
PART_SCHEMA = (
    f"bucket_id bigint, part int, reading_count bigint, speed_total {SUM_TYPE}, rpm_total {SUM_TYPE}, "
    f"load_total {SUM_TYPE}, health_sum bigint, high_rpm_count bigint, high_load_count bigint, "
    "active_vehicle_ids array<string>, last_ingest_s bigint"
)


def _read(spark: SparkSession, table: str, schema: str | None = None, since: int = 0) -> DataFrame:
    """A table's micro-batches, without the generations that end before batch ``since``."""
    found = generation_folders(spark, table, since)
    if found:
        return spark.read.option("basePath", table).parquet(*found)
    if schema is None:
        raise FileNotFoundError(table)
    return spark.createDataFrame([], schema)


def compacted_base(spark: SparkSession, root: str, name: str) -> tuple[DataFrame | None, int]:
    """The newest compacted copy of a table and the last micro-batch (or version) it covers; -1 without one."""
    snapshot = latest_snapshot(spark, LiveLayout(root).table(f"{name}_base"))
    if snapshot is None:
        return None, -1
    through = spark.read.parquet(f"{snapshot}/through").head().through
    return spark.read.parquet(f"{snapshot}/table"), int(through)


def alive_after(spark: SparkSession, root: str, name: str) -> int | None:
    """The arrival second up to which the newest retention run removed rows, if there was one."""
    snapshot = latest_snapshot(spark, LiveLayout(root).table(f"{name}_base"))
    if snapshot is None:
        return None
    return int(spark.read.parquet(f"{snapshot}/through").head().alive_after)


def telemetry_rows(spark: SparkSession, root: str, upto_batch: int | None = None) -> DataFrame:
    """Stored telemetry rows before the per-second merge: the compacted base, then newer batches."""
    base, through = compacted_base(spark, root, "telemetry")
    empty = None if base is None else base.limit(0).withColumn("batch_id", F.lit(0)).schema
    batches = _read(spark, LiveLayout(root).table("telemetry"), empty, through + 1)
    if upto_batch is not None:
        batches = batches.where(F.col("batch_id") <= F.lit(upto_batch))
    newer = batches.where(F.col("batch_id") > F.lit(through)).select(*LT.TELEMETRY_COLUMNS)
    return newer if base is None else base.select(*LT.TELEMETRY_COLUMNS).unionByName(newer)


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The telemetry table: one row per (vehicle, second), the greatest seq winning."""
    return LT.latest_per_second(telemetry_rows(spark, root)).select(*LT.TELEMETRY_COLUMNS)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, LiveLayout(root).table("alerts")).select(*LT.ALERT_COLUMNS)


def rejects(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, LiveLayout(root).table("rejects")).select(*I.REJECT_COLUMNS)


def archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(LiveLayout(root).archive).select(*ENVELOPE_COLUMNS, "ingest_date")


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per bucket, arrival date and micro-batch, however late they came."""
    return _read(spark, LiveLayout(root).table("bucket_counts"))


def bucket_versions(spark: SparkSession, root: str, since: int = 0) -> DataFrame:
    return _read(spark, LiveLayout(root).table("buckets"), PART_SCHEMA + ", version bigint", since)


def latest_bucket_parts(spark: SparkSession, root: str, upto_version: int | None = None,
                        columns: tuple[str, ...] = PART_COLUMNS) -> DataFrame:
    """The fullest state of every part of a bucket, the newest of equally full ones.

    A stream update, a repair or the compacted base may hold it. A stream update
    counts no readings behind its watermark, so it never hides a fuller repair. A repair
    may have been added to the last version that the base covers, so that one is read again.
    Only ``columns`` are read.
    """
    base, through = compacted_base(spark, root, "buckets")
    versions = bucket_versions(spark, root, max(through, 0)).where(F.col("version") >= F.lit(through))
    if upto_version is not None:
        versions = versions.where(F.col("version") <= F.lit(upto_version))
    rows = versions.select(*columns, "version")
    if base is not None:
        rows = base.select(*columns, F.lit(through).cast("bigint").alias("version")).unionByName(rows)
    rest = [c for c in columns if c not in ("bucket_id", "part")]
    latest = rows.groupBy("bucket_id", "part").agg(F.max_by(F.struct(*rest), F.struct("reading_count", "version")).alias("s"))
    return latest.select("bucket_id", "part", *[F.col(f"s.{c}").alias(c) for c in rest])


def _without_removed(spark: SparkSession, root: str, buckets: DataFrame) -> DataFrame:
    removed = alive_after(spark, root, "buckets")
    return buckets if removed is None else buckets.where(F.col("last_ingest_s") > F.lit(removed))


def latest_bucket_state(spark: SparkSession, root: str) -> DataFrame:
    """Each bucket's state, merged from its parts, without the buckets that retention removed."""
    state = B.merge_bucket_states(latest_bucket_parts(spark, root), [F.max("last_ingest_s").alias("last_ingest_s")])
    return _without_removed(spark, root, state)


def latest_bucket_totals(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`latest_bucket_state`, without the lists of moving vehicles, which are by far its largest part and are not read."""
    parts = latest_bucket_parts(spark, root, columns=tuple(c for c in PART_COLUMNS if c != "active_vehicle_ids"))
    totals = parts.groupBy("bucket_id").agg(*B.merged_totals(), F.max("last_ingest_s").alias("last_ingest_s"))
    return _without_removed(spark, root, totals)


def vehicle_sightings(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest readings per vehicle and micro-batch, from the newest complete generation before batch ``before``.

    A generation begins with every vehicle known so far, so older ones are not needed.
    """
    table = LiveLayout(root).table("vehicles")
    newest = folders.complete_generation(spark, table, before)
    if newest is None:
        raise FileNotFoundError(table)
    return spark.read.parquet(newest).select(*LT.VEHICLE_COLUMNS)


def latest_vehicle_state(spark: SparkSession, root: str, as_of: int, silent_s: int = DEFAULT_STREAM.silent_s) -> DataFrame:
    """Each vehicle's last known reading, and whether it has been silent for more than ``silent_s`` at ``as_of``."""
    latest = LT.latest_per_vehicle(vehicle_sightings(spark, root))
    return latest.withColumn("is_silent", F.lit(as_of) - F.col("seen_s") > F.lit(silent_s))


def top_speeds(spark: SparkSession, root: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    candidates = _read(spark, LiveLayout(root).table("top_candidates"))
    return LT.rank_top_candidates(candidates.drop("generation", "batch_id", "rank"), windows)


def bucket_table(spark: SparkSession, root: str, windows: Windows = DEFAULT_WINDOWS,
                 retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """The bucket table: latest state per bucket, its top readings and expiry.

    Besides the published columns it carries the exact decimal totals, which
    window roll-ups use.
    """
    return LT.bucket_table_from_state(latest_bucket_state(spark, root), top_speeds(spark, root, windows), retention)


def published_bucket_table(spark: SparkSession, root: str, windows: Windows = DEFAULT_WINDOWS,
                           retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    return bucket_table(spark, root, windows, retention).select(*LT.BUCKET_TABLE_COLUMNS)
