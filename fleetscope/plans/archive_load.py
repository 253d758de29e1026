"""Load the archived live stream into the history, again and again without adding anything twice.

Every load stores the readings it added, and publishes a snapshot with the number
of archived envelopes it had seen per arrival date, the merged per-vehicle state and
the serving table. The archive only grows, so a date with no more envelopes than
last time holds nothing new and is not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import utc_date
from fleetscope.operators import history as H
from fleetscope.operators import ingest as I
from fleetscope.plans.vehicle_table import merge_vehicles, vehicle_states
from fleetscope.settings import DEFAULT_LIMITS, Limits
from fleetscope.sources.envelopes import ENVELOPE_COLUMNS
from fleetscope.sources.snapshots import latest_snapshot, ready_snapshots

LOADED_SCHEMA = (
    "seq bigint, vehicle_id string, latitude double, longitude double, speed double, maf double, rpm double, "
    "engine_load double, recorded_at timestamp, epoch_s bigint, ingest_date date"
)
LOADED_COLUMNS = [field.split()[0] for field in LOADED_SCHEMA.split(", ")]


def loaded_readings(spark: SparkSession, root: str) -> DataFrame | None:
    """The readings that all finished loads have added to the history; None before the first load."""
    snapshots = ready_snapshots(spark, root)
    if not snapshots:
        return None
    loads = [r.load for r in spark.read.parquet(*[f"{snapshot}/load" for snapshot in snapshots]).collect()]
    table = f"{root.rstrip('/')}/readings"
    return spark.read.schema(LOADED_SCHEMA).option("basePath", table).parquet(*[f"{table}/{load}" for load in loads]).select(*LOADED_COLUMNS)


def _grown_dates(archive: DataFrame, seen: DataFrame | None) -> tuple[DataFrame, list]:
    """Envelopes per arrival date, and the dates that have more than at the last load: a short list, one entry a day."""
    counts = archive.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("envelopes"))
    before = {} if seen is None else {r.ingest_date: r.envelopes for r in seen.collect()}
    found = counts.collect()
    spark = archive.sparkSession
    stored = spark.createDataFrame([tuple(r) for r in found], "ingest_date date, envelopes bigint")
    return stored, [r.ingest_date for r in found if r.envelopes > before.get(r.ingest_date, 0)]


def load_archive(spark: SparkSession, history: DataFrame, archive: DataFrame, root: str,
                 limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add the archive's accepted readings to the history and return the serving table over both.

    ``archive`` holds raw envelopes with their ``ingest_date``; those of equal seq are one
    delivery repeated and arrive on one date. ``history`` is the sensor export, which
    the first load takes in; later loads merge into the stored table. A load without
    news stores nothing.
    """
    last = latest_snapshot(spark, root)
    counts, dates = _grown_dates(archive, None if last is None else spark.read.parquet(f"{last}/seen"))
    if last is None or dates:
        fresh = archive.where(F.col("ingest_date").isin(dates)).select(*ENVELOPE_COLUMNS)
        readings = I.ingest_readings(fresh).dropDuplicates(["seq"]).select(
            "*", F.col("event_time").alias("recorded_at"), utc_date(F.timestamp_seconds("ingest_s")).alias("ingest_date")
        )
        known = loaded_readings(spark, root)
        if known is not None:  # only the folders of the same dates are read
            readings = readings.join(known.where(F.col("ingest_date").isin(dates)).select("seq"), "seq", "left_anti")
        load = f"load={uuid.uuid4().hex}"
        readings.select(*LOADED_COLUMNS).write.partitionBy("ingest_date").parquet(f"{root.rstrip('/')}/readings/{load}")
        state = H.vehicle_state(spark.read.schema(LOADED_SCHEMA).parquet(f"{root.rstrip('/')}/readings/{load}"), limits)
        if last is None:
            state = state.unionByName(H.vehicle_state(history, limits))
        merge_vehicles(spark, state, root, {"seen": counts.coalesce(1), "load": spark.createDataFrame([(load,)], "load string")})
    return H.counted_profile_from_state(vehicle_states(spark, root))
