"""Find ids that spell one vehicle differently, and rebuild the serving table with vehicles whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import canonical_id
from fleetscope.operators import history as H
from fleetscope.operators import ingest as I
from fleetscope.operators.serving import requested_vehicle
from fleetscope.session import new_work_dir
from fleetscope.sources.envelopes import envelopes_path, read_envelopes
from fleetscope.sources.history import history_path, read_history
from fleetscope.sources.requests import read_requests, requests_path
from fleetscope.sources.snapshots import latest_snapshot, mark_ready, new_snapshot

SOURCES = ("history", "stream", "request")


def id_mapping(history: DataFrame, stream: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per id that is not in canonical form, with its rows in each source.

    Each input has a ``vehicle_id``; nulls are left out. ``is_known`` tells whether the history has the
    canonical id itself. Rows are counted per id first, so the rest works on one row per id.
    """
    found = [rows.select("vehicle_id", F.lit(name).alias("source")) for name, rows in zip(SOURCES, (history, stream, requests))]
    ids = found[0].unionByName(found[1]).unionByName(found[2]).where("vehicle_id IS NOT NULL").groupBy("vehicle_id").agg(
        *[F.count_if(F.col("source") == name).alias(f"{name}_count") for name in SOURCES]
    ).withColumn("canonical_id", canonical_id("vehicle_id"))
    # Ids grouped by canonical form: the canonical id is in the same small group as its other spellings.
    spelled = F.struct(F.col("vehicle_id").alias("raw_id"), *[f"{name}_count" for name in SOURCES])
    known = F.max((F.col("vehicle_id") == F.col("canonical_id")) & (F.col("history_count") > 0))
    groups = ids.groupBy("canonical_id").agg(
        known.alias("is_known"), F.collect_list(F.when(F.col("vehicle_id") != F.col("canonical_id"), spelled)).alias("spellings")
    )
    return groups.select("canonical_id", "is_known", F.inline("spellings")).select(
        "raw_id", "canonical_id", *[f"{name}_count" for name in SOURCES], "is_known"
    )


def repair_vehicle_ids(spark: SparkSession, history: DataFrame, stream: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Store the id mapping and the serving table under canonical ids; return the mapping.

    ``requests`` is the dashboard's log, whose vehicle pages name vehicles too.
    """
    snapshot = new_snapshot(root)
    asked = requests.select(requested_vehicle(F.col("path")).alias("vehicle_id"))
    id_mapping(history, stream, asked).write.parquet(f"{snapshot}/mapping")
    H.vehicle_profile(history.withColumn("vehicle_id", canonical_id("vehicle_id"))).write.parquet(f"{snapshot}/serving")
    mark_ready(spark, snapshot)
    return spark.read.parquet(f"{snapshot}/mapping")


def whole_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The newest serving table under canonical ids."""
    snapshot = latest_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(root)
    return spark.read.parquet(f"{snapshot}/serving")


def vehicle_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the ids of a tables folder, from its history, stream and request log."""
    return repair_vehicle_ids(
        spark,
        read_history(spark, history_path(tables_dir)),
        I.ingest_readings(read_envelopes(spark, envelopes_path(tables_dir))),
        read_requests(spark, requests_path(tables_dir)),
        new_work_dir(spark, "vehicle-ids"),
    )
