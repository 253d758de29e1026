"""Per-vehicle and per-trip reports over the historical readings.

Both are single aggregations with partial aggregation before the shuffle, so
a vehicle or trip holding a large share of the rows costs one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import scoring as S
from fleetscope.functions.cleaning import utc_date, utc_day_start_micros
from fleetscope.functions.exact_mean import exact_sum, mean_half_up
from fleetscope.settings import DEFAULT_LIMITS, Limits


def idling_report(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per non-null vehicle: stationary readings, idling readings and the idling share.

    A reading idles when the vehicle stands (speed 0) with the engine above
    the idle limit, the case the health score penalises. ``idle_pct`` is the
    exact share of stationary readings that idle, in percent, rounded half up
    to 2 places; null for a vehicle that never stood still.
    """
    stationary = F.coalesce(F.col("speed") == F.lit(0.0), F.lit(False))
    idling = stationary & F.coalesce(F.col("rpm") > F.lit(limits.idle_rpm), F.lit(False))
    per_vehicle = readings.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(stationary).alias("stationary_readings"),
        F.count_if(idling).alias("idle_readings"),
    )
    return per_vehicle.select(
        "vehicle_id",
        "reading_count",
        "stationary_readings",
        "idle_readings",
        mean_half_up(F.col("idle_readings") * F.lit(100), "stationary_readings").alias("idle_pct"),
    )


def trip_profile(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per vehicle and trip: readings, time span, exact mean and top speed, overspeed readings.

    ``duration_s`` is the span from first to last reading in whole seconds, rounded down.
    """
    trips = readings.where(F.col("vehicle_id").isNotNull() & F.col("trip").isNotNull())
    per_trip = trips.groupBy("vehicle_id", "trip").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("recorded_at").alias("start_time"),
        F.max("recorded_at").alias("end_time"),
        exact_sum("speed").alias("speed_total"),
        F.count("speed").alias("speed_count"),
        F.max("speed").alias("max_speed"),
        F.count_if(S.is_overspeed(limits)).alias("overspeed_events"),
    )
    return per_trip.select(
        "vehicle_id",
        "trip",
        "reading_count",
        "start_time",
        "end_time",
        F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000))
        .cast("bigint")
        .alias("duration_s"),
        mean_half_up("speed_total", "speed_count").alias("avg_speed"),
        "max_speed",
        "overspeed_events",
    )


def alert_episodes(readings: DataFrame, gap_s: int = 300, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per vehicle and alert type, runs of alerting readings less than ``gap_s`` seconds apart.

    Each episode has its first and last alerting reading, how many readings
    it holds, and the peak of the measure that broke the limit. Sessions are
    first built per vehicle, alert and UTC day with ``session_window``, so a
    hot vehicle's alerts spread over many tasks; only sessions that begin or
    end within ``gap_s`` of midnight can continue across days, and only those
    (at most two per vehicle, alert and day) are stitched with a running
    island number.
    """
    measure = (
        F.when(F.col("alert") == "SPEEDING", F.col("speed"))
        .when(F.col("alert") == "HIGH_RPM", F.col("rpm"))
        .otherwise(F.col("engine_load"))
    )
    alerts = (
        readings.where(F.col("vehicle_id").isNotNull() & F.col("recorded_at").isNotNull())
        .select("vehicle_id", "recorded_at", "speed", "rpm", "engine_load",
                F.explode(S.alert_names(limits)).alias("alert"))
        .select("vehicle_id", "alert", "recorded_at", measure.alias("value"),
                utc_date("recorded_at").alias("day"))
    )
    gap = f"{gap_s} seconds"
    daily = alerts.groupBy(
        "vehicle_id", "alert", "day", F.session_window("recorded_at", gap).alias("session")
    ).agg(
        F.min("recorded_at").alias("episode_start"),
        F.max("recorded_at").alias("episode_end"),
        F.count(F.lit(1)).alias("reading_count"),
        F.max("value").alias("peak_value"),
    ).drop("session")
    micros = F.lit(gap_s * 1_000_000)
    day_start = utc_day_start_micros("day")
    day_end = day_start + F.lit(86_400_000_000)
    touches_midnight = (F.unix_micros("episode_start") - day_start < micros) | (
        day_end - F.unix_micros("episode_end") < micros
    )
    columns = ["vehicle_id", "alert", "episode_start", "episode_end", "reading_count", "peak_value"]
    interior = daily.where(~touches_midnight).select(*columns)
    edges = daily.where(touches_midnight)
    order = Window.partitionBy("vehicle_id", "alert").orderBy("episode_start", "episode_end")
    previous_end = F.lag(F.unix_micros("episode_end")).over(order)
    starts_new = F.coalesce(F.unix_micros("episode_start") - previous_end >= micros, F.lit(True))
    islands = edges.withColumn("island", F.sum(starts_new.cast("int")).over(order))
    stitched = islands.groupBy("vehicle_id", "alert", "island").agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("reading_count").cast("bigint").alias("reading_count"),
        F.max("peak_value").alias("peak_value"),
    )
    return interior.unionByName(stitched.select(*columns))


def map_cell(degrees: str) -> Column:
    """floor(degrees * 100) on the value's shortest decimal form, so 50.07 lies in 5007.

    Values below 1e-30 in magnitude vanish as decimals; a negative one still lies in -1.
    """
    cell = F.floor(F.col(degrees).cast("decimal(38,34)") * F.lit(100)).cast("bigint")
    return F.when(F.col(degrees) < 0, F.least(cell, F.lit(-1).cast("bigint"))).otherwise(cell)


def speeding_hotspots(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Map cells of a hundredth of a degree where vehicles speed.

    Per cell with an overspeed reading: its readings, the overspeed ones, their
    exact share in percent and the distinct vehicles among them. Readings
    without speed or a valid position are left out.
    """
    placed = readings.where("speed IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    cells = placed.groupBy(map_cell("latitude").alias("lat_cell"), map_cell("longitude").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(S.is_overspeed(limits)).alias("overspeed_events"),
        F.count_distinct(F.when(S.is_overspeed(limits), F.col("vehicle_id"))).alias("vehicle_count"),
    )
    return cells.where("overspeed_events > 0").select(
        "lat_cell",
        "lon_cell",
        "reading_count",
        "overspeed_events",
        mean_half_up(F.col("overspeed_events") * F.lit(100), "reading_count").alias("overspeed_pct"),
        "vehicle_count",
    )
