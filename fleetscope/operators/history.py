"""Fleet figures and per-vehicle profiles over the historical readings.

The per-vehicle work is one aggregation into a mergeable state (counts,
exact decimal sums, extremes), from which the serving table, the vehicle page
stats and the fleet summary are all derived. Partial aggregation runs before
the shuffle, so a hot vehicle costs one partial row per input partition, not
a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import utc_date
from fleetscope.functions.exact_mean import SUM_TYPE, exact_sum, mean_half_up, merge_sum
from fleetscope.functions.scoring import is_overspeed
from fleetscope.settings import DEFAULT_LIMITS, Limits

PROFILE_COLUMNS = ("vehicle_id", "avg_speed", "max_rpm", "avg_engine_load", "overspeed_events")
STATS_COLUMNS = ("vehicle_id", "avg_speed", "max_speed", "avg_rpm", "max_rpm")
SUMMARY_COLUMNS = (
    "total_records",
    "total_vehicles",
    "avg_speed",
    "avg_rpm",
    "avg_engine_load",
    "max_speed",
    "min_speed",
    "max_rpm",
)

# The columns of mergeable per-vehicle state.
STATE_SCHEMA = (
    f"vehicle_id string, reading_count bigint, speed_sum {SUM_TYPE}, speed_count bigint, max_speed double, "
    f"min_speed double, rpm_sum {SUM_TYPE}, rpm_count bigint, max_rpm double, load_sum {SUM_TYPE}, "
    "load_count bigint, overspeed_events bigint"
)


def record_count(readings: DataFrame) -> DataFrame:
    """One row: every reading, repeats and dirty rows included."""
    return readings.agg(F.count(F.lit(1)).alias("total_records"))


def distinct_vehicles(readings: DataFrame) -> DataFrame:
    """Distinct id values as exact text, a null id counting as one more value."""
    has_null = F.max(F.when(F.col("vehicle_id").isNull(), 1).otherwise(0))
    return readings.agg(
        (F.count_distinct("vehicle_id") + F.coalesce(has_null, F.lit(0))).cast("bigint").alias("total_vehicles")
    )


def vehicle_count(readings: DataFrame) -> DataFrame:
    """Distinct non-null ids as exact text."""
    return readings.agg(F.count_distinct("vehicle_id").cast("bigint").alias("total_vehicles"))


def approx_vehicle_count(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct non-null ids estimated with a mergeable HyperLogLog sketch.

    With 2^14 registers the relative error is about 0.8 %; small counts are
    held as exact coupon lists, so they come out exact.
    """
    sketch = F.hll_sketch_agg(F.col("vehicle_id"), lg_config_k)
    return readings.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("approx_vehicles"))


def _summary_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("vehicle_id").cast("bigint").alias("total_vehicles"),
        mean_half_up(exact_sum("speed"), F.count("speed")).alias("avg_speed"),
        mean_half_up(exact_sum("rpm"), F.count("rpm")).alias("avg_rpm"),
        mean_half_up(exact_sum("engine_load"), F.count("engine_load")).alias("avg_engine_load"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
        F.max("rpm").alias("max_rpm"),
    ]


def fleet_summary(readings: DataFrame) -> DataFrame:
    """One row over all readings; each reading weighs the same in the means."""
    return readings.agg(*_summary_aggs())


def daily_fleet_summary(readings: DataFrame) -> DataFrame:
    """The fleet summary for each UTC date of ``recorded_at`` that has rows."""
    return (
        readings.where(F.col("recorded_at").isNotNull())
        .groupBy(utc_date("recorded_at").alias("day"))
        .agg(*_summary_aggs())
    )


def vehicle_state(readings: DataFrame, limits: Limits = DEFAULT_LIMITS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable per-vehicle state: counts, exact sums and extremes.

    A null id forms a group of its own; callers that want vehicles only drop
    it. Extra grouping ``keys`` (a day, say) give partial states to merge later.
    """
    return readings.groupBy(*keys, "vehicle_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        exact_sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_count"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
        exact_sum("rpm").alias("rpm_sum"),
        F.count("rpm").alias("rpm_count"),
        F.max("rpm").alias("max_rpm"),
        exact_sum("engine_load").alias("load_sum"),
        F.count("engine_load").alias("load_count"),
        F.count_if(is_overspeed(limits)).alias("overspeed_events"),
    )


def merge_vehicle_states(states: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Combine partial per-vehicle states (from several days or runs) into one."""
    return states.groupBy(*keys, "vehicle_id").agg(
        F.sum("reading_count").cast("bigint").alias("reading_count"),
        merge_sum("speed_sum").alias("speed_sum"),
        F.sum("speed_count").cast("bigint").alias("speed_count"),
        F.max("max_speed").alias("max_speed"),
        F.min("min_speed").alias("min_speed"),
        merge_sum("rpm_sum").alias("rpm_sum"),
        F.sum("rpm_count").cast("bigint").alias("rpm_count"),
        F.max("max_rpm").alias("max_rpm"),
        merge_sum("load_sum").alias("load_sum"),
        F.sum("load_count").cast("bigint").alias("load_count"),
        F.sum("overspeed_events").cast("bigint").alias("overspeed_events"),
    )


def profile_from_state(state: DataFrame) -> DataFrame:
    """Serving rows from per-vehicle state; the null-id group is left out."""
    return state.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        mean_half_up("speed_sum", "speed_count").alias("avg_speed"),
        "max_rpm",
        mean_half_up("load_sum", "load_count").alias("avg_engine_load"),
        F.col("overspeed_events").cast("bigint").alias("overspeed_events"),
    )


def counted_profile_from_state(state: DataFrame) -> DataFrame:
    """Serving rows with the number of readings behind each."""
    vehicles = state.where(F.col("vehicle_id").isNotNull())
    return vehicles.select(
        "vehicle_id",
        "reading_count",
        mean_half_up("speed_sum", "speed_count").alias("avg_speed"),
        "max_rpm",
        mean_half_up("load_sum", "load_count").alias("avg_engine_load"),
        "overspeed_events",
    )


def stats_from_state(state: DataFrame) -> DataFrame:
    """Vehicle-page stats from per-vehicle state; the null-id group is left out."""
    return state.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        mean_half_up("speed_sum", "speed_count").alias("avg_speed"),
        "max_speed",
        mean_half_up("rpm_sum", "rpm_count").alias("avg_rpm"),
        "max_rpm",
    )


def summary_from_state(state: DataFrame) -> DataFrame:
    """The fleet summary from per-vehicle state, null-id group included in the means.

    The state has one row per vehicle, so this is a small global aggregate.
    """
    return state.agg(
        F.sum("reading_count").cast("bigint").alias("total_records"),
        F.count("vehicle_id").cast("bigint").alias("total_vehicles"),
        mean_half_up(merge_sum("speed_sum"), F.sum("speed_count")).alias("avg_speed"),
        mean_half_up(merge_sum("rpm_sum"), F.sum("rpm_count")).alias("avg_rpm"),
        mean_half_up(merge_sum("load_sum"), F.sum("load_count")).alias("avg_engine_load"),
        F.max("max_speed").alias("max_speed"),
        F.min("min_speed").alias("min_speed"),
        F.max("max_rpm").alias("max_rpm"),
    )


def vehicle_profile(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The serving table: one aggregate per non-null vehicle, with no join."""
    return profile_from_state(vehicle_state(readings.where(F.col("vehicle_id").isNotNull()), limits))


def vehicle_daily_profile(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The serving figures per non-null vehicle and UTC date of ``recorded_at``.

    One aggregation keyed by (day, vehicle) with partial aggregation before
    the shuffle; readings without a time belong to no day and are left out.
    """
    dated = readings.where(F.col("vehicle_id").isNotNull() & F.col("recorded_at").isNotNull())
    state = vehicle_state(dated.withColumn("day", utc_date("recorded_at")), limits, keys=("day",))
    return state.select(
        "vehicle_id",
        "day",
        F.col("reading_count").cast("bigint").alias("reading_count"),
        mean_half_up("speed_sum", "speed_count").alias("avg_speed"),
        "max_rpm",
        mean_half_up("load_sum", "load_count").alias("avg_engine_load"),
        F.col("overspeed_events").cast("bigint").alias("overspeed_events"),
    )


def vehicle_stats(readings: DataFrame) -> DataFrame:
    """Mean and peak speed and rpm per non-null vehicle."""
    return stats_from_state(vehicle_state(readings.where(F.col("vehicle_id").isNotNull())))


def overspeed_readings(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Readings strictly above the speed limit; the filter reaches the Parquet scan."""
    return readings.where(F.col("speed") > F.lit(limits.speed))


def vehicle_overspeed_count(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per id (a null id is a group too), readings above the limit; others absent."""
    return (
        overspeed_readings(readings, limits)
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("overspeed_events"))
    )


def vehicle_avg_speed(readings: DataFrame) -> DataFrame:
    """Per non-null vehicle, the exact mean speed rounded half up to 2 places."""
    vehicles = readings.where(F.col("vehicle_id").isNotNull())
    return vehicles.groupBy("vehicle_id").agg(mean_half_up(exact_sum("speed"), F.count("speed")).alias("avg_speed"))


def vehicle_max_rpm(readings: DataFrame) -> DataFrame:
    """Per non-null vehicle, the highest rpm, unrounded."""
    return readings.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(F.max("rpm").alias("max_rpm"))


def vehicle_avg_load(readings: DataFrame) -> DataFrame:
    """Per non-null vehicle, the exact mean engine load rounded half up to 2 places."""
    vehicles = readings.where(F.col("vehicle_id").isNotNull())
    return vehicles.groupBy("vehicle_id").agg(
        mean_half_up(exact_sum("engine_load"), F.count("engine_load")).alias("avg_engine_load")
    )
