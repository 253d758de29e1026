"""Per-minute fleet buckets, their top readings, and rolling five-minute windows.

A bucket is the half-open, epoch-aligned minute ``floor(epoch_s / 60)``. Its
state is additive (counts, exact decimal sums, a set of moving vehicles), so
partial states from map-side aggregation, micro-batches or repairs merge into
the same answer, and five-minute windows are rolled up from buckets without
touching readings again. Window means divide summed totals by summed counts;
bucket means are never averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import scoring as S
from fleetscope.functions.cleaning import bucket_of
from fleetscope.functions.exact_mean import SUM_TYPE, exact_sum, mean_half_up, merge_sum
from fleetscope.settings import DEFAULT_LIMITS, DEFAULT_WINDOWS, Limits, Windows

METRIC_COLUMNS = (
    "bucket_id",
    "bucket_key",
    "reading_count",
    "speed_sum",
    "rpm_sum",
    "load_sum",
    "health_sum",
    "high_rpm_count",
    "high_load_count",
    "active_vehicle_ids",
)
TOP_COLUMNS = ("bucket_id", "rank", "seq", "vehicle_id", "speed", "rpm", "engine_load")
# Top rows kept per micro-batch carry the event time too, for the tie rule.
CANDIDATE_COLUMNS = TOP_COLUMNS + ("epoch_s",)
TOP_VEHICLE_ENTRY = "struct<vehicle_id:string,speed:double,rpm:double,engine_load:double>"
TOP_ENTRY = "struct<seq:bigint,vehicle_id:string,speed:double,rpm:double,engine_load:double>"


def bucket_key(bucket_id: Column | str) -> Column:
    c = F.col(bucket_id) if isinstance(bucket_id, str) else bucket_id
    return F.concat(F.lit("Bucket#"), c.cast("string"))


def bucket_start(bucket_id: Column | str, windows: Windows = DEFAULT_WINDOWS) -> Column:
    c = F.col(bucket_id) if isinstance(bucket_id, str) else bucket_id
    return F.timestamp_seconds(c * F.lit(windows.bucket_seconds))


def assign_buckets(readings: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Each reading with its bucket number, key and start time."""
    with_id = readings.withColumn("bucket_id", bucket_of("epoch_s", windows.bucket_seconds))
    return with_id.select(
        "seq",
        "vehicle_id",
        "epoch_s",
        "bucket_id",
        bucket_key("bucket_id").alias("bucket_key"),
        bucket_start("bucket_id", windows).alias("bucket_start"),
    )


def total_aggs(limits: Limits = DEFAULT_LIMITS) -> list[Column]:
    """The additive totals of some readings."""
    return [
        F.count(F.lit(1)).alias("reading_count"),
        exact_sum("speed").alias("speed_total"),
        exact_sum("rpm").alias("rpm_total"),
        exact_sum("engine_load").alias("load_total"),
        F.sum(S.health_score(limits)).cast("bigint").alias("health_sum"),
        F.count_if(S.is_high_rpm(limits)).alias("high_rpm_count"),
        F.count_if(S.is_high_load(limits)).alias("high_load_count"),
    ]


def merged_totals(column: Callable[[str], Column] = F.col) -> list[Column]:
    """Aggregates that combine such totals."""
    return [
        F.sum(column("reading_count")).cast("bigint").alias("reading_count"),
        *[merge_sum(column(c)).alias(c) for c in ("speed_total", "rpm_total", "load_total")],
        *[F.sum(column(c)).cast("bigint").alias(c) for c in ("health_sum", "high_rpm_count", "high_load_count")],
    ]


def bucket_state_aggs(limits: Limits = DEFAULT_LIMITS) -> list[Column]:
    """Aggregates of one bucket's readings: the additive bucket state."""
    moving = F.collect_set(F.when(S.is_active(), F.col("vehicle_id")))
    return [*total_aggs(limits), moving.alias("active_vehicle_ids")]


def bucket_state(readings: DataFrame, limits: Limits = DEFAULT_LIMITS,
                 windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Additive state per bucket with at least one reading.

    Readings need ``epoch_s``; those without one belong to no bucket.
    """
    timed = readings.where(F.col("epoch_s").isNotNull())
    return (
        timed.groupBy(bucket_of("epoch_s", windows.bucket_seconds).alias("bucket_id"))
        .agg(*bucket_state_aggs(limits))
        .withColumn("active_vehicle_ids", F.array_sort("active_vehicle_ids"))
    )


def vehicle_part(parts: int) -> Column:
    """The part of a bucket's state that a reading counts in, by its vehicle."""
    return F.pmod(F.xxhash64("vehicle_id"), F.lit(parts)).cast("int")


def merge_bucket_states(states: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Combine partial bucket states (from parts, batches or repairs) into one row per bucket."""
    return states.groupBy("bucket_id").agg(
        *merged_totals(),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("active_vehicle_ids")))).alias("active_vehicle_ids"),
        *more,
    )


def metrics_from_state(state: DataFrame) -> DataFrame:
    """The published bucket row: sums as doubles (0 when no value), set sorted."""
    zero = F.lit(0).cast(SUM_TYPE)
    return state.select(
        "bucket_id",
        bucket_key("bucket_id").alias("bucket_key"),
        F.col("reading_count").cast("bigint").alias("reading_count"),
        F.coalesce("speed_total", zero).cast("double").alias("speed_sum"),
        F.coalesce("rpm_total", zero).cast("double").alias("rpm_sum"),
        F.coalesce("load_total", zero).cast("double").alias("load_sum"),
        F.col("health_sum").cast("bigint").alias("health_sum"),
        F.col("high_rpm_count").cast("bigint").alias("high_rpm_count"),
        F.col("high_load_count").cast("bigint").alias("high_load_count"),
        F.array_sort("active_vehicle_ids").alias("active_vehicle_ids"),
    )


def bucket_metrics(readings: DataFrame, limits: Limits = DEFAULT_LIMITS,
                   windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Fleet-wide count, sums, health sum, high counts and moving set per bucket."""
    return metrics_from_state(bucket_state(readings, limits, windows))


def health_trend(buckets: DataFrame, trend_seconds: int = 3600,
                 windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Roll per-bucket rows (state or published metrics) up to coarser periods.

    Per period of ``trend_seconds`` (an hour by default, a whole number of
    buckets): buckets with readings, readings, the exact mean health score,
    the lowest bucket mean health, and the high-rpm and high-load counts. The
    input has one row per bucket, so this is a small second aggregation.
    """
    if trend_seconds % windows.bucket_seconds:
        raise ValueError("trend_seconds must be a whole number of buckets")
    per_period = trend_seconds // windows.bucket_seconds
    period = F.floor(F.col("bucket_id") / F.lit(per_period)).cast("bigint")
    rows = buckets.select(
        period.alias("period"),
        "reading_count",
        "health_sum",
        "high_rpm_count",
        "high_load_count",
        mean_half_up("health_sum", "reading_count").alias("bucket_health"),
    )
    rolled = rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("bucket_count"),
        F.sum("reading_count").cast("bigint").alias("reading_count"),
        F.sum("health_sum").cast("bigint").alias("health_sum"),
        F.min("bucket_health").alias("min_bucket_health"),
        F.sum("high_rpm_count").cast("bigint").alias("high_rpm_count"),
        F.sum("high_load_count").cast("bigint").alias("high_load_count"),
    )
    return rolled.select(
        F.timestamp_seconds(F.col("period") * F.lit(trend_seconds)).alias("period_start"),
        "bucket_count",
        "reading_count",
        mean_half_up("health_sum", "reading_count").alias("avg_health_score"),
        "min_bucket_health",
        "high_rpm_count",
        "high_load_count",
    )


def bucket_active_vehicles(readings: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The sorted set of vehicles that moved in each bucket; empty when nobody did."""
    timed = readings.where(F.col("epoch_s").isNotNull())
    return timed.groupBy(bucket_of("epoch_s", windows.bucket_seconds).alias("bucket_id")).agg(
        F.array_sort(F.collect_set(F.when(S.is_active(), F.col("vehicle_id")))).alias("active_vehicle_ids")
    )


def top_order() -> list[Column]:
    """Fastest first; ties go to the earlier delivery, then earlier time, then id."""
    return [
        F.col("speed").desc_nulls_last(),
        F.col("seq").asc_nulls_last(),
        F.col("epoch_s").asc_nulls_last(),
        F.col("vehicle_id").asc_nulls_last(),
    ]


def bucket_top_speeds(readings: DataFrame, windows: Windows = DEFAULT_WINDOWS,
                      columns: tuple[str, ...] = TOP_COLUMNS) -> DataFrame:
    """Each bucket's ``top_n`` fastest readings (not vehicles), ranked 1..n.

    Filtering on ``row_number`` lets Spark keep only n rows per bucket in each
    task before the shuffle, so a crowded minute ships n rows per task.
    """
    with_bucket = readings.where(F.col("epoch_s").isNotNull()).withColumn(
        "bucket_id", bucket_of("epoch_s", windows.bucket_seconds)
    )
    ranked = with_bucket.withColumn(
        "rank", F.row_number().over(Window.partitionBy("bucket_id").orderBy(*top_order())).cast("int")
    )
    return ranked.where(F.col("rank") <= windows.top_n).select(*columns)


def nest_top_speeds(top: DataFrame) -> DataFrame:
    """Ranked top rows folded into one ordered array per bucket."""
    entry = F.struct(
        F.col("rank"), F.col("seq"), F.col("vehicle_id"), F.col("speed"), F.col("rpm"), F.col("engine_load")
    )
    return top.groupBy("bucket_id").agg(
        F.transform(
            F.array_sort(F.collect_list(entry)),
            lambda e: F.struct(
                e["seq"].alias("seq"),
                e["vehicle_id"].alias("vehicle_id"),
                e["speed"].alias("speed"),
                e["rpm"].alias("rpm"),
                e["engine_load"].alias("engine_load"),
            ),
        ).alias("top_speeds")
    )


def _windows_of(state: DataFrame, windows: Windows, wanted: DataFrame | None = None) -> DataFrame:
    """Each bucket state repeated under the ``rolling_buckets`` windows that contain it.

    With ``wanted`` (a ``window_end_bucket`` column, repeats allowed) only those windows are built.
    """
    if wanted is not None:
        ends = wanted.select("window_end_bucket").distinct()
        first = F.col("window_end_bucket") - F.lit(windows.rolling_buckets - 1)
        return ends.withColumn("bucket_id", F.explode(F.sequence(first, "window_end_bucket"))).join(state, "bucket_id")
    span = f"{windows.rolling_buckets * windows.bucket_seconds} seconds"
    step = f"{windows.bucket_seconds} seconds"
    framed = state.withColumn("window", F.window(bucket_start("bucket_id", windows), span, step))
    last_bucket = (F.unix_seconds(F.col("window.end")) / F.lit(windows.bucket_seconds)).cast("bigint") - 1
    return framed.withColumn("window_end_bucket", last_bucket).drop("window")


def fastest_distinct_vehicles(entries: Column, k: int) -> Column:
    """From an array of top-speed entries: each vehicle's fastest (ties: smaller seq), best ``k``.

    Works on a bounded array (five buckets of five entries), never on a group's rows.
    """
    keyed = F.transform(entries, lambda e: F.struct((-e["speed"]).alias("k1"), e["seq"].alias("k2"), e.alias("e")))
    ordered = F.transform(F.array_sort(keyed), lambda x: x["e"])
    first_per_vehicle = F.filter(
        ordered,
        lambda e, i: ~F.exists(F.slice(ordered, 1, i), lambda prior: prior["vehicle_id"] == e["vehicle_id"]),
    )
    return F.transform(
        F.slice(first_per_vehicle, 1, k),
        lambda e: F.struct(
            e["vehicle_id"].alias("vehicle_id"),
            e["speed"].alias("speed"),
            e["rpm"].alias("rpm"),
            e["engine_load"].alias("engine_load"),
        ),
    )


def _exploded_windows(state: DataFrame, windows: Windows, wanted: DataFrame | None = None) -> DataFrame:
    """Bucket states placed in their windows, one row per moving vehicle (one row if none).

    Each bucket's totals ride on its first row only (``carrier``), so one
    aggregation can add totals and count distinct vehicles in a single pass.
    """
    framed = _windows_of(state, windows, wanted)
    return framed.select(
        "*", F.posexplode_outer("active_vehicle_ids").alias("position", "vehicle_id")
    ).withColumn("carrier", F.coalesce(F.col("position") == 0, F.lit(True)))


def window_state(readings: DataFrame, limits: Limits = DEFAULT_LIMITS, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Bucket totals for rolling windows, with counts in place of vehicle lists.

    A vehicle counts once in a window, in the last of the window's minutes in which it moved. So
    ``newest_in`` holds, for the window that ends k minutes later, how many vehicles
    moved in this bucket and not again before that end. The counts come from one row
    per vehicle and minute, whatever the size of the fleet.
    """
    timed = readings.where(F.col("epoch_s").isNotNull()).withColumn("bucket_id", bucket_of("epoch_s", windows.bucket_seconds))
    minutes = timed.groupBy("bucket_id", "vehicle_id").agg(
        *total_aggs(limits), F.max(S.is_active() & F.col("vehicle_id").isNotNull()).alias("moved")
    )
    later = Window.partitionBy("vehicle_id").orderBy(F.desc("bucket_id")).rowsBetween(Window.unboundedPreceding, -1)
    again = F.last(F.when(F.col("moved"), F.col("bucket_id")), ignorenulls=True).over(later)
    quiet = F.coalesce(again - F.col("bucket_id"), F.lit(windows.rolling_buckets))
    newest = [F.count_if(F.col("moved") & (F.col("quiet") > k)) for k in range(windows.rolling_buckets)]
    return minutes.withColumn("quiet", quiet).groupBy("bucket_id").agg(*merged_totals(), F.array(*newest).alias("newest_in"))


def _window_figures(totals: DataFrame, windows: Windows, more: Sequence[str] = ()) -> DataFrame:
    """The published columns of windows from their summed totals."""
    first = windows.rolling_buckets - 1
    return totals.select(
        "window_end_bucket",
        bucket_start(F.col("window_end_bucket") - F.lit(first), windows).alias("window_start"),
        bucket_start(F.col("window_end_bucket") + F.lit(1), windows).alias("window_end"),
        "reading_count",
        mean_half_up("speed_total", "reading_count").alias("avg_speed"),
        mean_half_up("rpm_total", "reading_count").alias("avg_rpm"),
        mean_half_up("load_total", "reading_count").alias("avg_engine_load"),
        mean_half_up("health_sum", "reading_count").alias("fleet_health"),
        "high_rpm_count",
        "high_load_count",
        "active_vehicles",
        *more,
    )


def rolling_metrics(readings: DataFrame, limits: Limits = DEFAULT_LIMITS, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Five-minute windows sliding by one bucket, computed from readings.

    The window ending at bucket b covers b-4..b; there is one row per b whose
    window holds a reading.
    """
    framed = _windows_of(window_state(readings, limits, windows), windows)
    newest = F.get("newest_in", (F.col("window_end_bucket") - F.col("bucket_id")).cast("int"))
    totals = framed.groupBy("window_end_bucket").agg(*merged_totals(), F.sum(newest).cast("bigint").alias("active_vehicles"))
    return _window_figures(totals, windows)


def stored_rolling_metrics(table: DataFrame, windows: Windows = DEFAULT_WINDOWS, wanted: DataFrame | None = None) -> DataFrame:
    """Windows as in :func:`rolling_metrics`, rolled up from the stored bucket table, with their fastest vehicles.

    Moving vehicles are counted once per window by a distinct count over
    (window, vehicle) pairs, in the same aggregation as the totals. Each window
    gets its five fastest distinct vehicles from at most five stored entries per
    bucket. ``wanted`` limits the work to the windows named in its
    ``window_end_bucket`` column.
    """
    rows = _exploded_windows(table, windows, wanted)

    def carried(column: str) -> Column:
        return F.when(F.col("carrier"), F.col(column))

    top = fastest_distinct_vehicles(F.flatten(F.collect_list(carried("top_speeds"))), windows.top_n)
    totals = rows.groupBy("window_end_bucket").agg(
        *merged_totals(carried),
        F.count_distinct("vehicle_id").cast("bigint").alias("active_vehicles"),
        top.alias("top_vehicles"),
    )
    return _window_figures(totals, windows, ["top_vehicles"])


def window_active_vehicles(readings: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Distinct moving vehicles per five-minute window; 0 when nobody moved."""
    return rolling_metrics(readings, windows=windows).select("window_end_bucket", "active_vehicles")


def bucket_active_sketches(readings: DataFrame, windows: Windows = DEFAULT_WINDOWS, lg_config_k: int = 14) -> DataFrame:
    """Per bucket, a HyperLogLog sketch of the moving vehicles: small, mergeable state."""
    timed = readings.where(F.col("epoch_s").isNotNull())
    return timed.groupBy(bucket_of("epoch_s", windows.bucket_seconds).alias("bucket_id")).agg(
        F.hll_sketch_agg(F.when(S.is_active(), F.col("vehicle_id")), lg_config_k).alias("active_sketch")
    )


def approx_bucket_active_vehicles(readings: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Estimated moving vehicles per bucket from its sketch."""
    sketches = bucket_active_sketches(readings, windows)
    return sketches.select(
        "bucket_id", F.hll_sketch_estimate("active_sketch").cast("bigint").alias("approx_active_vehicles")
    )


def approx_window_active_vehicles(readings: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Estimated moving vehicles per five-minute window: the union of its bucket sketches."""
    framed = _windows_of(bucket_active_sketches(readings, windows), windows)
    return framed.groupBy("window_end_bucket").agg(
        F.hll_sketch_estimate(F.hll_union_agg("active_sketch")).cast("bigint").alias("approx_active_vehicles")
    )
