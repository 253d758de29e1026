"""Dashboard answers over the stored tables: live summary, top vehicles, alerts and lookups.

The live tables are small per window (at most five buckets, five top rows
each), so each answer is a range filter on a bucket or time column followed
by a small aggregate. Historical means enter as one-row scalar subqueries,
computed once and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import bucket_of, epoch_seconds
from fleetscope.functions.exact_mean import mean_half_up, merge_sum
from fleetscope.operators import buckets as B
from fleetscope.operators import leaderboards as L
from fleetscope.settings import DEFAULT_WINDOWS, Windows

TOP_VEHICLE_ENTRY = B.TOP_VEHICLE_ENTRY
LIVE_SUMMARY_COLUMNS = (
    "avg_speed",
    "avg_rpm",
    "avg_engine_load",
    "fleet_health",
    "active_vehicles",
    "high_rpm_count",
    "high_load_count",
    "top_vehicles",
)


def current_bucket(as_of: int, windows: Windows = DEFAULT_WINDOWS) -> int:
    return as_of // windows.bucket_seconds


def window_buckets(table: DataFrame, as_of: int, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The stored buckets of the window ending at the bucket of ``as_of``."""
    last = current_bucket(as_of, windows)
    return table.where(F.col("bucket_id").between(last - windows.rolling_buckets + 1, last))


def live_summary(bucket_table: DataFrame, as_of: int, windows: Windows = DEFAULT_WINDOWS,
                 zero_when_empty: bool = True) -> DataFrame:
    """One row: the current window's means, counts, moving vehicles and five fastest vehicles.

    ``bucket_table`` is the stored bucket table with its exact totals. With
    ``zero_when_empty`` a window without readings reports 0 and an empty
    list; otherwise the means are null.
    """
    rows = window_buckets(bucket_table, as_of, windows)
    count = F.sum("reading_count")

    def mean(total: str) -> Column:
        value = mean_half_up(merge_sum(total), count)
        return F.coalesce(value, F.lit(0.0)) if zero_when_empty else value

    empty_top = F.array().cast(f"array<{TOP_VEHICLE_ENTRY}>")
    all_entries = F.flatten(F.collect_list("top_speeds"))
    # Moving vehicles are counted by a distributed distinct over the exploded
    # sets, so no task ever holds the union of five minutes of fleet ids.
    moving = (
        rows.select(F.explode("active_vehicle_ids").alias("vehicle_id"))
        .agg(F.count_distinct("vehicle_id").cast("bigint").alias("n"))
        .scalar()
    )
    return rows.agg(
        mean("speed_total").alias("avg_speed"),
        mean("rpm_total").alias("avg_rpm"),
        mean("load_total").alias("avg_engine_load"),
        (F.coalesce(mean_half_up(F.sum("health_sum"), count), F.lit(0.0)) if zero_when_empty
         else mean_half_up(F.sum("health_sum"), count)).alias("fleet_health"),
        moving.alias("active_vehicles"),
        F.coalesce(F.sum("high_rpm_count"), F.lit(0)).cast("bigint").alias("high_rpm_count"),
        F.coalesce(F.sum("high_load_count"), F.lit(0)).cast("bigint").alias("high_load_count"),
        F.coalesce(B.fastest_distinct_vehicles(all_entries, windows.top_n), empty_top).alias("top_vehicles"),
    )


def ranked_top(table: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered; a global top-k over at most k rows per task."""
    top = table.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def live_top_vehicles(telemetry: DataFrame, as_of: int, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The five fastest distinct vehicles of the current window, from the telemetry table.

    The window is a range on ``epoch_s`` that reaches the Parquet scan.
    """
    last = current_bucket(as_of, windows)
    first_s = (last - windows.rolling_buckets + 1) * windows.bucket_seconds
    end_s = (last + 1) * windows.bucket_seconds
    rows = telemetry.where((F.col("epoch_s") >= F.lit(first_s)) & (F.col("epoch_s") < F.lit(end_s)))
    best = rows.groupBy("vehicle_id").agg(
        F.max_by(
            F.struct("seq", "epoch_s", "speed", "rpm", "engine_load"),
            F.struct(F.col("speed"), (-F.col("seq")).alias("neg_seq")),
        ).alias("r")
    ).select("vehicle_id", "r.*")
    order = [F.col("speed").desc_nulls_last(), F.col("seq").asc()]
    return ranked_top(best, order, windows.top_n).select(
        "rank", "vehicle_id", "seq", "epoch_s", "speed", "rpm", "engine_load"
    )


def recent_alerts(alerts: DataFrame, k: int = DEFAULT_WINDOWS.recent_alerts) -> DataFrame:
    """The ``k`` newest alerts by event time (then seq), ranked."""
    order = [F.col("epoch_s").desc(), F.col("seq").desc(), F.col("vehicle_id").asc(), F.col("alert").asc()]
    return ranked_top(alerts, order, k).select("rank", "vehicle_id", "epoch_s", "seq", "alert")


def _exact_delta(live: Column, historical: Column) -> Column:
    """Difference of two values rounded to 2 places, without floating-point noise."""
    return (live.cast("decimal(20,2)") - historical.cast("decimal(20,2)")).cast("double")


def _fleet_means(fleet: DataFrame) -> Column:
    """The fleet summary's three means as one scalar subquery, computed once."""
    return fleet.select(F.struct("avg_speed", "avg_rpm", "avg_engine_load").alias("means")).scalar()


def direction(delta: Column) -> Column:
    return F.when(delta > 0, F.lit("up")).when(delta < 0, F.lit("down")).when(delta == 0, F.lit("flat"))


def live_vs_historical(live: DataFrame, fleet: DataFrame) -> DataFrame:
    """One row per metric: the live window's mean beside the historical fleet mean.

    ``live`` is a one-row live summary with null means when its window is
    empty; ``fleet`` is the one-row fleet summary, used as scalar subqueries.
    """
    metrics = [("speed", "avg_speed"), ("rpm", "avg_rpm"), ("engine_load", "avg_engine_load")]
    live = live.withColumn("historical", _fleet_means(fleet))
    historical = F.col("historical")
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(column).alias("live_avg"),
                historical[column].alias("historical_avg"),
            )
            for name, column in metrics
        ]
    )
    rows = live.select(F.inline(entries))
    delta = _exact_delta(F.col("live_avg"), F.col("historical_avg"))
    return rows.select("metric", "live_avg", "historical_avg", delta.alias("delta")).withColumn(
        "direction", direction(F.col("delta"))
    )


def rolling_vs_historical(rolling: DataFrame, fleet: DataFrame) -> DataFrame:
    """Each rolling window's means minus the historical fleet means."""
    # The subquery is bound to one column, so it runs once; its fields are read from that column.
    with_means = rolling.withColumn("historical", _fleet_means(fleet))
    historical = F.col("historical")
    return with_means.select(
        "window_end_bucket",
        _exact_delta(F.col("avg_speed"), historical["avg_speed"]).alias("speed_delta"),
        _exact_delta(F.col("avg_rpm"), historical["avg_rpm"]).alias("rpm_delta"),
        _exact_delta(F.col("avg_engine_load"), historical["avg_engine_load"]).alias("load_delta"),
    )


def requested_route(path: Column) -> Column:
    """The path before any query string."""
    return F.split(path, r"\?", 2)[0]


def live_page_answers(requests: DataFrame, bucket_table: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Each live-page request with the summary of the window that ends at its own minute.

    All eight fields are always there: 0 and an empty list for a window without
    readings. Only windows that were asked for are computed, once each.
    """
    minute = bucket_of(epoch_seconds("requested_at"), windows.bucket_seconds)
    asked = requests.where(requested_route(F.col("path")) == "/api/live").select(
        "request_id", minute.alias("window_end_bucket")
    )
    found = B.stored_rolling_metrics(bucket_table, windows, asked)
    numbers = [F.coalesce(c, F.lit(0).cast(found.schema[c].dataType)).alias(c) for c in LIVE_SUMMARY_COLUMNS[:-1]]
    top = F.coalesce("top_vehicles", F.array().cast(f"array<{TOP_VEHICLE_ENTRY}>")).alias("top_vehicles")
    return asked.join(found, "window_end_bucket", "left").select("request_id", *numbers, top)


def batch_page_answers(requests: DataFrame, serving: DataFrame, list_path: str, k: int = 5) -> DataFrame:
    """Each history-page request with the stored serving list's path and size, and the fastest vehicles.

    The list itself can hold the whole fleet, so answers refer to ``list_path``,
    where ``serving`` is stored, and never carry a copy of it.
    """
    entry = F.struct("rank", F.struct(*serving.columns).alias("row"))
    top = L.top_k(serving, "avg_speed", k).agg(F.array_sort(F.collect_list(entry)).alias("top"))
    return requests.where(requested_route(F.col("path")) == "/api/batch").select(
        "request_id",
        F.lit(list_path).alias("vehicle_list"),
        serving.agg(F.count(F.lit(1))).scalar().alias("vehicle_count"),
        top.select(F.transform("top", lambda e: e["row"])).scalar().alias("top_vehicles"),
    )


VEHICLE_PATH = r"^/api/vehicle/([^/]+)$"


def requested_vehicle(path: Column) -> Column:
    """The id of a vehicle-page path (before any query string), percent-decoded; else null."""
    route = requested_route(path)
    raw = F.regexp_extract(route, VEHICLE_PATH, 1)
    # A literal '+' stays a '+': only percent escapes are decoded.
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return F.when(route.rlike(VEHICLE_PATH), F.coalesce(decoded, raw))


def vehicle_lookup(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Each vehicle-page request with that vehicle's stats, or ``found`` false."""
    asked = requests.select("request_id", requested_vehicle(F.col("path")).alias("vehicle_id")).where(
        F.col("vehicle_id").isNotNull()
    )
    matched = asked.join(stats.withColumn("found", F.lit(True)), "vehicle_id", "left")
    return matched.select(
        "request_id",
        "vehicle_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "avg_speed",
        "max_speed",
        "avg_rpm",
        "max_rpm",
    )
