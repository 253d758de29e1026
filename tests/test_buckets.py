"""Buckets, top readings, rolling windows and the live summary on hand-made readings."""

from fleetscope.operators import buckets as B
from fleetscope.operators import live_tables as LT
from fleetscope.operators import serving as SV

# seq, vehicle, epoch_s, speed, rpm, load in arrival order; seq 9 arrives late and ties at 80.
ROWS = [
    (1, "A", 1704067200, 130.0, 3000.0, 50.0),
    (2, "A", 1704067210, 125.0, 5100.0, 50.0),
    (3, "B", 1704067220, 80.0, 2000.0, 95.0),
    (4, "C", 1704067230, 0.0, 800.0, 10.0),
    (5, "D", 1704067240, 80.0, 2000.0, 40.0),
    (6, "E", 1704067250, 80.0, 2000.0, 40.0),
    (7, "B", 1704067260, 0.0, 600.0, 5.0),
    (8, "A", 1704067500, 50.0, 1500.0, 30.0),
    (9, "F", 1704067259, 80.0, 2100.0, 30.0),
]
SCHEMA = "seq bigint, vehicle_id string, epoch_s bigint, speed double, rpm double, engine_load double"


def readings(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.selectExpr("*", "timestamp_seconds(epoch_s) AS event_time", "epoch_s + 5 AS ingest_s",
                         "0.0D AS maf", "0.0D AS latitude", "0.0D AS longitude")


def test_bucket_metrics(spark):
    got = {r.bucket_id: r for r in B.bucket_metrics(readings(spark)).collect()}
    assert set(got) == {28401120, 28401121, 28401125}
    first = got[28401120]
    assert (first.reading_count, first.speed_sum, first.rpm_sum, first.load_sum, first.health_sum,
            first.high_rpm_count, first.high_load_count) == (7, 575.0, 17000.0, 315.0, 590, 1, 1)
    assert first.active_vehicle_ids == ["A", "B", "D", "E", "F"]
    assert first.bucket_key == "Bucket#28401120"
    assert got[28401121].active_vehicle_ids == []
    assert (got[28401121].reading_count, got[28401121].health_sum) == (1, 100)
    assert got[28401125].active_vehicle_ids == ["A"]


def test_top_speeds_rank_readings_with_ties_by_seq(spark):
    top = B.bucket_top_speeds(readings(spark)).where("bucket_id = 28401120").orderBy("rank").collect()
    assert [r.seq for r in top] == [1, 2, 3, 5, 6]
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_rolling_windows(spark):
    rolling = {r.window_end_bucket: r for r in B.rolling_metrics(readings(spark)).collect()}
    assert sorted(rolling) == list(range(28401120, 28401130))
    w = rolling[28401124]
    assert (w.reading_count, w.avg_speed, w.avg_rpm, w.avg_engine_load, w.fleet_health, w.active_vehicles) == (
        8, 71.88, 2200.0, 40.0, 86.25, 5)
    w = rolling[28401125]
    assert (w.reading_count, w.avg_speed, w.avg_rpm, w.avg_engine_load, w.fleet_health, w.active_vehicles) == (
        2, 25.0, 1050.0, 17.5, 100.0, 1)
    active = {r.window_end_bucket: r.active_vehicles for r in B.window_active_vehicles(readings(spark)).collect()}
    assert active == {b: r.active_vehicles for b, r in rolling.items()}


def test_live_summary(spark):
    table = LT.bucket_table(readings(spark))
    one = SV.live_summary(table, 28401124 * 60 + 30).head()
    assert (one.avg_speed, one.avg_rpm, one.avg_engine_load, one.fleet_health, one.active_vehicles) == (
        71.88, 2200.0, 40.0, 86.25, 5)
    assert [v.vehicle_id for v in one.top_vehicles] == ["A", "B", "D", "E"]
    two = SV.live_summary(table, 28401125 * 60).head()
    assert (two.avg_speed, two.avg_rpm, two.avg_engine_load, two.fleet_health, two.active_vehicles) == (
        25.0, 1050.0, 17.5, 100.0, 1)
    assert [v.vehicle_id for v in two.top_vehicles] == ["A", "B"]
    empty = SV.live_summary(table, 28401130 * 60).head()
    assert (empty.avg_speed, empty.active_vehicles, empty.high_rpm_count, empty.top_vehicles) == (0.0, 0, 0, [])


def test_live_top_vehicles_from_telemetry(spark):
    telemetry = LT.telemetry_table(readings(spark))
    top = SV.live_top_vehicles(telemetry, 28401124 * 60).collect()
    assert [(r.rank, r.vehicle_id, r.seq) for r in top] == [(1, "A", 1), (2, "B", 3), (3, "D", 5), (4, "E", 6),
                                                           (5, "F", 9)]


def test_approximate_counts_are_close(spark):
    exact = {r.bucket_id: len(r.active_vehicle_ids) for r in B.bucket_active_vehicles(readings(spark)).collect()}
    approx = {r.bucket_id: r.approx_active_vehicles for r in B.approx_bucket_active_vehicles(readings(spark)).collect()}
    assert exact == approx


def test_window_top_vehicles_match_live_summary(spark):
    table = LT.bucket_table(readings(spark))
    rolling = {r.window_end_bucket: r for r in B.stored_rolling_metrics(table).collect()}
    for end in (28401124, 28401125, 28401129):
        summary = SV.live_summary(table, end * 60).head()
        assert rolling[end].top_vehicles == summary.top_vehicles
        assert rolling[end].active_vehicles == summary.active_vehicles
