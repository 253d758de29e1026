"""Physical plans: one scan and no join for the serving table, pushed filters, no Python per row."""

import pytest

from fleetscope.operators import serving as SV
from fleetscope.operators import live_tables as LT
from fleetscope.plans import dashboard_queries as dq
from fleetscope.plans import history_queries as hq
from fleetscope.plans import stream_queries as sq


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_serving_table_is_one_scan_one_shuffle(spark, data_root):
    plan = plan_text(hq.vehicle_profile(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    # Only the columns the aggregate needs are read.
    assert "ReadSchema: struct<veh_id:string,speed:double,rpm:double,engine_load:double>" in plan


def test_overspeed_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(hq.overspeed_readings(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(speed), GreaterThan(speed,120.0)]" in plan


def test_top_speeds_limit_before_the_shuffle(spark, data_root):
    lines = plan_text(sq.bucket_top_speeds(spark, f"{data_root}/sf0.001")).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(bucket_id" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    final = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line)
    # Printed parents first: the final limit is above the shuffle, the partial one below it.
    assert final < exchange < partial


def test_live_window_filter_reaches_the_scan(spark, scratch):
    rows = spark.createDataFrame([(1, "A", 60, 1.0, 1.0, 1.0)],
                                 "seq bigint, vehicle_id string, epoch_s bigint, speed double, rpm double, "
                                 "engine_load double")
    readings = rows.selectExpr("*", "timestamp_seconds(epoch_s) AS event_time", "epoch_s AS ingest_s",
                               "0D AS maf", "0D AS latitude", "0D AS longitude")
    LT.telemetry_table(readings).write.parquet(f"{scratch}/telemetry")
    plan = plan_text(SV.live_top_vehicles(spark.read.parquet(f"{scratch}/telemetry"), 600))
    assert "GreaterThanOrEqual(epoch_s,360)" in plan and "LessThan(epoch_s,660)" in plan


QUERIES = [
    hq.vehicle_profile, hq.fleet_summary, hq.threshold_alerts, hq.history_bucket_metrics, hq.build_events,
    sq.ingest_readings, sq.ingest_rejects, sq.decode_envelopes, sq.bucket_metrics, sq.rolling_metrics,
    sq.approx_window_active_vehicles, dq.vehicle_lookup,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_per_row(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "PythonRunner" not in plan


PARSING_QUERIES = [
    sq.decode_envelopes, sq.validate_required, sq.coerce_fields, sq.normalize_epoch, sq.ingest_readings,
    sq.ingest_rejects, sq.ingest_tally, sq.late_arrivals, sq.bucket_metrics, sq.rolling_metrics,
]


@pytest.mark.parametrize("query", PARSING_QUERIES, ids=lambda q: q.__name__)
def test_each_payload_is_parsed_once(spark, data_root, query):
    # One parse into the string map; a typed parse of the id runs only for ids that spell a
    # boolean, list or object, inside a CASE.
    assert plan_text(query(spark, f"{data_root}/sf0.001")).count("from_json(ArrayType(MapType(StringType,StringType") == 1


@pytest.mark.parametrize("query", [sq.rolling_metrics, sq.window_active_vehicles], ids=lambda q: q.__name__)
def test_windows_gather_no_vehicle_lists(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert "collect_set" not in plan and "active_vehicle_ids" not in plan
