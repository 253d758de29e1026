"""Producer events round-trip, unified readings add up, retention keeps exactly the live rows."""

import json
from collections import Counter

from pyspark.sql import functions as F

from fleetscope.operators import events as E
from fleetscope.operators import live_tables as LT
from fleetscope.operators import serving as SV
from fleetscope.plans import history_queries as hq
from fleetscope.plans import stream_queries as sq

MEMBERS = dict(E.JSON_MEMBERS)


def test_published_events_decode_to_built_events(spark, data_root):
    tables = f"{data_root}/odd"
    built = hq.build_events(spark, tables)
    expected = Counter()
    for row in built.collect():
        members = {MEMBERS[k]: v for k, v in row.asDict().items() if v is not None}
        key = row.vehicle_id if row.vehicle_id is not None else "nan"
        expected[(key, json.dumps(members, sort_keys=True))] += 1
    got = Counter()
    for row in E.publish_events(built).collect():
        got[(row.key, json.dumps(json.loads(row.value), sort_keys=True))] += 1
    assert got == expected


def test_unified_readings_add_up(spark, data_root):
    tables = f"{data_root}/odd"
    unified = hq.unified_readings(spark, tables)
    counts = {r.source: r["count"] for r in unified.groupBy("source").count().collect()}
    assert counts == {"history": hq.record_count(spark, tables).head()[0],
                      "stream": sq.ingest_readings(spark, tables).count()}
    assert unified.where("source = 'history' AND seq IS NOT NULL").count() == 0


def test_retention_boundaries(spark):
    rows = [("A", 100, 1, 1000), ("B", 200, 2, 2000), ("C", 300, 3, 3000)]
    telemetry = spark.createDataFrame(rows, "vehicle_id string, epoch_s bigint, seq bigint, ingest_s bigint")
    telemetry = telemetry.withColumn("expires_at", F.col("ingest_s") + 86400)
    kept = [r.vehicle_id for r in LT.telemetry_retention(telemetry, 2000 + 86400).collect()]
    assert kept == ["C"]
    buckets = spark.createDataFrame([(1, 7200), (2, 7201)], "bucket_id bigint, expires_at bigint")
    assert [r.bucket_id for r in LT.bucket_retention(buckets, 7200).collect()] == [2]


def test_live_vs_historical_directions(spark):
    live = spark.createDataFrame([(60.5, 2000.0, None)], "avg_speed double, avg_rpm double, avg_engine_load double")
    fleet = spark.createDataFrame([(56.38, 2000.0, 44.73)], "avg_speed double, avg_rpm double, avg_engine_load double")
    got = {r.metric: (r.delta, r.direction) for r in SV.live_vs_historical(live, fleet).collect()}
    assert got == {"speed": (4.12, "up"), "rpm": (0.0, "flat"), "engine_load": (None, None)}
