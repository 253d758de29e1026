"""Successive runs that deliver only too-late readings each repair their buckets. The readings are made up."""

import base64
import json
from datetime import datetime, timedelta, timezone

from fleetscope.operators import buckets as B
from fleetscope.operators import ingest as I
from fleetscope.sources.envelopes import ENVELOPE_SCHEMA, read_envelope_stream, read_envelopes
from fleetscope.streaming import tables as T
from fleetscope.streaming.live_job import run_live_job

START = datetime(2026, 3, 16, 6, tzinfo=timezone.utc)


def envelope(seq, vehicle, event, arrival):
    reading = {"vehicleId": vehicle, "trip": 1, "timestamp": int(event.timestamp()), "latitude": 1.0, "longitude": 2.0}
    reading |= {"speed": 50.5, "rpm": 2000, "maf": 3, "engineLoad": 40}
    return seq, vehicle, base64.b64encode(json.dumps(reading).encode()).decode(), arrival


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_three_runs_with_only_late_readings(spark, scratch):
    source, root = f"{scratch}/in", f"{scratch}/live"
    early = START - timedelta(hours=5)
    deliver(spark, source, [envelope(i, f"v{i}", START + timedelta(minutes=i), START + timedelta(minutes=i)) for i in range(4)])
    deliver(spark, source, [envelope(4, "v4", START + timedelta(hours=4), START + timedelta(hours=4))])
    run_live_job(spark, read_envelope_stream(spark, source), root)
    counts = {}
    for run in range(3):
        deliver(spark, source, [envelope(10 + run, f"late{run}", early, START + timedelta(hours=4, minutes=run + 1))])
        run_live_job(spark, read_envelope_stream(spark, source), root)
        stored = {r.bucket_id: r for r in T.latest_bucket_state(spark, root).collect()}
        expected = {r.bucket_id: r for r in B.bucket_state(I.ingest_readings(read_envelopes(spark, source))).collect()}
        assert {k: (r.reading_count, r.speed_total, r.active_vehicle_ids) for k, r in stored.items()} == {
            k: (r.reading_count, r.speed_total, r.active_vehicle_ids) for k, r in expected.items()
        }
        assert all(stored[k].reading_count >= n for k, n in counts.items())
        counts = {k: r.reading_count for k, r in stored.items()}
    assert stored[int(early.timestamp()) // 60].reading_count == 3
