"""The live job over file pieces equals the batch definition, across a restart and late data."""

import base64
import json
import os

from pyspark.sql import functions as F

from fleetscope.operators import ingest as I
from fleetscope.operators import live_tables as LT
from fleetscope.settings import StreamSettings
from fleetscope.sources.envelopes import read_envelope_stream
from fleetscope.streaming import layout
from fleetscope.streaming import tables as T
from fleetscope.streaming.live_job import run_live_job
from fleetscope.streaming.maintenance import apply_bucket_retention, apply_telemetry_retention

START = 1773640800


def _envelope(seq, vehicle, event_s, arrival_s, speed, rpm=2000.0, load=40.0):
    # A made-up producer payload.
    body = {"vehicleId": vehicle, "timestamp": event_s, "speed": speed, "rpm": rpm, "engineLoad": load,
            "maf": 1.0, "latitude": 50.0, "longitude": 8.0}
    data = base64.b64encode(json.dumps(body).encode()).decode()
    return (seq, str(vehicle), data, arrival_s)


def pieces():
    """Three deliveries; the third holds a reading two hours late and a redelivered copy."""
    first = [_envelope(i, f"V{i % 3}", START + 10 * i, START + 10 * i + 1, 60.0 + i) for i in range(1, 7)]
    first.append((7, "V1", "!!broken", START + 71))
    second = [_envelope(i, f"V{i % 4}", START + 7200 + 10 * i, START + 7200 + 10 * i + 2, 130.0 - i, 5100.0, 95.0)
              for i in range(8, 14)]
    late = [
        _envelope(14, "V9", START + 15, START + 7400, 99.0),
        _envelope(15, "V2", START + 7300, START + 7401, 0.0, 800.0, 10.0),
        _envelope(15, "V2", START + 7300, START + 7401, 0.0, 800.0, 10.0),
    ]
    return [first, second, late]


def _write_piece(spark, rows, folder, index):
    df = spark.createDataFrame(rows, "seq bigint, partition_key string, data string, arrival_s bigint").select(
        "seq", "partition_key", "data", F.timestamp_seconds("arrival_s").alias("arrival_time"))
    out = f"{folder}/staged-{index}"
    df.coalesce(1).write.mode("overwrite").parquet(out)
    os.makedirs(f"{folder}/source", exist_ok=True)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            target = f"{folder}/source/piece-{index}-{name}"
            os.replace(f"{out}/{name}", target)
            os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


def test_stream_equals_batch_across_restart(spark, scratch):
    parts = pieces()
    settings = {"stream": StreamSettings(watermark_s=600, max_clock_lead_s=600)}
    root = f"{scratch}/tables"
    _write_piece(spark, parts[0], scratch, 0)
    _write_piece(spark, parts[1], scratch, 1)
    run_live_job(spark, read_envelope_stream(spark, f"{scratch}/source", max_files_per_trigger=1), root, **settings)
    _write_piece(spark, parts[2], scratch, 2)
    run_live_job(spark, read_envelope_stream(spark, f"{scratch}/source", max_files_per_trigger=1), root, **settings)

    all_rows = [r for part in parts for r in part]
    batch = spark.createDataFrame(all_rows, "seq bigint, partition_key string, data string, arrival_s bigint").select(
        "seq", "partition_key", "data", F.timestamp_seconds("arrival_s").alias("arrival_time"))
    readings = I.ingest_readings(batch)

    def same(a, b):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))

    same(T.published_bucket_table(spark, root), LT.bucket_table(readings).select(*LT.BUCKET_TABLE_COLUMNS))
    same(T.telemetry(spark, root), LT.telemetry_table(readings))
    same(T.alerts(spark, root), LT.alert_rows(readings))
    same(T.rejects(spark, root), I.ingest_rejects(batch))
    same(T.archive(spark, root).drop("ingest_date"), batch)
    # The late reading fell behind the watermark and its bucket was repaired from the archive.
    versions = [r.version for r in T.bucket_versions(spark, root).select("version").distinct().collect()]
    assert any(v % 2 == 1 for v in versions)
    # Both deliveries of seq 15 count in their bucket.
    bucket = (START + 7300) // 60
    stored = T.published_bucket_table(spark, root).where(F.col("bucket_id") == bucket).head()
    delivered = readings.where(F.floor(F.col("epoch_s") / 60) == bucket).count()
    assert stored.reading_count == delivered
    assert readings.where(F.col("seq") == 15).count() == 2


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    parts = pieces()
    root = f"{scratch}/tables"
    for index, part in enumerate(parts):
        _write_piece(spark, part, scratch, index)

    def run():
        run_live_job(spark, read_envelope_stream(spark, f"{scratch}/source", max_files_per_trigger=1), root)

    def snapshot():
        readers = (T.published_bucket_table, T.telemetry, T.alerts, T.rejects, T.archive)
        return [sorted(map(repr, reader(spark, root).collect())) for reader in readers]

    run()
    before = snapshot()
    # Forget that the last micro-batch of each query committed, so the restart runs it again.
    for query in ("archive", "rows", "buckets"):
        commits = f"{root}/_checkpoints/{query}/commits"
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        os.remove(f"{commits}/{last}")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.remove(f"{commits}/.{last}.crc")
    run()
    assert snapshot() == before


def test_retention_rewrites_what_readers_see(spark, scratch):
    parts = pieces()
    root = f"{scratch}/tables"
    for index, part in enumerate(parts[:2]):
        _write_piece(spark, part, scratch, index)
    run_live_job(spark, read_envelope_stream(spark, f"{scratch}/source", max_files_per_trigger=1), root)
    before = T.published_bucket_table(spark, root)
    as_of = START + 7200 + 60
    expected = sorted(r.bucket_id for r in before.where(F.col("expires_at") > as_of).collect())
    assert 0 < len(expected) < before.count()
    assert sorted(r.bucket_id for r in apply_bucket_retention(spark, root, as_of).collect()) == expected
    assert sorted(r.bucket_id for r in T.published_bucket_table(spark, root).collect()) == expected
    # The repair does not bring removed buckets back; later pieces still land.
    _write_piece(spark, parts[2], scratch, 2)
    run_live_job(spark, read_envelope_stream(spark, f"{scratch}/source", max_files_per_trigger=1), root)
    after = {r.bucket_id for r in T.published_bucket_table(spark, root).collect()}
    assert set(expected) <= after
    assert not ({r.bucket_id for r in before.collect()} - set(expected)) & after - {(START + 15) // 60}

    telemetry_as_of = START + 86400 + 100
    kept = apply_telemetry_retention(spark, root, telemetry_as_of)
    assert kept.where(F.col("expires_at") <= telemetry_as_of).count() == 0
    assert sorted(map(repr, T.telemetry(spark, root).collect())) == sorted(map(repr, kept.collect()))


def plain_vehicle_state(readings, as_of):
    """The reading each vehicle was last seen with: by the earlier of its clock and its arrival, then by seq."""
    latest = {}
    for r in readings.collect():
        rank = (min(r.epoch_s, r.ingest_s), r.seq)
        if r.vehicle_id not in latest or rank > latest[r.vehicle_id][0]:
            latest[r.vehicle_id] = (rank, r)
    return {v: (seen, seq, r.latitude, r.speed, as_of - seen > 300) for v, ((seen, seq), r) in latest.items()}


def test_short_generations_change_nothing(spark, scratch, monkeypatch):
    """Generations of two micro-batches, cut in two ways; vehicles are known from a complete generation on."""
    monkeypatch.setattr(layout, "GENERATION", 2)
    parts, as_of = pieces(), START + 7500
    rows = [r for part in parts for r in part]
    batch = spark.createDataFrame(rows, "seq bigint, partition_key string, data string, arrival_s bigint").select(
        "seq", "partition_key", "data", F.timestamp_seconds("arrival_s").alias("arrival_time"))
    readings = I.ingest_readings(batch)
    for name, cut in (("three", parts), ("six", [rows[i : i + 3] for i in range(0, len(rows), 3)])):
        folder, root = f"{scratch}/{name}", f"{scratch}/{name}/tables"
        for index, part in enumerate(cut):
            _write_piece(spark, part, folder, index)
        run_live_job(spark, read_envelope_stream(spark, f"{folder}/source", max_files_per_trigger=1), root)
        state = T.latest_vehicle_state(spark, root, as_of).collect()
        assert {r.vehicle_id: (r.seen_s, r.seq, r.latitude, r.speed, r.is_silent) for r in state} == plain_vehicle_state(readings, as_of)
        stored = T.published_bucket_table(spark, root)
        expected = LT.bucket_table(readings).select(*LT.BUCKET_TABLE_COLUMNS)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))
    # After retention, readers open only the generation that holds newer batches.
    before = sorted(map(repr, T.telemetry(spark, root).collect()))
    apply_telemetry_retention(spark, root, START)
    assert sorted(map(repr, T.telemetry(spark, root).collect())) == before
    assert not any("generation=0" in f or "generation=1" in f for f in T.telemetry_rows(spark, root).inputFiles())


def test_no_part_holds_the_whole_fleet(spark, scratch):
    fleet = [_envelope(i, f"V{i}", START + 5, START + 6, 50.0) for i in range(200)]
    _write_piece(spark, fleet, scratch, 0)
    run_live_job(spark, read_envelope_stream(spark, f"{scratch}/source"), f"{scratch}/tables")
    parts = T.bucket_versions(spark, f"{scratch}/tables").collect()
    assert max(len(r.active_vehicle_ids) for r in parts) < 30
    assert len(T.published_bucket_table(spark, f"{scratch}/tables").first().active_vehicle_ids) == 200
