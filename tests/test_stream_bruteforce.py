"""Stream-side queries against the same rules written out in plain Python, over the odd tables."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetscope.operators import buckets as B
from fleetscope.operators import ingest as I
from fleetscope.operators import live_tables as LT
from fleetscope.operators import serving as SV
from tests.test_ingest import plain_python_outcome

AS_OF = 1773648000


def half_up(total: Decimal, count: int):
    if not count:
        return None
    return float((total / count).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def health(speed, rpm, load):
    score = 100 - (20 if speed > 120 else 0) - (30 if rpm > 5000 else 0) - (30 if load > 90 else 0)
    return max(0, score - (10 if speed == 0 and rpm > 700 else 0))


@pytest.fixture(scope="module")
def stream(spark, data_root):
    env = spark.read.parquet(f"{data_root}/odd/stream_envelopes.parquet")
    readings = []
    for row in env.select("seq", "data", "arrival_time").toLocalIterator():
        outcome, reading = plain_python_outcome(row.data)
        if reading is not None:
            vehicle, epoch_s, speed, rpm, load, *_ = reading
            ingest_s = int(row.arrival_time.timestamp())
            readings.append((row.seq, vehicle, epoch_s, speed, rpm, load, ingest_s))
    return env, readings


def test_bucket_metrics_and_top_speeds(spark, stream):
    env, readings = stream
    by_bucket = defaultdict(list)
    for r in readings:
        by_bucket[r[2] // 60].append(r)
    got = {r.bucket_id: r for r in B.bucket_metrics(I.ingest_readings(env)).collect()}
    assert set(got) == set(by_bucket)
    for bucket, rows in by_bucket.items():
        g = got[bucket]
        assert g.reading_count == len(rows)
        assert g.speed_sum == pytest.approx(float(sum(Decimal(repr(r[3])) for r in rows)), abs=1e-6)
        assert g.health_sum == sum(health(r[3], r[4], r[5]) for r in rows)
        assert g.high_rpm_count == sum(r[4] > 5000 for r in rows)
        assert g.high_load_count == sum(r[5] > 90 for r in rows)
        assert g.active_vehicle_ids == sorted({r[1] for r in rows if r[3] > 0})
    top = defaultdict(list)
    for r in B.bucket_top_speeds(I.ingest_readings(env)).orderBy("bucket_id", "rank").collect():
        top[r.bucket_id].append(r.seq)
    for bucket, rows in by_bucket.items():
        ranked = sorted(rows, key=lambda r: (-r[3], r[0], r[2], r[1]))[:5]
        assert top[bucket] == [r[0] for r in ranked]


def test_rolling_windows(spark, stream):
    env, readings = stream
    windows = defaultdict(list)
    for r in readings:
        for end in range(r[2] // 60, r[2] // 60 + 5):
            windows[end].append(r)
    got = {r.window_end_bucket: r for r in B.rolling_metrics(I.ingest_readings(env)).collect()}
    assert set(got) == set(windows)
    for end, rows in windows.items():
        g = got[end]
        n = len(rows)
        assert g.reading_count == n
        assert g.avg_speed == half_up(sum(Decimal(repr(r[3])) for r in rows), n)
        assert g.avg_rpm == half_up(sum(Decimal(repr(r[4])) for r in rows), n)
        assert g.avg_engine_load == half_up(sum(Decimal(repr(r[5])) for r in rows), n)
        assert g.fleet_health == half_up(Decimal(sum(health(r[3], r[4], r[5]) for r in rows)), n)
        assert g.active_vehicles == len({r[1] for r in rows if r[3] > 0})


def test_telemetry_alerts_and_live_answers(spark, stream):
    env, readings = stream
    valid = I.ingest_readings(env)
    latest = {}
    for r in readings:
        key = (r[1], r[2])
        if key not in latest or r[0] > latest[key][0]:
            latest[key] = r
    telemetry = LT.telemetry_table(valid)
    got = {(r.vehicle_id, r.epoch_s): (r.seq, r.expires_at) for r in telemetry.collect()}
    assert got == {k: (v[0], v[6] + 86400) for k, v in latest.items()}

    alerts = sorted(
        (r[2], r[0], r[1], name)
        for r in readings
        for name, broken in (("SPEEDING", r[3] > 120), ("HIGH_RPM", r[4] > 5000), ("HIGH_ENGINE_LOAD", r[5] > 90))
        if broken
    )
    newest = sorted(alerts, key=lambda a: (-a[0], -a[1], a[2], a[3]))[:20]
    got_recent = [(r.epoch_s, r.seq, r.vehicle_id, r.alert) for r in SV.recent_alerts(LT.alert_rows(valid))
                  .orderBy("rank").collect()]
    assert got_recent == newest

    last = AS_OF // 60
    in_window = [v for v in latest.values() if last - 4 <= v[2] // 60 <= last]
    best = {}
    for v in in_window:
        if v[1] not in best or (-v[3], v[0]) < (-best[v[1]][3], best[v[1]][0]):
            best[v[1]] = v
    expected_top = [v[1] for v in sorted(best.values(), key=lambda v: (-v[3], v[0]))[:5]]
    got_top = [r.vehicle_id for r in SV.live_top_vehicles(telemetry, AS_OF).orderBy("rank").collect()]
    assert got_top == expected_top

    window_rows = [r for r in readings if last - 4 <= r[2] // 60 <= last]
    summary = SV.live_summary(LT.bucket_table(valid), AS_OF).head()
    n = len(window_rows)
    assert summary.avg_speed == (half_up(sum(Decimal(repr(r[3])) for r in window_rows), n) or 0.0)
    assert summary.active_vehicles == len({r[1] for r in window_rows if r[3] > 0})
    assert summary.high_rpm_count == sum(r[4] > 5000 for r in window_rows)


def test_late_arrivals(spark, stream):
    env, readings = stream
    expected = sorted((r[0], r[6] - r[2]) for r in readings if r[6] - r[2] > 7200)
    got = sorted((r.seq, r.lateness_s) for r in I.late_arrivals(I.ingest_readings(env)).collect())
    assert got == expected
