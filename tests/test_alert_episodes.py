"""Alert episodes against the same grouping done in plain Python, and on a run across midnight."""

import datetime
from collections import defaultdict

import pytest

from fleetscope.operators import vehicle_reports as VR
from fleetscope.plans import history_queries as hq

GAP = datetime.timedelta(seconds=300)


def plain_python_episodes(rows):
    by_key = defaultdict(list)
    for vehicle, at, speed, rpm, load in rows:
        if vehicle is None or at is None:
            continue
        for alert, value in (("SPEEDING", speed), ("HIGH_RPM", rpm), ("HIGH_ENGINE_LOAD", load)):
            limit = {"SPEEDING": 120, "HIGH_RPM": 5000, "HIGH_ENGINE_LOAD": 90}[alert]
            if value is not None and value > limit:
                by_key[(vehicle, alert)].append((at, value))
    episodes = []
    for (vehicle, alert), points in by_key.items():
        points.sort()
        current = None
        for at, value in points:
            if current is not None and at - current[1] < GAP:
                current = [current[0], at, current[2] + 1, max(current[3], value)]
            else:
                if current is not None:
                    episodes.append((vehicle, alert, *current))
                current = [at, at, 1, value]
        episodes.append((vehicle, alert, *current))
    return sorted(episodes)


def test_matches_plain_python(spark, data_root):
    tables = f"{data_root}/odd"
    cleaned = hq.history_scan(spark, tables).select("vehicle_id", "recorded_at", "speed", "rpm", "engine_load")
    expected = plain_python_episodes([tuple(r) for r in cleaned.collect()])
    got = sorted(tuple(r) for r in hq.alert_episodes(spark, tables).collect())
    assert got == expected


def test_episode_across_midnight(spark):
    rows = [
        ("V", datetime.datetime(2026, 3, 2, 23, 58), 130.0, 1000.0, 10.0),
        ("V", datetime.datetime(2026, 3, 3, 0, 1), 140.0, 1000.0, 10.0),
        ("V", datetime.datetime(2026, 3, 3, 0, 5), 125.0, 1000.0, 10.0),
        ("V", datetime.datetime(2026, 3, 3, 12, 0), 121.0, 1000.0, 10.0),
    ]
    df = spark.createDataFrame(rows, "vehicle_id string, recorded_at timestamp, speed double, rpm double, "
                                     "engine_load double")
    got = sorted((r.episode_start, r.reading_count, r.peak_value) for r in VR.alert_episodes(df).collect())
    assert got == [(datetime.datetime(2026, 3, 2, 23, 58), 3, 140.0), (datetime.datetime(2026, 3, 3, 12, 0), 1, 121.0)]
    assert plain_python_episodes(rows)[0][2:4] == (datetime.datetime(2026, 3, 2, 23, 58), datetime.datetime(2026, 3, 3, 0, 5))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_counts_add_up(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    episodes = hq.alert_episodes(spark, tables)
    alerts = hq.threshold_alerts(spark, tables).where("vehicle_id IS NOT NULL AND recorded_at IS NOT NULL")
    assert episodes.agg({"reading_count": "sum"}).head()[0] == alerts.count()
