"""Trip integration and the air-flow line against plain loops with exact fractions."""

import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from fleetscope.plans import air_flow_job, history_queries as hq
from tests.test_plans import plan_text

SCHEMA = "vehicle_id string, trip bigint, speed double, maf double, recorded_at timestamp"
START = datetime(2026, 3, 2, 23, 50, tzinfo=timezone.utc)


def pairs(readings, measure):
    """(before, after, seconds) of neighbouring readings that have the measure."""
    best = {}
    for r in readings:
        value = getattr(r, measure)
        if value is not None and value >= 0:
            best[r.recorded_at] = max(value, best.get(r.recorded_at, 0.0))
    points = sorted(best.items())
    for (t1, a), (t2, b) in zip(points, points[1:]):
        yield Fraction(repr(a)), Fraction(repr(b)), Fraction((t2 - t1) // timedelta(microseconds=1), 10**6)


def plain_reports(rows):
    trips, vehicles = {}, {}
    for r in rows:
        if None not in (r.vehicle_id, r.trip, r.recorded_at):
            trips.setdefault((r.vehicle_id, r.trip), []).append(r)
    fuel = {}
    for (vehicle, trip), own in trips.items():
        km = sum((a + b) / 2 * s for a, b, s in pairs(own, "speed")) / 3600
        litres = sum((a + b) / 2 * s for a, b, s in pairs(own, "maf")) / Fraction("14.7") / 745
        fuel[vehicle, trip] = (km, litres, 100 * litres / km if km else None)
        total = vehicles.setdefault(vehicle, [0, 0, 0])
        rates = [(b - a) / s for a, b, s in pairs(own, "speed")]
        for i, more in enumerate((km, sum(x > 10 for x in rates), sum(x < -10 for x in rates))):
            total[i] += more
    return fuel, {v: (km, up, down, 100 * (up + down) / km if km else None) for v, (km, up, down) in vehicles.items()}


def numbers(values):
    return [-1.0 if v is None else float(v) for v in values]


def test_a_trip_is_spread_over_its_hours(spark, data_root):
    plan = plan_text(hq.trip_fuel_report(spark, f"{data_root}/sf0.001"))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle of the readings, by hour; the other deals with one row per hour.
    assert len(shuffles) == 2 and "stretch" in shuffles[-1] and "REPARTITION" in shuffles[-1]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_air_flow_line_is_the_exact_fit(spark, data_root, scratch, scale):
    readings = hq.history_scan(spark, f"{data_root}/{scale}")
    rows = [
        (r.vehicle_id, Fraction(r.rpm) * Fraction(r.engine_load), Fraction(r.maf)) for r in readings.collect()
        if None not in (r.vehicle_id, r.maf, r.rpm, r.engine_load)
        and 0 <= r.maf <= 1000 and 1 <= r.rpm <= 10000 and 0 <= r.engine_load <= 100
    ]
    n, sx, sy = len(rows), sum(x for _, x, _ in rows), sum(y for *_, y in rows)
    slope = (n * sum(x * y for _, x, y in rows) - sx * sy) / (n * sum(x * x for _, x, _ in rows) - sx * sx)
    intercept = (sy - slope * sx) / n
    errors = {}
    for vehicle, x, y in rows:
        errors.setdefault(vehicle, []).append(float(y - intercept - slope * x))
    air_flow_job.learn_air_flow(spark, readings, scratch)
    found = {r.vehicle_id: tuple(r[1:]) for r in air_flow_job.air_flow_report(spark, readings, scratch).collect()}
    assert found.keys() == errors.keys()
    for vehicle, own in errors.items():
        expected = (len(own), sum(own) / len(own), (sum(e * e for e in own) / len(own)) ** 0.5)
        assert found[vehicle] == pytest.approx(expected, abs=1e-6)


def test_equal_engine_work_gives_a_level_line(spark, scratch):
    rows = spark.createDataFrame([("a", 2000.0, 50.0, 1.0), ("b", 1000.0, 100.0, 4.0)], "vehicle_id string, rpm double, engine_load double, maf double")
    air_flow_job.learn_air_flow(spark, rows, scratch)
    found = air_flow_job.air_flow_report(spark, rows, scratch).collect()
    assert sorted(map(tuple, found)) == [("a", 1, -1.5, 1.5), ("b", 1, 1.5, 1.5)]
    with pytest.raises(FileNotFoundError):
        air_flow_job.air_flow_report(spark, rows, f"{scratch}/none")
