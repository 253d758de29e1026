"""Stream ingest: hand-made payload cases, and a brute-force Python check over the odd tables."""

import base64
import json
import math
import re
from collections import Counter
from decimal import Decimal

import pytest

from fleetscope.operators import ingest as I
from fleetscope.settings import REQUIRED_FIELDS

# A made-up producer payload; each case below changes one thing in it.
BASE = {
    "vehicleId": "8", "timestamp": 1704067200, "speed": 60.0, "rpm": 2000.0, "engineLoad": 40.0,
    "maf": 12.5, "latitude": 42.25, "longitude": -83.75,
    "trip": 1, "healthScore": 100, "eventType": "telemetry", "source": "fleet-producer",
}


def _encode(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def _payload(**changes) -> str:
    body = dict(BASE)
    for key, value in changes.items():
        if value is _DROP:
            body.pop(key)
        else:
            body[key] = value
    return json.dumps(body)


_DROP = object()

# (payload text, expected reason, expected epoch_s, expected speed)
CASES = [
    (_payload(), None, 1704067200, 60.0),
    (_payload(trip=_DROP, healthScore=_DROP, eventType=_DROP, source=_DROP), None, 1704067200, 60.0),
    (_payload(timestamp=1704067200999), None, 1704067200, 60.0),
    (_payload(timestamp=1000000000001), None, 1000000000, 60.0),
    (_payload(timestamp=1704067200.9), None, 1704067200, 60.0),
    (_payload(timestamp="1704067200"), None, 1704067200, 60.0),
    (_payload(timestamp="1704067200.9"), None, 1704067200, 60.0),
    (_payload(timestamp=1000000000000), "bad_timestamp", None, None),
    (_payload(timestamp=1704067200000000), "bad_timestamp", None, None),
    (_payload(timestamp=None), "bad_timestamp", None, None),
    (_payload(timestamp="noon"), "bad_timestamp", None, None),
    (_payload(timestamp="2026-03-16T06:00:00Z"), "bad_timestamp", None, None),
    (_payload(vehicleId=8), None, 1704067200, 60.0),
    (_payload(vehicleId=None), "bad_vehicle_id", None, None),
    (_payload(vehicleId=True), "bad_vehicle_id", None, None),
    (_payload(vehicleId=[8]), "bad_vehicle_id", None, None),
    (_payload(speed="72.5"), None, 1704067200, 72.5),
    (_payload(speed=-5), None, 1704067200, -5.0),
    (_payload(speed="fast"), "bad_number", None, None),
    (_payload(speed=""), "bad_number", None, None),
    (_payload(speed=None), "bad_number", None, None),
    (_payload(speed=[1]), "bad_number", None, None),
    (_payload(speed=True), "bad_number", None, None),
    (_payload(speed=float("nan")), "bad_number", None, None),
    (_payload(speed=1e15), "bad_number", None, None),
    (_payload(rpm=_DROP, maf=_DROP), "missing_fields", None, None),
    (_payload(vehicleId=None, timestamp="noon"), "bad_vehicle_id", None, None),
    (_payload(vehicleId="true"), None, 1704067200, 60.0),
    (_payload(vehicleId="[8]"), None, 1704067200, 60.0),
    (_payload(vehicleId={"id": 8}), "bad_vehicle_id", None, None),
    (_payload(vehicleId=False), "bad_vehicle_id", None, None),
]


def test_payload_cases(spark):
    rows = [(i, "k", _encode(text), None) for i, (text, *_rest) in enumerate(CASES)]
    # Not base64, and base64 of truncated JSON: both malformed.
    rows.append((len(CASES), "k", "!!not base64#@", None))
    rows.append((len(CASES) + 1, "k", _encode(_payload())[:40], None))
    env = spark.createDataFrame(rows, "seq bigint, partition_key string, data string, arrival_time timestamp")
    classified = {r.seq: r for r in I.classify_envelopes(env).collect()}
    for i, (_text, reason, epoch_s, speed) in enumerate(CASES):
        row = classified[i]
        assert row.reject_reason == reason, (i, _text, row.reject_reason)
        if reason is None:
            assert (row.epoch_s, row.speed) == (epoch_s, speed), (i, _text)
    assert classified[len(CASES)].reject_reason == "malformed"
    assert classified[len(CASES) + 1].reject_reason == "malformed"
    assert classified[25].missing_fields == ["rpm", "maf"]
    rejects = {r.seq: r for r in I.rejects_of(I.classify_envelopes(env)).collect()}
    assert rejects[25].missing_fields == ["rpm", "maf"]
    assert rejects[7].missing_fields == []
    assert set(rejects) | {r.seq for r in I.readings_of(I.classify_envelopes(env)).collect()} == set(classified)


NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return Decimal(repr(value)) if isinstance(value, float) else Decimal(value)
    if isinstance(value, str) and NUMERIC.match(value):
        return Decimal(value.strip())
    return None


def plain_python_outcome(data: str):
    """The ingest rules written out in plain Python, one envelope at a time."""
    try:
        text = base64.b64decode(data + "=" * (-len(data) % 4), validate=True).decode("utf-8")
        obj = json.loads(text)
    except Exception:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(k not in obj for k in REQUIRED_FIELDS):
        return "missing_fields", None
    vid = obj["vehicleId"]
    if isinstance(vid, str):
        vehicle = vid
    elif isinstance(vid, int) and not isinstance(vid, bool):
        vehicle = str(vid)
    else:
        return "bad_vehicle_id", None
    ts = _number(obj["timestamp"])
    if ts is None or not ts.is_finite():
        return "bad_timestamp", None
    seconds = int(ts)
    if seconds > 10**12:
        seconds //= 1000
    if not -62135596800 <= seconds <= 253402300799:
        return "bad_timestamp", None
    measures = []
    for key in ("speed", "rpm", "engineLoad", "maf", "latitude", "longitude"):
        value = _number(obj[key])
        if value is None or not value.is_finite() or abs(value) >= Decimal("1e14"):
            return "bad_number", None
        measures.append(float(value))
    if any(math.isnan(m) for m in measures):
        return "bad_number", None
    return "accepted", (vehicle, seconds, *measures)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_plain_python(spark, data_root, scale):
    env = spark.read.parquet(f"{data_root}/{scale}/stream_envelopes.parquet")
    expected_outcomes = Counter()
    expected_readings = Counter()
    for row in env.select("seq", "data").toLocalIterator():
        outcome, reading = plain_python_outcome(row.data)
        expected_outcomes[outcome] += 1
        if reading is not None:
            expected_readings[(row.seq, *reading)] += 1
    tally = {r.outcome: r.envelope_count for r in I.ingest_tally(env).collect()}
    assert tally == dict(expected_outcomes)
    got = Counter(
        (r.seq, r.vehicle_id, r.epoch_s, r.speed, r.rpm, r.engine_load, r.maf, r.latitude, r.longitude)
        for r in I.ingest_readings(env).collect()
    )
    assert got == expected_readings
    assert sum(tally.values()) == env.count()


def _decoded(data: str):
    try:
        obj = json.loads(base64.b64decode(data + "=" * (-len(data) % 4), validate=True).decode("utf-8"))
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def _seconds(value):
    number = _number(value)
    if number is None or not number.is_finite():
        return None
    seconds = int(number)
    if seconds > 10**12:
        seconds //= 1000
    return seconds if -62135596800 <= seconds <= 253402300799 else None


def _measure(value):
    number = _number(value)
    if number is None or not number.is_finite() or abs(number) >= Decimal("1e14"):
        return None
    return float(number)


def test_validate_coerce_and_normalize(spark, data_root):
    env = spark.read.parquet(f"{data_root}/odd/stream_envelopes.parquet")
    # Redelivered copies share a seq and each counts, so keep every delivery.
    objects = [(r.seq, _decoded(r.data)) for r in env.select("seq", "data").toLocalIterator()]
    required = Counter()
    coerced = Counter()
    normalized = Counter()
    for seq, obj in objects:
        if obj is None:
            continue
        missing = [k for k in REQUIRED_FIELDS if k not in obj]
        required[(seq, tuple(missing), not missing)] += 1
        if "timestamp" in obj:
            normalized[(seq, _seconds(obj["timestamp"]))] += 1
        if missing:
            continue
        vid = obj["vehicleId"]
        vehicle = vid if isinstance(vid, str) else (str(vid) if isinstance(vid, int) and not isinstance(vid, bool)
                                                    else None)
        measures = [_measure(obj[k]) for k in ("speed", "rpm", "engineLoad", "maf", "latitude", "longitude")]
        reason = "bad_vehicle_id" if vehicle is None else ("bad_number" if None in measures else None)
        if reason:
            coerced[(seq, None, None, None, None, None, None, None, reason)] += 1
        else:
            coerced[(seq, vehicle, *measures, None)] += 1
    got_required = Counter((r.seq, tuple(r.missing_fields), r.is_complete)
                           for r in I.validate_required(env).collect())
    assert got_required == required
    assert Counter(tuple(r) for r in I.coerce_fields(env).collect()) == coerced
    assert Counter((r.seq, r.epoch_s) for r in I.normalize_epoch(env).collect()) == normalized
