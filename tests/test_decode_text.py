"""Decoded payload members keep the text the producer wrote, checked against plain Python."""

import base64
import json

import pytest

from fleetscope.operators import ingest as I


class Literal(str):
    """A JSON number or constant, kept as the text it was written as."""


def _json(value) -> str:
    """Compact JSON text of a nested value, numbers exactly as written."""
    if isinstance(value, Literal):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(_json(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_json(v)}" for k, v in value.items()) + "}"
    return json.dumps(value)


def _text(value):
    if value is None:
        return None
    if isinstance(value, str) and not isinstance(value, Literal):
        return value
    return _json(value)


def plain_python_payload(data: str):
    try:
        text = base64.b64decode(data + "=" * (-len(data) % 4), validate=True).decode("utf-8")
        obj = json.loads(text, parse_float=Literal, parse_int=Literal, parse_constant=Literal)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    return {k: _text(v) for k, v in obj.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_members_as_written(spark, data_root, scale):
    env = spark.read.parquet(f"{data_root}/{scale}/stream_envelopes.parquet")
    data = {r.seq: r.data for r in env.select("seq", "data").toLocalIterator()}
    mismatched = []
    for row in I.decode_envelopes(env).toLocalIterator():
        expected = plain_python_payload(data[row.seq])
        got = None if row.payload is None else dict(row.payload)
        if got != expected:
            mismatched.append((row.seq, got, expected))
    assert not mismatched, mismatched[:3]
