"""Malformed payloads are refused; ids and times are read strictly. All payloads are made up for the test."""

import base64
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.exact_mean import exact_sum, mean_half_up
from fleetscope.functions.payload import truncated_epoch
from fleetscope.operators import ingest as I
from fleetscope.sources.envelopes import ENVELOPE_SCHEMA

GOOD = '{"vehicleId":%s,"trip":1,"timestamp":1704067200,"latitude":1,"longitude":2,"speed":3,"rpm":4,"maf":5,"engineLoad":6}'


def envelopes(spark, texts):
    rows = [(i, "k", base64.b64encode(t.encode()).decode(), datetime(2026, 3, 16)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_only_one_json_object_is_accepted(spark):
    one = '{"a":1}'
    texts = [one, one + " garbage", one + one, one + "}", one + "} x", "{'a':1}", "[1]", "7", "", " " + one + "\n"]
    found = {r.seq: r.payload for r in I.decode_envelopes(envelopes(spark, texts)).collect()}
    assert [seq for seq in sorted(found) if found[seq] is not None] == [0, len(texts) - 1]


@pytest.mark.parametrize(
    "text",
    [GOOD % 1 + ',"x":2', '{"a":1},"x":{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1},', "null", '{"a":1}]'],
)
def test_further_members_or_objects_are_refused(spark, text):
    row = envelopes(spark, [text])
    assert I.decode_envelopes(row).first().payload is None
    assert I.ingest_rejects(row).first().reject_reason == "malformed"


def test_members_keep_their_text(spark):
    """Each literal as written, and strings that look like numbers or escapes untouched."""
    literals = {
        "1.5E7": "1.5E7", "1e-05": "1e-05", "12.50": "12.50", "-0.0": "-0.0", "100000000000000000000": "100000000000000000000",
        '"1.5E7"': "1.5E7", '"\\"NaN\\""': '"NaN"', "NaN": "NaN", '"NaN"': "NaN", "-Infinity": "-Infinity", "null": None, "true": "true",
        '"a\\\\"': "a\\", '"a \\\\\\" 1, \\"2\\": 3"': 'a \\" 1, "2": 3', '"\ue000 7"': "\ue000 7", "[1.0,2e3]": "[1.0,2e3]",
        '{"x":1.50,"y":"1.50"}': '{"x":1.50,"y":"1.50"}', '""': "",
    }
    rows = envelopes(spark, ['{"n1": %s, "m":7}' % literal for literal in literals])
    found = {r.seq: r.payload for r in I.decode_envelopes(rows).collect()}
    assert [found[i] for i in range(len(literals))] == [{"n1": text, "m": "7"} for text in literals.values()]


def test_ids_are_texts_or_integers(spark):
    ids = ['"8.5"', "8", "8.5", "8.0", "NaN", "1e3", '"NaN"', "true", "[1]"]
    rows = I.ingest_readings(envelopes(spark, [GOOD % i for i in ids])).collect()
    assert {r.seq: r.vehicle_id for r in rows} == {0: "8.5", 1: "8", 6: "NaN"}


@pytest.mark.parametrize(
    ("text", "seconds"),
    [("1704067200.9999996", 1704067200), ("-1.99999999999999999999", -1), (".9", 0), ("1.7e9", 1700000000), ("x", None)],
)
def test_times_are_truncated(spark, text, seconds):
    assert spark.range(1).select(truncated_epoch(F.lit(text))).first()[0] == seconds


@pytest.mark.parametrize(
    ("values", "mean"),
    [([0.00499999], 0.0), ([4e-7, 4e-7, 4e-7, 0.0199988], 0.01), ([37.254901960784], 37.25), ([0.005], 0.01), ([-99999999999999.0, 0.5], -49999999999999.25)],
)
def test_means_use_every_decimal(spark, values, mean):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert rows.select(mean_half_up(exact_sum("v"), F.count("v"))).first()[0] == mean
