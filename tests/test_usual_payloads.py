"""Payloads are judged alike however they are spaced, and only rejects keep them. All payloads are made up for the test."""

import base64
from datetime import datetime

from pyspark.sql import functions as F

from fleetscope.functions import payload as P
from fleetscope.operators import ingest as I
from fleetscope.sources.envelopes import ENVELOPE_SCHEMA

REST = '"latitude":1,"longitude":-2.5,"rpm":4.0,"maf":5,"engineLoad":6'
USUAL = [
    '{"vehicleId":"v 1","timestamp":1704067200,"speed":3.25,%s}' % REST,
    '{"vehicleId":7,"trip":1,"timestamp":1704067200999,"speed":-0,%s}' % REST,
    '{"vehicleId":"8.5","timestamp":1704067200,"speed":NaN,%s}' % REST,
    '{"vehicleId":"é","timestamp":1,"speed":1e300,%s}' % REST,
]
OTHERS = [
    '{"vehicleId":"1","timestamp":1704067200,"speed":3,"speed":4,%s}' % REST,
    '{"vehicleId":"1","timestamp":1704067200,"speed":"3",%s}' % REST,
    '{"vehicleId":"1","timestamp":1704067200.5,"speed":3,%s}' % REST,
    '{"vehicleId":"\\ud800","timestamp":1704067200,"speed":3,%s}' % REST,
    '{"vehicleId":true,"timestamp":1704067200,"speed":3,%s}' % REST,
    '{"vehicleId":"1","timestamp":1704067200,"speed":true,%s}' % REST,
    '{"vehicleId":"1","timestamp":1704067200,"speed":3,"x":{"speed":4},%s}' % REST,
    '{"vehicleId":"1","timestamp":99999999999999999999,"speed":3,%s}' % REST,
    '{"vehicleId":"1","timestamp":1704067200,"speed":3,"x":%s,%s}' % ("9" * 1200, REST),
    '{"vehicleId":"1","timestamp":1704067200,%s}' % REST,
    '{"vehicleId":"1","timestamp":1704067200,"speed":3,%s} x' % REST,
    "[1]",
    "",
]


def envelopes(spark, texts):
    rows = [(i, "k", base64.b64encode(t.encode()).decode(), datetime(2026, 3, 16)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_a_space_before_a_colon_changes_nothing(spark):
    columns = ["seq", "vehicle_id", "epoch_s", "speed", "rpm", "latitude", "longitude", "missing_fields", "reject_reason"]
    spaced = [text.replace('"maf":', '"maf" :') for text in USUAL]
    usual, other = (I.classify_envelopes(envelopes(spark, t)).select(columns).orderBy("seq").collect() for t in (USUAL, spaced))
    assert usual == other
    assert [r.reject_reason for r in usual] == [None, None, "bad_number", "bad_number"]


def test_only_rejects_keep_their_payload(spark):
    classified = I.classify_envelopes(envelopes(spark, USUAL + OTHERS))
    slim = I.without_read_payloads(classified)
    assert not slim.where(F.col("reject_reason").isNull() & F.coalesce("data", "partition_key").isNotNull()).count()
    assert sorted(I.rejects_of(slim).collect()) == sorted(I.rejects_of(classified).collect())
    assert sorted(I.readings_of(slim).collect()) == sorted(I.readings_of(classified).collect())


def test_flat_payloads_need_no_parser(spark):
    """Members cut out of the text are judged as the parser's: the same payloads with a space before a colon go to the parser."""
    values = {
        "vehicleId": ['"a b"', '""', "7", "007", "8.5", '"8.5"', "-0", '"a,b"', '"\\u0041"', "null", "123456789012345678901"],
        "timestamp": ["1704067200", "1704067200999", "1000000000000", "1704067200.9", "-1", '"1704067200"', "999999999999999999"],
        "speed": ["3.25", "-1.50", "-0", "-0.0", "01", "5.", "1e5", '"3"', "999999999999999", "1000000000000000", "0.12345678901234567"],
    }
    usual = {"vehicleId": '"v"', "timestamp": "1704067200", "speed": "3"}
    members = [usual | {name: value} for name, own in values.items() for value in own]
    texts = ["{%s,%s}" % (",".join(f'"{k}": {v}' for k, v in m.items()), REST) for m in members]
    texts += [texts[0][:-1] + f',"speed":{more}}}' for more in ("9", "true")]
    columns = ["seq", "vehicle_id", "epoch_s", "speed", "rpm", "missing_fields", "reject_reason"]
    spaced = [text.replace('"maf":', '"maf" :') for text in texts]
    cut, parsed = (I.classify_envelopes(envelopes(spark, t)).select(columns).orderBy("seq").collect() for t in (texts, spaced))
    assert list(map(repr, cut)) == list(map(repr, parsed))
    flat = [
        [r.is_flat for r in I.with_flat_members(envelopes(spark, t).select("seq", P.decoded_text("data").alias("text"))).orderBy("seq").collect()]
        for t in (texts, spaced)
    ]
    assert flat[0][:3] == [True] * 3 and sum(flat[0]) > len(texts) // 3 and not any(flat[1])
