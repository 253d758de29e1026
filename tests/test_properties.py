"""Properties that must hold for any input: exact means, splits, merges and top-n of top-ns."""

import base64
import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope.functions.exact_mean import exact_sum, mean_half_up, merge_sum
from fleetscope.operators import buckets as B
from fleetscope.operators import ingest as I

values = st.lists(
    st.one_of(st.none(), st.decimals(min_value=-1000, max_value=100000, places=2).map(float)),
    min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.integers(min_value=1, max_value=5))
def test_exact_mean_ignores_partitioning(spark, xs, parts):
    df = spark.createDataFrame([(i % parts, x) for i, x in enumerate(xs)], "p int, x double")
    partial = df.groupBy("p").agg(exact_sum("x").alias("s"), F.count("x").alias("n"))
    merged = partial.agg(mean_half_up(merge_sum("s"), F.sum("n")).alias("m")).head().m
    direct = df.agg(mean_half_up(exact_sum("x"), F.count("x")).alias("m")).head().m
    present = [Decimal(repr(x)) for x in xs if x is not None]
    expected = None
    if present:
        expected = float((sum(present) / len(present)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert merged == direct == expected


member = st.one_of(
    st.none(), st.booleans(), st.integers(-10**16, 10**16), st.floats(allow_nan=True, allow_infinity=False),
    st.text(max_size=6), st.lists(st.integers(), max_size=2),
)
keys = st.sampled_from(["vehicleId", "timestamp", "speed", "rpm", "engineLoad", "maf", "latitude", "longitude",
                        "extra"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dictionaries(keys, member, min_size=5, max_size=9), min_size=1, max_size=25))
def test_every_envelope_is_a_reading_or_a_reject(spark, payloads):
    # Made-up payloads of every JSON kind, plus one that is not base64.
    rows = [(i, "k", base64.b64encode(json.dumps(p).encode()).decode(), None) for i, p in enumerate(payloads)]
    rows.append((len(rows), "k", "%%%", None))
    env = spark.createDataFrame(rows, "seq bigint, partition_key string, data string, arrival_time timestamp")
    good = {r.seq for r in I.ingest_readings(env).collect()}
    bad = {r.seq for r in I.ingest_rejects(env).collect()}
    assert not good & bad
    assert good | bad == set(range(len(rows)))


readings_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.integers(0, 600), st.integers(0, 200).map(float)),
    min_size=1, max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings_rows, st.integers(min_value=1, max_value=4))
def test_bucket_state_merges_and_top_of_tops(spark, rows, batches):
    data = [(i, v, 1704067200 + t, s, 1000.0 + s, 50.0, i % batches) for i, (v, t, s) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "seq bigint, vehicle_id string, epoch_s bigint, speed double, rpm double, engine_load double, b int")
    whole = B.metrics_from_state(B.bucket_state(df))
    parts = B.bucket_state(df.where("b = 0"))
    for b in range(1, batches):
        parts = parts.unionByName(B.bucket_state(df.where(f"b = {b}")))
    merged = B.metrics_from_state(B.merge_bucket_states(parts))
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, merged.collect()))
    per_batch = B.bucket_top_speeds(df.where("b = 0"), columns=B.CANDIDATE_COLUMNS)
    for b in range(1, batches):
        per_batch = per_batch.unionByName(B.bucket_top_speeds(df.where(f"b = {b}"), columns=B.CANDIDATE_COLUMNS))
    from fleetscope.operators.live_tables import rank_top_candidates
    again = rank_top_candidates(per_batch.drop("rank"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, B.bucket_top_speeds(df).collect()))
