"""Loading, reconciling and renaming against plain Python. All readings are made up."""

from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import canonical_id, utc_date
from fleetscope.operators import history as H
from fleetscope.operators import ingest as I
from fleetscope.operators import live_tables as LT
from fleetscope.plans import reconciliation as R
from fleetscope.plans import vehicle_ids as V
from fleetscope.plans.archive_load import load_archive, loaded_readings
from fleetscope.plans.history_queries import history_scan
from fleetscope.sources.envelopes import ENVELOPE_SCHEMA, read_envelope_stream, read_envelopes
from fleetscope.sources.requests import read_requests
from fleetscope.sources.snapshots import ready_snapshots
from fleetscope.streaming import tables as T
from fleetscope.streaming.live_job import run_live_job
from tests.test_late_repairs import deliver, envelope


def half_up(values):
    """The exact mean of values as written, rounded half up to 2 places."""
    own = [Fraction(repr(v)) for v in values if v is not None]
    return float(Fraction(int(sum(own) / len(own) * 100 + Fraction(1, 2)), 100)) if own else None


def plain_serving(history, readings):
    """reading_count, avg_speed, max_rpm, avg_engine_load and overspeed_events per vehicle; every seq once."""
    vehicles = {}
    for r in [*history.collect(), *{r.seq: r for r in readings.collect()}.values()]:
        if r.vehicle_id is not None:
            vehicles.setdefault(r.vehicle_id, []).append(r)
    return {
        v: (len(own), half_up([r.speed for r in own]), max((r.rpm for r in own if r.rpm is not None), default=None),
            half_up([r.engine_load for r in own]), sum(r.speed is not None and r.speed > 120 for r in own))
        for v, own in vehicles.items()
    }


def serving(rows):
    return {r[0]: tuple(r[1:]) for r in rows.select("vehicle_id", "reading_count", "avg_speed", "max_rpm", "avg_engine_load", "overspeed_events").collect()}


@pytest.mark.parametrize("scale", ["odd"])
def test_loads_add_each_reading_once(spark, data_root, scratch, scale):
    """Three nights over a growing archive, one of them repeated; redelivered copies come on either night."""
    history = history_scan(spark, f"{data_root}/{scale}").where("speed IS NULL OR speed >= 0").where("engine_load IS NULL OR engine_load >= 0")
    envelopes = read_envelopes(spark, f"{data_root}/{scale}/stream_envelopes.parquet")
    archive = envelopes.withColumn("ingest_date", utc_date("arrival_time"))
    archive = archive.join(I.ingest_readings(envelopes).where("speed < 0 OR engine_load < 0").select("seq"), "seq", "left_anti")
    part = F.pmod(F.xxhash64("seq"), F.lit(3))
    nights = [archive.where(part == 0), archive.where(part != 2).unionByName(archive.where(part == 0).limit(50)), archive.unionByName(archive)]
    for night in nights:
        found = serving(load_archive(spark, history, night, scratch))
        assert found == plain_serving(history, I.ingest_readings(night))
    stored = ready_snapshots(spark, scratch)
    assert len(stored) == 3
    assert serving(load_archive(spark, history, nights[-1], scratch)) == found and ready_snapshots(spark, scratch) == stored
    seqs = [r.seq for r in loaded_readings(spark, scratch).select("seq").collect()]
    assert sorted(seqs) == sorted({r.seq for r in I.ingest_readings(archive).select("seq").collect()})


def test_reconciliation_counts_each_envelope_once(spark, scratch):
    start = datetime(2026, 3, 16, 6, tzinfo=timezone.utc)
    rows = [envelope(i, f"v{i % 4}", start + timedelta(seconds=20 * i), start + timedelta(seconds=20 * i + 1)) for i in range(12)]
    deliver(spark, f"{scratch}/in", [*rows, rows[0], rows[7], rows[7]])
    run_live_job(spark, read_envelope_stream(spark, f"{scratch}/in"), f"{scratch}/live")
    found = {r.bucket_id: r for r in R.reconcile_buckets(spark, f"{scratch}/live", f"{scratch}/fixed").collect()}
    first = int(start.timestamp()) // 60
    assert {k - first: (r.live_count, r.true_count, r.differs) for k, r in found.items()} == {
        0: (4, 3, True), 1: (3, 3, False), 2: (5, 3, True), 3: (3, 3, False)
    }
    assert all((r.live_avg_speed, r.live_health) == (r.true_avg_speed, r.true_health) == (50.5, 100.0) for r in found.values())
    once = I.ingest_readings(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    expected = LT.bucket_table(once).select(*LT.BUCKET_TABLE_COLUMNS)
    assert sorted(map(repr, R.corrected_buckets(spark, f"{scratch}/fixed").collect())) == sorted(map(repr, expected.collect()))
    assert sum(r.live_count for r in found.values()) == T.archive(spark, f"{scratch}/live").count()
    totals, state = T.latest_bucket_totals(spark, f"{scratch}/live"), T.latest_bucket_state(spark, f"{scratch}/live")
    assert sorted(totals.collect()) == sorted(state.select(totals.columns).collect())
    assert "active_vehicle_ids" not in totals._jdf.queryExecution().executedPlan().toString()


def plain_canonical(text):
    text = text.strip(" ")
    return text[:-2] if text.endswith(".0") and text[:-2].isdigit() and text[:-2].isascii() else text


def test_canonical_ids(spark):
    ids = ["7", "7.0", " 7.0 ", "007.0", "7.00", "7.0.0", ".0", "a7.0", "7.0\n", "\t7.0", "", "  ", "٣.0", "7 .0", None]
    found = spark.createDataFrame([(i,) for i in ids], "id string").select("id", canonical_id("id")).collect()
    assert [c for _, c in found] == [None if i is None else plain_canonical(i) for i in ids]


def test_ids_are_mapped_and_vehicles_made_whole(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    history, requests = history_scan(spark, folder), read_requests(spark, f"{folder}/api_requests.parquet")
    stream = I.ingest_readings(read_envelopes(spark, f"{folder}/stream_envelopes.parquet"))
    asked = requests.select(V.requested_vehicle(F.col("path")).alias("vehicle_id"))
    counts = {}
    for source, rows in enumerate((history, stream, asked)):
        for r in rows.groupBy("vehicle_id").count().where("vehicle_id IS NOT NULL").collect():
            counts.setdefault(r[0], [0, 0, 0])[source] = r[1]
    expected = {
        (i, plain_canonical(i), *own, counts.get(plain_canonical(i), [0])[0] > 0) for i, own in counts.items() if i != plain_canonical(i)
    }
    assert expected and {tuple(r) for r in V.repair_vehicle_ids(spark, history, stream, requests, scratch).collect()} == expected
    whole = {r.vehicle_id: r for r in V.whole_vehicles(spark, scratch).collect()}
    assert all(v == plain_canonical(v) for v in whole) and len(whole) < H.vehicle_profile(history).count()
