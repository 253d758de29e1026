"""Notifications against a plain loop, however the stream is cut, replayed or delivered again. All readings are made up."""

import random

from fleetscope.operators import ingest as I
from fleetscope.sources.envelopes import read_envelope_stream
from fleetscope.streaming import layout, notifier
from tests.test_streaming import START, _envelope, _write_piece


def plain_notifications(readings):
    last, held, found = {}, {}, []
    for seq, r in sorted({r.seq: r for r in readings}.items()):
        if r.ingest_s - r.epoch_s > 300:
            continue
        for alert, value, limit in (("SPEEDING", r.speed, 120), ("HIGH_RPM", r.rpm, 5000), ("HIGH_ENGINE_LOAD", r.engine_load, 90)):
            key = (r.vehicle_id, alert)
            if value is None or value <= limit:
                continue
            if key in last and r.ingest_s - last[key] < 300:
                held[key] += 1
                continue
            found.append((seq, *key, value, held.get(key, 0)))
            last[key], held[key] = r.ingest_s, 0
    return sorted((s, a, v, x, h) for s, v, a, x, h in found)


def test_notifications_equal_a_plain_loop(spark, scratch, monkeypatch):
    monkeypatch.setattr(layout, "GENERATION", 2)  # so that memory is handed on between generations
    dice = random.Random(3)
    rows = []
    for i in range(400):
        arrival = START + 7 * i + dice.choice((0, 0, -20))
        late = dice.choice((0, 1, 300, 301))
        rows.append(_envelope(i, dice.choice(("A", "A", "A", "B", "C")), arrival - late, arrival, dice.choice((50.0, 121.0, 130.0))))
    for cuts in ([400], [90, 100, 170, 260, 400]):
        folder, begin = f"{scratch}/{len(cuts)}", 0
        for index, end in enumerate(cuts):
            again = rows[max(0, begin - 15) : begin]  # delivered before
            _write_piece(spark, again + rows[begin:end] + rows[end - 1 : end], folder, index)
            notifier.run_notifier(read_envelope_stream(spark, f"{folder}/source"), f"{folder}/tables")
            begin = end
        readings = I.readings_of(I.classify_envelopes(spark.read.parquet(f"{folder}/source")))
        expected = plain_notifications(readings.collect())
        sent = lambda: sorted((r.seq, r.alert, r.vehicle_id, r.value, r.held_back_count) for r in notifier.notifications(spark, f"{folder}/tables").collect())
        assert len(expected) > 10 and any(e[-1] for e in expected) and sent() == expected
        last = spark.read.parquet(f"{folder}/source").where(f"seq >= {([0] + cuts)[-2]}")
        notifier.notification_writer(f"{folder}/tables")(last, len(cuts) - 1)  # a replay
        assert sent() == expected
