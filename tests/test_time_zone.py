"""UTC dates do not depend on the session time zone."""

import datetime

from fleetscope.functions.cleaning import utc_date, utc_day_start_micros
from fleetscope.operators import history as H


def test_dates_are_utc_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT timestamp_seconds(1772409600 + 3600) AS t")  # 2026-03-02 01:00 UTC
        row = df.select(utc_date("t").alias("d"), utc_day_start_micros(utc_date("t")).alias("m")).head()
        assert row.d == datetime.date(2026, 3, 2)
        assert row.m == 1772409600 * 1_000_000
        readings = spark.sql(
            "SELECT '1' AS vehicle_id, timestamp_seconds(1772409600 + 3600) AS recorded_at, 1.0D AS speed, "
            "1.0D AS rpm, 1.0D AS engine_load"
        )
        assert H.daily_fleet_summary(readings).head().day == datetime.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
