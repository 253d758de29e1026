"""The check of the raw export: figures per column, repeated rows and the quarantine table."""

import datetime as dt
import math

from fleetscope.plans.quality_job import run_quality_job
from fleetscope.sources.history import DOUBLE_COLUMNS, clean_readings, typed_readings, PARQUET_COLUMNS

SCHEMA = ("veh_id string, trip bigint, latitude double, longitude double, speed double, maf double, rpm double, "
          "engine_load double, recorded_at timestamp")
AT = dt.datetime(2026, 3, 1, 12)


def test_counts_what_is_unusable(spark, scratch):
    plain = ("A", 1, 50.0, -8.0, 30.0, 2.0, 900.0, 20.0, AT)
    rows = [plain, plain, plain,
            ("", -4, math.nan, math.inf, -math.inf, 1e14, -1e15, None, AT),
            (None, None, 51.0, -9.0, -3.0, 9.9e13, 0.0, 1.0, AT),
            ("B", 2, 52.0, -7.0, 1.0, 1.0, 1.0, 1.0, None)]
    export = spark.createDataFrame(rows, SCHEMA)
    report = run_quality_job(spark, export, scratch)
    got = {r.column_name: tuple(r)[1:] for r in report.columns.collect()}
    assert got == {
        "veh_id": (6, 1, 0, 0, 0, None, None),
        "trip": (6, 1, 0, 0, 1, -4.0, 2.0),
        "latitude": (6, 0, 1, 0, 0, 50.0, 52.0),
        "longitude": (6, 0, 1, 0, 5, -9.0, -7.0),
        "speed": (6, 0, 1, 0, 1, -3.0, 30.0),
        "maf": (6, 0, 0, 1, 0, 1.0, 9.9e13),
        "rpm": (6, 0, 0, 1, 0, 0.0, 900.0),
        "engine_load": (6, 1, 0, 0, 0, 1.0, 20.0),
        "recorded_at": (6, 1, 0, 0, 0, None, None),
    }
    assert report.repeated_rows.head()[0] == 2
    assert sorted(str(r.veh_id) for r in report.quarantine.collect()) == ["B", "None"]
    cleaned = clean_readings(typed_readings(export, PARQUET_COLUMNS))
    for name in DOUBLE_COLUMNS:
        assert sum(got[name][1:4]) == cleaned.where(f"{name} IS NULL").count()


def test_empty_export_has_a_row_per_column(spark, scratch):
    report = run_quality_job(spark, spark.createDataFrame([], SCHEMA), scratch)
    assert [tuple(r)[1:] for r in report.columns.collect()] == [(0, 0, 0, 0, 0, None, None)] * 9
    assert report.repeated_rows.head()[0] == 0 and report.quarantine.count() == 0
