"""Row-set comparison of Spark results with DuckDB or Python expectations."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb


def normalise(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), places) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    return value


def spark_rows(df, places: int = 6) -> Counter:
    return Counter(tuple(normalise(v, places) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str, places: int = 6) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("history_readings", "stream_envelopes", "api_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(normalise(v, places) for v in row) for row in rows)


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
