"""The historical sensor export, read by column name into typed, cleaned readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import epoch_seconds, finite_or_null

# Export column -> reading column, for the Parquet export.
PARQUET_COLUMNS = {
    "veh_id": "vehicle_id",
    "trip": "trip",
    "latitude": "latitude",
    "longitude": "longitude",
    "speed": "speed",
    "maf": "maf",
    "rpm": "rpm",
    "engine_load": "engine_load",
    "recorded_at": "recorded_at",
}

# Header of the raw CSV export -> reading column.
CSV_COLUMNS = {
    "VehId": "vehicle_id",
    "Trip": "trip",
    "Latitude[deg]": "latitude",
    "Longitude[deg]": "longitude",
    "Vehicle Speed[km/h]": "speed",
    "MAF[g/sec]": "maf",
    "Engine RPM[RPM]": "rpm",
    "Absolute Load[%]": "engine_load",
    "Timestamp": "recorded_at",
}

READING_TYPES = {
    "vehicle_id": "string",
    "trip": "bigint",
    "latitude": "double",
    "longitude": "double",
    "speed": "double",
    "maf": "double",
    "rpm": "double",
    "engine_load": "double",
    "recorded_at": "timestamp",
}

DOUBLE_COLUMNS = ("latitude", "longitude", "speed", "maf", "rpm", "engine_load")

SCAN_COLUMNS = tuple(READING_TYPES) + ("epoch_s",)


def typed_readings(raw: DataFrame, names: dict[str, str]) -> DataFrame:
    """Select the known columns by name and type them; absent ones become null.

    Extra or reordered columns are fine. Values that do not parse become null
    instead of failing the job.
    """
    present = set(raw.columns)
    by_target = {target: source for source, target in names.items() if source in present}
    cols = []
    for target, type_name in READING_TYPES.items():
        if target in by_target:
            source = F.col(f"`{by_target[target]}`")
            if target == "vehicle_id":
                cols.append(source.cast("string").alias(target))
            else:
                cols.append(source.try_cast(type_name).alias(target))
        else:
            cols.append(F.lit(None).cast(type_name).alias(target))
    return raw.select(*cols)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Null out non-finite and huge measures and add whole epoch seconds.

    The id is kept exactly as exported: ``1003.0`` and ``1003 `` stay
    vehicles of their own.
    """
    return readings.select(
        "vehicle_id",
        "trip",
        *[finite_or_null(c).alias(c) for c in ("latitude", "longitude", "speed", "maf", "rpm", "engine_load")],
        "recorded_at",
        epoch_seconds("recorded_at").alias("epoch_s"),
    )


def read_history(spark: SparkSession, path: str, fmt: str = "parquet", prefilter: Column | None = None) -> DataFrame:
    """Read the export (Parquet, or CSV with its original header) into cleaned readings.

    CSV is read as text and cast by name, which avoids the extra pass that
    schema inference costs. ``prefilter`` is a condition on the raw Parquet
    columns, applied before cleaning so that Parquet can skip data with it;
    it must keep every row the caller's own filter on cleaned values keeps
    (cleaning only turns garbage into null, so ``speed > 120`` on raw values
    keeps every reading whose cleaned speed is above 120).
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        if prefilter is not None:
            raw = raw.where(prefilter)
        names = PARQUET_COLUMNS
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        names = {**CSV_COLUMNS, **PARQUET_COLUMNS}
    else:
        raise ValueError(f"unsupported history format: {fmt}")
    return clean_readings(typed_readings(raw, names))


def history_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/history_readings.parquet"
