"""The live stream's raw envelopes, read as a batch table or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_SCHEMA = "seq bigint, partition_key string, data string, arrival_time timestamp"
ENVELOPE_COLUMNS = ("seq", "partition_key", "data", "arrival_time")


def envelopes_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/stream_envelopes.parquet"


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """All delivered envelopes as a batch DataFrame."""
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def read_envelope_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope files arriving in a folder, as a streaming DataFrame.

    Any other streaming source with the same four columns (a message broker,
    say) can be handed to the live job instead.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(*ENVELOPE_COLUMNS)
