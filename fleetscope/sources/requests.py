"""The dashboard's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def requests_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/api_requests.parquet"


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("request_id", "requested_at", "method", "path")
