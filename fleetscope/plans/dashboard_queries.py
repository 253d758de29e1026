"""Queries answering the dashboard's request log, ``<tables_dir>/api_requests.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import history as H
from fleetscope.operators import serving as SV
from fleetscope.plans.history_job import run_history_job, serving_path, stored_serving
from fleetscope.session import new_work_dir
from fleetscope.sources.history import history_path, read_history
from fleetscope.sources.requests import read_requests, requests_path


def vehicle_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged vehicle-page request with that vehicle's historical stats, or not found."""
    stats = H.vehicle_stats(read_history(spark, history_path(tables_dir)))
    return SV.vehicle_lookup(read_requests(spark, requests_path(tables_dir)), stats)


def batch_page_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged history-page request, answered from a serving table stored once for all of them."""
    root = new_work_dir(spark, "history-pages")
    run_history_job(spark, read_history(spark, history_path(tables_dir)), root)
    requests = read_requests(spark, requests_path(tables_dir))
    return SV.batch_page_answers(requests, stored_serving(spark, root), serving_path(spark, root))
