"""Learn the fleet's air-flow line, store it, and report the vehicles that depart from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.air_flow import air_flow_errors, fitted_line
from fleetscope.session import new_work_dir
from fleetscope.sources.history import history_path, read_history
from fleetscope.sources.snapshots import latest_snapshot, mark_ready, new_snapshot


def learn_air_flow(spark: SparkSession, readings: DataFrame, model_root: str) -> None:
    """Fit the line and publish it as the newest model under ``model_root``."""
    snapshot = new_snapshot(model_root)
    fitted_line(readings).coalesce(1).write.mode("errorifexists").parquet(f"{snapshot}/line")
    mark_ready(spark, snapshot)


def air_flow_report(spark: SparkSession, readings: DataFrame, model_root: str) -> DataFrame:
    """Score readings, the learned or newer ones, against the newest stored line."""
    snapshot = latest_snapshot(spark, model_root)
    if snapshot is None:
        raise FileNotFoundError(f"no air-flow model under {model_root}")
    line = spark.read.parquet(f"{snapshot}/line").first()
    return air_flow_errors(readings, F.lit(line.intercept), F.lit(line.slope))


def maf_fault_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the line over a tables folder's history, then report every vehicle's errors."""
    readings, root = read_history(spark, history_path(tables_dir)), new_work_dir(spark, "air-flow-model")
    learn_air_flow(spark, readings, root)
    return air_flow_report(spark, readings, root)
