"""Check the sensor export before a batch run, and set aside what cannot be placed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import export_quality as Q
from fleetscope.session import new_work_dir
from fleetscope.sources.history import history_path
from fleetscope.sources.snapshots import mark_ready, new_snapshot


@dataclass
class QualityReport:
    """The stored results of a check."""

    columns: DataFrame
    repeated_rows: DataFrame
    quarantine: DataFrame


def run_quality_job(spark: SparkSession, export: DataFrame, table_root: str) -> QualityReport:
    """Store a snapshot under ``table_root``: figures per column, the repeated rows' number, and a quarantine table."""
    snapshot = new_snapshot(table_root)
    results = {
        "columns": Q.column_quality(export),
        "repeated_rows": Q.repeated_rows(export),
        "quarantine": Q.unplaceable_rows(export),
    }
    for name, rows in results.items():
        rows.write.mode("errorifexists").parquet(f"{snapshot}/{name}")
    mark_ready(spark, snapshot)
    return QualityReport(*(spark.read.schema(r.schema).parquet(f"{snapshot}/{n}") for n, r in results.items()))


def history_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures per column of a tables folder's export."""
    export = spark.read.parquet(history_path(tables_dir))
    return run_quality_job(spark, export, new_work_dir(spark, "export-quality")).columns
