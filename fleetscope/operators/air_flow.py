"""How air flow follows engine speed and load, and which vehicles depart from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What an engine can plausibly report; other readings teach nothing and are not judged.
PLAUSIBLE = "maf BETWEEN 0 AND 1000 AND rpm BETWEEN 1 AND 10000 AND engine_load BETWEEN 0 AND 100"
WORK = "rpm * engine_load"


def judged_readings(readings: DataFrame) -> DataFrame:
    return readings.where("vehicle_id IS NOT NULL").where(PLAUSIBLE)


def fitted_line(readings: DataFrame) -> DataFrame:
    """One row: the line ``intercept + slope * rpm * engine_load`` with the least squared errors against air flow.

    Spark's regression aggregates keep running means and centred sums, which merge
    across tasks without the loss of digits that plain sums of squares suffer.
    Readings that all have the same engine work give a level line at the mean.
    """
    return judged_readings(readings).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.coalesce(F.regr_intercept("maf", F.expr(WORK)), F.avg("maf")).alias("intercept"),
        F.coalesce(F.regr_slope("maf", F.expr(WORK)), F.when(F.avg("maf").isNotNull(), 0.0)).alias("slope"),
    )


def air_flow_errors(readings: DataFrame, intercept: Column, slope: Column) -> DataFrame:
    """Per vehicle: how far its air flow lies from the line, on average and as a root mean square.

    A mean far from 0 hints at a faulty sensor or a leak in the intake.
    """
    errors = judged_readings(readings).select("vehicle_id", (F.col("maf") - (intercept + slope * F.expr(WORK))).alias("error"))
    return errors.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("error").alias("mean_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rms_error"),
    )
