"""Tables written to the shared work folder between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetscope.session import work_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet under the shared work folder and read them back.

    Later steps then read a finished table. A lost executor costs only its
    running tasks, never the steps before, and values such as row numbers
    stay as they were written.
    """
    spark = rows.sparkSession
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
