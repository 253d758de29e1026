"""What is unusable in the raw sensor export, before a batch run reads it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.cleaning import finite_or_null
from fleetscope.settings import MAGNITUDE_LIMIT
from fleetscope.sources.history import DOUBLE_COLUMNS, PARQUET_COLUMNS


def _column_figures(name: str) -> Column:
    value, size, never = F.col(name), F.abs(F.col(name).try_cast("double")), F.lit(False)
    measured = name in DOUBLE_COLUMNS
    usable = finite_or_null(name) if measured else value.cast("double") if name == "trip" else F.lit(None).cast("double")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        # NaN sorts above infinity
        F.count_if(size >= F.lit(math.inf) if measured else never).alias("non_finite_count"),
        F.count_if((size >= MAGNITUDE_LIMIT) & (size < F.lit(math.inf)) if measured else never).alias("oversized_count"),
        F.count_if(usable < 0).alias("negative_count"),
        F.min(usable).alias("min_value"),
        F.max(usable).alias("max_value"),
    )


def column_quality(export: DataFrame) -> DataFrame:
    """One row per export column: rows, nulls, non-finite, oversized and negative values, and the usable range.

    Everything comes from one aggregation over one scan. An empty export still
    gives every column's row. Ids and times have no range.
    """
    figures = export.agg(F.array(*(_column_figures(name) for name in PARQUET_COLUMNS)).alias("figures"))
    return figures.select(F.inline("figures"))


def repeated_rows(export: DataFrame) -> DataFrame:
    """One row: how many rows repeat an earlier one in every column."""
    copies = export.groupBy(*PARQUET_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("copies"))
    return copies.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("repeated_rows"))


def unplaceable_rows(export: DataFrame) -> DataFrame:
    """The rows without a vehicle or a time."""
    return export.where("veh_id IS NULL OR recorded_at IS NULL")
