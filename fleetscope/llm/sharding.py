"""Deal rows into shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.ranking import ranked, spread
from fleetscope.llm.store import stored

ROWS_PER_FILE = 1_000_000


def interleaved_shards(
    rows: DataFrame, stratum: str, key: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 within a shard).

    Rows are shuffled by a seeded hash within their stratum and ranked. The rank
    as a fraction of the stratum's size places the row on a line from 0 to 1, on
    which every stratum is spread evenly. The line is cut into equal counts: shard
    sizes differ by one row at most, and so does a stratum's share, up to rounding
    at both cuts.

    Every input row gets one slot. Rows with a null stratum form a stratum of
    their own. Ties and repeated rows are ordered by all their columns, so a task
    that runs again gives the same result. An empty table gives an empty result.
    Input columns named ``shard`` or ``slot`` are replaced. Pass only the columns
    that are needed: all of them are shuffled.
    """
    row = F.struct(*rows.drop("shard", "slot").columns).alias("row")
    order = stored(rows.select(row, F.xxhash64(stratum).alias("stratum"), spread(key, seed=seed).alias("order")), "shard-order")
    within = ranked(order, ["stratum"], "order", ["row"])
    fraction = (F.col("_rank") + 0.5) / F.col("_total")
    place = (fraction * F.lit(float(2**63 - 1024))).cast("long").alias("order")
    whole = ranked(stored(within.select("row", "stratum", place), "shard-line"), [], "order", ["stratum", "row"])
    shards = whole.withColumn("shard", F.expr(f"_rank * {n_shards} div _total"))
    return shards.select(
        "row.*",
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"_rank - (shard * _total + {n_shards - 1}) div {n_shards}").alias("slot"),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, its files in slot order; large shards get several files."""
    part = F.expr(f"slot div {ROWS_PER_FILE}")
    (
        assigned.repartition("shard", part)
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
