"""Send notifications from the live stream: a checkpointed query of its own beside the live job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import ingest as I
from fleetscope.operators import notifications as N
from fleetscope.settings import DEFAULT_LIMITS, DEFAULT_STREAM, Limits, StreamSettings
from fleetscope.streaming import layout as folders
from fleetscope.streaming.layout import LiveLayout

TABLE = "notifications"


def _memory(spark: SparkSession, table: str, before: int) -> DataFrame:
    """What earlier micro-batches knew of every vehicle and limit. A generation begins with all that was known."""
    newest = folders.complete_generation(spark, table, before)
    if newest is None:
        return spark.createDataFrame([], N.SCHEMA)
    return N.latest_memory(spark.read.parquet(newest).where(f"batch_id < {before}").drop("batch_id"))


def notification_writer(root: str, limits: Limits = DEFAULT_LIMITS, stream: StreamSettings = DEFAULT_STREAM):
    """The foreachBatch function: stores a micro-batch's notifications and memory in a folder of its own.

    It reads only the folders of earlier micro-batches, so a replay writes the same rows again.
    """
    table = LiveLayout(root.rstrip("/")).table(TABLE)

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = N.fresh_alerts(I.readings_of(I.classify_envelopes(batch)), limits, stream.old_news_s)
        memory = _memory(batch.sparkSession, table, batch_id)
        rows = N.notified(alerts, memory, stream.quiet_s, keep_all=batch_id % folders.GENERATION == 0)
        rows.write.mode("overwrite").parquet(folders.batch_folder(table, batch_id))

    return write


def run_notifier(envelopes: DataFrame, root: str, limits: Limits = DEFAULT_LIMITS, stream: StreamSettings = DEFAULT_STREAM) -> None:
    """Notify about everything that the stream holds now, going on where the last run stopped.

    The stream delivers envelopes in the order of their seq; copies may come again later.
    """
    writer = envelopes.writeStream.foreachBatch(notification_writer(root, limits, stream))
    checkpoint = LiveLayout(root.rstrip("/")).checkpoint(TABLE)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def notifications(spark: SparkSession, root: str) -> DataFrame:
    """All notifications sent so far."""
    table = LiveLayout(root.rstrip("/")).table(TABLE)
    found = folders.generation_folders(spark, table)
    rows = spark.read.option("basePath", table).parquet(*found) if found else spark.createDataFrame([], N.SCHEMA)
    return rows.where("NOT is_memory").select(*N.NOTIFICATION_COLUMNS)
