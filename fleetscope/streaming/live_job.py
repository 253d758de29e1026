"""The live job: envelopes in as a stream; archive, telemetry, alert, reject and bucket tables out.

Three checkpointed queries share one source:

1. **archive** appends every raw envelope to Parquet, partitioned by arrival
   date, through Spark's exactly-once file sink.
2. **rows** judges each micro-batch once and writes its telemetry, alerts,
   rejects, top-speed candidates, per-bucket reading counts and last known
   vehicle states, each into the table's own ``batch_id=N`` folder. A replayed
   micro-batch overwrites the same folder, so it changes nothing.
3. **buckets** keeps per-minute state in Spark's state store with an
   event-time watermark, in update mode, so an open minute is visible after
   every micro-batch. A minute's state is split by vehicle. Each micro-batch
   writes the parts it changed into ``version=2N``; readers take the fullest
   version of each part and merge them.

Readings later than the watermark reach the archive and the rows tables but
not the bucket state; ``repair_late_buckets`` recomputes exactly those
buckets from the archive. Readings whose clocks lead arrival by more than
``max_clock_lead_s`` are kept out of the watermark (one bad clock would
otherwise close every open minute) and repaired the same way.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.cleaning import bucket_of, utc_date
from fleetscope.operators import buckets as B
from fleetscope.operators import ingest as I
from fleetscope.operators import live_tables as LT
from fleetscope.settings import (
    DEFAULT_LIMITS,
    DEFAULT_RETENTION,
    DEFAULT_STREAM,
    DEFAULT_WINDOWS,
    Limits,
    Retention,
    StreamSettings,
    Windows,
)
from fleetscope.streaming import layout as folders
from fleetscope.streaming import tables as T
from fleetscope.streaming.layout import LiveLayout
from fleetscope.streaming.repair import repair_late_buckets


def _write_batch(df: DataFrame, path: str, batch_id: int, partition: str = "batch_id") -> None:
    """Write one micro-batch's rows into that batch's own folder.

    The folder belongs to this micro-batch of this job alone; when the
    checkpoint replays the batch after a failure, the replay rewrites the
    same folder, so the table ends up as if the batch had run once.
    """
    df.write.mode("overwrite").parquet(folders.batch_folder(path, batch_id, partition))


def rows_batch_writer(layout: LiveLayout, limits: Limits, windows: Windows, retention: Retention):
    """The foreachBatch function of the rows query.

    The batch is judged once and cached; the reject table is written first,
    which fills the cache, and the reading tables are then written
    concurrently, as independent Spark jobs over the cached batch.
    Telemetry is stored as scored readings; readers keep the greatest seq per
    vehicle and second. The first batch of a generation takes over all
    vehicles known before, so that readers need no older generation.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = I.without_read_payloads(I.classify_envelopes(batch)).persist()
        try:
            _write_batch(I.rejects_of(classified), layout.table("rejects"), batch_id)
            readings = I.readings_of(classified)
            counts = readings.groupBy(
                bucket_of("epoch_s", windows.bucket_seconds).alias("bucket_id"),
                utc_date(F.timestamp_seconds("ingest_s")).alias("ingest_date"),
            ).agg(F.count(F.lit(1)).alias("reading_count"), F.max("ingest_s").alias("last_ingest_s"))
            vehicles = LT.latest_per_vehicle(LT.vehicle_sightings(readings, limits))
            if batch_id and batch_id % folders.GENERATION == 0:
                known = T.vehicle_sightings(batch.sparkSession, layout.root, before=batch_id)
                vehicles = LT.latest_per_vehicle(known.unionByName(vehicles))
            outputs = [
                (vehicles, "vehicles"),
                (LT.scored_telemetry(readings, limits, retention), "telemetry"),
                (LT.alert_rows(readings, limits), "alerts"),
                (B.bucket_top_speeds(readings, windows, B.CANDIDATE_COLUMNS), "top_candidates"),
                (counts, "bucket_counts"),
            ]
            with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
                futures = [pool.submit(_write_batch, df, layout.table(name), batch_id) for df, name in outputs]
                for future in futures:
                    future.result()
        finally:
            classified.unpersist()

    return write


def buckets_batch_writer(layout: LiveLayout):
    """The foreachBatch function of the bucket query: changed buckets as one version."""

    def write(changed: DataFrame, batch_id: int) -> None:
        _write_batch(changed, layout.table("buckets"), 2 * batch_id, partition="version")

    return write


def bucket_stream(envelopes: DataFrame, limits: Limits, windows: Windows, stream: StreamSettings) -> DataFrame:
    """Watermarked per-minute state over the valid readings of a stream."""
    readings = I.readings_of(I.classify_envelopes(envelopes))
    in_time = readings.where(F.col("epoch_s") <= F.col("ingest_s") + F.lit(stream.max_clock_lead_s))
    minute = F.window("event_time", f"{windows.bucket_seconds} seconds")
    return (
        in_time.withWatermark("event_time", f"{stream.watermark_s} seconds")
        .groupBy(minute.alias("minute"), B.vehicle_part(stream.bucket_parts).alias("part"))
        .agg(*B.bucket_state_aggs(limits), F.max("ingest_s").alias("last_ingest_s"))
        .select(
            (F.unix_seconds(F.col("minute.start")) / F.lit(windows.bucket_seconds)).cast("bigint").alias("bucket_id"),
            "part",
            "reading_count",
            "speed_total",
            "rpm_total",
            "load_total",
            "health_sum",
            "high_rpm_count",
            "high_load_count",
            F.array_sort("active_vehicle_ids").alias("active_vehicle_ids"),
            "last_ingest_s",
        )
    )


def start_live_job(
    spark: SparkSession,
    envelopes: DataFrame,
    root: str,
    limits: Limits = DEFAULT_LIMITS,
    windows: Windows = DEFAULT_WINDOWS,
    retention: Retention = DEFAULT_RETENTION,
    stream: StreamSettings = DEFAULT_STREAM,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the three queries over a streaming DataFrame of envelopes.

    With ``available_now`` each query processes what the source holds and
    stops; otherwise they run on ``processing_time`` triggers until stopped.
    """
    layout = LiveLayout(root.rstrip("/"))

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        if processing_time:
            return writer.trigger(processingTime=processing_time)
        return writer

    archive = (
        envelopes.withColumn("ingest_date", utc_date("arrival_time"))
        .writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("checkpointLocation", layout.checkpoint("archive"))
        .option("path", layout.archive)
    )
    rows = envelopes.writeStream.foreachBatch(rows_batch_writer(layout, limits, windows, retention)).option(
        "checkpointLocation", layout.checkpoint("rows")
    )
    buckets = (
        bucket_stream(envelopes, limits, windows, stream)
        .writeStream.outputMode("update")
        .foreachBatch(buckets_batch_writer(layout))
        .option("checkpointLocation", layout.checkpoint("buckets"))
    )
    return [trigger(archive).start(), trigger(rows).start(), trigger(buckets).start()]


def run_live_job(
    spark: SparkSession,
    envelopes: DataFrame,
    root: str,
    limits: Limits = DEFAULT_LIMITS,
    windows: Windows = DEFAULT_WINDOWS,
    retention: Retention = DEFAULT_RETENTION,
    stream: StreamSettings = DEFAULT_STREAM,
) -> int:
    """Run the job over everything the source holds now, then repair late buckets.

    Returns the number of buckets the repair recomputed.
    """
    queries = start_live_job(spark, envelopes, root, limits, windows, retention, stream, available_now=True)
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    return repair_late_buckets(spark, root, limits, windows, stream)
