"""Stream ingest: envelopes in, valid readings and a reject table out.

One pass decodes each envelope's base64 JSON into a string map and judges it
with native expressions only, so no payload can fail the job: a bad one gets
the first reject reason that applies, in this order: malformed,
missing_fields, bad_vehicle_id, bad_timestamp, bad_number. Every envelope is
either a reading or a reject, never both, never neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import payload as P
from fleetscope.functions.cleaning import bucket_of, epoch_seconds
from fleetscope.settings import MEASURE_COLUMNS, MEASURE_FIELDS

READING_COLUMNS = (
    "seq",
    "vehicle_id",
    "epoch_s",
    "event_time",
    "speed",
    "rpm",
    "engine_load",
    "maf",
    "latitude",
    "longitude",
    "ingest_s",
)
FLAT_COLUMNS = tuple(f"flat_{c}" for c in ("vehicle_id", "timestamp", *MEASURE_COLUMNS))
REJECT_COLUMNS = ("seq", "partition_key", "data", "arrival_time", "reject_reason", "missing_fields")


def _any_null(columns: tuple[str, ...]):
    condition = F.col(columns[0]).isNull()
    for column in columns[1:]:
        condition = condition | F.col(column).isNull()
    return condition


def _with_text(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their decoded JSON text and its members as a string map."""
    decoded = envelopes.select("seq", "partition_key", "data", "arrival_time", P.decoded_text("data").alias("text"))
    return decoded.withColumn("payload", P.json_members("text"))


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Each envelope with its payload map (null when undecodable)."""
    return envelopes.select("seq", "partition_key", "arrival_time", P.payload_map("data").alias("payload"))


def validate_required(envelopes: DataFrame) -> DataFrame:
    """Per decodable envelope, the required members that are absent."""
    decoded = _with_text(envelopes)
    checked = _rows_where(
        decoded, F.col("payload").isNotNull(), [F.col("seq"), P.missing_fields("payload").alias("missing_fields")]
    )
    return checked.select("seq", "missing_fields", (F.size("missing_fields") == 0).alias("is_complete"))


def _typed(payload: str = "payload", text: str = "text") -> list:
    m = F.col(payload)
    return [P.vehicle_id_text(m["vehicleId"], F.col(text)).alias("vehicle_id")] + [
        P.measure_value(m[field]).alias(column) for field, column in MEASURE_FIELDS
    ]


def coerce_fields(envelopes: DataFrame) -> DataFrame:
    """Complete payloads with their id as text and measures as numbers, or a reason."""
    decoded = _with_text(envelopes)
    is_complete = F.col("payload").isNotNull() & (F.size(P.missing_fields("payload")) == 0)
    complete = _rows_where(decoded, is_complete, [F.col("seq"), *_typed()])
    bad_number = _any_null(MEASURE_COLUMNS)
    reason = F.when(F.col("vehicle_id").isNull(), F.lit("bad_vehicle_id")).when(bad_number, F.lit("bad_number"))
    judged = complete.withColumn("reason", reason)
    keep = F.col("reason").isNull()
    return judged.select(
        "seq",
        *[F.when(keep, F.col(c)).alias(c) for c in ("vehicle_id",) + MEASURE_COLUMNS],
        "reason",
    )


def normalize_epoch(envelopes: DataFrame) -> DataFrame:
    """Per payload with a timestamp member, that member normalised to epoch seconds."""
    decoded = decode_envelopes(envelopes)
    has_timestamp = F.coalesce(F.map_contains_key(F.col("payload"), "timestamp"), F.lit(False))
    raw = F.col("payload")["timestamp"].alias("raw_timestamp")
    timestamps = _rows_where(decoded, has_timestamp, [F.col("seq"), raw])
    staged = (
        timestamps
        .withColumn("truncated", P.truncated_epoch(F.col("raw_timestamp")))
        .withColumn("seconds", P.seconds_from_truncated(F.col("truncated")))
        .withColumn("epoch_s", P.valid_epoch(F.col("seconds")))
    )
    return staged.select(
        "seq",
        "raw_timestamp",
        "epoch_s",
        F.timestamp_seconds("epoch_s").alias("event_time"),
        F.col("epoch_s").isNotNull().alias("is_valid"),
    )


def with_flat_members(decoded: DataFrame) -> DataFrame:
    """Decoded envelopes with the required members of flat payloads, and whether all of them were found.

    Nearly every payload is a flat object of plain strings and numbers. Its members are cut out
    of the text, which costs a fraction of a JSON parse; all other payloads are left to the parser.
    """
    text = F.col("text")
    members = [P.flat_member(text, "vehicleId", P.FLAT_ID), P.flat_member(text, "timestamp", P.FLAT_SECONDS)]
    members += [P.flat_member(text, field, P.FLAT_NUMBER) for field, _ in MEASURE_FIELDS]
    cut = decoded.select("*", *[m.alias(c) for m, c in zip(members, FLAT_COLUMNS)])
    is_flat = text.rlike(P.FLAT_OBJECT)
    for column in FLAT_COLUMNS:
        is_flat = is_flat & (F.col(column) != "")
    return cut.withColumn("is_flat", F.coalesce(is_flat, F.lit(False)))


def classify_envelopes(envelopes: DataFrame) -> DataFrame:
    """Judge every envelope once: typed reading columns plus ``reject_reason``.

    Works on batch and streaming DataFrames alike; ``reject_reason`` is null
    for a valid reading. Each step is its own column, so the optimizer never
    has to copy one step's expression into the next.
    """
    envelope = ("seq", "partition_key", "data", "arrival_time")
    flat = with_flat_members(envelopes.select(*envelope, P.decoded_text("data").alias("text")))
    members = [F.col("payload")[field].alias(f"raw_{column}") for field, column in MEASURE_FIELDS]
    is_flat = F.col("is_flat")
    decoded = flat.withColumn("payload", F.when(~is_flat, P.json_members("text"))).select(
        *envelope,
        "text",
        "is_flat",
        *FLAT_COLUMNS,
        (~is_flat & F.col("payload").isNull()).alias("malformed"),
        P.missing_fields("payload").alias("missing_fields"),
        F.col("payload")["vehicleId"].alias("raw_vehicle_id"),
        F.col("payload")["timestamp"].alias("raw_timestamp"),
        *members,
    )

    def typed(column: str, flat_value, judged):
        return F.when(is_flat, flat_value).otherwise(judged).alias(column)

    parsed = decoded.select(
        *envelope,
        "malformed",
        "missing_fields",
        typed("vehicle_id", F.replace("flat_vehicle_id", F.lit('"')), P.vehicle_id_text(F.col("raw_vehicle_id"), F.col("text"))),
        typed("truncated_epoch", F.col("flat_timestamp").try_cast("bigint"), P.truncated_epoch(F.col("raw_timestamp"))),
        *[typed(c, F.col(f"flat_{c}").try_cast("double"), P.numeric_text_value(F.col(f"raw_{c}"))) for c in MEASURE_COLUMNS],
    )
    checked = parsed.select(
        "seq",
        "partition_key",
        "data",
        "arrival_time",
        "malformed",
        "missing_fields",
        "vehicle_id",
        P.seconds_from_truncated(F.col("truncated_epoch")).alias("seconds"),
        *[P.usable_measure(F.col(c)).alias(c) for c in MEASURE_COLUMNS],
    ).withColumn("epoch_s", P.valid_epoch(F.col("seconds")))
    bad_number = _any_null(MEASURE_COLUMNS)
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.size("missing_fields") > 0, F.lit("missing_fields"))
        .when(F.col("vehicle_id").isNull(), F.lit("bad_vehicle_id"))
        .when(F.col("epoch_s").isNull(), F.lit("bad_timestamp"))
        .when(bad_number, F.lit("bad_number"))
    )
    return checked.select(
        "seq",
        "partition_key",
        "data",
        "arrival_time",
        F.coalesce(F.col("missing_fields"), F.array().cast("array<string>")).alias("missing_fields"),
        "vehicle_id",
        "epoch_s",
        F.timestamp_seconds("epoch_s").alias("event_time"),
        *MEASURE_COLUMNS,
        epoch_seconds("arrival_time").alias("ingest_s"),
        reason.alias("reject_reason"),
    )


def without_read_payloads(classified: DataFrame) -> DataFrame:
    """Classified envelopes whose raw payload and key are kept for rejects only: far smaller to cache."""
    rejected = F.col("reject_reason").isNotNull()
    return classified.withColumns({c: F.when(rejected, F.col(c)) for c in ("partition_key", "data")})


def _rows_where(df: DataFrame, condition, columns: list) -> DataFrame:
    """Rows meeting ``condition``, as a generator rather than a filter.

    A filter would be pushed below the projections that compute its
    condition, and the optimizer would copy the whole classification into
    it; a generator keeps the judgement computed once per envelope.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def readings_of(classified: DataFrame) -> DataFrame:
    """The valid readings of classified envelopes."""
    return _rows_where(classified, F.col("reject_reason").isNull(), [F.col(c) for c in READING_COLUMNS])


def rejects_of(classified: DataFrame) -> DataFrame:
    """The quarantined envelopes of classified envelopes, with reason and missing members."""
    missing = (
        F.when(F.col("reject_reason") == "missing_fields", F.col("missing_fields"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing_fields")
    )
    columns = [F.col(c) for c in ("seq", "partition_key", "data", "arrival_time", "reject_reason")] + [missing]
    return _rows_where(classified, F.col("reject_reason").isNotNull(), columns)


def ingest_readings(envelopes: DataFrame) -> DataFrame:
    return readings_of(classify_envelopes(envelopes))


def ingest_rejects(envelopes: DataFrame) -> DataFrame:
    return rejects_of(classify_envelopes(envelopes))


def ingest_tally(envelopes: DataFrame) -> DataFrame:
    """Delivered envelopes per outcome: ``accepted`` or the reject reason."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return (
        classify_envelopes(envelopes)
        .groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("envelope_count"))
    )


def late_arrivals(readings: DataFrame, max_lateness_s: int = 7200, bucket_seconds: int = 60) -> DataFrame:
    """Readings that arrived more than ``max_lateness_s`` after their event time."""
    lateness = F.col("ingest_s") - F.col("epoch_s")
    return readings.where(lateness > F.lit(max_lateness_s)).select(
        "seq",
        "vehicle_id",
        "epoch_s",
        "ingest_s",
        bucket_of("epoch_s", bucket_seconds).alias("bucket_id"),
        lateness.alias("lateness_s"),
    )
