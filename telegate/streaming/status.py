"""The live status of every device: its newest reading, last message and what was wrong with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telegate.operators.gate import tag_messages
from telegate.sinks.snapshot import apply_increment, bucket_of, read_snapshot

LAST = "struct<last_seen_at: timestamp, seq: bigint, last_error_codes: array<string>>"
READING = "struct<reading_at: timestamp, seq: bigint, temperature_value: double, humidity_value: double>"
STATUS = f"device_id string, last {LAST}, reading {READING}"


def newest(rows: DataFrame) -> DataFrame:
    """One row per device with its newest message and reading; ties go to the greater ``seq``."""
    return rows.groupBy("device_id").agg(F.max("last").alias("last"), F.max("reading").alias("reading"))


def message_status(messages: DataFrame) -> DataFrame:
    """What each message says about its device.

    A reading counts at its payload time, but no later than it arrived, so that a device clock
    that runs ahead cannot hold back later readings.
    """
    time = F.least("event_timestamp", "ingest_ts").alias("reading_at")
    reading = F.struct(time, "seq", "temperature_value", "humidity_value")
    last = F.struct(F.col("ingest_ts").alias("last_seen_at"), "seq", F.col("error_codes").alias("last_error_codes"))
    tagged = tag_messages(messages).where(F.col("device_id").isNotNull())
    return tagged.select("device_id", last.cast(LAST).alias("last"), F.when(F.col("is_valid"), reading).cast(READING).alias("reading"))


def start_device_status(source: DataFrame, location: str, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the status of every device current in a stored table.

    The newest message wins whatever the order of delivery, so late messages and copies need no
    care, and a replayed micro-batch changes nothing.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_increment(newest(batch), location, bucket_of(F.col("device_id")), newest, batch_id)

    return (
        message_status(source)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_device_status(spark: SparkSession, location: str) -> DataFrame:
    """One row per device that was ever heard of; no reading means three nulls."""
    rows = read_snapshot(spark, location, STATUS)
    return rows.select(
        "device_id", "last.last_seen_at", "last.last_error_codes", "reading.reading_at", "reading.temperature_value", "reading.humidity_value"
    )
