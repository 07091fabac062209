"""Streaming jobs over the landed raw topic, run until the landed input is drained.

Each function reads ``telemetry_messages`` of ``tables_dir`` as a file stream,
runs its streaming query with an ``availableNow`` trigger into fresh locations
under the session's checkpoint folder, waits for it to finish, and returns what
the query wrote, read back as a DataFrame. In production the same ``start_*``
functions run with a processing-time trigger on a Kafka or file source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telegate import session
from telegate.functions.payload import repaired_text
from telegate.operators.gate import CLEAN_COLUMNS, DEAD_LETTER_COLUMNS, tag_messages
from telegate.sources.streams import file_message_stream
from telegate.sources.tables import ENVELOPE_SCHEMA, is_folder, read_table, table_location
from telegate.streaming import batches as stream_batches
from telegate.streaming import live, status
from telegate.streaming.gate import (
    read_clean_table,
    read_dead_letter_table,
    read_gate_tables,
    start_gate,
    without_copies,
)

DRAIN = {"availableNow": True}
MESSAGES_FILE = "telemetry_messages.parquet"


def _source(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """The topic table as a stream, whether it is one file or a folder of files."""
    session.prepare(spark)
    location = table_location(tables_dir, "telemetry_messages")
    if is_folder(spark, location):
        return file_message_stream(spark, location, keep=keep)
    return file_message_stream(spark, tables_dir, file_glob=MESSAGES_FILE, keep=keep)


def _run_gate(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    root = session.scratch_location(spark, "stream-gate")
    clean, dead = f"{root}/clean", f"{root}/dead_letter"
    query = start_gate(_source(spark, tables_dir), clean, dead, f"{root}/checkpoint", DRAIN)
    live.run_to_end(query)
    return clean, dead


def stream_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous gate drained over the landed topic: both written tables,
    one row per message, with its route."""
    clean, dead = _run_gate(spark, tables_dir)
    return read_gate_tables(spark, clean, dead)


def sink_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table as the continuous gate wrote it, read back."""
    clean, _ = _run_gate(spark, tables_dir)
    return read_clean_table(spark, clean).select(*CLEAN_COLUMNS)


def sink_dead_letter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table as the continuous gate wrote it, read back."""
    _, dead = _run_gate(spark, tables_dir)
    return read_dead_letter_table(spark, dead).select(*DEAD_LETTER_COLUMNS)


def source_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as an envelope stream, one row per message id, written by the
    exactly-once file sink and read back."""
    root = session.scratch_location(spark, "envelope-stream")
    query = (
        without_copies(_source(spark, tables_dir))
        .writeStream.format("parquet")
        .option("path", f"{root}/envelopes")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**DRAIN)
        .start()
    )
    live.run_to_end(query)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{root}/envelopes")


def stream_live_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-minute error rate kept live over the gate, as it stands at the end."""
    root = session.scratch_location(spark, "live-error-rate")
    query = live.start_live_error_rate(
        _source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", DRAIN
    )
    live.run_to_end(query)
    return live.read_live_error_rate(spark, f"{root}/table")


def stream_live_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate events per one-minute window kept live, as they stand at the end."""
    root = session.scratch_location(spark, "live-throughput")
    query = live.start_live_throughput(
        _source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", 60, DRAIN
    )
    live.run_to_end(query)
    return live.read_live_throughput(spark, f"{root}/table", 60)


def stream_live_top_error_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten devices with the most rejects, kept live, as they stand at the end."""
    root = session.scratch_location(spark, "live-top-devices")
    query = live.start_live_rejects_by_device(
        _source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", DRAIN
    )
    live.run_to_end(query)
    return live.read_live_top_error_devices(spark, f"{root}/table", 10)


def _collect(spark: SparkSession, tables_dir: str, name: str, key: str, rejected: bool) -> DataFrame:
    """Batches of the gate's accepted or rejected messages, collected on the stream."""
    root = session.scratch_location(spark, name)
    tagged = tag_messages(_source(spark, tables_dir, keep=["kafka_partition"]))
    if rejected:
        payload = F.when(~F.col("is_valid"), repaired_text("value"))
        fields = [F.lit("all").alias(key), F.col("dead_letter_device_id").alias("device_id"), payload.alias("raw_payload_content"), "error_reason"]
    else:
        fields = ["device_id", "event_timestamp", "temperature_value", "humidity_value"]
    rows = tagged.select("is_valid", "seq", "ingest_ts", *fields, F.col("kafka_partition").alias(stream_batches.PARTITION))
    partitions = read_table(spark, tables_dir, "telemetry_messages").select("kafka_partition").distinct().count()
    query = stream_batches.start_batch_collector(
        rows, f"{root}/table", f"{root}/checkpoint", trigger=DRAIN, key=key, partitions=partitions, belongs=F.col("is_valid") != rejected
    )
    live.run_to_end(query)
    return stream_batches.read_collected_batches(spark, f"{root}/table", rows.drop(stream_batches.PARTITION).schema, key)


def stream_collect_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write batches of each device's clean messages, collected on the stream."""
    return _collect(spark, tables_dir, "stream-batches", "device_id", rejected=False)


def stream_collect_reject_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write batches for the dead-letter table, cut from all rejected messages in one sequence."""
    found = _collect(spark, tables_dir, "stream-reject-batches", "sequence", rejected=True)
    return found.drop("sequence").withColumn("batch_index", F.col("batch_index").cast("long"))


def stream_device_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every device kept live, as it stands at the end."""
    root = session.scratch_location(spark, "device-status")
    live.run_to_end(status.start_device_status(_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", DRAIN))
    return status.read_device_status(spark, f"{root}/table")
