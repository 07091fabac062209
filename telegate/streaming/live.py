"""Live dashboards over the gate: per-minute error rate, throughput and the
devices with the most rejects, refreshed on every trigger.

Each is one streaming query: the envelope stream goes through the gate and is reduced to one
compact row per message. Every micro-batch drops copies of earlier messages, counts the rest
and adds the counts to a stored table, as the increment that bears its number: a micro-batch
that is replayed after a failure is not counted again. Only the touched partitions (a month, or
a hash of the device) are read and written, and a reader scans the current rows only.

A late message updates its old minute. The ids of past messages take about one bit each; the
counts are one row per minute, window or device.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telegate.functions.timefn import minute_bucket
from telegate.operators.contract import TELEMETRY, Contract
from telegate.operators.gate import tag_messages
from telegate.operators.metric_store import add_minute_counts, read_metric_table
from telegate.operators.metrics import top_devices
from telegate.sinks.snapshot import add_up, apply_increment, bucket_of, month_of, read_snapshot
from telegate.streaming.seen import first_deliveries


def message_outcomes(
    source: DataFrame, contract: Contract = TELEMETRY
) -> DataFrame:
    """One compact row per delivered message of an envelope stream: route, the
    device a table records, and the time it counts at (payload time when clean,
    arrival time when rejected)."""
    tagged = tag_messages(source, contract)
    clean = F.col("is_valid")
    return tagged.select(
        "seq",
        clean.alias("is_clean"),
        F.when(clean, F.col("device_id")).otherwise(F.col("dead_letter_device_id")).alias(
            "device_id"
        ),
        F.when(clean, F.col("event_timestamp")).otherwise(F.col("ingest_ts")).alias("metric_time"),
    )


def _start_counting(
    source: DataFrame,
    checkpoint_location: str,
    trigger: dict | None,
    count: Callable[[DataFrame, int], bool],
) -> StreamingQuery:
    """Hand the outcomes of each micro-batch's new messages to ``count``, with its number."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            count(first_deliveries(batch, f"{checkpoint_location}/seen", batch_id), batch_id)
        finally:
            batch.unpersist()

    return (
        message_outcomes(source)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def start_live_error_rate(
    source: DataFrame,
    location: str,
    checkpoint_location: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-minute clean and rejected counts (non-null devices), kept current."""
    known, clean = F.col("device_id").isNotNull(), F.col("is_clean")

    def count(outcomes: DataFrame, batch_id: int) -> bool:
        minutes = outcomes.groupBy(minute_bucket("metric_time").alias("metric_minute")).agg(
            F.count_if(clean & known).alias("final_clean_count"),
            F.count_if(~clean & known).alias("final_error_count"),
        )
        return add_minute_counts(minutes, location, batch_id)

    return _start_counting(source, checkpoint_location, trigger, count)


def read_live_error_rate(spark: SparkSession, location: str) -> DataFrame:
    """The live per-minute error rate as it stands."""
    return read_metric_table(spark, location)


WINDOW_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("clean_events", T.LongType()),
        T.StructField("rejected_events", T.LongType()),
    ]
)


def start_live_throughput(
    source: DataFrame,
    location: str,
    checkpoint_location: str,
    width_seconds: int = 60,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean and rejected events per tumbling window, kept current."""
    clean, keys = F.col("is_clean"), ["window_start", "window_end"]
    counts = ["clean_events", "rejected_events"]

    def count(outcomes: DataFrame, batch_id: int) -> bool:
        windows = (
            outcomes.where(F.col("metric_time").isNotNull())
            .groupBy(F.window("metric_time", f"{width_seconds} seconds").alias("w"))
            .agg(F.count_if(clean).alias("clean_events"), F.count_if(~clean).alias("rejected_events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *counts)
        )
        return apply_increment(windows, location, month_of(F.col("window_start")), add_up(keys, counts), batch_id)

    return _start_counting(source, checkpoint_location, trigger, count)


def read_live_throughput(spark: SparkSession, location: str, width_seconds: int = 60) -> DataFrame:
    """Live throughput as it stands: counts per window and events per second."""
    latest = read_snapshot(spark, location, WINDOW_COUNTS_SCHEMA)
    total = F.col("clean_events") + F.col("rejected_events")
    return latest.select(
        "window_start",
        "window_end",
        "clean_events",
        "rejected_events",
        total.alias("total_events"),
        (total / F.lit(float(width_seconds))).alias("events_per_second"),
    )


DEVICE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("reject_count", T.LongType())]
)


def start_live_rejects_by_device(
    source: DataFrame,
    location: str,
    checkpoint_location: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rejected messages per dead-letter device (null devices skipped), kept current."""

    def count(outcomes: DataFrame, batch_id: int) -> bool:
        rejected = outcomes.where(~F.col("is_clean") & F.col("device_id").isNotNull())
        devices = rejected.groupBy("device_id").agg(F.count("*").alias("reject_count"))
        return apply_increment(devices, location, bucket_of(F.col("device_id")), add_up(["device_id"], ["reject_count"]), batch_id)

    return _start_counting(source, checkpoint_location, trigger, count)


def read_live_top_error_devices(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most rejects as the live counts stand."""
    latest = read_snapshot(spark, location, DEVICE_COUNTS_SCHEMA)
    return top_devices(latest, "reject_count", k)


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise on failure.

    With ``timeout_seconds``, a query that takes longer is stopped and raises too."""
    finished = query.awaitTermination(timeout_seconds)
    if timeout_seconds is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise query.exception()
