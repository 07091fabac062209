"""The continuous quality gate: read the topic once, validate once, write twice.

One streaming query reads the envelope stream and validates every message. Each micro-batch
is kept in memory or on local disk, copies of messages are dropped, and the accepted rows are
appended to the clean table, the rejected ones, with their reasons, to the dead-letter table.

Restarts lose nothing and add nothing:

* progress is checkpointed, so a restarted query resumes after the last committed micro-batch;
* a micro-batch that is replayed after a failure carries the same rows, and what it has
  written already stays as it is (``telegate.sinks.files``).

The small files of finished micro-batches are merged every ``COMPACT_EVERY`` micro-batches.

There is no watermark on event time: a message that arrives days after its payload time is
routed like any other. Copies are recognised by ``seq`` among all messages ever delivered
(``telegate.streaming.seen``): any bound on arrival time would also drop messages of a
partition that lags behind the others.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telegate.operators.contract import TELEMETRY, Contract
from telegate.operators.gate import gate_rows, tag_messages
from telegate.sinks.files import compact, read_batches, write_batch
from telegate.sources.tables import CLEAN_SCHEMA, DEAD_LETTER_SCHEMA
from telegate.streaming.seen import first_deliveries

COMPACT_EVERY = 100

# Stored tables carry the message id next to their declared columns.
CLEAN_TABLE_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + CLEAN_SCHEMA.fields)
DEAD_LETTER_TABLE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + DEAD_LETTER_SCHEMA.fields
    + [T.StructField("error_codes", T.ArrayType(T.StringType()))]
)


@dataclass(frozen=True)
class WriteLog:
    """Where a gate records its writes, message by message, to audit its restarts.

    A write is recorded before it is made, so that none can go unrecorded.
    Make a new one for each start: ``run_id`` is the time of its making.
    """

    location: str
    gate_id: int
    run_id: int = field(default_factory=lambda: time.time_ns() // 1000)

    def record(self, rows: DataFrame, batch_id: int, route: str) -> None:
        rows.select(
            F.lit(self.gate_id).cast("long").alias("gate_id"),
            F.lit(self.run_id).alias("run_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            "seq",
            F.lit(route).alias("route"),
            F.current_timestamp().alias("written_at"),
        ).write.mode("append").parquet(self.location)


def without_copies(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of one message id, in a stream that is not written by ``foreachBatch``."""
    return stream.dropDuplicates(["seq"])


def write_gate_batch(
    batch: DataFrame,
    batch_id: int,
    clean_location: str,
    dead_letter_location: str,
    log: WriteLog | None = None,
) -> None:
    """Write one micro-batch of validated rows to both tables, unless they have it already."""
    validated = batch.persist()
    try:
        clean, dead = split_routes(validated)
        targets = (("clean", clean, clean_location), ("dead_letter", dead, dead_letter_location))
        for route, rows, location in targets:
            if not rows.isEmpty():
                if log:
                    log.record(rows, batch_id, route)
                write_batch(rows, location, batch_id)
    finally:
        validated.unpersist()


def split_routes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean-table and dead-letter-table rows (message id kept) of ``gate_rows``."""
    clean = rows.where(F.col("route") == "clean").select(
        "seq", "device_id", "event_timestamp", "temperature_value", "humidity_value",
        F.lit(1).alias("is_valid_record"),
    )
    dead = rows.where(F.col("route") == "dead_letter").select(
        "seq", "device_id", "raw_payload_content", "error_reason_description",
        "event_timestamp", "error_codes",
    )
    return clean, dead


def start_gate(
    source: DataFrame,
    clean_location: str,
    dead_letter_location: str,
    checkpoint_location: str,
    trigger: dict | None = None,
    contract: Contract = TELEMETRY,
    query_name: str | None = None,
    log: WriteLog | None = None,
) -> StreamingQuery:
    """Start the gate on an envelope stream ``(seq, value, ingest_ts)``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "5 seconds"}`` (default) or ``{"availableNow": True}``.
    ``log`` records what each micro-batch wrote, for ``telegate.operators.restarts``.
    """
    validated = gate_rows(tag_messages(source, contract))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id % COMPACT_EVERY == 0:
            compact_gate_tables(batch.sparkSession, clean_location, dead_letter_location)
        batch = batch.persist()
        try:
            rows = first_deliveries(batch, f"{checkpoint_location}/seen", batch_id)
            write_gate_batch(rows, batch_id, clean_location, dead_letter_location, log)
        finally:
            batch.unpersist()

    writer = (
        validated.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def compact_gate_tables(spark: SparkSession, clean_location: str, dead_letter_location: str) -> bool:
    """Merge the small files of both tables; False if there was nothing to merge."""
    merged = [
        compact(spark, clean_location, CLEAN_TABLE_SCHEMA),
        compact(spark, dead_letter_location, DEAD_LETTER_TABLE_SCHEMA),
    ]
    return any(merged)


def read_clean_table(spark: SparkSession, location: str) -> DataFrame:
    """The clean table the gate wrote (message id kept)."""
    return read_batches(spark, location, CLEAN_TABLE_SCHEMA)


def read_dead_letter_table(spark: SparkSession, location: str) -> DataFrame:
    """The dead-letter table the gate wrote (message id and error codes kept)."""
    return read_batches(spark, location, DEAD_LETTER_TABLE_SCHEMA)


def read_gate_tables(spark: SparkSession, clean_location: str, dead_letter_location: str) -> DataFrame:
    """Both written tables as one frame with a ``route`` column, one row per message."""
    clean = read_clean_table(spark, clean_location).select(
        "seq",
        F.lit("clean").alias("route"),
        "device_id",
        "event_timestamp",
        "temperature_value",
        "humidity_value",
        F.lit(None).cast("string").alias("raw_payload_content"),
        F.lit(None).cast("array<string>").alias("error_codes"),
    )
    dead = read_dead_letter_table(spark, dead_letter_location).select(
        "seq",
        F.lit("dead_letter").alias("route"),
        "device_id",
        "event_timestamp",
        F.lit(None).cast("double").alias("temperature_value"),
        F.lit(None).cast("double").alias("humidity_value"),
        "raw_payload_content",
        "error_codes",
    )
    return clean.unionByName(dead)


def main(argv: list[str] | None = None) -> int:
    """Run the continuous gate until stopped (or until the input is drained with
    ``--drain``)::

        python -m telegate.streaming.gate --files /landing --clean /tables/clean \\
            --dead-letters /tables/dead --checkpoint /checkpoints/gate
        python -m telegate.streaming.gate --kafka broker:9092 --topic telemetry ...
    """
    import argparse

    from telegate import session
    from telegate.sources.streams import file_message_stream, kafka_message_stream

    parser = argparse.ArgumentParser(prog="python -m telegate.streaming.gate")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of landed message files (Parquet)")
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="Kafka topic")
    parser.add_argument("--clean", required=True, help="clean table location")
    parser.add_argument("--dead-letters", required=True, help="dead-letter table location")
    parser.add_argument("--checkpoint", required=True, help="checkpoint location")
    parser.add_argument("--interval", default="5 seconds", help="trigger interval")
    parser.add_argument("--drain", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)

    spark = session.prepare(SparkSession.builder.appName("telegate-gate").getOrCreate())
    if args.files:
        stream = file_message_stream(spark, args.files)
    else:
        stream = kafka_message_stream(spark, args.kafka, args.topic)
    trigger = {"availableNow": True} if args.drain else {"processingTime": args.interval}
    query = start_gate(
        stream, args.clean, args.dead_letters, args.checkpoint, trigger,
        query_name="telegate_gate",
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
