"""Message streams presented as the gate's envelope ``(seq, value, ingest_ts)``.

The envelope schema is declared, never inferred. Progress is tracked by the
streaming query's checkpoint, so a restarted query resumes after the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telegate.sources.tables import ENVELOPE_SCHEMA, MESSAGE_SCHEMA

ENVELOPE = ENVELOPE_SCHEMA.fieldNames()


def file_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Landed message files (Parquet, raw-topic schema) in ``folder`` as a stream,
    projected to the envelope and the columns to ``keep``. New files are picked up as they land.

    A backlog is read in several micro-batches if a limit is set: a number of files, or a size
    such as ``"10g"``, which only a single larger file exceeds."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder).select(*ENVELOPE, *keep)


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, options: dict | None = None
) -> DataFrame:
    """A Kafka topic as the envelope; needs the Kafka connector on the class path.

    The message id is the record key when it holds a number, else a unique id
    built from partition and offset."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .options(**dict(options or {}))
        .load()
    )
    from_key = F.col("key").cast("string").try_cast("bigint")
    from_offset = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
    return raw.select(
        F.coalesce(from_key, from_offset).alias("seq"),
        F.col("value"),
        F.col("timestamp").alias("ingest_ts"),
    )
