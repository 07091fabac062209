"""Streaming write batching: rows written in batches closed by size or idle timeout.

Time is the message's arrival time ``ingest_ts``, not the wall clock. A sequence (the rows of a
device, or all rows) is cut as ``telegate.operators.batching`` cuts a stored table, by the same
column expressions: no Python runs per row, and a busy sequence is spread over many tasks.

Rows wait until their batch is closed for certain. Within a topic partition messages arrive in
the order of their times, so nothing older than the slowest partition's newest message can
still come. A batch that ended before that, full or followed by an idle time, is written once
and never touched again. Between micro-batches the collector keeps the waiting rows, one row
per sequence with the number of its batches, and one per partition with its progress. A row that
still comes too late for its batch joins the one that is open then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telegate.operators.batching import assign_batches, summarise_batches
from telegate.sinks.files import BATCH_COLUMN, compact, folder_names, list_parts, publish, read_batches, remove_made, write_batch
from telegate.streaming.seen import first_deliveries

COMPACT_EVERY = 100
PARTITION, BELONGS = "source_partition", "_belongs"
WHEN = "collected_at"  # the time a row is batched by: its own, or the end of what was settled before it came
WAITING, SEQUENCE, PROGRESS = "waiting", "sequence", "progress"


def _written_schema(rows: T.StructType) -> T.StructType:
    more = [T.StructField(WHEN, T.TimestampType()), T.StructField("batch_index", T.IntegerType()), T.StructField("batch_pos", T.IntegerType())]
    return T.StructType([*rows.fields, *more])


def _state_schema(rows: T.StructType) -> T.StructType:
    """Rows of three kinds: waiting ones, ``n`` batches of a sequence, newest time of a partition."""
    more = [T.StructField(WHEN, T.TimestampType()), T.StructField("kind", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField(PARTITION, T.LongType())]
    return T.StructType([*rows.fields, *more])


def _read_state(spark: SparkSession, location: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """What the newest micro-batch (before a given one) left behind."""
    parts = [p for p in list_parts(spark, f"{location}/state")[0] if before is None or p.last < before]
    if not parts:
        return spark.createDataFrame([], _state_schema(schema))
    return spark.read.schema(_state_schema(schema)).parquet(f"{location}/state/{parts[-1].name}")


def collect_micro_batch(
    delivered: DataFrame, new: DataFrame, location: str, batch_id: int, key: str, max_size: int, timeout_seconds: float, partitions: int
) -> None:
    """Write the batches that a micro-batch of new rows closes, and keep the rest.

    ``delivered`` has the partition and time of all messages that came with them.
    """
    spark, schema = new.sparkSession, new.schema
    columns = [*schema.fieldNames(), WHEN]
    state = _read_state(spark, location, schema, batch_id)
    # The newest time of each partition, now (``ingest_ts``) and before this micro-batch.
    progress = (
        delivered.select(PARTITION, "ingest_ts", F.lit(None).cast("timestamp").alias(WHEN))
        .unionByName(state.where(F.col("kind") == PROGRESS).select(PARTITION, "ingest_ts", F.col("ingest_ts").alias(WHEN)))
        .groupBy(PARTITION).agg(F.max("ingest_ts").alias("ingest_ts"), F.max(WHEN).alias(WHEN))
        .persist()
    )
    reached = progress.agg(*[f(t) for t in ("ingest_ts", WHEN) for f in (F.count, lambda t: F.min(F.unix_micros(t)))]).first()
    horizon, settled = (F.lit(time if count >= partitions else None).cast("long") for count, time in (reached[:2], reached[2:]))
    arrived = new.withColumn(WHEN, F.greatest("ingest_ts", F.timestamp_micros(settled)))
    pool = state.where(F.col("kind") == WAITING).select(columns).unionByName(arrived.select(columns)).persist()

    whole = Window.partitionBy(key, "batch_index")
    last = F.max(F.unix_micros(WHEN)).over(whole)
    idle = last + int(timeout_seconds * 1_000_000) <= horizon
    closed = F.coalesce((last < horizon) & ((F.count("*").over(whole) == max_size) | idle), F.lit(False))
    numbered = assign_batches(pool, key, WHEN, max_size=max_size, timeout_seconds=timeout_seconds, stored=True).persist()
    # An open batch lies within ``max_size`` timeouts of the horizon, so only rows from there on are gathered by batch.
    recent = F.coalesce(F.unix_micros(WHEN) > horizon - int(max_size * timeout_seconds * 1_000_000), F.lit(True))
    latest = numbered.where(recent).withColumn("closed", closed).persist()
    cut = numbered.where(~recent).withColumn("closed", F.lit(True)).unionByName(latest)
    try:
        before = state.where(F.col("kind") == SEQUENCE).select(F.col(key).alias("_key"), "n")
        number = (F.col("batch_index") + F.coalesce("n", F.lit(0))).cast("int")
        written = cut.where("closed").join(before, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("batch_index", number)
        write_batch(written.select(*columns, "batch_index", "batch_pos"), f"{location}/rows", batch_id)

        added = cut.where("closed").groupBy(key).agg(F.max("batch_index").alias("n"))
        counts = before.withColumnRenamed("_key", key).unionByName(added).groupBy(key).agg(F.sum("n").cast("int").alias("n"))
        kept = (
            cut.where("not closed").select(*columns, F.lit(WAITING).alias("kind"))
            .unionByName(counts.withColumn("kind", F.lit(SEQUENCE)), allowMissingColumns=True)
            .unionByName(progress.withColumn("kind", F.lit(PROGRESS)), allowMissingColumns=True)
        )
        publish(kept.select(_state_schema(schema).fieldNames()), f"{location}/state/{BATCH_COLUMN}={batch_id}")
    finally:
        for frame in (latest, numbered, pool, progress):
            frame.unpersist()
    for name in folder_names(spark, f"{location}/state"):
        if name.startswith(BATCH_COLUMN) and int(name.partition("=")[2]) < batch_id - 1:
            remove_made(spark, f"{location}/state/{name}")


def start_batch_collector(
    rows: DataFrame,
    location: str,
    checkpoint_location: str,
    max_size: int = 10,
    timeout_seconds: float = 5.0,
    trigger: dict | None = None,
    key: str = "device_id",
    partitions: int = 1,
    belongs: Column | None = None,
) -> StreamingQuery:
    """Write a stream's rows, which have ``key``, ``seq`` and ``ingest_ts``, in closed batches.

    Only rows for which ``belongs`` is true are written; the others show how far the stream is.

    If the topic has several ``partitions``, the rows need the column ``source_partition``; batches
    are closed once every partition has delivered. Without it, the stream is taken to be in
    order. A replayed micro-batch writes nothing twice.
    """
    if PARTITION not in rows.columns:
        rows = rows.withColumn(PARTITION, F.lit(0))
    rows = rows.withColumn(PARTITION, F.col(PARTITION).cast("long")).withColumn(BELONGS, F.lit(True) if belongs is None else belongs)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id % COMPACT_EVERY == 0:
            compact(batch.sparkSession, f"{location}/rows", _written_schema(batch.drop(PARTITION, BELONGS).schema))
        batch = batch.persist()
        try:
            new = first_deliveries(batch.where(BELONGS).drop(PARTITION, BELONGS), f"{checkpoint_location}/seen", batch_id)
            collect_micro_batch(batch, new, location, batch_id, key, max_size, timeout_seconds, partitions)
        finally:
            batch.unpersist()

    return (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_written_rows(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The rows of all closed batches, with ``batch_index`` and ``batch_pos``."""
    return read_batches(spark, f"{location}/rows", _written_schema(schema))


def read_collected_batches(
    spark: SparkSession, location: str, schema: T.StructType, key: str = "device_id", max_size: int = 10, timeout_seconds: float = 5.0
) -> DataFrame:
    """Every batch as it stands, one row each, as if all waiting rows had timed out by now.

    ``schema`` is that of the rows as they were given, without ``source_partition``.
    """
    state = _read_state(spark, location, schema)
    waiting = assign_batches(state.where(F.col("kind") == WAITING).select(*schema.fieldNames(), WHEN), key, WHEN, max_size=max_size, timeout_seconds=timeout_seconds)
    before = state.where(F.col("kind") == SEQUENCE).select(F.col(key).alias("_key"), "n")
    number = (F.col("batch_index") + F.coalesce("n", F.lit(0))).cast("int")
    waiting = waiting.join(before, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("batch_index", number).drop("_key", "n")
    return summarise_batches(read_written_rows(spark, location, schema).unionByName(waiting), key, max_size=max_size)
