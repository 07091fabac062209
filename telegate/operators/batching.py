"""Write batching: cut each key's rows into batches closed by size or idle timeout.

Per key, rows are ordered by ``(time, seq)``. A new run starts where the gap to
the previous row is at least ``timeout``; each run is cut from its start into
batches of ``max_size`` rows, the last one possibly shorter. A batch of
``max_size`` rows was flushed by size, any other by the timeout.

This is an ordered scan per key. A plain window partitioned by the key would put
every row of a chatty device into one task, so the scan is split in two levels:

1. rows are windowed per ``(key, time chunk)``, a bounded slice of one key. Rows before
   the chunk's first gap may continue an earlier run; all others are settled here;
2. per-chunk summaries (row count, first and last time, run and batch starts) are
   scanned per key; a key has at most one summary per chunk, so even the
   busiest device yields one small row per chunk.

Each row then combines its in-chunk result with what its chunk continues, in one join.
Rows are shuffled on ``(key, chunk)``; only summaries are shuffled by key,
and they are joined back on ``(key, chunk)``. With few rows a minute there are about
as many summaries as rows, so this is a merge join: a broadcast would gather all
summaries in the driver. The input is written once with a reliable
``checkpoint()`` to the cluster's checkpoint folder, so the branches of the scan
never re-run what produced it (parsing and validation included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telegate import session



def assign_batches(
    df: DataFrame,
    key: str = "device_id",
    time: str = "ingest_ts",
    order: str = "seq",
    max_size: int = 10,
    timeout_seconds: float = 5.0,
    chunk_seconds: int = 60,
    stored: bool = False,
) -> DataFrame:
    """Every row of ``df`` with ``batch_index`` (1-based per key, in order)
    and ``batch_pos`` (0-based position within its batch).

    ``df`` is written to the checkpoint folder first unless the caller has ``stored`` it."""
    session.checkpoint_root(df.sparkSession)
    m = max_size
    timeout_us = int(timeout_seconds * 1_000_000)
    chunk_us = int(chunk_seconds * 1_000_000)
    rows = (
        df.withColumn("_t", F.unix_micros(F.col(time)))
        .withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_us)))
    )
    rows = rows if stored else rows.checkpoint()
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_t", order)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)

    # Level 1, within a chunk: ``_start`` is the row that starts a row's run, null up to the
    # first gap, and ``_starts`` counts the batches since that gap.
    gap = (F.col("_t") - F.lag("_t").over(in_chunk)) >= F.lit(timeout_us)
    rows = rows.withColumn("_rn", F.row_number().over(in_chunk)).withColumn("_gap", gap)
    rows = rows.withColumn("_start", F.max(F.when(F.col("_gap"), F.col("_rn"))).over(running))
    is_start = F.pmod(F.col("_rn") - F.col("_start"), F.lit(m)) == 0
    rows = rows.withColumn("_starts", F.sum(is_start.cast("long")).over(running))

    # Level 2, per key: the position in its run at which a chunk begins (``_enters``) and
    # the batches before the chunk and before its first gap.
    chunks = rows.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_t").alias("_first_t"),
        F.max("_t").alias("_last_t"),
        F.count(F.when(F.col("_start").isNull(), 1)).alias("_head"),
        F.max("_start").alias("_last_start"),
        F.coalesce(F.max("_starts"), F.lit(0)).alias("_settled"),
    )
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn(
        "_previous_t", F.lag("_last_t").over(by_chunk)
    )
    new_run = F.col("_previous_t").isNull() | ((F.col("_first_t") - F.col("_previous_t")) >= F.lit(timeout_us))
    chunks = chunks.withColumn("_new_run", F.when(new_run, F.lit(0)))
    last_run = F.col("_offset") + F.coalesce(F.col("_last_start") - 1, F.col("_new_run"))
    chunks = chunks.withColumn("_last_run", last_run)
    enters = F.coalesce(F.col("_new_run"), F.col("_offset") - F.max("_last_run").over(earlier))
    chunks = chunks.withColumn("_enters", enters)
    in_head = _starts_between(F.col("_enters"), F.col("_enters") + F.col("_head") - 1, m)
    chunks = chunks.withColumn("_in_head", in_head)
    before = F.coalesce(F.sum(F.col("_in_head") + F.col("_settled")).over(earlier), F.lit(0))
    carry = chunks.select(key, "_chunk", "_enters", "_in_head", before.alias("_before"))

    rows = rows.join(carry.hint("merge"), [key, "_chunk"], "left")
    pos = F.coalesce(F.col("_rn") - F.col("_start"), F.col("_enters") + F.col("_rn") - 1)
    since = F.coalesce(F.col("_in_head") + F.col("_starts"), _starts_between(F.col("_enters"), pos, m))
    return rows.select(
        *df.columns,
        (F.col("_before") + since).cast("int").alias("batch_index"),
        F.pmod(pos, F.lit(m)).cast("int").alias("batch_pos"),
    )


def _starts_between(first: Column, last: Column, max_size: int) -> Column:
    """How many batches start at the positions ``first`` to ``last`` of a run."""
    return F.floor(last / F.lit(max_size)) - F.floor((first - 1) / F.lit(max_size))


def collect_batches(
    df: DataFrame,
    key: str = "device_id",
    time: str = "ingest_ts",
    order: str = "seq",
    max_size: int = 10,
    timeout_seconds: float = 5.0,
) -> DataFrame:
    """One row per batch: key, ``batch_index``, first and last ``seq``, size and
    the flush cause ('size' or 'timeout')."""
    return summarise_batches(assign_batches(df, key, time, order, max_size, timeout_seconds), key, order, max_size)


def summarise_batches(assigned: DataFrame, key: str = "device_id", order: str = "seq", max_size: int = 10) -> DataFrame:
    """One row per batch of rows with ``batch_index`` and ``batch_pos``."""
    # Positions within a batch are known, so first and last rows come from
    # min_by/max_by over the position: fixed-width buffers, a hash aggregation.
    pos = F.col("batch_pos")
    return (
        assigned.groupBy(key, "batch_index")
        .agg(
            F.min_by(F.col(order), pos).alias("first_seq"),
            F.max_by(F.col(order), pos).alias("last_seq"),
            F.count(F.lit(1)).cast("int").alias("n_rows"),
        )
        .select(
            key,
            "batch_index",
            "first_seq",
            "last_seq",
            "n_rows",
            F.when(F.col("n_rows") == max_size, F.lit("size"))
            .otherwise(F.lit("timeout"))
            .alias("flushed_by"),
        )
    )


RECORD_FIELDS = ["seq", "device_id", "event_timestamp", "temperature_value", "humidity_value"]


def batches_as_lists(
    df: DataFrame, key: str = "device_id", time: str = "ingest_ts", max_size: int = 10,
    timeout_seconds: float = 5.0,
) -> DataFrame:
    """Each batch as one row holding the list of its records, in batch order.

    A batch holds at most ``max_size`` records, so every list is bounded."""
    assigned = assign_batches(df, key, time, "seq", max_size, timeout_seconds)
    record = F.struct(F.col("batch_pos").alias("pos"), *[F.col(c) for c in RECORD_FIELDS])
    return assigned.groupBy(key, "batch_index").agg(
        F.transform(F.array_sort(F.collect_list(record)), lambda r: r.dropFields("pos")).alias(
            "records"
        )
    )


def flatten_batches(batches: DataFrame, key: str = "device_id") -> DataFrame:
    """One row per record of each batch list, with the batch's key and index."""
    return batches.select(
        F.col(key).alias("_batch_key"), "batch_index", F.inline("records")
    ).select(
        F.col("_batch_key").alias("device_id"),
        "batch_index",
        "seq",
        "event_timestamp",
        "temperature_value",
        "humidity_value",
    )
