"""Silences: gaps of at least a given length between consecutive rows of a key.

Rows are bucketed into chunks as wide as the shortest gap to report. Two rows of
one chunk are less than a chunk width apart, so every reportable gap lies
between the last row of one non-empty chunk and the first row of the next. The
job therefore aggregates rows to per-(key, chunk) first and last times (a map-side
combined aggregation, whatever the skew between keys) and scans only those
summaries per key: a key has at most one summary per chunk of its time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def silences(
    df: DataFrame, key: str = "device_id", time: str = "ingest_ts", min_gap_seconds: int = 3600
) -> DataFrame:
    """Each gap of ``min_gap_seconds`` or more between consecutive times of a key:
    the key, the time before the gap, the time after it and the gap in seconds."""
    width = int(min_gap_seconds * 1_000_000)
    t = F.unix_micros(F.col(time))
    chunks = (
        df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(F.col(key).alias("key"), F.floor(t / F.lit(width)).alias("chunk"))
        .agg(F.min(time).alias("first_t"), F.max(time).alias("last_t"))
    )
    previous = F.lag("last_t").over(Window.partitionBy("key").orderBy("chunk"))
    gaps = chunks.select("key", previous.alias("silent_from"), F.col("first_t").alias("silent_until"))
    gap_us = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return gaps.where(gap_us >= F.lit(width)).select(
        F.col("key").alias(key),
        "silent_from",
        "silent_until",
        (gap_us / F.lit(1_000_000.0)).alias("gap_seconds"),
    )
