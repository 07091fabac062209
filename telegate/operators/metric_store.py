"""A materialised error-rate table, kept current by adding up numbered increments.

Counts per minute are sums, so an increment of clean and reject rows only changes the minutes
it touches, however old they are: their new counts are the stored ones plus the increment's.
The table remembers which increments it holds (``telegate.sinks.snapshot``), so an increment
that is applied again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telegate.operators import metrics
from telegate.sinks.snapshot import add_up, apply_increment, month_of, read_snapshot

COUNTS = ["final_clean_count", "final_error_count"]
COUNTS_SCHEMA = T.StructType([T.StructField("metric_minute", T.TimestampType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])


def read_metric_table(spark: SparkSession, location: str) -> DataFrame:
    """The stored metric, one row per minute."""
    total = F.col("final_clean_count") + F.col("final_error_count")
    return read_snapshot(spark, location, COUNTS_SCHEMA).select(
        "metric_minute",
        *COUNTS,
        total.alias("total_events_processed"),
        metrics.safe_percentage(F.col("final_error_count"), total).alias("error_rate_percentage"),
    )


def add_minute_counts(counts: DataFrame, location: str, number: int | None = None) -> bool:
    """Add counts per minute to the stored ones; False if increment ``number`` was applied before."""
    return apply_increment(
        counts.select("metric_minute", *COUNTS), location, month_of(F.col("metric_minute")), add_up(["metric_minute"], COUNTS), number
    )


def upsert_increment(
    spark: SparkSession, location: str, clean_increment: DataFrame, dead_increment: DataFrame, number: int | None = None
) -> bool:
    """Merge newly appended clean and reject rows into the stored metric table.

    Give increments rising numbers to make retries harmless: one that was applied before is
    skipped, and False is returned. Without a number, every call counts.
    """
    delta = metrics.error_rate(clean_increment, dead_increment, "minute", ordered=False)
    return add_minute_counts(delta, location, number)
