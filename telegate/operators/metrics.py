"""Quality metrics over the clean and dead-letter tables.

The two tables use two clocks: a clean row counts at its payload event time, a
rejected row at the time it was rejected. Only rows with a non-null device are
counted in the error-rate metric; throughput counts every row.

Every metric is one aggregation, so it costs one shuffle of per-partition partial
counts (map-side combine), however many rows the tables hold. Two stored tables
are combined with ``unionByName`` of 0/1 indicator columns; the two routes of
one gate run arrive as one frame and get the indicators directly, so the
messages are validated once. Grouping keys are minutes, hours or devices; a hot
device or minute only means a larger partial count, never a larger task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telegate.functions.timefn import hour_bucket, minute_bucket

BUCKETS = {"minute": minute_bucket, "hour": hour_bucket}


def safe_percentage(part: Column, total: Column) -> Column:
    """``part / total * 100`` evaluated in that order; 0.0 when the total is 0."""
    return F.when(total > 0, (part / total) * F.lit(100)).otherwise(F.lit(0.0)).cast("double")


def _counted(df: DataFrame, bucket: Column, clean: bool) -> DataFrame:
    counted = F.col("device_id").isNotNull().cast("long")
    zero = F.lit(0).cast("long")
    return df.select(
        bucket.alias("bucket"),
        (counted if clean else zero).alias("clean_n"),
        (zero if clean else counted).alias("error_n"),
    )


def clean_count_per_minute(clean: DataFrame) -> DataFrame:
    """Stored clean rows with a device, per minute of event time (null minute kept)."""
    return clean.groupBy(minute_bucket("event_timestamp").alias("metric_minute")).agg(
        F.count("device_id").alias("clean_count")
    )


def error_count_per_minute(dead: DataFrame) -> DataFrame:
    """Stored rejects with a non-null device, per minute of processing time."""
    return dead.groupBy(minute_bucket("event_timestamp").alias("metric_minute")).agg(
        F.count("device_id").alias("error_count")
    )


def union_minute_counts(clean_counts: DataFrame, error_counts: DataFrame) -> DataFrame:
    """Bag union of both per-minute series, each padded with a zero for the other."""
    zero = F.lit(0).cast("long")
    return clean_counts.select(
        "metric_minute",
        F.col("clean_count").alias("total_clean_count"),
        zero.alias("total_error_count"),
    ).unionByName(
        error_counts.select(
            "metric_minute",
            zero.alias("total_clean_count"),
            F.col("error_count").alias("total_error_count"),
        )
    )


def merge_minute_counts(union: DataFrame) -> DataFrame:
    """Sum partial per-minute counts into clean, error and total counts."""
    return (
        union.groupBy("metric_minute")
        .agg(
            F.sum("total_clean_count").alias("final_clean_count"),
            F.sum("total_error_count").alias("final_error_count"),
        )
        .withColumn(
            "total_events_processed", F.col("final_clean_count") + F.col("final_error_count")
        )
    )


def error_rate(
    clean: DataFrame,
    dead: DataFrame,
    grain: str = "minute",
    clean_time: str = "event_timestamp",
    error_time: str = "event_timestamp",
    ordered: bool = True,
) -> DataFrame:
    """Clean rows, rejects, their total and the reject percentage per time bucket.

    One row per bucket in which either side has a row, even when both counts are
    0; rows without a time form one bucket whose time is null. Newest first, the
    null bucket last, when ``ordered``.
    """
    bucket_of = BUCKETS[grain]
    both = _counted(clean, bucket_of(clean_time), True).unionByName(
        _counted(dead, bucket_of(error_time), False)
    )
    return _rate_per_bucket(both, grain, ordered)


def error_rate_of_outcomes(
    outcomes: DataFrame, is_clean: str, time: str, grain: str = "minute", ordered: bool = False
) -> DataFrame:
    """``error_rate`` over one frame holding both routes: ``is_clean`` tells the
    route, ``time`` the instant the row counts at. One pass, no union."""
    counted = F.col("device_id").isNotNull()
    clean = F.col(is_clean)
    indicators = outcomes.select(
        BUCKETS[grain](time).alias("bucket"),
        (clean & counted).cast("long").alias("clean_n"),
        (~clean & counted).cast("long").alias("error_n"),
    )
    return _rate_per_bucket(indicators, grain, ordered)


def _rate_per_bucket(indicators: DataFrame, grain: str, ordered: bool) -> DataFrame:
    key = f"metric_{grain}"
    out = (
        indicators.groupBy("bucket")
        .agg(F.sum("clean_n").alias("final_clean_count"), F.sum("error_n").alias("final_error_count"))
        .select(
            F.col("bucket").alias(key),
            "final_clean_count",
            "final_error_count",
            (F.col("final_clean_count") + F.col("final_error_count")).alias("total_events_processed"),
        )
        .withColumn(
            "error_rate_percentage",
            safe_percentage(F.col("final_error_count"), F.col("total_events_processed")),
        )
    )
    return out.orderBy(F.col(key).desc_nulls_last()) if ordered else out


def latest_minutes(rates: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest minutes of an error-rate result, ranked from 1."""
    top = rates.where(F.col("metric_minute").isNotNull()).orderBy(F.col("metric_minute").desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("metric_minute").desc()))
    return top.select(rank.alias("rank"), *rates.columns)


def throughput(
    clean: DataFrame,
    dead: DataFrame,
    width_seconds: int = 60,
    clean_time: str = "event_timestamp",
    error_time: str = "event_timestamp",
) -> DataFrame:
    """Clean and rejected events per tumbling window aligned to the epoch, and the
    events per second. Every row with a time counts, null devices included."""
    width = f"{width_seconds} seconds"
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = clean.where(F.col(clean_time).isNotNull()).select(
        F.window(clean_time, width).alias("w"), one.alias("c"), zero.alias("r")
    ).unionByName(
        dead.where(F.col(error_time).isNotNull()).select(
            F.window(error_time, width).alias("w"), zero.alias("c"), one.alias("r")
        )
    )
    return (
        both.groupBy("w")
        .agg(F.sum("c").alias("clean_events"), F.sum("r").alias("rejected_events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "clean_events",
            "rejected_events",
            (F.col("clean_events") + F.col("rejected_events")).alias("total_events"),
        )
        .withColumn("events_per_second", F.col("total_events") / F.lit(float(width_seconds)))
    )


def top_devices(counts: DataFrame, count_col: str, k: int = 10) -> DataFrame:
    """Rank devices by ``count_col`` descending, ties by device id in binary order;
    keep the first ``k``."""
    order = [F.col(count_col).desc(), F.col("device_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "device_id", count_col
    )


def top_error_devices(dead: DataFrame, k: int = 10) -> DataFrame:
    """Devices with the most rejected rows (null devices skipped; 'UNKNOWN' ranked)."""
    counts = (
        dead.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("reject_count"))
    )
    return top_devices(counts, "reject_count", k)


def device_error_rate(outcomes: DataFrame, is_clean: str = "is_clean") -> DataFrame:
    """Per device: clean messages, rejected messages and the reject percentage,
    from one frame holding both routes (rows without a device are left out)."""
    clean = F.col(is_clean)
    both = outcomes.where(F.col("device_id").isNotNull()).select(
        "device_id", clean.cast("long").alias("c"), (~clean).cast("long").alias("r")
    )
    return (
        both.groupBy("device_id")
        .agg(F.sum("c").alias("clean_count"), F.sum("r").alias("reject_count"))
        .withColumn(
            "error_rate_percentage",
            safe_percentage(F.col("reject_count"), F.col("clean_count") + F.col("reject_count")),
        )
    )
