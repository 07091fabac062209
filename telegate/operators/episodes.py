"""Fault episodes: unbroken series of rejected messages of one device.

Messages are cut into hours per device and grouped into runs of one outcome there, so a busy
device is spread over many tasks. Only the first and last run of an hour can go on
in another hour; those few are joined up per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def _joined_codes(codes: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(codes))))


def _hourly_runs(messages: DataFrame) -> DataFrame:
    """Runs of one outcome within a device's hour, with the time of the message after each."""
    hour = F.floor(F.unix_micros("ingest_ts") / F.lit(HOUR_US)).alias("hour")
    in_hour = Window.partitionBy("device_id", "hour").orderBy("ingest_ts", "seq")
    turned = F.col("is_valid") != F.lag("is_valid", 1).over(in_hour)
    rows = messages.select("*", hour).withColumn("turned", F.coalesce(turned, F.lit(True)).cast("long"))
    runs = (
        rows.withColumn("run", F.sum("turned").over(in_hour))
        .groupBy("device_id", "hour", "run")
        .agg(
            F.first("is_valid").alias("is_valid"),
            F.min(F.struct("ingest_ts", "seq")).alias("first"),
            F.max("ingest_ts").alias("last_at"),
            F.count(F.lit(1)).alias("n"),
            _joined_codes("error_codes").alias("codes"),
        )
    )
    return runs.withColumn(
        "next_at", F.lead("first.ingest_ts").over(Window.partitionBy("device_id", "hour").orderBy("run"))
    )


def fault_episodes(messages: DataFrame, at_least: int = 3) -> DataFrame:
    """Series of ``at_least`` or more rejected messages in a row, per device.

    ``messages`` has one row per message: ``device_id``, ``seq``, ``ingest_ts``, ``is_valid``
    and ``error_codes``. Rows without a device are left out. ``recovered_at`` is the arrival
    of the valid message that ended the series, null while it lasts.
    """
    runs = _hourly_runs(messages.where(F.col("device_id").isNotNull()))
    opens, closes = F.col("run") == 1, F.col("next_at").isNull()
    inner = runs.where(~opens & ~closes & ~F.col("is_valid")).withColumn("recovered_at", F.col("next_at"))

    device = Window.partitionBy("device_id").orderBy("hour", "run")
    outer = runs.where(opens | closes)
    # The run before goes on here if it was rejected up to the end of its hour.
    goes_on = opens & ~F.lag("is_valid", 1, True).over(device)
    outer = (
        outer.withColumn("after", F.coalesce("next_at", F.lead("first.ingest_ts").over(device)))
        .withColumn("starts", F.when(goes_on & ~F.col("is_valid"), 0).otherwise(1))
        .withColumn("episode", F.sum("starts").over(device))
        .where(~F.col("is_valid"))
        .groupBy("device_id", "episode")
        .agg(
            F.min("first").alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
            _joined_codes("codes").alias("codes"),
            F.max_by("after", F.struct("hour", "run")).alias("recovered_at"),
        )
    )
    columns = ["device_id", "first", "last_at", "n", "codes", "recovered_at"]
    return inner.select(columns).unionByName(outer.select(columns)).where(F.col("n") >= at_least).select(
        "device_id",
        F.col("first.seq").alias("first_seq"),
        F.col("first.ingest_ts").alias("started_at"),
        F.col("last_at").alias("last_reject_at"),
        F.col("n").alias("n_rejected"),
        F.col("codes").alias("error_codes"),
        "recovered_at",
    )
