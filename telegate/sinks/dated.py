"""Tables stored by day, in which a period can be replaced at once.

Each change writes the days it touches anew into a folder ``batch_id=N``, which appears whole;
the newest version of a day is the valid one. A crash leaves the table as it was.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telegate.sinks.files import BATCH_COLUMN, publish
from telegate.sinks.snapshot import PART, list_versions, read_parts, read_snapshot

DAY = timedelta(days=1)
EPOCH = datetime.fromisoformat("1970-01-01T00:00:00+00:00")


def _day(time: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone; rows without a time have a day of their own."""
    return F.coalesce(F.floor(F.unix_seconds(time) / 86400).cast("string"), F.lit("none"))


def store_by_day(rows: DataFrame, location: str, time: str = "event_timestamp") -> bool:
    """Write a new table; False if there is one already."""
    return publish(rows.withColumn(PART, _day(time)).repartition(PART, F.pmod(F.xxhash64(*rows.columns), F.lit(4))), f"{location.rstrip('/')}/{BATCH_COLUMN}=0", PART)


def read_by_day(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    return read_snapshot(spark, location, schema)


def replace_period(rows: DataFrame, location: str, start: datetime, end: datetime, time: str = "event_timestamp") -> None:
    """Put ``rows`` in the place of all stored rows from ``start`` to before ``end``.

    Times carry a time zone. Only the days of the period are read and written; other rows of
    its first and last day, repeated ones included, stay as they are.
    """
    spark, location = rows.sparkSession, location.rstrip("/")
    inside = (F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end))
    days = {str(day) for day in range((start - EPOCH) // DAY, -((EPOCH - end) // DAY))}
    versions = list_versions(spark, location)
    kept = read_parts(spark, location, rows.schema, versions, days).where(~inside)
    current = kept.unionByName(rows.where(inside)).withColumn(PART, _day(time))
    publish(current, f"{location}/{BATCH_COLUMN}={max(versions[''], default=-1) + 1}", PART, days)
