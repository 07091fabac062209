"""A table holding one current row per key, brought up to date by numbered increments.

The table is partitioned by a column derived from the key (a month, a hash bucket). Increment
``N`` reads the stored rows of the partitions it touches, combines them with the new ones, and
writes these partitions anew into a folder ``batch_id=N``, which appears whole. The newest
version of each partition is the valid one. The folders are also the ledger of what was
applied: to apply an increment again changes nothing, and a crash leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telegate.sinks.files import BATCH_COLUMN, folder_names, publish, remove_made

PART = "_part"


def list_versions(spark: SparkSession, location: str) -> dict[str, list[int]]:
    """For each partition value the increments that wrote it, newest first; ``""`` has them all."""
    ids = sorted((int(n.partition("=")[2]) for n in folder_names(spark, location) if n.startswith(f"{BATCH_COLUMN}=")), reverse=True)
    found: dict[str, list[int]] = {"": ids}
    for number in ids:
        for name in folder_names(spark, f"{location}/{BATCH_COLUMN}={number}"):
            if name.startswith(f"{PART}="):
                found.setdefault(name.partition("=")[2], []).append(number)
    return found


def read_parts(spark: SparkSession, location: str, schema: T.StructType | str, versions: dict[str, list[int]], parts: set[str] | None = None) -> DataFrame:
    folders = [
        f"{location}/{BATCH_COLUMN}={numbers[0]}/{PART}={part}"
        for part, numbers in versions.items()
        if part and (parts is None or part in parts)
    ]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, location: str, schema: T.StructType | str) -> DataFrame:
    """The current rows, with the declared schema (empty before the first increment)."""
    location = location.rstrip("/")
    return read_parts(spark, location, schema, list_versions(spark, location))


def apply_increment(
    rows: DataFrame,
    location: str,
    partition: Column,
    combine: Callable[[DataFrame], DataFrame],
    number: int | None = None,
) -> bool:
    """Bring the table up to date with ``rows``; False if increment ``number`` was applied before.

    ``combine`` reduces stored and new rows to one row per key. Increments are applied one after
    the other under rising numbers; by default each gets the next one.
    """
    spark, location = rows.sparkSession, location.rstrip("/")
    versions = list_versions(spark, location)
    newest = max(versions[""], default=-1)
    if number is None:
        number = newest + 1
    elif number <= newest:
        return False
    rows = rows.persist()
    try:
        touched = {r[0] for r in rows.select(partition.cast("string")).distinct().collect()}
        stored = read_parts(spark, location, rows.schema, versions, touched)
        current = combine(stored.unionByName(rows)).withColumn(PART, partition.cast("string"))
        publish(current.repartition(min(len(touched), 16) or 1, PART), f"{location}/{BATCH_COLUMN}={number}", PART)
    finally:
        rows.unpersist()
    # Readers may still hold the versions just replaced; those replaced before can go.
    for part, numbers in versions.items():
        for old in numbers[1:] if part else ():
            remove_made(spark, f"{location}/{BATCH_COLUMN}={old}/{PART}={part}")
    return True


def add_up(keys: list[str], counts: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine rows by adding their counts."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts]).select(*rows.columns)


def month_of(ts: Column) -> Column:
    """A month partition for a time key: a month of minutes is at most 44,640 rows,
    so partitions stay few and an increment rewrites little."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("none"))


def bucket_of(key: Column, buckets: int = 64) -> Column:
    """A hash-bucket partition for a text key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))
