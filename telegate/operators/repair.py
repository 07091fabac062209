"""Repair of the stored clean table, and the hourly history made from what is left of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.operators.assertions import CLEAN_TABLE_SUITE, Check
from telegate.sinks.files import replace_table


def distinct_with_violations(clean: DataFrame, suite: Sequence[Check] = CLEAN_TABLE_SUITE) -> DataFrame:
    """Each distinct row once, with the names of the assertions that it violates."""
    failed = F.array_compact(F.array(*[F.when(check.violated(), F.lit(check.name)) for check in suite]))
    return clean.distinct().withColumn("failed_assertions", failed)


def repair(clean: DataFrame, repaired_location: str, quarantine_location: str) -> None:
    """Write the rows that may stay, and apart from them the violating rows with their assertions.

    The stored table is only read. Both results are replaced whole, so a second run over it,
    or one after a crash, leaves them as one run does.
    """
    rows = distinct_with_violations(clean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stays = F.size("failed_assertions") == 0
        replace_table(rows.where(stays).drop("failed_assertions"), repaired_location)
        replace_table(rows.where(~stays), quarantine_location)
    finally:
        rows.unpersist()


def hourly_history(clean: DataFrame) -> DataFrame:
    """Readings, and the least, greatest and mean temperature and humidity, per device and UTC hour.

    Copies count once and rows that violate an assertion not at all. Humidities that are NaN
    or outside 0 to 100 are skipped.
    """
    rows = distinct_with_violations(clean).where(F.size("failed_assertions") == 0)
    humidity = F.when(F.col("humidity_value").between(0.0, 100.0), F.col("humidity_value"))
    values = {"temperature": F.col("temperature_value"), "humidity": humidity}
    return rows.groupBy("device_id", F.date_trunc("hour", "event_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[
            summary(value).alias(f"{name}_{suffix}")
            for name, value in values.items()
            for suffix, summary in (("min", F.min), ("max", F.max), ("avg", F.avg))
        ],
    )
