"""Readings far from their key's own rolling median.

A busy device would put all of its rows into one window task, so readings are cut into
stretches of time per device, each windowed on its own. A stretch starts with the last
readings of the stretches before it, which are there to be looked back at, not judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["event_timestamp", "value"]


def quantity_readings(clean: DataFrame) -> DataFrame:
    """Each finite temperature and humidity of a stored row as a reading of its own; copies once."""
    pairs = F.array(
        F.struct(F.lit("temperature").alias("quantity"), F.col("temperature_value").alias("value")),
        F.struct(F.lit("humidity").alias("quantity"), F.col("humidity_value").alias("value")),
    )
    rows = clean.where(F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull())
    rows = rows.select("device_id", "event_timestamp", F.inline(pairs))
    return rows.where(F.abs("value") < float("inf")).distinct()


def rolling_medians(readings: DataFrame, behind: int = 11, stretch_hours: int = 6) -> DataFrame:
    """``readings`` with the median of the ``behind`` readings before each, an odd number.

    Readings with fewer before them are left out.
    """
    series = ["device_id", "quantity"]
    stretch = F.floor(F.unix_micros("event_timestamp") / F.lit(stretch_hours * 3_600_000_000))
    rows = readings.select(*series, *ORDER, stretch.alias("stretch"))

    newest = Window.partitionBy(*series, "stretch").orderBy(*[F.desc(c) for c in ORDER])
    ends = (
        rows.withColumn("nth", F.row_number().over(newest)).where(F.col("nth") <= behind)
        .groupBy(*series, "stretch").agg(F.collect_list(F.struct(*ORDER)).alias("ends"))
    )
    # Every stretch holds a reading, so this many stretches hold enough of them.
    before = Window.partitionBy(*series).orderBy("stretch").rowsBetween(-behind, -1)
    carried = F.slice(F.sort_array(F.flatten(F.collect_list("ends").over(before)), asc=False), 1, behind)
    carried = ends.select(*series, "stretch", carried.alias("carried")).select(
        *series, "stretch", F.inline("carried"), F.lit(False).alias("judged")
    )

    back = Window.partitionBy(*series, "stretch").orderBy(*ORDER).rowsBetween(-behind, -1)
    seen = rows.withColumn("judged", F.lit(True)).unionByName(carried)
    seen = seen.withColumn("past", F.collect_list("value").over(back))
    return seen.where(F.col("judged") & (F.size("past") == behind)).select(
        *series, *ORDER, F.sort_array("past")[behind // 2].alias("rolling_median")
    )


def outliers(clean: DataFrame, temperature_limit: float = 4.0, humidity_limit: float = 10.0) -> DataFrame:
    """Readings of stored rows further from the rolling median than their quantity's limit."""
    limit = F.when(F.col("quantity") == "temperature", temperature_limit).otherwise(humidity_limit)
    rows = rolling_medians(quantity_readings(clean))
    rows = rows.withColumn("deviation", F.col("value") - F.col("rolling_median"))
    return rows.where(F.abs("deviation") > limit)
