"""Publishing table rows as JSON messages in the wire format the gate reads.

A message is unkeyed and its value is one UTF-8 JSON object with the keys
``device_id``, ``timestamp``, ``temperature`` and ``humidity``. Nulls are
written as JSON null, times as ISO-8601 text with a ``+00:00`` offset, and a
non-finite reading as the JSON string ``"NaN"`` or ``"Infinity"`` (Spark's JSON
writer quotes them), since JSON has no such numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.functions.timefn import iso_utc_text

JSON_OPTIONS = {"ignoreNullFields": "false"}


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Clean-table rows as messages: ``msg_key`` (always null) and ``value`` bytes."""
    body = F.struct(
        F.col("device_id").alias("device_id"),
        iso_utc_text("event_timestamp").alias("timestamp"),
        F.col("temperature_value").alias("temperature"),
        F.col("humidity_value").alias("humidity"),
    )
    return readings.select(
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.to_json(body, JSON_OPTIONS), "UTF-8").alias("value"),
    )


def publish(
    messages: DataFrame,
    location: str | None = None,
    kafka_options: dict | None = None,
    topic: str | None = None,
) -> None:
    """Write messages to a Kafka topic (needs the Kafka connector on the class
    path) or, when ``location`` is given, as Parquet files of ``key``/``value``."""
    if kafka_options is not None:
        out = messages.select(F.col("msg_key").alias("key"), "value")
        writer = out.write.format("kafka").options(**kafka_options)
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if location is None:
        raise ValueError("give a location or Kafka options")
    messages.write.mode("overwrite").parquet(location)
