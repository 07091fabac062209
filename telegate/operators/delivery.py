"""Delivery audit: what the stored tables should hold, against what they do hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.operators import gate

RECORD = ["route", "device_id", "event_timestamp", "temperature_value", "humidity_value", "raw_payload_content"]


def stored_records(clean: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Both stored tables in one, with the table as ``route``; columns that a table lacks are null."""
    clean, dead_letters = clean.withColumn("route", F.lit("clean")), dead_letters.withColumn("route", F.lit("dead_letter"))
    return clean.unionByName(dead_letters, allowMissingColumns=True)


def delivery_differences(messages: DataFrame, clean: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Records that the stored tables hold more or less often than the topic sent them.

    Stored rows carry no message id, so records are compared by value. ``expected_copies``
    counts the distinct messages that give a record, ``stored_copies`` its stored rows. Both
    sides are added up in one aggregation that combines before its shuffle.
    """
    sent = gate.distinct_by_seq(gate.gate_rows(gate.tag_messages(messages)).select("seq", *RECORD))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = sent.select(*RECORD, one.alias("expected"), none.alias("stored")).unionByName(
        stored_records(clean, dead_letters).select(*RECORD, none.alias("expected"), one.alias("stored"))
    )
    counted = both.groupBy(*RECORD).agg(F.sum("expected").alias("expected_copies"), F.sum("stored").alias("stored_copies"))
    return counted.where("expected_copies <> stored_copies")
