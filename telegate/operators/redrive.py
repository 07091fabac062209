"""Second chance for dead letters after the contract was amended."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telegate.operators.contract import Contract
from telegate.operators.gate import tag_messages
from telegate.sinks.files import ADDED, BATCH_COLUMN, add_rows, list_parts, read_parts, replace_rows
from telegate.sources.tables import DEAD_LETTER_SCHEMA


def revalidate(dead_letters: DataFrame, contract: Contract) -> DataFrame:
    """Each distinct dead letter with a ``route``: ``recovered`` if its payload now passes.

    Recovered rows carry the payload's values, all others their stored device and time.
    """
    letters = dead_letters.distinct().select(
        F.struct(*dead_letters.columns).alias("stored"), F.col("raw_payload_content").cast("binary").alias("value")
    )
    passes = F.col("is_valid")
    return tag_messages(letters, contract).select(
        F.when(passes, "recovered").otherwise("dead_letter").alias("route"),
        F.when(passes, F.col("device_id")).otherwise(F.col("stored.device_id")).alias("device_id"),
        F.when(passes, F.col("event_timestamp")).otherwise(F.col("stored.event_timestamp")).alias("event_timestamp"),
        F.when(passes, F.col("temperature_value")).alias("temperature_value"),
        F.when(passes, F.col("humidity_value")).alias("humidity_value"),
        "stored.raw_payload_content",
        "stored.error_reason_description",
        "error_codes",
    )


def redrive(spark: SparkSession, contract: Contract, dead_letter_location: str, clean_location: str, run: str) -> None:
    """Move the dead letters that now pass to the clean table; the others stay.

    Both are tables of ``telegate.sinks.files``. First the recovered rows are added to the clean
    table under the name of the ``run``, then the dead-letter table is replaced by the rest. A
    run that was interrupted is finished by running it again under its name: what it added
    stays as it is, and only these rows leave the dead letters, so that none is recovered twice
    or lost even if more were rejected meanwhile.
    """
    parts, _ = list_parts(spark, dead_letter_location)
    if not parts:
        return
    letters = read_parts(spark, dead_letter_location, DEAD_LETTER_SCHEMA, parts).drop(BATCH_COLUMN)
    rows = revalidate(letters, contract).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = rows.where(F.col("route") == "recovered").drop("route", "error_codes", "error_reason_description")
        add_rows(clean.withColumn("is_valid_record", F.lit(1)), clean_location, f"redrive-{run}")
        recovered = spark.read.parquet(f"{clean_location}/{ADDED}=redrive-{run}").select("raw_payload_content").distinct()
        rest = rows.join(recovered, "raw_payload_content", "left_anti")
        replace_rows(rest.drop("route", "temperature_value", "humidity_value"), dead_letter_location, parts)
    finally:
        rows.unpersist()
