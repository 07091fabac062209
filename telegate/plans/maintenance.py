"""Upkeep of the stored tables and audits of the fleet and the gate.

Each function takes a session and the folder holding the tables. The ``*_SQL`` constants
state the same results in plain SQL (DuckDB dialect); tests compare both.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telegate import session
from telegate.operators import gate
from telegate.operators.contract import TELEMETRY, range_rule
from telegate.operators.contract_change import contract_changes
from telegate.operators.delivery import stored_records
from telegate.operators.episodes import fault_episodes
from telegate.operators.outliers import outliers
from telegate.operators.rebuild import rebuild_period
from telegate.operators.redrive import redrive
from telegate.operators.repair import hourly_history, repair
from telegate.operators.restarts import restart_report
from telegate.operators.spellings import spelling_variants
from telegate.sinks.dated import read_by_day, store_by_day
from telegate.sinks.files import read_batches, replace_table, write_batch
from telegate.sources.tables import CLEAN_SCHEMA, DEAD_LETTER_SCHEMA, read_clean, read_dead_letters, read_messages, read_table

CLEAN_TABLE_REPAIR_SQL = """
SELECT DISTINCT *, list_filter([
    CASE WHEN device_id IS NULL THEN 'device_id_not_null' END,
    CASE WHEN event_timestamp IS NULL THEN 'event_timestamp_not_null' END,
    CASE WHEN is_valid_record NOT IN (0, 1) THEN 'is_valid_record_accepted_values' END,
    CASE WHEN temperature_value NOT BETWEEN -50 AND 100 THEN 'temperature_in_range' END
], lambda name: name IS NOT NULL) AS failed_assertions
FROM clean_readings
"""


def clean_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table without copies, violating rows in quarantine; both read back."""
    session.prepare(spark)
    root = session.scratch_location(spark, "repair")
    repair(read_clean(spark, tables_dir), f"{root}/clean", f"{root}/quarantine")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    none = F.array().cast("array<string>")
    return spark.read.parquet(f"{root}/clean").withColumn("failed_assertions", none).unionByName(quarantine)


DEVICE_HOURLY_HISTORY_SQL = f"""
SELECT device_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS n_readings,
       min(temperature_value), max(temperature_value), avg(temperature_value),
       min(humidity_value) FILTER (WHERE humidity_value BETWEEN 0 AND 100),
       max(humidity_value) FILTER (WHERE humidity_value BETWEEN 0 AND 100),
       avg(humidity_value) FILTER (WHERE humidity_value BETWEEN 0 AND 100)
FROM ({CLEAN_TABLE_REPAIR_SQL}) WHERE len(failed_assertions) = 0 GROUP BY ALL
"""


def device_hourly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean table condensed to one row per device and hour, written and read back."""
    session.prepare(spark)
    location = session.scratch_location(spark, "hourly-history")
    replace_table(hourly_history(read_clean(spark, tables_dir)), location)
    return spark.read.parquet(location)


READING_OUTLIERS_SQL = """
WITH readings AS (
    SELECT device_id, 'temperature' AS quantity, event_timestamp, temperature_value AS value FROM clean_readings
    UNION SELECT device_id, 'humidity', event_timestamp, humidity_value FROM clean_readings
), judged AS (
    SELECT *, median(value) OVER past AS rolling_median, count(*) OVER past AS n
    FROM readings WHERE isfinite(value) AND device_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW past AS (PARTITION BY device_id, quantity ORDER BY event_timestamp, value
                    ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)
)
SELECT device_id, quantity, event_timestamp, value, rolling_median, value - rolling_median AS deviation
FROM judged WHERE n = 11 AND abs(value - rolling_median) > CASE quantity WHEN 'humidity' THEN 10 ELSE 4 END
"""


def reading_outliers_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings over 4 degrees or 10 humidity points from their device's rolling median."""
    session.prepare(spark)
    return outliers(read_clean(spark, tables_dir))


def device_fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of three or more rejected messages of a device, with their faults and the recovery."""
    session.prepare(spark)
    tagged = gate.tag_messages(read_messages(spark, tables_dir)).where(F.col("device_id").isNotNull())
    columns = ["device_id", "seq", "ingest_ts", "is_valid", "error_codes"]
    return fault_episodes(gate.distinct_by_seq(tagged.select(columns)))


def stream_gate_restart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restart of a continuous gate: what it replayed and replaced, and messages lost or doubled."""
    session.prepare(spark)
    return restart_report(read_table(spark, tables_dir, "gate_write_log"))


# Devices may name themselves by a number.
NUMBERED_DEVICES = replace(
    TELEMETRY,
    name="telemetry with numbered devices",
    fields=tuple(replace(f, kind="text") if f.name == "device_id" else f for f in TELEMETRY.fields),
)


def dead_letter_redrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dead letters validated again with numbers allowed as device ids; both tables read back."""
    session.prepare(spark)
    root = session.scratch_location(spark, "redrive")
    clean_table, dead_table = f"{root}/clean", f"{root}/dead_letter"
    write_batch(read_dead_letters(spark, tables_dir), dead_table, 0)
    redrive(spark, NUMBERED_DEVICES, dead_table, clean_table, "numbered-devices")
    payload, codes = T.StructField("raw_payload_content", T.StringType()), T.StructField("error_codes", T.ArrayType(T.StringType()))
    recovered = read_batches(spark, clean_table, T.StructType([*CLEAN_SCHEMA.fields, payload]))
    rest = read_batches(spark, dead_table, T.StructType([*DEAD_LETTER_SCHEMA.fields, codes]))
    reading = F.lit(None).cast("double")
    return recovered.select(
        F.lit("recovered").alias("route"), "device_id", "event_timestamp", "temperature_value", "humidity_value",
        "raw_payload_content", F.array().cast("array<string>").alias("error_codes"),
    ).unionByName(
        rest.select(
            F.lit("dead_letter").alias("route"), "device_id", "event_timestamp", reading.alias("temperature_value"),
            reading.alias("humidity_value"), "raw_payload_content", "error_codes",
        )
    )


# Proposed: indoor temperatures only, and devices without a humidity sensor.
INDOOR = replace(
    TELEMETRY,
    name="indoor telemetry",
    fields=tuple(
        replace(f, rules=(range_rule(-20, 60),)) if f.name == "temperature" else replace(f, required=f.name != "humidity") for f in TELEMETRY.fields
    ),
)


def contract_change_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whose landed messages the proposed contract would judge differently, and why."""
    session.prepare(spark)
    return contract_changes(read_messages(spark, tables_dir), TELEMETRY, INDOOR)


def device_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose history is split over several spellings of their id, with the main one."""
    session.prepare(spark)
    tagged = gate.tag_messages(read_messages(spark, tables_dir)).where(F.col("device_id").isNotNull())
    return spelling_variants(gate.distinct_by_seq(tagged.select("seq", "device_id")))


FAULTY_PERIOD = (datetime.fromisoformat("2026-03-10T00:00:00+00:00"), datetime.fromisoformat("2026-03-12T00:00:00+00:00"))


def stored_period_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored tables, kept by day, after two faulty days were made anew from the topic."""
    session.prepare(spark)
    root = session.scratch_location(spark, "period-rebuild")
    clean_table, dead_table = f"{root}/clean", f"{root}/dead_letter"
    store_by_day(read_clean(spark, tables_dir), clean_table)
    store_by_day(read_dead_letters(spark, tables_dir), dead_table)
    rebuild_period(read_messages(spark, tables_dir), clean_table, dead_table, *FAULTY_PERIOD)
    stored = stored_records(read_by_day(spark, clean_table, CLEAN_SCHEMA), read_by_day(spark, dead_table, DEAD_LETTER_SCHEMA))
    return stored.select(
        "route", "device_id", "event_timestamp", "temperature_value", "humidity_value", "is_valid_record",
        "raw_payload_content", "error_reason_description",
    )
