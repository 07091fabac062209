"""Jobs over the landed raw topic: each gate stage on its own, and reports on the
gate's outcome.

Every function takes a session and the folder holding ``telemetry_messages`` and
returns a DataFrame with one row per distinct message id unless stated. The
gate parses each body once (see ``telegate.operators.gate``); removing copies of
a message costs one shuffle on ``seq`` of only the columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telegate import session
from telegate.functions.payload import body_text, field, is_utf8, json_kind, value_or_default, written_value
from telegate.functions.timefn import minute_bucket, processing_time
from telegate.operators import gate, metrics
from telegate.operators.contract import TELEMETRY
from telegate.operators.reconciliation import reconcile
from telegate.plans.jobs import run_batch_gate
from telegate.sources.tables import read_messages

CONTRACT_FIELDS = TELEMETRY.field_names


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_messages(spark, tables_dir)


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.tag_messages(_messages(spark, tables_dir))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose body is one JSON object, with the object as ``payload``."""
    return gate.parse_messages(_messages(spark, tables_dir)).where(F.col("payload").isNotNull())


def parse_json_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each body is one readable JSON object, and its number of distinct keys."""
    parsed = gate.parse_messages(_messages(spark, tables_dir))
    keys = F.try_variant_get(F.col("payload"), "$", "map<string,variant>")
    return gate.distinct_by_seq(
        parsed.select(
            "seq",
            F.col("payload").isNotNull().alias("parse_ok"),
            F.size(keys).cast("int").alias("n_keys"),
        )
    ).withColumn("n_keys", F.when(F.col("parse_ok"), F.col("n_keys")))


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract fields absent from each readable message, in contract order."""
    p = F.col("payload")
    missing = F.array_compact(
        F.array(*[F.when(field(p, name).isNull(), F.lit(name)) for name in CONTRACT_FIELDS])
    )
    return gate.distinct_by_seq(
        _parsed(spark, tables_dir).select("seq", missing.alias("missing_fields"))
    )


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable messages with every contract field read and coerced once."""
    df, _ = gate.staged_fields(_messages(spark, tables_dir))
    return df.where(F.col("payload").isNotNull())


def check_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable message and present field: does its type pass lax coercion."""
    cols = [
        F.when(gate.raw_column(name).isNotNull(), gate.value_column(name).isNotNull()).alias(
            f"{name}_ok"
        )
        for name in CONTRACT_FIELDS
    ]
    return gate.distinct_by_seq(_fields(spark, tables_dir).select("seq", *cols))


def _reading_range(spark: SparkSession, tables_dir: str, name: str, lo: float, hi: float):
    rows = _fields(spark, tables_dir).select("seq", gate.value_column(name).alias(f"{name}_value"))
    rows = rows.where(F.col(f"{name}_value").isNotNull())
    return gate.distinct_by_seq(
        rows.withColumn("in_range", F.col(f"{name}_value").between(F.lit(lo), F.lit(hi)))
    )


def check_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-typed temperatures and whether they lie in -50..100 inclusive."""
    return _reading_range(spark, tables_dir, "temperature", -50.0, 100.0)


def check_humidity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-typed humidities and whether they lie in 0..100 inclusive."""
    return _reading_range(spark, tables_dir, "humidity", 0.0, 100.0)


def validate_and_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its validity, coerced values and error codes."""
    return gate.validated(_messages(spark, tables_dir))


def route_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that pass the whole contract, with their coerced fields."""
    return gate.route_clean(_tagged(spark, tables_dir))


def route_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that fail the contract, with their error codes."""
    return gate.route_rejected(_tagged(spark, tables_dir))


def project_clean_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the clean table: device, event time, readings and the constant flag."""
    return gate.clean_records(_messages(spark, tables_dir))


def project_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the dead-letter table: device, original text, reason, arrival time."""
    return gate.dead_letters(_messages(spark, tables_dir))


def fn_utf8_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body decoded from UTF-8, with a flag for bodies that are not UTF-8."""
    messages = _messages(spark, tables_dir)
    rows = messages.select("seq", is_utf8("value").alias("is_utf8"), body_text("value").alias("body_text"))
    return gate.remove_copies(rows, messages)


def fn_field_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device field of each readable payload, 'UNKNOWN' when absent."""
    written = written_value(body_text("value"), "device_id")
    device = value_or_default(gate.raw_column("device_id"), written)
    return gate.distinct_by_seq(_fields(spark, tables_dir).select("seq", device.alias("device_id_or_default")))


def fn_parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload time of each readable payload that has one, as a UTC instant."""
    return gate.distinct_by_seq(
        _fields(spark, tables_dir)
        .where(gate.raw_column("timestamp").isNotNull())
        .select("seq", gate.value_column("timestamp").alias("event_timestamp"))
    )


def fn_coerce_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and humidity of each readable payload as doubles, no range check."""
    return gate.distinct_by_seq(
        _fields(spark, tables_dir).select(
            "seq",
            gate.value_column("temperature").alias("temperature_value"),
            gate.value_column("humidity").alias("humidity_value"),
        )
    )


def fn_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected message stamped with the wall-clock time of this run (UTC)."""
    rejected = gate.route_rejected(_tagged(spark, tables_dir))
    return rejected.select("seq", processing_time().alias("processing_ts"))


def fn_error_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected message with its codes and a readable reason naming each one."""
    tagged = _tagged(spark, tables_dir)
    return gate.distinct_by_seq(
        tagged.where(~F.col("is_valid")).select(
            "seq", "error_codes", F.col("error_reason")
        )
    )


def _gate_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One compact row per distinct message: route, counted device, metric time."""
    tagged = _tagged(spark, tables_dir)
    clean = F.col("is_valid")
    return gate.distinct_by_seq(
        tagged.select(
            "seq",
            clean.alias("is_clean"),
            F.when(clean, F.col("device_id")).otherwise(F.col("dead_letter_device_id")).alias(
                "device_id"
            ),
            F.when(clean, F.col("event_timestamp")).otherwise(F.col("ingest_ts")).alias(
                "metric_time"
            ),
        )
    )


def gate_error_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: the error-rate metric over what the gate routes.

    Clean messages count at their payload time, rejects at their arrival time."""
    outcome = _gate_outcome(spark, tables_dir)
    return metrics.error_rate_of_outcomes(outcome, "is_clean", "metric_time", "minute")


def gate_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gate over the landed topic and reconcile its input with the two tables it wrote."""
    messages = _messages(spark, tables_dir)
    root = session.scratch_location(spark, "reconciliation")
    clean, dead = f"{root}/clean", f"{root}/dead_letter"
    run_batch_gate(spark, messages, clean, dead)
    return reconcile(messages, spark.read.parquet(clean), spark.read.parquet(dead))


def custom_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User steps over clean messages: keep devices whose id starts with 'TH', then
    add the temperature in Fahrenheit."""
    from telegate.operators.transforms import apply_steps, keep_devices_with_prefix, to_fahrenheit

    clean = gate.route_clean(_tagged(spark, tables_dir))
    out = apply_steps(clean, [keep_devices_with_prefix("TH"), to_fahrenheit()])
    return out.select("seq", "device_id", "temperature_value", "temperature_f")


def reject_codes_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per minute of arrival and per error code."""
    tagged = _tagged(spark, tables_dir)
    rejected = gate.distinct_by_seq(
        tagged.where(~F.col("is_valid")).select(
            "seq", minute_bucket("ingest_ts").alias("metric_minute"), "error_codes"
        )
    )
    return (
        rejected.select("metric_minute", F.explode("error_codes").alias("error_code"))
        .groupBy("metric_minute", "error_code")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def device_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: clean and rejected messages and the reject percentage."""
    return metrics.device_error_rate(_gate_outcome(spark, tables_dir), "is_clean")


# Lag buckets of late_arrival_profile, by upper bound in microseconds.
LAG_BUCKETS = (
    ("under_1s", 1_000_000),
    ("under_1m", 60_000_000),
    ("under_1h", 3_600_000_000),
    ("under_1d", 86_400_000_000),
)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late clean messages arrive: arrival time minus payload time, bucketed."""
    tagged = _tagged(spark, tables_dir)
    clean = gate.distinct_by_seq(
        tagged.where(F.col("is_valid")).select(
            "seq",
            (F.unix_micros("ingest_ts") - F.unix_micros("event_timestamp")).alias("lag_us"),
        )
    )
    lag = F.col("lag_us")
    bucket = F.when(lag < 0, F.lit("negative"))
    for name, bound in LAG_BUCKETS:
        bucket = bucket.when(lag < F.lit(bound), F.lit(name))
    bucket = bucket.otherwise(F.lit("day_or_more"))
    counts = clean.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("n_messages"))
    total = F.sum("n_messages").over(Window.partitionBy())
    return counts.select("lag_bucket", "n_messages", (F.col("n_messages") / total).alias("share"))


def clock_shift_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects whose arrival minute differs from their readable payload minute."""
    tagged = _tagged(spark, tables_dir)
    rows = tagged.where(~F.col("is_valid") & F.col("event_timestamp").isNotNull()).select(
        "seq",
        minute_bucket("event_timestamp").alias("payload_minute"),
        minute_bucket("ingest_ts").alias("counted_minute"),
    )
    return gate.distinct_by_seq(rows.where(F.col("payload_minute") != F.col("counted_minute")))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level keys messages carry, with which JSON type, in how many messages."""
    keys = F.map_entries(F.try_variant_get(F.col("payload"), "$", "map<string,variant>"))
    typed = F.transform(keys, lambda e: F.struct(e["key"].alias("key_name"), json_kind(e["value"]).alias("json_type")))
    # Copies go while a message is one row of names and types; its values stay behind.
    messages = gate.distinct_by_seq(_parsed(spark, tables_dir).select("seq", typed.alias("keys")))
    return messages.select(F.inline("keys")).groupBy("key_name", "json_type").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies sent more than once under different ids, byte for byte."""
    messages = _messages(spark, tables_dir).where(F.col("value").isNotNull())
    # A digest stands for the body, so that no body is shuffled.
    digests = gate.distinct_by_seq(messages.select("seq", F.sha2("value", 256).alias("digest")))
    return (
        digests.groupBy("digest")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("first_seq", "last_seq", "copies")
    )


def device_silence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that sent no accepted reading for an hour or more: each such gap in
    arrival time between consecutive clean messages of a device."""
    from telegate.operators.gaps import silences

    tagged = _tagged(spark, tables_dir)
    clean = gate.distinct_by_seq(tagged.where(F.col("is_valid")).select("seq", "device_id", "ingest_ts"))
    return silences(clean, "device_id", "ingest_ts", 3600)


def batch_gate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both routes of the gate over the whole landed table, one row per message."""
    return gate.distinct_by_seq(gate.gate_rows(_tagged(spark, tables_dir))).select(
        *gate.GATE_COLUMNS
    )
