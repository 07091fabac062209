"""The quality gate: parse, validate and route raw messages.

``tag_messages`` is the one place messages are parsed and validated. It keeps the
work to one JSON parse per message and keeps the validation out of any filter a
caller adds later:

* the decoded text, the parse and the parsed object are each produced by a
  generator (``explode`` of a one-element array), so the optimizer cannot copy
  the parse into several expressions;
* the checks are evaluated in stages of plain projections (see
  ``staged_payload_checks``): each VARIANT lookup, type test and coercion is a
  column computed once per row, and later stages refer to it by name;
* the error codes pass through a last generator (``inline``), so a filter such
  as ``is_valid`` runs on them instead of being pushed below it and
  re-evaluating the checks; the tags built after it (reason text, dead-letter
  device) are a plain projection, pruned when a caller does not use them.

All of it stays inside whole-stage codegen, and every step is narrow: the
gate itself never shuffles.

Copies of one message (rows equal in ``seq``) are validated alike, so routing may
filter before removing copies; ``distinct_by_seq`` then shuffles only the
compact columns a result needs. Every row carries its ``seq``, so the shuffle has
no hot key.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telegate.functions.payload import (
    body_text,
    field,
    object_of_wrapped,
    parse_wrapped,
    repaired_text,
    value_or_default,
    written_value,
)
from telegate.operators.contract import LOOKUP_STAGES, TELEMETRY, Contract, check_field, staged_payload_checks
from telegate.session import checkpoint_root

MALFORMED = "payload:malformed_payload"
MALFORMED_MESSAGE = "payload:malformed_payload (body is not one UTF-8 JSON object)"
UNKNOWN_DEVICE = "UNKNOWN"
TASK_ROWS = 1 << 18
BROADCAST_IDS = 1 << 20


def _one(c: Column) -> Column:
    """``c`` as the single output of a generator: evaluated once per row, and a
    barrier the optimizer does not copy expressions or filters across."""
    return F.explode(F.array(c))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Envelope plus ``payload``: the body as a VARIANT object, null when the body
    is not one readable JSON object."""
    text = messages.select("*", body_text("value").alias("_text"))
    wrapped = text.select("*", _one(parse_wrapped(F.col("_text"))).alias("_wrapped"))
    return wrapped.select(
        *messages.columns,
        _one(object_of_wrapped(F.col("_wrapped"), F.col("_text"))).alias("payload"),
    )


def _jvm_key() -> int:
    """Identifies the JVM the column expressions were built in."""
    return id(SparkContext._gateway)


@functools.lru_cache(maxsize=16)
def _built_checks(contract: Contract, jvm_key: int):
    # Column expressions are unresolved trees that depend only on the contract;
    # building them takes hundreds of calls into the JVM, so they are built once.
    return staged_payload_checks(contract, "payload")


def _add_stages(df: DataFrame, stages: list[dict[str, Column]], split: bool) -> DataFrame:
    """``df`` with the columns of all stages. ``split`` puts a generator between the lookups and the
    coercions: it divides the generated code into methods small enough for the JVM to compile,
    but all fields are then read, whatever the caller uses."""
    kept = df.columns
    for i, stage in enumerate(stages):
        if split and i == LOOKUP_STAGES:
            df = df.select(*kept, F.inline(F.array(F.struct(*df.columns[len(kept):]))))
        df = df.select("*", *[c.alias(name) for name, c in stage.items()])
    return df


def staged_fields(messages: DataFrame, contract: Contract = TELEMETRY, split: bool = False):
    """Parsed messages with every contract field read and coerced once.

    Returns the frame (envelope, ``payload`` and the stage columns) and the
    field checks; ``raw_column`` and ``value_column`` name a field's VARIANT and
    coerced value in it. Set ``split`` if all fields are used."""
    stages, checks = _built_checks(contract, _jvm_key())
    return _add_stages(parse_messages(messages), stages, split), checks


def _field_index(contract: Contract, name: str) -> int:
    return contract.field_names.index(name)


def raw_column(name: str, contract: Contract = TELEMETRY) -> Column:
    """A field's VARIANT in ``staged_fields`` output; null when the key is absent."""
    return F.col(f"_r{_field_index(contract, name)}")


def value_column(name: str, contract: Contract = TELEMETRY) -> Column:
    """A field's coerced value in ``staged_fields`` output; null when its type fails."""
    return F.col(f"_x{_field_index(contract, name)}")


def tag_messages(messages: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Validate every message and tag it with all of its errors and coerced values.

    Keeps the envelope columns and adds, per message: ``parse_ok``; ``is_valid``
    (never null); ``error_codes`` (``'field:code'`` in contract order, or
    ``['payload:malformed_payload']``); ``error_reason`` (readable text naming each
    entry); each field's coerced value when that field has no error; and
    ``dead_letter_device_id`` (the device as a dead-letter row records it).
    Copies are not removed here.
    """
    envelope = list(messages.columns)
    df, _ = staged_fields(messages, contract, split=True)
    codes, carried, tags = _built_tags(contract, _jvm_key())
    df = df.select("*", *codes)
    # Barrier: a filter on the validity computed above stops here and reads the
    # error-code columns; everything after it is a projection that the optimizer
    # prunes to what the caller uses (reason text, dead-letter device).
    df = df.select(*envelope, F.inline(F.array(F.struct(*carried))))
    return df.select(*envelope, *tags)


def judge_messages(messages: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """Parsed messages with their error codes under each contract, in the column it is named by.

    Messages are parsed once, and a field that several contracts read alike is read once."""
    fields = {(f.name, f.kind): f for contract in contracts.values() for f in contract.fields}
    places = {read: i for i, read in enumerate(fields)}
    stages, _ = staged_payload_checks(Contract("all", tuple(fields.values())), "payload")
    df = parse_messages(messages)
    kept = df.columns
    df = _add_stages(df, stages, split=True)

    def codes(contract: Contract) -> Column:
        read = lambda f: (F.col(f"_p{places[f.name, f.kind]}"), F.col(f"_x{places[f.name, f.kind]}"))
        checks = [check_field(f, present, x, x.isNotNull()) for f in contract.fields for present, x in [read(f)]]
        found = F.array_compact(F.array(*[c.error_code for c in checks]))
        return F.when(F.col("payload").isNotNull(), found).otherwise(F.array(F.lit(MALFORMED)))

    # A generator, so that filters on the codes don't repeat the checks.
    return df.select(*kept, F.inline(F.array(F.struct(*[codes(c).alias(name) for name, c in contracts.items()]))))


def recorded_device() -> Column:
    """The device of a parsed message, accepted or not, as a dead-letter row records it."""
    device = value_or_default(field(F.col("payload"), "device_id"), written_value(body_text("value"), "device_id"))
    return F.when(F.col("payload").isNotNull(), device).otherwise(F.lit(UNKNOWN_DEVICE))


@functools.lru_cache(maxsize=16)
def _built_tags(contract: Contract, jvm_key: int):
    """The error-code columns, the columns carried across the barrier and the
    final tag columns of ``tag_messages``, built once per contract and JVM."""
    _, checks = _built_checks(contract, jvm_key)
    n = len(checks)
    codes = [c.error_code.alias(f"_e{i}") for i, c in enumerate(checks)]
    device = _device_index(contract)
    device_cols = [] if device is None else [f"_r{device}", f"_k{device}", f"_s{device}"]
    carried = (
        [F.col("payload").isNotNull().alias("_parsed")]
        + [F.col(c) for i in range(n) for c in (f"_p{i}", f"_x{i}", f"_e{i}")]
        + [F.col(c) for c in device_cols]
        + ([] if device is not None else [F.col("payload")])
    )
    parsed = F.col("_parsed")
    code_list = F.array_compact(F.array(*[F.col(f"_e{i}") for i in range(n)]))
    reason = F.array_join(F.array_compact(F.array(*[c.error_message for c in checks])), "; ")
    all_ok = F.lit(True)
    for i in range(n):
        all_ok = all_ok & F.col(f"_e{i}").isNull()
    written = written_value(body_text("value"), "device_id")
    if device is None:
        dead_device = value_or_default(field(F.col("payload"), "device_id"), written)
    else:
        dead_device = value_or_default(
            F.col(f"_r{device}"), written, UNKNOWN_DEVICE, F.col(f"_k{device}"), F.col(f"_s{device}")
        )
    tags = [
        parsed.alias("parse_ok"),
        (parsed & all_ok).alias("is_valid"),
        F.when(parsed, code_list).otherwise(F.array(F.lit(MALFORMED))).alias("error_codes"),
        F.when(parsed, reason).otherwise(F.lit(MALFORMED_MESSAGE)).alias("error_reason"),
        *[
            F.when(parsed & F.col(f"_e{i}").isNull(), F.col(f"_x{i}")).alias(c.spec.output)
            for i, c in enumerate(checks)
        ],
        F.when(parsed, dead_device).otherwise(F.lit(UNKNOWN_DEVICE)).alias("dead_letter_device_id"),
    ]
    return codes, carried, tags


def _device_index(contract: Contract) -> int | None:
    for i, spec in enumerate(contract.fields):
        if spec.name == "device_id":
            return i
    return None


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """One row per message id.

    Rows equal in ``seq`` are copies of one message: equal bodies give equal
    validation results, so every projected row of one ``seq`` is the same and
    removing duplicate rows leaves one row per message. ``distinct`` runs as a
    hash aggregation with map-side combining (``dropDuplicates`` on ``seq`` would
    need a sort-based aggregation for its string and array columns)."""
    return df.distinct()


def deliveries(messages: DataFrame) -> DataFrame:
    """How often each message id was delivered (``n``), counted in tasks of bounded size."""
    parts = messages.count() // TASK_ROWS + 1
    return messages.select("seq").repartition(parts, "seq").groupBy("seq").agg(F.count(F.lit(1)).alias("n"))


def remove_copies(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per message id, shuffling only the ids that repeat.

    Repeated ids are found from the ``seq`` column of ``messages`` alone (a few
    bytes per message, read without the bodies) and stored. Rows with an id that
    does not repeat pass through an anti-join; only rows of repeated ids go through
    ``distinct``. Up to ``BROADCAST_IDS`` repeated ids (the usual case: copies are a
    small share) are broadcast, so the bulk of ``rows`` is neither shuffled nor
    sorted; if there are more, rows are dealt out by id in parts of bounded size.
    ``rows`` is read twice, so callers should persist it."""
    checkpoint_root(messages.sparkSession)
    repeated = deliveries(messages).where("n > 1").select("seq").checkpoint()
    if repeated.count() <= BROADCAST_IDS:
        repeated = F.broadcast(repeated)
    else:
        rows = rows.repartition(messages.count() // TASK_ROWS + 1, "seq")
        repeated = repeated.hint("merge")
    singles = rows.join(repeated, "seq", "left_anti")
    copies = rows.join(repeated, "seq", "left_semi").distinct()
    return singles.unionByName(copies)


def validated(messages: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """One row per distinct message with its validation tags."""
    cols = ["seq", "is_valid", "device_id", "event_timestamp", "temperature_value",
            "humidity_value", "error_codes"]
    return distinct_by_seq(tag_messages(messages, contract).select(*cols))


def route_clean(tagged: DataFrame) -> DataFrame:
    """Messages that pass the whole contract, with their coerced fields."""
    return distinct_by_seq(
        tagged.where(F.col("is_valid")).select(
            "seq", "device_id", "event_timestamp", "temperature_value", "humidity_value"
        )
    )


def route_rejected(tagged: DataFrame) -> DataFrame:
    """Messages that fail the contract, with their error codes."""
    return distinct_by_seq(tagged.where(~F.col("is_valid")).select("seq", "error_codes"))


def clean_projection(tagged: DataFrame) -> DataFrame:
    """Clean-table columns of valid messages (message id kept for idempotent writes)."""
    return tagged.where(F.col("is_valid")).select(
        "seq",
        "device_id",
        "event_timestamp",
        "temperature_value",
        "humidity_value",
        F.lit(1).alias("is_valid_record"),
    )


def dead_letter_projection(tagged: DataFrame, clock: Column | None = None) -> DataFrame:
    """Dead-letter columns of rejected messages (message id kept).

    ``clock`` stamps the rejection; by default the message's arrival time
    ``ingest_ts``, the processing clock of the landed topic.
    """
    stamp = F.col("ingest_ts") if clock is None else clock
    return tagged.where(~F.col("is_valid")).select(
        "seq",
        F.col("dead_letter_device_id").alias("device_id"),
        repaired_text("value").alias("raw_payload_content"),
        F.col("error_reason").alias("error_reason_description"),
        stamp.alias("event_timestamp"),
        "error_codes",
    )


CLEAN_COLUMNS = ["device_id", "event_timestamp", "temperature_value", "humidity_value",
                 "is_valid_record"]
DEAD_LETTER_COLUMNS = ["device_id", "raw_payload_content", "error_reason_description",
                       "event_timestamp"]


def clean_records(messages: DataFrame, contract: Contract = TELEMETRY) -> DataFrame:
    """Rows of the clean table, one per distinct valid message."""
    rows = distinct_by_seq(clean_projection(tag_messages(messages, contract)))
    return rows.select(*CLEAN_COLUMNS)


def dead_letters(
    messages: DataFrame, contract: Contract = TELEMETRY, clock: Column | None = None
) -> DataFrame:
    """Rows of the dead-letter table, one per distinct rejected message."""
    rows = distinct_by_seq(
        dead_letter_projection(tag_messages(messages, contract), clock).drop("error_codes")
    )
    return rows.select(*DEAD_LETTER_COLUMNS)


def gate_rows(tagged: DataFrame, clock: Column | None = None) -> DataFrame:
    """Both routes in one frame: one row per message with ``route`` 'clean' or
    'dead_letter'; columns that do not belong to a route are null."""
    stamp = F.col("ingest_ts") if clock is None else clock
    clean = F.col("is_valid")
    return tagged.select(
        "seq",
        F.when(clean, F.lit("clean")).otherwise(F.lit("dead_letter")).alias("route"),
        F.when(clean, F.col("device_id")).otherwise(F.col("dead_letter_device_id")).alias(
            "device_id"
        ),
        F.when(clean, F.col("event_timestamp")).otherwise(stamp).alias("event_timestamp"),
        F.when(clean, F.col("temperature_value")).alias("temperature_value"),
        F.when(clean, F.col("humidity_value")).alias("humidity_value"),
        F.when(~clean, repaired_text("value")).alias("raw_payload_content"),
        F.when(~clean, F.col("error_codes")).alias("error_codes"),
        F.when(~clean, F.col("error_reason")).alias("error_reason_description"),
    )


GATE_COLUMNS = ["seq", "route", "device_id", "event_timestamp", "temperature_value",
                "humidity_value", "raw_payload_content", "error_codes"]
