"""Edge cases of the telemetry contract, one changed message at a time.

Every body below is made up for the test: a valid reading with one thing
changed, or a body that is not a JSON object at all.
"""

from __future__ import annotations

import datetime as dt

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from telegate import session
from telegate.functions.timefn import epoch_text_to_micros
from telegate.operators import gate
from telegate.operators.contract import (
    Contract,
    FieldSpec,
    one_of_rule,
    range_rule,
    validate_columns,
)

UTC = dt.timezone.utc
BASE = {
    "device_id": '"TH000-00001"',
    "timestamp": '"2026-03-02T10:00:00.123456+00:00"',
    "temperature": "21.5",
    "humidity": "45.0",
}


def body(**changes) -> bytes:
    fields = dict(BASE)
    for key, value in changes.items():
        if value is None:
            fields.pop(key)
        else:
            fields[key] = value
    return ("{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}").encode("utf-8")


CASES = [
    ("valid", body(), []),
    ("temperature -50", body(temperature="-50"), []),
    ("temperature 100", body(temperature="100"), []),
    ("humidity 0", body(humidity="0"), []),
    ("humidity 100", body(humidity="100.0"), []),
    ("temperature -50.01", body(temperature="-50.01"), ["temperature:out_of_range"]),
    ("temperature 100.01", body(temperature="100.01"), ["temperature:out_of_range"]),
    ("humidity -0.01", body(humidity="-0.01"), ["humidity:out_of_range"]),
    ("humidity 100.01", body(humidity="100.01"), ["humidity:out_of_range"]),
    ("whole number", body(temperature="25"), []),
    ("numeric text", body(temperature='"25.5"'), []),
    ("exponent text", body(temperature='"2.5e1"'), []),
    ("true", body(humidity="true"), []),
    ("line break after a number", body(temperature='"25.5\\n"'), ["temperature:invalid_type"]),
    ("carriage return after a number", body(temperature='"25.5\\r"'), ["temperature:invalid_type"]),
    ("line break after nan", body(temperature='"nan\\n"'), ["temperature:invalid_type"]),
    ("line break after epoch seconds", body(timestamp='"1773000000\\n"'), ["timestamp:invalid_type"]),
    ("line break after a time", body(timestamp='"2026-03-02T10:00:00\\n"'), ["timestamp:invalid_type"]),
    ("null temperature", body(temperature="null"), ["temperature:invalid_type"]),
    ("array temperature", body(temperature="[1]"), ["temperature:invalid_type"]),
    ("suffix text", body(temperature='"25d"'), ["temperature:invalid_type"]),
    ("padded text", body(temperature='" 25"'), ["temperature:invalid_type"]),
    ("error text", body(temperature='"PROBE_ERR"'), ["temperature:invalid_type"]),
    ("NaN text", body(temperature='"NaN"'), ["temperature:out_of_range"]),
    ("inf text", body(temperature='"-Infinity"'), ["temperature:out_of_range"]),
    ("huge number", body(temperature="1e400"), ["temperature:out_of_range"]),
    ("bare NaN", body(temperature="NaN"), ["payload:malformed_payload"]),
    ("empty device", body(device_id='""'), []),
    ("number device", body(device_id="7"), ["device_id:invalid_type"]),
    ("null device", body(device_id="null"), ["device_id:invalid_type"]),
    ("cased key", body(device_id=None, Device_ID='"TH000-00001"'), ["device_id:missing"]),
    ("no zone", body(timestamp='"2026-03-02 10:00:00"'), []),
    ("date alone", body(timestamp='"2026-03-02"'), []),
    ("minutes and offset", body(timestamp='"2026-03-02T10:00+05:30"'), []),
    ("Z", body(timestamp='"2026-03-02T10:00:00Z"'), []),
    ("epoch seconds", body(timestamp="1772445600"), []),
    ("epoch millis", body(timestamp="1772445600123"), []),
    ("epoch text", body(timestamp='"1772445600.5"'), []),
    ("now", body(timestamp='"now"'), ["timestamp:invalid_type"]),
    ("time alone", body(timestamp='"10:00:00"'), ["timestamp:invalid_type"]),
    ("short date", body(timestamp='"2026-3-2"'), ["timestamp:invalid_type"]),
    ("30 February", body(timestamp='"2026-02-30T10:00:00Z"'), ["timestamp:invalid_type"]),
    ("hour 24", body(timestamp='"2026-03-02T24:00:00Z"'), ["timestamp:invalid_type"]),
    ("seven fraction digits", body(timestamp='"2026-03-02T10:00:00.1234567Z"'), ["timestamp:invalid_type"]),
    ("year 10000", body(timestamp='"9999-12-31T23:30:00-01:00"'), ["timestamp:invalid_type"]),
    ("boolean time", body(timestamp="true"), ["timestamp:invalid_type"]),
    ("empty object", b"{}", ["device_id:missing", "timestamp:missing", "temperature:missing", "humidity:missing"]),
    ("two errors", body(temperature="-60.0", humidity="-5.0"), ["temperature:out_of_range", "humidity:out_of_range"]),
    ("duplicate key", b'{"device_id": "a", "timestamp": "2026-03-02", "temperature": 500, '
                      b'"humidity": 50, "temperature": 20}', []),
    ("extra keys", body(fw='"1.0"', rssi="-40"), []),
    ("trailing text", body() + b" tail", ["payload:malformed_payload"]),
    ("trailing bracket", body() + b"]", ["payload:malformed_payload"]),
    ("two objects", body() + b"{}", ["payload:malformed_payload"]),
    ("truncated", body()[:-1], ["payload:malformed_payload"]),
    ("array body", b"[1]", ["payload:malformed_payload"]),
    ("number body", b"42", ["payload:malformed_payload"]),
    ("null body", b"null", ["payload:malformed_payload"]),
    ("empty body", b"", ["payload:malformed_payload"]),
    ("bad utf-8", body(device_id='"TH"').replace(b'"TH"', b'"TH\xff"'), ["payload:malformed_payload"]),
    ("null value", None, ["payload:malformed_payload"]),
    ("white space around", b" \n" + body() + b"\r\n", []),
]


@pytest.fixture(scope="module")
def tagged(spark):
    session.prepare(spark)
    rows = [(i, value, dt.datetime(2026, 3, 2, 10, 0, 1, tzinfo=UTC)) for i, (_, value, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "seq long, value binary, ingest_ts timestamp")
    return {r["seq"]: r for r in gate.tag_messages(messages).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_case(tagged, i):
    name, value, codes = CASES[i]
    row = tagged[i]
    assert list(row["error_codes"]) == codes, name
    assert row["is_valid"] == (not codes)
    assert bf.validate(value)[0] == codes, name
    if not codes:
        assert row["device_id"] is not None and row["event_timestamp"] is not None


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def test_coerced_values(tagged):
    by_name = {name: tagged[i] for i, (name, _, _) in enumerate(CASES)}
    assert by_name["numeric text"]["temperature_value"] == 25.5
    assert by_name["true"]["humidity_value"] == 1.0
    assert by_name["duplicate key"]["temperature_value"] == 20.0
    assert _utc(by_name["no zone"]["event_timestamp"]) == dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    assert _utc(by_name["minutes and offset"]["event_timestamp"]) == dt.datetime(2026, 3, 2, 4, 30, tzinfo=UTC)
    assert _utc(by_name["epoch millis"]["event_timestamp"]) == dt.datetime(2026, 3, 2, 10, 0, 0, 123000, tzinfo=UTC)
    assert _utc(by_name["epoch text"]["event_timestamp"]) == dt.datetime(2026, 3, 2, 10, 0, 0, 500000, tzinfo=UTC)
    assert by_name["empty device"]["device_id"] == ""


def test_dead_letter_devices(tagged):
    by_name = {name: tagged[i] for i, (name, _, _) in enumerate(CASES)}
    assert by_name["cased key"]["dead_letter_device_id"] == "UNKNOWN"
    assert by_name["number device"]["dead_letter_device_id"] == "7"
    assert by_name["null device"]["dead_letter_device_id"] is None
    assert by_name["truncated"]["dead_letter_device_id"] == "UNKNOWN"


def test_custom_contract_on_made_up_rows(spark):
    contract = Contract(
        "orders",
        (
            FieldSpec("price", "price", "double", (range_rule(1000, 450000),)),
            FieldSpec("priority", "priority", "string", (one_of_rule(["1-URGENT", "5-LOW"]),)),
        ),
    )
    # Made-up orders: bounds, NaN, nulls, wrong case and a padded value.
    rows = [
        (1, 1000.0, "1-URGENT"),
        (2, 450000.01, "5-LOW"),
        (3, float("nan"), "1-urgent"),
        (4, None, None),
        (5, 999.99, " 5-LOW"),
    ]
    df = spark.createDataFrame(rows, "k long, price double, priority string")
    out = {r["k"]: list(r["error_codes"]) for r in validate_columns(df, contract, ["k"]).collect()}
    assert out == {
        1: [],
        2: ["price:out_of_range"],
        3: ["price:out_of_range", "priority:invalid_value"],
        4: ["price:missing", "priority:missing"],
        5: ["price:out_of_range", "priority:invalid_value"],
    }


def test_gate_has_no_python_and_parses_once(spark, sf0001):
    from telegate.sources.tables import read_messages

    tagged = gate.tag_messages(read_messages(spark, sf0001)).where(F.col("is_valid"))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert plan.count("parseJson(concat([") == 1


def test_single_expression_helpers_agree_with_the_staged_gate(spark, odd_dir):
    from telegate.functions.payload import body_text, field, parse_json_object
    from telegate.functions.timefn import lax_timestamp
    from telegate.sources.tables import read_messages

    messages = read_messages(spark, odd_dir)
    staged, _ = gate.staged_fields(messages)
    staged = staged.select(
        "seq",
        F.col("payload").isNotNull().alias("ok"),
        gate.value_column("timestamp").alias("t"),
    )
    direct = messages.select(
        "seq", parse_json_object(body_text("value")).alias("p")
    ).select(
        "seq", F.col("p").isNotNull().alias("ok"), lax_timestamp(field(F.col("p"), "timestamp")).alias("t")
    )
    assert staged.exceptAll(direct).count() == 0 and direct.exceptAll(staged).count() == 0


@pytest.mark.parametrize(
    ("text", "micros"),
    [
        ("1773000000.0000009999", 1773000000000000),
        ("0.99999999999", 999999),
        ("0.9999999999999999999999", 999999),
        ("-0.0000000000000000000001", -1),
        ("-1.50000000000000000000", -1500000),
        ("1773000000123.4569", 1773000000123456),
        ("1.7730000000000009999999999999e9", 1773000000000000),
        ("17730000000000009999999999999e-19", 1773000000000000),
        ("-1.7730000000000000000000000001E+9", -1773000000000001),
        (".5e1", 5000000),
        ("1e999", None),
    ],
)
def test_finer_parts_of_epoch_times_are_dropped_toward_the_past(spark, text, micros):
    assert spark.range(1).select(epoch_text_to_micros(F.lit(text))).first()[0] == micros
