"""Contract previews, spellings, delivery audits and rebuilt periods against plain Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import brute_force as bf
import pytest
from compare import assert_same_bag, bag, duck
from pyspark.sql import functions as F

from telegate import session
from telegate.operators import gate, rebuild
from telegate.operators.delivery import delivery_differences
from telegate.operators.spellings import normal_form, spelling_variants
from telegate.plans import maintenance
from telegate.sinks.dated import read_by_day, replace_period, store_by_day
from telegate.sources.tables import CLEAN_SCHEMA, DEAD_LETTER_SCHEMA, read_clean, read_dead_letters, read_messages

UTC = dt.timezone.utc


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def landed(tables: str) -> dict[int, tuple]:
    rows = duck(tables, "SELECT DISTINCT ON (seq) seq, value, ingest_ts FROM telemetry_messages")
    return {seq: (None if value is None else bytes(value), at.astimezone(UTC)) for seq, value, at in rows}


def test_contract_preview_names_every_message_judged_differently(spark, tables, monkeypatch):
    messages = landed(tables)
    before = {seq: bf.validate(value)[0] for seq, (value, _) in messages.items()}
    monkeypatch.setitem(bf.RANGES, "temperature", (-20, 60))
    groups = defaultdict(list)
    for seq, (value, _) in messages.items():
        after = [code for code in bf.validate(value)[0] if code != "humidity:missing"]
        if after != before[seq]:
            groups[bf.dead_letter_device(value), tuple(before[seq]), tuple(after)].append(seq)
    change = lambda old, new: "newly_rejected" if not old else "other_errors" if new else "newly_accepted"
    expected = [(device, old, new, change(old, new), len(ids), min(ids)) for (device, old, new), ids in groups.items()]
    assert {row[3] for row in expected} >= {"newly_rejected", "newly_accepted"}
    assert_same_bag(maintenance.contract_change_preview(spark, tables).collect(), expected)


def test_validation_compiles_to_java(spark, sf0001):
    """Spark interprets plans whose code is too large, which takes twice the time."""
    session.prepare(spark)
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert gate.validated(read_messages(spark, sf0001)).collect()
        assert maintenance.contract_change_preview(spark, sf0001).collect()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_validation_code_is_small_enough_to_be_compiled(spark, sf0001):
    """The JVM interprets methods of more than 8000 bytes, which takes twice the time."""
    session.prepare(spark)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        gate.gate_rows(gate.tag_messages(read_messages(spark, sf0001))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) <= 8000


def test_only_whole_objects_are_read(spark):
    """Made-up bodies with something before, in or after an object."""
    objects = ['{}', ' {"a":"}"}\n', '{"a":"{"}', '{"a":"]"}', '{"a":{"b":[1]}}', '{"a":"x}","b":"},"}']
    others = ['{"a":1},{"b":2}', '{"a":1},"}"', '{"a":1}}', '{"a":1}]}', '{"a":1},}', '{"a":1}, 2', '"{}"', '1,{"a":1}', '{"a":1}] ', '{"a":1', '']
    rows = spark.createDataFrame([(i, bytearray(t.encode()), None) for i, t in enumerate(objects + others)], "seq long, value binary, ingest_ts timestamp")
    read = gate.parse_messages(rows).where("payload is not null").select("seq").collect()
    assert sorted(r.seq for r in read) == list(range(len(objects)))


def test_spellings_map_to_the_main_one(spark):
    """Made-up ids: case, width, dashes, blanks and invisible characters differ."""
    ids = ["TH-1"] * 3 + ["th‑1 ", "ＴＨ-1", "t​h-1", "TH-2", "\t", "", None, "straße", "STRASSE"]
    got = spelling_variants(spark.createDataFrame([(i,) for i in ids], "device_id string")).collect()
    first = [(i, "TH-1", ids.count(i)) for i in ("TH-1", "th‑1 ", "ＴＨ-1", "t​h-1")]
    assert_same_bag(got, [*first, ("straße", "STRASSE", 1), ("STRASSE", "STRASSE", 1)])


def test_spellings_of_the_fleet(spark, tables):
    counts = Counter(bf.validate(value)[1].get("device_id") for value, _ in landed(tables).values())
    forms = defaultdict(list)
    for device in counts.keys() - {None}:
        forms[normal_form(device)].append(device)
    expected = []
    for form, spellings in forms.items():
        if form and len(spellings) > 1:
            main = min(spellings, key=lambda d: (-counts[d], d.encode()))
            expected += [(d, main, counts[d]) for d in spellings]
    assert expected
    assert_same_bag(maintenance.device_spelling_variants(spark, tables).collect(), expected)


def test_delivery_audit_lists_lost_doubled_and_foreign_records(spark, tables):
    session.prepare(spark)
    messages = read_messages(spark, tables)
    clean, dead = gate.clean_records(messages), gate.dead_letters(messages)
    assert delivery_differences(messages, clean, dead).count() == 0
    lost, twice = F.col("temperature_value") > 40, F.col("temperature_value") < 5
    foreign = spark.createDataFrame([("nobody", "{}", "r", None)], dead.schema)
    found = delivery_differences(messages, clean.where(~lost).unionByName(clean.where(twice)), dead.unionByName(foreign)).collect()
    values = lambda rows: Counter(("clean", r.device_id, r.event_timestamp, r.temperature_value, r.humidity_value, None) for r in rows)
    expected = [(*record, n, 0) for record, n in values(clean.where(lost).collect()).items()]
    expected += [(*record, n, 2 * n) for record, n in values(clean.where(twice).collect()).items()]
    assert len(expected) > 2
    assert_same_bag(found, [*expected, ("dead_letter", "nobody", None, None, None, "{}", 0, 1)])


def test_rebuilt_period_survives_an_interruption(spark, tables, scratch_dir, monkeypatch):
    session.prepare(spark)
    start, end = dt.datetime(2026, 3, 10, 6, tzinfo=UTC), dt.datetime(2026, 3, 12, 18, 30, tzinfo=UTC)
    inside = lambda t: t is not None and start <= t.replace(tzinfo=UTC) < end
    places = f"{scratch_dir}/clean", f"{scratch_dir}/dead"
    store_by_day(read_clean(spark, tables), places[0])
    store_by_day(read_dead_letters(spark, tables), places[1])
    stored = lambda: [bag(read_by_day(spark, p, s).collect()) for p, s in zip(places, (CLEAN_SCHEMA, DEAD_LETTER_SCHEMA), strict=True)]
    messages = read_messages(spark, tables)
    made = gate.clean_records(messages), gate.dead_letters(messages)
    expected = []
    for old, new, schema in zip((read_clean(spark, tables), read_dead_letters(spark, tables)), made, (CLEAN_SCHEMA, DEAD_LETTER_SCHEMA), strict=True):
        kept = [r for r in old.select(schema.names).collect() if not inside(r.event_timestamp)]
        expected.append(bag(kept + [r for r in new.select(schema.names).collect() if inside(r.event_timestamp)]))
    assert stored() != expected

    def stops(rows, location, *period):
        if location == places[1]:
            raise RuntimeError("interrupted")
        replace_period(rows, location, *period)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="interrupted"):
        patch.setattr(rebuild, "replace_period", stops)
        rebuild.rebuild_period(messages, *places, start, end)
    for _ in range(2):
        rebuild.rebuild_period(messages, *places, start, end)
        assert stored() == expected


def test_days_that_lose_all_rows_stay_empty(spark, scratch_dir):
    session.prepare(spark)
    rows = spark.sql("SELECT explode(sequence(timestamp'2026-01-01', timestamp'2026-01-05', interval 12 hours)) AS event_timestamp")
    store_by_day(rows, f"{scratch_dir}/t")
    replace_period(rows.limit(0), f"{scratch_dir}/t", dt.datetime(2026, 1, 2, tzinfo=UTC), dt.datetime(2026, 1, 4, tzinfo=UTC))
    left = [r[0].day for r in read_by_day(spark, f"{scratch_dir}/t", rows.schema).collect()]
    assert sorted(left) == [1, 1, 4, 4, 5]
