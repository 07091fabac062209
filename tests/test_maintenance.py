"""Upkeep jobs and audits agree with SQL or a plain Python replay of the same rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest
from compare import assert_same_bag, duck
from pyspark.sql import functions as F

from telegate.functions.payload import written_value
from telegate.operators import gate, redrive
from telegate.operators.assertions import assertion_report
from telegate.operators.episodes import fault_episodes
from telegate.operators.restarts import restart_report
from telegate.plans import maintenance
from telegate.sinks import files
from telegate.sources.tables import CLEAN_SCHEMA, DEAD_LETTER_SCHEMA, read_clean, read_messages
from telegate.streaming.gate import WriteLog, write_gate_batch


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (maintenance.clean_table_repair, maintenance.CLEAN_TABLE_REPAIR_SQL),
        (maintenance.device_hourly_history, maintenance.DEVICE_HOURLY_HISTORY_SQL),
        (maintenance.reading_outliers_per_device, maintenance.READING_OUTLIERS_SQL),
    ],
)
def test_stored_table_jobs_match_sql(spark, tables, job, sql):
    assert_same_bag(job(spark, tables).collect(), duck(tables, sql))


def test_repaired_table_passes_its_assertions(spark, sf001):
    rows = maintenance.clean_table_repair(spark, sf001).where("size(failed_assertions) = 0")
    assert {r["failures"] for r in assertion_report(rows).collect()} == {0}
    assert rows.count() < read_clean(spark, sf001).count()


def _episodes(messages):
    """Series of rejected messages by a walk over each device's messages."""
    devices = defaultdict(list)
    for m in messages:
        devices[m["device_id"]].append(m)
    for device, rows in devices.items():
        series = []
        for m in sorted(rows, key=lambda m: (m["ingest_ts"], m["seq"])) + [None]:
            if m is not None and not m["is_valid"]:
                series.append(m)
                continue
            if len(series) > 2:
                codes = sorted({c for s in series for c in s["error_codes"]})
                yield (device, series[0]["seq"], series[0]["ingest_ts"], series[-1]["ingest_ts"], len(series),
                       codes, m and m["ingest_ts"])
            series = []


def test_fault_episodes_of_stored_messages(spark, tables):
    tagged = gate.tag_messages(read_messages(spark, tables)).where("device_id is not null")
    messages = tagged.select("device_id", "seq", "ingest_ts", "is_valid", "error_codes").distinct().collect()
    assert_same_bag(maintenance.device_fault_episodes(spark, tables).collect(), _episodes(messages))


def test_fault_episodes_across_hours(spark):
    # Made-up outcomes, a message every 25 minutes, so that series cross and fill hours.
    outcomes = {"a": "xxxx.xxx.xx.xxxxxxxx", "b": ".xxx", "c": "xx.x.x", "d": "xxx...xxx."}
    start = dt.datetime(2026, 3, 2)
    rows = [
        {"device_id": device, "seq": 100 * k + i, "ingest_ts": start + dt.timedelta(minutes=step * i),
         "is_valid": o == ".", "error_codes": [] if o == "." else [f"f{i % 3}:missing"]}
        for k, (device, text) in enumerate(outcomes.items()) for step in (25,) for i, o in enumerate(text)
    ]
    df = spark.createDataFrame(
        rows, "device_id string, seq long, ingest_ts timestamp, is_valid boolean, error_codes array<string>"
    )
    assert_same_bag(fault_episodes(df).collect(), _episodes(df.collect()))


def _restarts(lines):
    """The report by replaying each gate's runs over the messages that stand."""
    gates = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for gate_id, run, batch, seq, route in lines:
        gates[gate_id][run][batch, route].add(seq)
    for gate_id, runs in gates.items():
        standing = {}
        for i, run in enumerate(sorted(runs)):
            counts = [defaultdict(int), defaultdict(int)]
            after = standing | runs[run]
            for count, places in zip(counts, (standing, after)):
                for seqs in places.values():
                    for s in seqs:
                        count[s] += 1
            before, now = counts
            if i:
                yield (
                    gate_id, run, len({b for b, _ in runs[run]} & {b for b, _ in standing}),
                    sum(len(standing.get(place, ())) for place in runs[run]),
                    len(before.keys() - now.keys()), sum(n > 1 and before.get(s, 0) < 2 for s, n in now.items()),
                )
            standing = after


def test_restart_report_of_stored_log(spark, tables):
    sql = f"SELECT gate_id, run_id, batch_id, seq, route FROM read_parquet('{tables}/gate_write_log.parquet')"
    expected = list(_restarts(duckdb.sql(sql).fetchall()))
    columns = ["gate_id", "run_id", "batches_replayed", "rows_replaced", "messages_lost", "messages_doubled"]
    report = maintenance.stream_gate_restart_report(spark, tables)
    assert report.columns == columns
    assert_same_bag(report.collect(), expected)


def test_restart_that_loses_and_doubles(spark):
    log = [(1, 1, 0, s, "clean") for s in (1, 2, 3)] + [(1, 2, 0, 1, "clean"), (1, 2, 1, 1, "clean")]
    log += [(1, 3, 5, 9, "clean")] * 2
    df = spark.createDataFrame(log, "gate_id long, run_id long, batch_id long, seq long, route string")
    assert_same_bag(restart_report(df).collect(), [(1, 2, 1, 3, 2, 1), (1, 3, 0, 0, 0, 0)])


def test_redrive_recovers_numbered_devices(spark, tables):
    rows = maintenance.dead_letter_redrive(spark, tables).collect()
    stored = duck(tables, "SELECT DISTINCT * FROM dead_letters")
    assert_same_bag([(r["raw_payload_content"],) for r in rows], [(s[1],) for s in stored])
    assert all((r["route"] == "recovered") == (not r["error_codes"]) for r in rows)
    assert all(r["device_id"] is not None for r in rows if r["route"] == "recovered")


def _tables(spark, clean: str, dead: str) -> tuple[list, list]:
    recovered = files.read_batches(spark, clean, CLEAN_SCHEMA)
    return sorted(recovered.collect(), key=str), sorted(files.read_batches(spark, dead, DEAD_LETTER_SCHEMA).collect(), key=str)


@pytest.mark.parametrize("crash", [None, "add_rows", "replace_rows"])
def test_redrive_repeated_or_interrupted_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, crash):
    """Dead letters made up here: one that passes with a number as device, one that never does."""
    body = '{"device_id": %s, "timestamp": "2026-03-05T10:00:00Z", "temperature": 20.5, "humidity": %s}'
    letter = lambda device, humidity: (None, body % (device, humidity), "made up", dt.datetime(2026, 3, 5, 11))
    clean, dead = str(tmp_path / "clean"), str(tmp_path / "dead")
    files.write_batch(spark.createDataFrame([letter(7, 50), letter(8, 400), letter(7, 50)], DEAD_LETTER_SCHEMA), dead, 0)
    run = lambda name: redrive.redrive(spark, maintenance.NUMBERED_DEVICES, dead, clean, name)
    if crash:
        with monkeypatch.context() as patch:
            patch.setattr(redrive, crash, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run("first")
        # More letters arrive before the run is repeated.
        files.write_batch(spark.createDataFrame([letter(9, 60)], DEAD_LETTER_SCHEMA), dead, 1)
    for _ in range(2):
        run("first")
        recovered, rest = _tables(spark, clean, dead)
        assert {r.device_id for r in recovered} | {json.loads(r.raw_payload_content)["device_id"] for r in rest} >= {"7", 8}
        assert len(recovered) + len(rest) == (3 if crash else 2)
    run("second")
    recovered, rest = _tables(spark, clean, dead)
    assert [(r.device_id, r.humidity_value) for r in recovered] == [("7", 50.0), ("9", 60.0)][: 2 if crash else 1]
    assert [json.loads(r.raw_payload_content)["humidity"] for r in rest] == [400]


def test_gate_records_its_writes(spark, sf0001, tmp_path):
    rows = gate.gate_rows(gate.tag_messages(read_messages(spark, sf0001).where("seq < 50"))).distinct()
    clean, dead, log = (str(tmp_path / name) for name in ("clean", "dead", "log"))
    write_gate_batch(rows, 0, clean, dead, WriteLog(log, gate_id=4, run_id=1))
    write_gate_batch(rows.where("seq > 0"), 0, clean, dead, WriteLog(log, gate_id=4, run_id=2))
    n = rows.count()
    lost = rows.where("seq <= 0").count()
    assert_same_bag(restart_report(spark.read.parquet(log)).collect(), [(4, 2, 1, n, lost, 0)])


@pytest.mark.parametrize("few", [True, False])
def test_copies_are_removed_in_tasks_of_bounded_size(spark, monkeypatch, few):
    # Made-up messages: every third id was delivered twice.
    monkeypatch.setattr(gate, "TASK_ROWS", 100)
    monkeypatch.setattr(gate, "BROADCAST_IDS", 1000 if few else 10)
    ids = spark.range(900).select(F.col("id").alias("seq"))
    messages = ids.unionByName(ids.where("seq % 3 = 0")).withColumn("body", F.col("seq").cast("string"))
    assert gate.deliveries(messages).rdd.getNumPartitions() == 13
    assert sorted(r["seq"] for r in gate.remove_copies(messages, messages).collect()) == list(range(900))


@pytest.mark.parametrize(
    "body, written",
    [
        ('{"device_id": 7.10}', "7.10"),
        ('{"n":{"device_id":1},"device_id" : 1e2 , "x":2}', "1e2"),
        ('{"device_id":[1, 2],"t":"a\\"device_id\\":3"}', "[1, 2]"),
        ('{"device_id":1,"device_id":{"a": "}"} }', '{"a": "}"}'),
        ('{"device\\u005fid":-0.0}', "-0.0"),
        ('{"note":"' + "é\\n" * 20000 + '","device_id":7}', "7"),
    ],
)
def test_value_as_written(spark, body, written):
    row = spark.createDataFrame([(body,)], "body string").select(written_value("body", "device_id")).first()
    assert row[0] == written
