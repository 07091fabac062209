"""Tables written micro-batch by micro-batch: compaction, increments, seen ids, crashes."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from compare import assert_same_bag
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telegate import session
from telegate.operators.metric_store import read_metric_table, upsert_increment
from telegate.plans import gate_reports
from telegate.sinks import files, snapshot
from telegate.sources.streams import file_message_stream
from telegate.streaming import gate, live, seen

SCHEMA = T.StructType([T.StructField("v", T.LongType())])
DRAIN = {"availableNow": True}


def numbers(spark, *values: int):
    return spark.createDataFrame([(v,) for v in values], SCHEMA)


def stored(spark, table: str, **options) -> list[int]:
    return sorted(r["v"] for r in files.read_batches(spark, table, SCHEMA, **options).collect())


def data_files(table: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(table) for name in names)


def test_compaction_keeps_every_row_once(spark, tmp_path):
    table = str(tmp_path / "table")
    written = []
    for batch in range(12):
        assert files.write_batch(numbers(spark, batch, 100 + batch), table, batch)
        written += [batch, 100 + batch]
        if batch % 4 == 3:
            before = files.read_batches(spark, table, SCHEMA)  # planned on the old files
            assert files.compact(spark, table, SCHEMA)
            assert before.count() == len(written)
            assert stored(spark, table) == sorted(written)
    assert not files.compact(spark, table, SCHEMA)  # removes what was replaced, changes nothing
    assert stored(spark, table) == sorted(written)
    assert data_files(table) == 1
    # A micro-batch that is written anew after it was merged adds nothing.
    assert not files.write_batch(numbers(spark, 5, 105), table, 5)
    assert stored(spark, table) == sorted(written)
    batches = files.read_batches(spark, table, SCHEMA, keep_batch_id=True)
    assert {(r.v, r.batch_id) for r in batches.collect()} == {(v, v % 100) for v in written}


@pytest.mark.parametrize("crash", ["while writing", "before the switch", "after the switch"])
def test_crash_during_compaction_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, crash):
    table = str(tmp_path / "table")
    for batch in range(3):
        files.write_batch(numbers(spark, batch), table, batch)
    publish = files.publish

    def crashing(df, location, partition_by=None):
        if crash == "while writing":
            df.write.parquet(f"{table}/_writing-half")
            os.remove(next(os.path.join(table, "_writing-half", n) for n in os.listdir(f"{table}/_writing-half") if n.endswith(".parquet")))
        elif crash == "before the switch":
            df.write.parquet(f"{table}/_writing-whole")
        else:
            publish(df, location, partition_by)
        raise RuntimeError("crash made up for the test")

    monkeypatch.setattr(files, "publish", crashing)
    with pytest.raises(RuntimeError, match="made up"):
        files.compact(spark, table, SCHEMA)
    assert stored(spark, table) == [0, 1, 2]
    monkeypatch.setattr(files, "publish", publish)
    files.write_batch(numbers(spark, 2), table, 2)  # replayed by the gate, which crashed beside it
    files.write_batch(numbers(spark, 3), table, 3)
    files.compact(spark, table, SCHEMA)
    files.compact(spark, table, SCHEMA)
    assert stored(spark, table) == [0, 1, 2, 3]


def test_full_folders_are_not_merged_again(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch in range(6):
        files.write_batch(numbers(spark, batch), table, batch)
        files.compact(spark, table, SCHEMA, file_bytes=500)
    assert len(files.list_parts(spark, table)[0]) > 1
    assert stored(spark, table) == list(range(6))


def test_folders_of_earlier_runs_are_left_in_place(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    for batch in range(2):
        files.write_batch(numbers(spark, batch), table, batch)
    monkeypatch.setattr(files, "_made", set())  # as in a new process
    files.compact(spark, table, SCHEMA)
    files.compact(spark, table, SCHEMA)
    assert {"batch_id=0", "batch_id=1", "merged=0-1-0"} <= set(os.listdir(table))
    assert stored(spark, table) == [0, 1]


COUNTS = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def test_increment_applies_once_and_reads_only_what_it_touches(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "counts")
    add = lambda rows, number: snapshot.apply_increment(
        spark.createDataFrame(rows, COUNTS), table, F.substring("k", 1, 1), snapshot.add_up(["k"], ["n"]), number
    )
    assert add([("a1", 1), ("b1", 5)], 0)
    assert add([("a1", 2), ("a2", 1)], 1)
    assert not add([("a1", 2), ("a2", 1)], 1)
    read, scanned = snapshot.read_parts, []

    def spy(*args):
        scanned.append(read(*args))
        return scanned[-1]

    monkeypatch.setattr(snapshot, "read_parts", spy)
    assert add([("b2", 7)], 4)
    assert scanned[0].inputFiles() and all("/_part=b/" in name for name in scanned[0].inputFiles())
    rows = snapshot.read_snapshot(spark, table, COUNTS).collect()
    assert_same_bag(rows, [("a1", 3), ("a2", 1), ("b1", 5), ("b2", 7)])


def test_crash_while_an_increment_is_written_loses_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "counts")
    rows = spark.createDataFrame([("a", 1)], COUNTS)
    apply = lambda number: snapshot.apply_increment(rows, table, F.col("k"), snapshot.add_up(["k"], ["n"]), number)
    apply(0)
    publish = snapshot.publish

    def crashing(df, location, partition_by=None):
        df.write.partitionBy(partition_by).parquet(f"{table}/_writing-half")
        raise RuntimeError("crash made up for the test")

    monkeypatch.setattr(snapshot, "publish", crashing)
    with pytest.raises(RuntimeError, match="made up"):
        apply(1)
    assert_same_bag(snapshot.read_snapshot(spark, table, COUNTS).collect(), [("a", 1)])
    monkeypatch.setattr(snapshot, "publish", publish)
    assert apply(1)
    assert_same_bag(snapshot.read_snapshot(spark, table, COUNTS).collect(), [("a", 2)])


def test_metric_increment_applied_twice_counts_once(spark, sf0001, tmp_path):
    clean, dead = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("clean_readings", "dead_letters"))
    table = str(tmp_path / "metric")
    assert upsert_increment(spark, table, clean, dead, 7)
    first = read_metric_table(spark, table).collect()
    assert not upsert_increment(spark, table, clean, dead, 7)
    assert_same_bag(read_metric_table(spark, table).collect(), first)


def test_first_deliveries_equal_a_set(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "COMPACT_EVERY", 2)
    picked, had = random.Random(1), set()
    for batch in range(5):
        ids = [picked.choice([picked.randrange(-40_000, 90_000), picked.randrange(100)]) for _ in range(1500)]
        rows = spark.createDataFrame([(i, "x") for i in ids] + [(None, "y")] * 2, "seq long, v string").persist()
        for _ in range(1 + batch % 2):  # every other micro-batch is replayed
            got = [r.seq for r in seen.first_deliveries(rows, str(tmp_path / "seen"), batch).collect()]
            assert sorted(i for i in got if i is not None) == sorted(set(ids) - had)
            assert got.count(None) == 2
        had |= set(ids)


def test_seen_ids_take_about_a_bit_each(spark, tmp_path):
    location = str(tmp_path / "seen")
    for batch in range(4):
        rows = spark.range(batch * 100_000, (batch + 1) * 100_000).toDF("seq")
        assert seen.first_deliveries(rows, location, batch).count() == 100_000
    files.compact(spark, location, seen.SEEN_SCHEMA, merge=seen._merge)
    bitmaps = files.read_batches(spark, location, seen.SEEN_SCHEMA).agg(F.sum(F.octet_length("ids"))).first()[0]
    assert 8 * bitmaps < 1.2 * 400_000


@pytest.fixture(scope="module")
def backlog(sf0001, tmp_path_factory):
    """The topic in twelve files, landed one after the other, some messages again in a later one."""
    table = pq.read_table(os.path.join(sf0001, "telemetry_messages.parquet")).sort_by("seq")
    root = tmp_path_factory.mktemp("backlog")
    step = table.num_rows // 11 + 1
    for i in range(12):
        path = str(root / f"part-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step) if i < 11 else table.slice(0, 300), path)
        os.utime(path, (1_700_000_000 + i * 10,) * 2)
    return str(root)


def test_gate_with_compaction_over_a_limited_backlog(spark, backlog, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(gate, "COMPACT_EVERY", 2)
    session.prepare(spark)
    sizes = [os.path.getsize(os.path.join(backlog, name)) for name in os.listdir(backlog)]
    limit = 3 * max(sizes)
    source = file_message_stream(spark, backlog, max_bytes_per_trigger=str(limit))
    clean, dead = str(tmp_path / "clean"), str(tmp_path / "dead")
    query = gate.start_gate(source, clean, dead, str(tmp_path / "checkpoint"), DRAIN)
    live.run_to_end(query, 600)
    triggers = [p for p in query.recentProgress if p["numInputRows"]]
    assert len(triggers) >= sum(sizes) / limit
    gate.compact_gate_tables(spark, clean, dead)
    assert not gate.compact_gate_tables(spark, clean, dead)
    assert data_files(clean) == data_files(dead) == 1
    assert_same_bag(gate.read_gate_tables(spark, clean, dead).collect(), gate_reports.batch_gate_rows(spark, sf0001).collect())
