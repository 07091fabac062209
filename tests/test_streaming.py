"""Streaming jobs: stream equals batch, restarts lose nothing and add nothing,
late messages still count, live metrics end where the batch metric is.

The test builds its own landed topic: the smallest table's messages split into
four files by message id, each landing after the previous, with a copy of some
earlier messages landing again in a later file and one early message arriving
last (late).
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import assert_same_bag
from pyspark.sql import functions as F

from telegate import session
from telegate.operators import batching, gate
from telegate.plans import gate_reports
from telegate.plans import live as plans_live
from telegate.sources.streams import file_message_stream
from telegate.streaming import batches as stream_batches
from telegate.streaming import live
from telegate.streaming.gate import read_gate_tables, start_gate

DRAIN = {"availableNow": True}


def _land(folder: str, tables: list[pa.Table]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, t in enumerate(tables):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture(scope="module")
def landed(sf0001, tmp_path_factory):
    """Four landed files plus the same rows as one table, for the batch gate."""
    table = pq.read_table(os.path.join(sf0001, "telemetry_messages.parquet"))
    table = table.sort_by("seq")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    root = tmp_path_factory.mktemp("landed")
    in_order = list(parts)
    in_order[3] = pa.concat_tables([parts[3], parts[1].slice(0, 5)])
    _land(str(root / "in_order"), in_order)
    late = parts[0].slice(0, 1)
    parts[0] = parts[0].slice(1)
    parts[3] = pa.concat_tables([parts[3], late, parts[1].slice(0, 5)])
    stream_dir = str(root / "stream")
    _land(stream_dir, parts)
    batch_dir = str(root / "batch")
    os.makedirs(batch_dir)
    pq.write_table(pa.concat_tables(parts), os.path.join(batch_dir, "telemetry_messages.parquet"))
    return stream_dir, batch_dir, parts, str(root / "in_order")


def _source(spark, folder, files_per_trigger=1):
    session.prepare(spark)
    return file_message_stream(spark, folder, max_files_per_trigger=files_per_trigger)


def test_stream_gate_equals_batch_gate(spark, landed, scratch_dir):
    stream_dir, batch_dir, _, _ = landed
    clean, dead = f"{scratch_dir}/clean", f"{scratch_dir}/dead"
    query = start_gate(_source(spark, stream_dir), clean, dead, f"{scratch_dir}/cp", DRAIN)
    live.run_to_end(query, 600)
    streamed = read_gate_tables(spark, clean, dead)
    batch = gate_reports.batch_gate_rows(spark, batch_dir)
    assert_same_bag(streamed.collect(), batch.collect())
    batches = spark.read.parquet(clean).select("batch_id").distinct().count()
    assert batches == 4


def test_restart_after_stop_and_replay_is_exact(spark, landed, scratch_dir, sf0001):
    stream_dir, batch_dir, parts, _ = landed
    partial = f"{scratch_dir}/landing"
    _land(partial, parts[:2])
    clean, dead, cp = f"{scratch_dir}/clean", f"{scratch_dir}/dead", f"{scratch_dir}/cp"
    live.run_to_end(start_gate(_source(spark, partial), clean, dead, cp, DRAIN), 600)
    first = read_gate_tables(spark, clean, dead).count()
    assert 0 < first
    # More files land while the job is down; the restart picks up only those.
    for i, t in enumerate(parts[2:], start=2):
        path = os.path.join(partial, f"part-{i:03d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    live.run_to_end(start_gate(_source(spark, partial), clean, dead, cp, DRAIN), 600)
    # A crash after the last batch wrote its rows but before it committed: the
    # restarted query runs that batch again.
    commits = sorted(os.listdir(os.path.join(cp, "commits")), key=lambda n: (len(n), n))
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(os.path.join(cp, "commits", last))
    crc = os.path.join(cp, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    # ... and it crashed between its two writes: the dead-letter share is missing.
    import shutil

    dead_share = os.path.join(dead, f"batch_id={last}")
    if os.path.exists(dead_share):
        shutil.rmtree(dead_share)
    live.run_to_end(start_gate(_source(spark, partial), clean, dead, cp, DRAIN), 600)
    streamed = read_gate_tables(spark, clean, dead)
    batch = gate_reports.batch_gate_rows(spark, batch_dir)
    assert_same_bag(streamed.collect(), batch.collect())


def test_late_message_is_routed_and_counted(spark, landed, scratch_dir):
    stream_dir, batch_dir, parts, _ = landed
    late_seq = parts[3].column("seq")[parts[3].num_rows - 6].as_py()
    clean, dead = f"{scratch_dir}/clean", f"{scratch_dir}/dead"
    live.run_to_end(start_gate(_source(spark, stream_dir), clean, dead, f"{scratch_dir}/cp", DRAIN), 600)
    rows = read_gate_tables(spark, clean, dead).where(F.col("seq") == late_seq).collect()
    assert len(rows) == 1


def test_live_error_rate_ends_at_batch_metric(spark, landed, scratch_dir):
    stream_dir, batch_dir, _, _ = landed
    location = f"{scratch_dir}/live"
    query = live.start_live_error_rate(_source(spark, stream_dir), location, f"{scratch_dir}/cp", DRAIN)
    live.run_to_end(query, 600)
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) > 1
    expected = gate_reports.gate_error_rate_per_minute(spark, batch_dir)
    assert_same_bag(live.read_live_error_rate(spark, location).collect(), expected.collect())


def test_live_throughput_and_top_devices(spark, landed, scratch_dir):
    stream_dir, batch_dir, _, _ = landed
    q1 = live.start_live_throughput(
        _source(spark, stream_dir), f"{scratch_dir}/tp", f"{scratch_dir}/cp1", 60, DRAIN
    )
    live.run_to_end(q1, 600)
    q2 = live.start_live_rejects_by_device(
        _source(spark, stream_dir), f"{scratch_dir}/top", f"{scratch_dir}/cp2", DRAIN
    )
    live.run_to_end(q2, 600)
    rows = gate_reports.batch_gate_rows(spark, batch_dir)
    t = F.col("event_timestamp")
    expected_tp = (
        rows.groupBy(F.window(t, "60 seconds").alias("w"))
        .agg(
            F.count_if(F.col("route") == "clean").alias("c"),
            F.count_if(F.col("route") == "dead_letter").alias("r"),
        )
        .select("w.start", "w.end", "c", "r", (F.col("c") + F.col("r")).alias("n"),
                ((F.col("c") + F.col("r")) / 60.0).alias("eps"))
    )
    assert_same_bag(live.read_live_throughput(spark, f"{scratch_dir}/tp").collect(), expected_tp.collect())
    rejects = (
        rows.where((F.col("route") == "dead_letter") & F.col("device_id").isNotNull())
        .groupBy("device_id").count().collect()
    )
    ranked = sorted(((r["device_id"], r["count"]) for r in rejects),
                    key=lambda x: (-x[1], x[0].encode("utf-8")))[:10]
    top = live.read_live_top_error_devices(spark, f"{scratch_dir}/top").orderBy("rank").collect()
    assert [(r["device_id"], r["reject_count"]) for r in top] == ranked
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_stream_batches_equal_table_batches(spark, landed, scratch_dir):
    _, batch_dir, _, in_order_dir = landed
    clean = gate.tag_messages(_source(spark, in_order_dir)).where(F.col("is_valid")).select(
        "device_id", "seq", "ingest_ts"
    )
    query = stream_batches.start_batch_collector(
        clean, f"{scratch_dir}/b", f"{scratch_dir}/cp", trigger=DRAIN
    )
    live.run_to_end(query, 600)
    streamed = stream_batches.read_collected_batches(spark, f"{scratch_dir}/b", clean.schema)
    from telegate.sources.tables import read_messages

    tagged = gate.tag_messages(read_messages(spark, batch_dir))
    rows = gate.distinct_by_seq(tagged.where(F.col("is_valid")).select("seq", "device_id", "ingest_ts"))
    expected = batching.collect_batches(rows)
    assert_same_bag(streamed.collect(), expected.collect())


def test_stream_delivery_through_partition_sink(spark, landed, scratch_dir):
    from telegate.sinks.partition_sink import JsonLinesFileSink, start_stream_delivery
    from telegate.sources.tables import ENVELOPE_SCHEMA

    stream_dir, batch_dir, _, _ = landed
    source = _source(spark, stream_dir).select("seq", "ingest_ts")
    schema = source.schema
    folder = f"{scratch_dir}/delivered"
    query = start_stream_delivery(
        source, lambda: JsonLinesFileSink(folder, schema), f"{scratch_dir}/cp", DRAIN
    )
    live.run_to_end(query, 600)
    delivered = spark.read.schema("seq long").option("recursiveFileLookup", True).json(folder).collect()
    landed_rows = spark.read.schema(ENVELOPE_SCHEMA).parquet(batch_dir).select("seq").collect()
    assert_same_bag(delivered, landed_rows)


def test_gate_command_line_drains_a_folder(spark, landed, scratch_dir):
    from telegate.streaming.gate import main

    stream_dir, batch_dir, _, _ = landed
    clean, dead = f"{scratch_dir}/clean", f"{scratch_dir}/dead"
    assert main(["--files", stream_dir, "--clean", clean, "--dead-letters", dead,
                 "--checkpoint", f"{scratch_dir}/cp", "--drain"]) == 0
    streamed = read_gate_tables(spark, clean, dead)
    assert_same_bag(streamed.collect(), gate_reports.batch_gate_rows(spark, batch_dir).collect())


@pytest.fixture(scope="module")
def lagging_topic(sf0001, tmp_path_factory):
    """The topic as a folder of four files, the last with a partition hours behind the rest."""
    table = pq.read_table(os.path.join(sf0001, "telemetry_messages.parquet"))
    behind = pc.equal(table["kafka_partition"], 0)
    rest = table.filter(pc.invert(behind))
    third = rest.num_rows // 3 + 1
    folder = tmp_path_factory.mktemp("lagging")
    _land(str(folder / "telemetry_messages.parquet"), [*(rest.slice(i * third, third) for i in range(3)), table.filter(behind)])
    return str(folder)


@pytest.mark.parametrize(
    ("streamed", "batch"),
    [
        (plans_live.stream_quality_gate, gate_reports.batch_gate_rows),
        (plans_live.sink_clean_table, gate_reports.project_clean_record),
        (plans_live.sink_dead_letter_table, gate_reports.project_dead_letter),
        (plans_live.stream_live_metrics, gate_reports.gate_error_rate_per_minute),
    ],
)
def test_streams_over_a_folder_with_a_lagging_partition_lose_nothing(spark, lagging_topic, streamed, batch):
    assert_same_bag(streamed(spark, lagging_topic).collect(), batch(spark, lagging_topic).collect())


def test_stream_batches_hold_every_clean_row_of_a_lagging_partition(spark, lagging_topic, scratch_dir):
    source = file_message_stream(spark, f"{lagging_topic}/telemetry_messages.parquet", max_files_per_trigger=1)
    clean = gate.tag_messages(source).where("is_valid").select("device_id", "seq", "ingest_ts")
    live.run_to_end(stream_batches.start_batch_collector(clean, f"{scratch_dir}/b", f"{scratch_dir}/cp", trigger=DRAIN))
    rows = stream_batches.read_collected_batches(spark, f"{scratch_dir}/b", clean.schema).agg(F.sum("n_rows"), F.max("n_rows")).first()
    assert rows[0] == gate_reports.route_clean(spark, lagging_topic).count()
    assert rows[1] == 10


def test_reject_batches_equal_a_plain_scan_despite_a_lagging_partition(spark, lagging_topic):
    """One sequence over all devices, though the messages of a partition come hours behind the others."""
    table = pq.read_table(f"{lagging_topic}/telemetry_messages.parquet")
    rejected = {r.seq for r in gate_reports.route_rejected(spark, lagging_topic).collect()}
    arrived = {s: t for s, t in zip(table["seq"].to_pylist(), table["ingest_ts"].to_pylist(), strict=True) if s in rejected}
    batches, last = [], None
    for seq in sorted(arrived, key=lambda s: (arrived[s], s)):
        if last is None or len(batches[-1]) == 10 or (arrived[seq] - last).total_seconds() >= 5:
            batches.append([])
        batches[-1].append(seq)
        last = arrived[seq]
    expected = [(i, b[0], b[-1], len(b), "size" if len(b) == 10 else "timeout") for i, b in enumerate(batches, 1)]
    found = plans_live.stream_collect_reject_batches(spark, lagging_topic)
    assert found.columns == ["batch_index", "first_seq", "last_seq", "n_rows", "flushed_by"]
    assert_same_bag(found.collect(), expected)


def test_closed_batches_are_written_once_across_partitions(spark, scratch_dir):
    """Made-up rows of one busy device, delivered by two partitions in turn."""
    start = dt.datetime(2026, 3, 5)
    rows = [(i, "hot", start + dt.timedelta(seconds=i // 3 * (7 if i % 50 == 0 else 1)), i % 2) for i in range(400)]
    schema = "seq long, device_id string, ingest_ts timestamp, source_partition long"
    for i, part in enumerate([[r for r in rows if r[3] == p and low <= r[0] < low + 200] for low in (0, 200) for p in (0, 1)]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch_dir}/landing/{i}")
        query = stream_batches.start_batch_collector(
            spark.readStream.schema(schema).parquet(f"{scratch_dir}/landing/*"), f"{scratch_dir}/b", f"{scratch_dir}/cp", trigger=DRAIN, partitions=2
        )
        live.run_to_end(query, 600)
    given = spark.createDataFrame(rows, schema).drop("source_partition")
    written = stream_batches.read_written_rows(spark, f"{scratch_dir}/b", given.schema)
    assert written.count() == written.select("seq").distinct().count() > 150
    found = stream_batches.read_collected_batches(spark, f"{scratch_dir}/b", given.schema)
    assert_same_bag(found.collect(), batching.collect_batches(given).collect())


def test_device_status_equals_a_plain_scan(spark, lagging_topic):
    from telegate.sources.tables import read_messages

    expected: dict[str, list] = {}
    tagged = gate.tag_messages(read_messages(spark, lagging_topic)).where("device_id IS NOT NULL")
    for r in sorted(tagged.collect(), key=lambda r: (r.ingest_ts, r.seq)):
        status = expected.setdefault(r.device_id, [None, None, None, None])
        status[:2] = r.ingest_ts, r.error_codes
        if r.is_valid:
            reading = (min(r.event_timestamp, r.ingest_ts), r.seq, r.temperature_value, r.humidity_value)
            status[2] = max(status[2] or reading, reading, key=lambda x: x[:2])
    rows = [(d, s[0], s[1], *((s[2][0], *s[2][2:]) if s[2] else (None,) * 3)) for d, s in expected.items()]
    assert_same_bag(plans_live.stream_device_status(spark, lagging_topic).collect(), rows)


def test_live_metric_and_batches_resume_after_restart(spark, landed, scratch_dir):
    stream_dir, batch_dir, parts, in_order_dir = landed
    landing = f"{scratch_dir}/landing"
    in_order = [pq.read_table(os.path.join(in_order_dir, f"part-{i:03d}.parquet")) for i in range(4)]
    _land(landing, in_order[:2])

    def run_both():
        q1 = live.start_live_error_rate(
            _source(spark, landing), f"{scratch_dir}/rate", f"{scratch_dir}/cp_rate", DRAIN
        )
        live.run_to_end(q1, 600)
        clean = gate.tag_messages(_source(spark, landing)).where(F.col("is_valid")).select(
            "device_id", "seq", "ingest_ts"
        )
        q2 = stream_batches.start_batch_collector(
            clean, f"{scratch_dir}/b", f"{scratch_dir}/cp_b", trigger=DRAIN
        )
        live.run_to_end(q2, 600)
        return clean.schema

    run_both()
    for i, t in enumerate(in_order[2:], start=2):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    schema = run_both()
    expected_rate = gate_reports.gate_error_rate_per_minute(spark, batch_dir)
    assert_same_bag(live.read_live_error_rate(spark, f"{scratch_dir}/rate").collect(), expected_rate.collect())
    from telegate.sources.tables import read_messages

    tagged = gate.tag_messages(read_messages(spark, batch_dir))
    rows = gate.distinct_by_seq(tagged.where(F.col("is_valid")).select("seq", "device_id", "ingest_ts"))
    assert_same_bag(
        stream_batches.read_collected_batches(spark, f"{scratch_dir}/b", schema).collect(),
        batching.collect_batches(rows).collect(),
    )
