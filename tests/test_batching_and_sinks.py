"""Write batching against a plain-Python cut of each device's rows, and sinks
read back equal to what was written."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import brute_force as bf
import pytest
from compare import assert_same_bag, duck
from pyspark.sql import functions as F

from telegate.operators import batching
from telegate.operators.heavy_hitters import heavy_hitters
from telegate.operators.metric_store import read_metric_table, upsert_increment
from telegate.sinks.partition_sink import JsonLinesFileSink, deliver
from telegate.sinks.views import publish_error_rate_view, register_parquet_view
from telegate.sources.tables import CLEAN_SCHEMA, read_clean, read_dead_letters


def _python_batches(rows, max_size=10, timeout_s=5.0):
    by_device = defaultdict(list)
    for device, seq, t in rows:
        by_device[device].append((t, seq))
    out = []
    for device, items in by_device.items():
        items.sort()
        index, current, prev_t = 0, [], None
        for t, seq in items:
            if current and (t - prev_t).total_seconds() >= timeout_s:
                out.append((device, index, current))
                current = []
            if not current:
                index += 1
            current.append(seq)
            prev_t = t
            if len(current) == max_size:
                out.append((device, index, current))
                current = []
        if current:
            out.append((device, index, current))
    return [
        (d, i, s[0], s[-1], len(s), "size" if len(s) == max_size else "timeout") for d, i, s in out
    ]


def test_chunked_scan_crosses_chunks_and_splits_hot_device(spark):
    # Made-up arrivals: one chatty device sending every second for ten minutes
    # (one long run crossing many one-minute chunks), and a quiet one.
    start = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("hub", i, start + dt.timedelta(seconds=i)) for i in range(600)]
    rows += [("quiet", 1000 + i, start + dt.timedelta(seconds=7 * i)) for i in range(30)]
    rows += [("hub", 5000, start + dt.timedelta(seconds=599, microseconds=1))]
    df = spark.createDataFrame(rows, "device_id string, seq long, ingest_ts timestamp")
    actual = batching.collect_batches(df).collect()
    assert_same_bag(actual, _python_batches(rows))
    hub = [r for r in actual if r["device_id"] == "hub"]
    assert len(hub) == 61 and sum(r["n_rows"] for r in hub) == 601


def _readings_without_neighbours(spark):
    """Made-up arrivals, one in each minute of a device, so that every row is a chunk of its own."""
    at = F.timestamp_seconds(F.col("id") * 60)
    return spark.range(500).select(
        F.concat(F.lit("d"), F.col("id") % 7).alias("device_id"), F.col("id").alias("seq"), at.alias("ingest_ts"),
        at.alias("event_timestamp"), F.lit(1.0).alias("temperature_value"), F.lit(2.0).alias("humidity_value"),
    )


def test_batches_are_cut_without_gathering_chunks_in_the_driver(spark):
    batches = batching.collect_batches(_readings_without_neighbours(spark))
    assert {(r["n_rows"], r["flushed_by"]) for r in batches.collect()} == {(1, "timeout")}
    assert "Broadcast" not in batches._jdf.queryExecution().executedPlan().toString()


def test_batch_lists_are_built_without_gathering_chunks_in_the_driver(spark):
    flat = batching.flatten_batches(batching.batches_as_lists(_readings_without_neighbours(spark)))
    assert sorted(r["seq"] for r in flat.collect()) == list(range(500))
    assert "Broadcast" not in flat._jdf.queryExecution().executedPlan().toString()


def test_rows_meet_what_came_before_their_chunk_in_one_join(spark):
    assigned = batching.assign_batches(_readings_without_neighbours(spark))
    assert assigned._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 1


def test_failed_delivery_leaves_nothing_behind(spark, scratch_dir):
    """A sink made up here that fails in one partition, after it has written rows."""

    class Failing(JsonLinesFileSink):
        def write_rows(self, rows):
            super().write_rows(rows)
            if any(r.id == 77 for r in rows):
                raise ValueError("made up")

    rows = spark.range(100).repartition(4)
    folder = f"{scratch_dir}/delivered"
    with pytest.raises(Exception, match="made up"):
        deliver(rows, lambda: Failing(folder, rows.schema), batch_size=5)
    assert os.listdir(folder) == []
    for _ in range(2):  # the same write again adds nothing
        deliver(rows, lambda: JsonLinesFileSink(f"file:{folder}", rows.schema), epoch_id=3, batch_size=5)
    assert os.listdir(folder) == ["epoch-000003"]
    assert spark.read.json(f"{folder}/epoch-000003").count() == 100


def test_view_reflects_later_appends(spark, sf0001, scratch_dir):
    clean_loc, dead_loc = f"{scratch_dir}/clean", f"{scratch_dir}/dead"
    read_clean(spark, sf0001).write.parquet(clean_loc)
    read_dead_letters(spark, sf0001).write.parquet(dead_loc)
    register_parquet_view(spark, "t_clean", clean_loc, CLEAN_SCHEMA.fieldNames())
    register_parquet_view(spark, "t_dead", dead_loc,
                          ["device_id", "raw_payload_content", "error_reason_description", "event_timestamp"])
    view = publish_error_rate_view(spark, "t_rate", "t_clean", "t_dead")
    before = {r["metric_minute"]: r for r in view.collect()}
    # A made-up clean row in a minute no stored row uses.
    extra = spark.createDataFrame(
        [("made-up-device", dt.datetime(2031, 1, 1, 0, 0, 30), 20.0, 50.0, 1)], CLEAN_SCHEMA
    )
    extra.write.mode("append").parquet(clean_loc)
    after = {r["metric_minute"]: r for r in spark.table("t_rate").collect()}
    assert len(after) == len(before) + 1
    publish_error_rate_view(spark, "t_rate", "t_clean", "t_dead")
    assert spark.table("t_rate").count() == len(after)


def test_metric_upsert_equals_full_recompute(spark, sf001, scratch_dir):
    clean, dead = read_clean(spark, sf001), read_dead_letters(spark, sf001)
    location = f"{scratch_dir}/metric"

    def pick(df, i):
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i)

    for i in range(3):
        upsert_increment(spark, location, pick(clean, i), pick(dead, i))
        seen_clean = clean.where(F.pmod(F.xxhash64(*clean.columns), F.lit(3)) <= i)
        seen_dead = dead.where(F.pmod(F.xxhash64(*dead.columns), F.lit(3)) <= i)
        from telegate.operators.metrics import error_rate

        assert_same_bag(
            read_metric_table(spark, location).collect(),
            error_rate(seen_clean, seen_dead, ordered=False).collect(),
        )


def test_heavy_hitters_with_small_summaries_across_partitions(spark):
    # Made-up skewed keys: one key holds a third of the rows, spread over 16 partitions.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "device_id string").repartition(16)
    out = {r["device_id"]: r["est_count"] for r in heavy_hitters(df, "device_id", 0.05, k=99, fanout=4).collect()}
    assert set(out) == {"hot"}
    assert 3000 - 9000 / 100 <= out["hot"] <= 3000


def test_source_stream_envelope(spark, sf0001):
    from telegate.plans import live

    out = live.source_message_stream(spark, sf0001)
    expected = duck(sf0001, "SELECT DISTINCT seq, value, ingest_ts FROM telemetry_messages")
    assert_same_bag(out.collect(), expected)


def test_batches_match_python_on_random_arrivals(spark):
    import random

    # Made-up arrivals: gaps of 0.2 to 9 seconds, so runs of every length start
    # anywhere inside one-minute chunks and cross chunk borders; ties in time
    # are broken by seq.
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for device in ("a", "b", "c"):
        t = start
        for _ in range(700):
            t += dt.timedelta(seconds=rng.choice([0, 0.2, 0.5, 1, 2, 4.9, 5, 6, 9]))
            rows.append((device, seq, t))
            seq += 1
    df = spark.createDataFrame(rows, "device_id string, seq long, ingest_ts timestamp").repartition(5)
    assert_same_bag(batching.collect_batches(df).collect(), _python_batches(rows))


def test_reason_pairs_read_both_formats(spark):
    from telegate.operators.reasons import reason_pairs

    # Made-up dead-letter reasons in the compact and the prose format.
    rows = [
        ("d1", "temperature:out_of_range; humidity:missing"),
        ("d2", "2 problem(s) in reading\n  device_id: field required\n  temperature: 500.0 outside [-50, 100]"),
        ("d3", "1 problem(s) in reading\n  timestamp: cannot read 'now' as a time"),
        ("d4", "1 problem(s) in reading\n  payload: not a JSON object"),
        ("d5", "1 problem(s) in reading\n  humidity: expected a number, got 'x'"),
        ("d6", ""),
        ("d7", "something odd"),
    ]
    df = spark.createDataFrame(rows, "device_id string, error_reason_description string")
    got = sorted((r["device_id"], r["field"], r["rule"]) for r in reason_pairs(df).collect())
    assert got == sorted([
        ("d1", "temperature", "out_of_range"), ("d1", "humidity", "missing"),
        ("d2", "device_id", "missing"), ("d2", "temperature", "out_of_range"),
        ("d3", "timestamp", "invalid_type"),
        ("d4", "payload", "malformed_payload"),
        ("d5", "humidity", "invalid_type"),
        ("d6", "unknown", "unparsed"),
        ("d7", "unknown", "other"),
    ])
