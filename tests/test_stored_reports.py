"""Reports over the stored tables agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from telegate.plans import audits


def test_assertion_report_status(spark, sf001):
    rows = {r["assertion"]: r for r in audits.assertion_report(spark, sf001).collect()}
    assert set(rows) == {
        "device_id_not_null",
        "event_timestamp_not_null",
        "is_valid_record_accepted_values",
        "temperature_in_range",
    }
    for r in rows.values():
        assert r["status"] == ("pass" if r["failures"] == 0 else "fail")


def test_suite_fails_the_run_only_when_an_assertion_fails(spark, scratch_dir):
    import datetime as dt

    from telegate.operators.assertions import AssertionSuiteFailed
    from telegate.sources.tables import CLEAN_SCHEMA

    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    # Made-up stored rows: a passing table, then the same with each kind of damage.
    good = [("d1", t, 20.0, 50.0, 1), ("d2", t, -50.0, 0.0, 0), ("d3", t, None, 10.0, None)]
    damaged = good + [
        (None, t, 20.0, 50.0, 1),
        ("d4", None, 20.0, 50.0, 1),
        ("d5", t, 20.0, 50.0, 2),
        ("d6", t, 20.0, 50.0, -1),
        ("d7", t, 20.0, 50.0, 2),
        ("d8", t, float("nan"), 50.0, 1),
        ("d9", t, 100.01, 50.0, 1),
    ]
    for name, rows in (("good", good), ("damaged", damaged)):
        folder = f"{scratch_dir}/{name}"
        spark.createDataFrame(rows, CLEAN_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/clean_readings.parquet"
        )
    assert audits.run_suite(spark, f"{scratch_dir}/good").count() == 4
    with pytest.raises(AssertionSuiteFailed):
        audits.run_suite(spark, f"{scratch_dir}/damaged")
    assert audits.main([f"{scratch_dir}/good"]) == 0
    assert audits.main([f"{scratch_dir}/damaged"]) == 1
    report = {r["assertion"]: r["failures"] for r in audits.assertion_report(spark, f"{scratch_dir}/damaged").collect()}
    assert report == {
        "device_id_not_null": 1,
        "event_timestamp_not_null": 1,
        "is_valid_record_accepted_values": 2,
        "temperature_in_range": 2,
    }
