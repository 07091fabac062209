"""Audits of the stored clean table.

Run the whole suite from the command line; the exit status is 1 when any
assertion fails::

    python -m telegate.plans.audits /path/to/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from telegate import session
from telegate.operators import assertions
from telegate.sources.tables import read_clean


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_clean(spark, tables_dir)


ASSERT_DEVICE_NOT_NULL_SQL = "SELECT * FROM clean_readings WHERE device_id IS NULL"


def assert_device_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clean rows without a device id."""
    return assertions.not_null(_clean(spark, tables_dir), "device_id")


ASSERT_TIMESTAMP_NOT_NULL_SQL = "SELECT * FROM clean_readings WHERE event_timestamp IS NULL"


def assert_timestamp_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clean rows without an event time."""
    return assertions.not_null(_clean(spark, tables_dir), "event_timestamp")


ASSERT_ACCEPTED_VALUES_SQL = """
SELECT is_valid_record, COUNT(*) AS n_rows FROM clean_readings
WHERE is_valid_record IS NOT NULL AND is_valid_record NOT IN (0, 1)
GROUP BY is_valid_record
"""


def assert_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each validity flag other than 0 or 1, with its number of rows."""
    return assertions.accepted_values(_clean(spark, tables_dir), "is_valid_record", (0, 1))


ASSERT_TEMPERATURE_IN_RANGE_SQL = """
SELECT device_id, event_timestamp, temperature_value FROM clean_readings
WHERE temperature_value < -50 OR temperature_value > 100 OR isnan(temperature_value)
"""


def assert_temperature_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored temperatures outside -50 to 100 degrees, NaN included."""
    return assertions.in_range(
        _clean(spark, tables_dir),
        "temperature_value",
        -50.0,
        100.0,
        ["device_id", "event_timestamp", "temperature_value"],
    )


ASSERTION_REPORT_SQL = f"""
SELECT assertion, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'device_id_not_null' AS assertion, COUNT(*) AS failures
    FROM ({ASSERT_DEVICE_NOT_NULL_SQL})
    UNION ALL
    SELECT 'event_timestamp_not_null', COUNT(*) FROM ({ASSERT_TIMESTAMP_NOT_NULL_SQL})
    UNION ALL
    SELECT 'is_valid_record_accepted_values', COUNT(*) FROM ({ASSERT_ACCEPTED_VALUES_SQL})
    UNION ALL
    SELECT 'temperature_in_range', COUNT(*) FROM ({ASSERT_TEMPERATURE_IN_RANGE_SQL})
)
"""


def assertion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and pass/fail status of the four clean-table assertions."""
    return assertions.assertion_report(_clean(spark, tables_dir))


def run_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the suite and raise ``AssertionSuiteFailed`` if any assertion fails."""
    return assertions.raise_on_failure(assertion_report(spark, tables_dir))


def main(argv: list[str] | None = None) -> int:
    """Print the suite report for a tables folder; exit status 1 when any assertion fails."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print("usage: python -m telegate.plans.audits TABLES_DIR", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("telegate-audit").getOrCreate()
    report = assertion_report(spark, args[0])
    rows = report.collect()
    for r in rows:
        print(f"{r['assertion']}: {r['status']} ({r['failures']} failures)")
    return 1 if any(r["status"] == "fail" for r in rows) else 0


if __name__ == "__main__":
    sys.exit(main())
