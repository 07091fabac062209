"""Publishing queries as named views that are recomputed on every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The error-rate metric over two tables registered as views named
# ``{clean}`` and ``{dead}``: clean rows at event time, rejects at processing
# time, devices counted when not null, newest minute first.
ERROR_RATE_VIEW_SQL = """
SELECT metric_minute, n - bad AS final_clean_count, bad AS final_error_count,
       n AS total_events_processed, coalesce(bad / nullif(n, 0) * 100, 0D) AS error_rate_percentage
FROM (
    SELECT timestamp_micros(unix_micros(happened) - pmod(unix_micros(happened), 60000000)) AS metric_minute,
           count(device_id) AS n, count(device_id) FILTER (WHERE rejected) AS bad
    FROM (
        SELECT event_timestamp AS happened, device_id, false AS rejected FROM {clean}
        UNION ALL
        SELECT event_timestamp, device_id, true FROM {dead}
    )
    GROUP BY 1
)
ORDER BY metric_minute DESC NULLS LAST
"""

# Stored events per minute and second; rows without a time are left out.
THROUGHPUT_VIEW_SQL = """
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, n - bad AS clean_events,
       bad AS rejected_events, n AS total_events, n / 60D AS events_per_second
FROM (
    SELECT timestamp_micros(unix_micros(happened) - pmod(unix_micros(happened), 60000000)) AS window_start,
           count(*) AS n, count_if(rejected) AS bad
    FROM (
        SELECT event_timestamp AS happened, false AS rejected FROM {clean}
        UNION ALL
        SELECT event_timestamp, true FROM {dead}
    )
    WHERE happened IS NOT NULL
    GROUP BY 1
)
"""

# The ten devices with the most rejects, ties in the order of their ids.
PROBLEM_DEVICES_VIEW_SQL = """
SELECT int(row_number() OVER (ORDER BY reject_count DESC, device_id)) AS rank, device_id, reject_count
FROM (
    SELECT device_id, count(*) AS reject_count FROM {dead} WHERE device_id IS NOT NULL
    GROUP BY device_id ORDER BY reject_count DESC, device_id LIMIT 10
)
"""

DASHBOARD_VIEWS = {"error_rate": ERROR_RATE_VIEW_SQL, "throughput": THROUGHPUT_VIEW_SQL, "problem_devices": PROBLEM_DEVICES_VIEW_SQL}


def publish_dashboard(spark: SparkSession, clean_location: str, dead_letter_location: str) -> None:
    """Publish the dashboard's panels as views in the session's catalog, replacing earlier ones.

    They are kept by the catalog, not by this session: every session that uses the catalog can
    read them, and each read lists the files of both tables anew. With a Hive metastore or a
    catalog like it, they last beyond the application.
    """
    clean, dead = (f"parquet.`{place.replace('`', '``')}`" for place in (clean_location, dead_letter_location))
    for name, sql in DASHBOARD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql.format(clean=clean, dead=dead)}")


def register_parquet_view(spark: SparkSession, name: str, location: str, columns: list[str]) -> None:
    """A view over the Parquet files at ``location``.

    The view keeps its SQL text, so every read plans it again and lists the
    folder anew: files appended later are part of the next read."""
    select = ", ".join(f"`{c}`" for c in columns)
    path = location.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {select} FROM parquet.`{path}`")


def publish_error_rate_view(
    spark: SparkSession, view: str, clean_view: str, dead_view: str
) -> DataFrame:
    """Create or replace ``view`` as the error-rate metric over two named tables.

    The view holds the query, not its rows: each read recomputes it over what the
    tables hold at that time. Publishing again replaces the definition."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view} AS "
        + ERROR_RATE_VIEW_SQL.format(clean=clean_view, dead=dead_view)
    )
    return spark.table(view)
