"""Reusable assertions on stored tables.

Each assertion returns the offending rows: an empty result means it passes.
``assertion_report`` evaluates a whole suite in a single scan of the table and
returns one row per assertion with its failure count and status;
``raise_on_failure`` turns a failed report into an error for schedulers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AssertionSuiteFailed(RuntimeError):
    """At least one assertion of a suite returned offending rows."""


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, unchanged; repeated rows as often as stored."""
    return df.where(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-null value outside ``values``, with its row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def outside_range(column: str, lo: float, hi: float) -> Column:
    """True below ``lo`` or above ``hi``; NaN is outside; null is not.

    The explicit ``isnan`` keeps this predicate out of Parquet row-group
    skipping: writers may leave NaN out of a column chunk's min/max statistics,
    and a pushed-down ``> hi`` would then skip a row group whose only violation
    is a NaN."""
    c = F.col(column)
    return (c < F.lit(float(lo))) | (c > F.lit(float(hi))) | F.isnan(c)


def in_range(df: DataFrame, column: str, lo: float, hi: float, select: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is outside ``lo``..``hi`` (bounds pass), projected to ``select``."""
    return df.where(outside_range(column, lo, hi)).select(*select)


@dataclass(frozen=True)
class Check:
    """One assertion of a suite: a name, the kind and its arguments."""

    name: str
    kind: str
    column: str
    values: tuple = ()
    lo: float = 0.0
    hi: float = 0.0

    def violated(self) -> Column:
        """True for a row that breaks the assertion; null or false otherwise."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return ~c.isin(list(self.values))
        if self.kind == "in_range":
            return outside_range(self.column, self.lo, self.hi)
        raise ValueError(f"unknown assertion kind {self.kind}")

    def failures(self) -> Column:
        """Aggregate expression: the number of rows the assertion's query returns."""
        if self.kind == "accepted_values":
            return F.count_distinct(F.when(self.violated(), F.col(self.column)))
        return F.count_if(self.violated())


# The suite that audits the stored clean table.
CLEAN_TABLE_SUITE = (
    Check("device_id_not_null", "not_null", "device_id"),
    Check("event_timestamp_not_null", "not_null", "event_timestamp"),
    Check("is_valid_record_accepted_values", "accepted_values", "is_valid_record", values=(0, 1)),
    Check("temperature_in_range", "in_range", "temperature_value", lo=-50.0, hi=100.0),
)


def assertion_report(df: DataFrame, suite: Sequence[Check] = CLEAN_TABLE_SUITE) -> DataFrame:
    """Failures and status per assertion; every assertion runs, in one scan."""
    counts = df.agg(*[check.failures().cast("long").alias(f"c{i}") for i, check in enumerate(suite)])
    rows = F.array(
        *[
            F.struct(F.lit(check.name).alias("assertion"), F.col(f"c{i}").alias("failures"))
            for i, check in enumerate(suite)
        ]
    )
    return counts.select(F.inline(rows)).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise ``AssertionSuiteFailed`` when any assertion of ``report`` failed.

    The report is small (one row per assertion), so it is brought to the driver.
    """
    failed = [r["assertion"] for r in report.where(F.col("status") == "fail").collect()]
    if failed:
        raise AssertionSuiteFailed("assertions failed: " + ", ".join(sorted(failed)))
    return report
