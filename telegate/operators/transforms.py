"""User map and filter steps over validated rows.

A step is any ``DataFrame -> DataFrame`` function; ``apply_steps`` chains them with
``DataFrame.transform``, so the steps compose into one plan that Catalyst
optimises as a whole (filters reach the scan, projections are pruned). Steps
should be built from column expressions; a pandas UDF is the fallback when no
built-in expression fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Step = Callable[[DataFrame], DataFrame]


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply user steps in order."""
    for step in steps:
        df = df.transform(step)
    return df


def filter_step(predicate: Column) -> Step:
    """Keep the rows for which ``predicate`` is true."""
    return lambda df: df.where(predicate)


def map_step(**columns: Column) -> Step:
    """Add or replace columns."""
    return lambda df: df.withColumns(columns)


def keep_devices_with_prefix(prefix: str, column: str = "device_id") -> Step:
    """Keep rows whose device id starts with ``prefix`` (case-sensitive, untrimmed)."""
    return filter_step(F.col(column).startswith(prefix))


def to_fahrenheit(source: str = "temperature_value", target: str = "temperature_f") -> Step:
    """Add the temperature in degrees Fahrenheit."""
    return map_step(**{target: F.col(source) * F.lit(9) / F.lit(5) + F.lit(32)})
