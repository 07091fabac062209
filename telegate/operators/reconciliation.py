"""Reconciliation of the gate: what came in against what its two tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.operators.gate import MALFORMED, deliveries


def reconcile(messages: DataFrame, clean: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """One row: messages received, rows stored per table, and distinct messages without a row.

    ``unaccounted`` is 0 for a gate that stored every message once, above 0 after a loss and
    below 0 after a row was stored twice.
    """
    one = F.lit(1)
    ids = deliveries(messages)
    parts = (
        ids.agg(F.sum("n").alias("input_rows"), F.count(one).alias("distinct_messages")),
        clean.agg(F.count(one).alias("clean_rows")),
        dead_letters.agg(
            F.count(one).alias("dead_letter_rows"),
            F.count_if(F.array_contains("error_codes", MALFORMED)).alias("malformed_rows"),
        ),
    )
    stacked = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    totals = stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in stacked.columns])
    return totals.select(
        "input_rows",
        "distinct_messages",
        (F.col("input_rows") - F.col("distinct_messages")).alias("repeated_rows"),
        "clean_rows",
        "dead_letter_rows",
        "malformed_rows",
        (F.col("distinct_messages") - F.col("clean_rows") - F.col("dead_letter_rows")).alias("unaccounted"),
    )
