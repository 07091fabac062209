"""One period of the stored tables made anew from the landed messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.operators import gate
from telegate.sinks.dated import replace_period


def rebuild_period(messages: DataFrame, clean_table: str, dead_letter_table: str, start: datetime, end: datetime) -> None:
    """Replace what both tables hold from ``start`` to before ``end`` by what the gate makes of ``messages``.

    Accepted messages count by their own time, however late they arrived, rejected ones by
    arrival. Each table changes at once, and a run changes nothing that an earlier run over
    the same messages has done, so an interrupted run is simply repeated.
    """
    stamp = F.col("event_timestamp")
    rows = gate.gate_rows(gate.tag_messages(messages)).where((stamp >= F.lit(start)) & (stamp < F.lit(end)))
    found = gate.distinct_by_seq(rows).persist()
    try:
        clean = found.where("route = 'clean'").withColumn("is_valid_record", F.lit(1))
        replace_period(clean.select(*gate.CLEAN_COLUMNS), clean_table, start, end)
        replace_period(found.where("route = 'dead_letter'").select(*gate.DEAD_LETTER_COLUMNS), dead_letter_table, start, end)
    finally:
        found.unpersist()
