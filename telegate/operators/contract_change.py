"""What a changed contract would do to the messages that have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.operators import gate
from telegate.operators.contract import Contract


def contract_changes(messages: DataFrame, current: Contract, proposed: Contract) -> DataFrame:
    """Messages that two contracts judge differently, per device and pair of verdicts.

    Columns: ``device_id`` as a dead letter records it, ``current_errors`` and
    ``proposed_errors`` (empty where the message passes), ``change``, ``n_messages`` and
    ``first_seq``. Messages are parsed once; only those that differ are shuffled.
    """
    judged = gate.judge_messages(messages, {"current_errors": current, "proposed_errors": proposed})
    differing = judged.where("current_errors <> proposed_errors").select("seq", gate.recorded_device().alias("device_id"), "current_errors", "proposed_errors")
    change = (
        F.when(F.size("current_errors") == 0, "newly_rejected").when(F.size("proposed_errors") == 0, "newly_accepted").otherwise("other_errors")
    )
    keys = ["device_id", "current_errors", "proposed_errors"]
    counted = gate.distinct_by_seq(differing).groupBy(*keys).agg(F.count("*").alias("n_messages"), F.min("seq").alias("first_seq"))
    return counted.select(*keys, change.alias("change"), "n_messages", "first_seq")
