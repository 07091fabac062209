"""Reading stored dead-letter reasons back into (field, rule) pairs.

Stored reasons come in two unlike formats: compact ``'field:code; field:code'``
lists, and multi-line prose with a ``'N problem(s) in reading'`` header and one
``'field: message'`` line per problem. Both are split into items and each
message is mapped to the rule it describes. The work is column expressions plus
one ``explode``, so it stays on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROSE_HEADER = r"^\s*[0-9]+ problem\(s\) in reading\s*"
ITEM_SEPARATOR = r";\s*|\r?\n"

# How prose messages map to rule codes, tried in order.
PROSE_RULES = (
    (r"^field required", "missing"),
    (r"^(expected |cannot read )", "invalid_type"),
    (r"outside \[", "out_of_range"),
    (r"not a JSON object", "malformed_payload"),
)
CODE_TEXT = r"^[a-z_]+$"


def reason_items(reason: Column) -> Column:
    """The non-empty items of a reason text, header removed."""
    body = F.regexp_replace(reason, PROSE_HEADER, "")
    items = F.transform(F.split(body, ITEM_SEPARATOR), lambda s: F.trim(s))
    return F.filter(items, lambda s: s != "")


def item_rule(message: Column) -> Column:
    """The rule code a reason item names: the code itself, or one read from prose."""
    rule = F.when(message.rlike(CODE_TEXT), message)
    for pattern, code in PROSE_RULES:
        rule = rule.when(message.rlike(pattern), F.lit(code))
    return rule.otherwise(F.lit("other"))


def reason_pairs(dead: DataFrame) -> DataFrame:
    """One row per (dead-letter row, item) with ``field`` and ``rule``; rows whose
    reason names nothing give one ('unknown', 'unparsed') row."""
    items = reason_items(F.col("error_reason_description"))
    exploded = dead.select(
        "device_id",
        F.explode_outer(F.when(F.size(items) > 0, items)).alias("item"),
    )
    field = F.regexp_extract("item", r"^([^:\s]+)\s*:", 1)
    message = F.trim(F.regexp_replace("item", r"^[^:\s]+\s*:", ""))
    return exploded.select(
        "device_id",
        F.when(F.col("item").isNull() | (field == ""), F.lit("unknown")).otherwise(field).alias("field"),
        F.when(F.col("item").isNull(), F.lit("unparsed"))
        .when(field == "", F.lit("other"))
        .otherwise(item_rule(message))
        .alias("rule"),
    )


def reason_summary(dead: DataFrame) -> DataFrame:
    """Dead-letter rows per field and rule named in their reasons, with the number
    of distinct devices affected."""
    return (
        reason_pairs(dead)
        .groupBy("field", "rule")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("device_id").alias("approx_devices"),
        )
    )
