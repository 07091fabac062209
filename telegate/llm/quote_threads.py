"""Conversations rebuilt from the passages that messages quote of each other.

Lines behind ``>`` marks are quoted, one level per mark. The text of each level, freed of
case, punctuation and line breaks, is hashed and looked up among what earlier messages wrote
themselves. The best match is the message replied to; following replies upward gives every
message its conversation. All of it is column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telegate.session import checkpoint_root

MARKS = r"^(?:\s?>)+"
STRETCH_MESSAGES = 16384


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def parse_passages(messages: DataFrame, text: str) -> DataFrame:
    """``messages`` with their ``lines`` and ``passages``, the words at each quote level.

    A line has its ``level``, its ``content`` and the content's ``words``; a passage has a
    ``level``, the ``lines`` that have words, and all its ``words``.
    """
    split = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n")
    marks = lambda raw: F.length(F.regexp_replace(F.regexp_extract(raw, MARKS, 0), r"[^>]", ""))
    parts = F.transform(split, lambda raw: F.struct(marks(raw).alias("level"), F.regexp_replace(raw, MARKS + " ?", "").alias("content")))
    lines = F.transform(parts, lambda line: line.withField("words", _normal(line["content"])))
    worded = F.filter("lines", lambda line: line["words"] != "")
    levels = F.array_distinct(F.transform(worded, lambda line: line["level"]))
    at = lambda level: F.transform(F.filter("worded", lambda line: line["level"] == level), lambda line: line["words"])
    found = F.transform("levels", lambda level: F.struct(level.alias("level"), at(level).alias("lines")))
    return (
        messages.withColumn("lines", lines)
        .withColumns({"worded": worded, "levels": levels})
        .withColumn("passages", found)
        .withColumn("passages", F.transform("passages", lambda p: p.withField("words", F.array_join(p["lines"], " "))))
        .drop("worded", "levels")
    )


def _entries() -> Column:
    """What can be looked up of each passage: its level, a hash, and its kind, the most telling first.

    Kind 0 is the passage together with what it quotes itself, kind 1 the passage, kind 2 a line.
    """
    entry = lambda level, kind, value: F.struct(level.alias("level"), F.lit(kind).alias("kind"), F.unhex(F.md5(value)).alias("hash"))

    def of_passage(p: Column) -> Column:
        below = F.transform(F.filter("passages", lambda q: q["level"] == p["level"] + 1), lambda q: q["words"])
        whole = F.array(entry(p["level"], 0, F.concat(p["words"], F.lit("\n"), F.array_join(below, ""))), entry(p["level"], 1, p["words"]))
        return F.concat(whole, F.transform(F.array_distinct(p["lines"]), lambda line: entry(p["level"], 2, line)))

    return F.flatten(F.transform("passages", of_passage))


def parse_messages(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """One row per message: key, own ``text`` without quotes, and ``entries``, what it wrote (level 0) and quoted.

    Checkpointed, so bodies are shuffled and parsed once. Rows without a key are left out and
    repeated rows of a key count once.
    """
    checkpoint_root(messages.sparkSession)
    parsed = parse_passages(messages.where(F.col(key).isNotNull()).select(key, text).dropDuplicates([key]), text)
    own = F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["content"])
    return parsed.select(key, F.trim(F.array_join(own, "\n")).alias("text"), _entries().alias("entries")).checkpoint()


def find_parents(parsed: DataFrame, key: str = "message_id") -> DataFrame:
    """The message that each of the parsed messages replies to: key and ``parent_id``.

    Smaller keys are earlier messages. Of those that wrote a quoted passage, the nearest
    earlier one counts as its author. A message replies to the author of what it quotes at the
    first level or, if nobody wrote that, at the next one. Messages that reply to none have no
    row. A passage that very many messages hold is searched in stretches of keys, each of
    which knows the last author before it.
    """
    bounds = parsed.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count("*").alias("n")).first()
    width = max(1, ((bounds["high"] or 0) - (bounds["low"] or 0) + 1) * STRETCH_MESSAGES // max(bounds["n"], 1))
    entries = parsed.select(F.col(key).alias("id"), F.expr(f"({key} - {bounds['low'] or 0}L) div {width}L").alias("stretch"), F.inline("entries"))
    author = F.when(F.col("level") == 0, F.col("id"))
    passage = ["kind", "hash"]
    inside = Window.partitionBy(*passage, "stretch").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*passage).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        entries.groupBy(*passage, "stretch")
        .agg(F.max(author).alias("last"))
        .select(*passage, "stretch", F.max("last").over(before).alias("earlier"))
        .where("earlier is not null")
    )
    return (
        entries.withColumn("nearest", F.max(author).over(inside))
        .where("level > 0")
        .join(carried, [*passage, "stretch"], "left")
        .withColumn("author", F.coalesce("nearest", "earlier"))
        .where("author is not null")
        .groupBy(F.col("id").alias(key))
        .agg(F.min_by("author", F.struct("level", "kind", -F.col("author"))).alias("parent_id"))
    )


def build_conversations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Messages without their quotes, in reply order.

    Columns: ``conversation_id`` (the first message), ``depth`` (replies between the two), the
    key, ``parent_id``, ``text``. A message comes after the one it replies to.
    """
    parsed = parse_messages(messages, key, text)
    replies = parsed.select(key).join(find_parents(parsed, key), key, "left").checkpoint()
    # Each round doubles the way up that messages have gone; those at the top drop out.
    start = replies.select(F.col(key).alias("id"), F.coalesce("parent_id", key).alias("top"), F.col("parent_id").isNotNull().cast("long").alias("depth"))
    arrived, climbing = start.where("depth = 0"), start.where("depth > 0")
    while not climbing.isEmpty():
        below_top = arrived.unionByName(climbing).where("depth > 0")
        above = below_top.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        climbed = climbing.join(above, "top", "left").checkpoint()
        arrived = arrived.unionByName(climbed.where("next is null").select("id", "top", "depth"))
        climbing = climbed.where("next is not null").select("id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
    return (
        parsed.join(replies, key)
        .join(arrived.withColumnRenamed("id", key), key)
        .select(F.col("top").alias("conversation_id"), "depth", key, "parent_id", "text")
        .orderBy("conversation_id", "depth", key)
    )
