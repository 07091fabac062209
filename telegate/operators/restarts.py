"""What each restart of the continuous gate replayed, replaced, lost or doubled.

A message stands in a place (a micro-batch of one route) from the run that wrote it there
until a later run writes that place again. Both moments are changes to the number of
places the message stands in, and their running total tells loss from replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["gate_id", "batch_id", "route"]


def restart_report(log: DataFrame) -> DataFrame:
    """One row per run of a gate but its first, from the gate's write log.

    ``log`` has ``gate_id``, ``run_id``, ``batch_id``, ``seq`` and ``route``; repeated lines count once.
    """
    lines = log.select(*PLACE, "run_id", "seq").distinct()
    later = Window.partitionBy(*PLACE).orderBy("run_id")
    writes = (
        lines.groupBy(*PLACE, "run_id").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("replaced_by", F.lead("run_id").over(later))
    )
    replaced = writes.where(F.col("replaced_by").isNotNull())

    first_writer = F.min("run_id").over(Window.partitionBy("gate_id", "batch_id"))
    replayed = writes.withColumn("replay", F.col("run_id") > first_writer).groupBy("gate_id", "run_id").agg(
        F.count_distinct(F.when(F.col("replay"), F.col("batch_id"))).alias("batches_replayed")
    )
    rows_replaced = replaced.groupBy("gate_id", F.col("replaced_by").alias("run_id")).agg(
        F.sum("n").alias("rows_replaced")
    )

    gone = lines.join(replaced.drop("n"), [*PLACE, "run_id"]).select(
        "gate_id", "seq", F.col("replaced_by").alias("run_id"), F.lit(-1).alias("change")
    )
    changes = (
        lines.select("gate_id", "seq", "run_id", F.lit(1).alias("change")).unionByName(gone)
        .groupBy("gate_id", "seq", "run_id").agg(F.sum("change").alias("change"))
    )
    after = F.sum("change").over(Window.partitionBy("gate_id", "seq").orderBy("run_id"))
    places = changes.withColumn("after", after).withColumn("before", F.col("after") - F.col("change"))
    harm = places.groupBy("gate_id", "run_id").agg(
        F.count_if((F.col("before") > 0) & (F.col("after") == 0)).alias("messages_lost"),
        F.count_if((F.col("before") < 2) & (F.col("after") > 1)).alias("messages_doubled"),
    )

    run = ["gate_id", "run_id"]
    report = replayed.join(rows_replaced, run, "left").join(harm, run, "left").fillna(0)
    started = F.min("run_id").over(Window.partitionBy("gate_id"))
    return report.withColumn("started", started).where(F.col("run_id") > F.col("started")).drop("started")
