"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id that ``links`` names.

    Each round points every id to the smallest one that its neighbours point to, then follows
    that pointer once, so the distance covered doubles. Partial minima are taken before the
    shuffle, so an id with very many links is no burden.
    """
    checkpoint_root(links.sparkSession)
    one_way = links.select(F.col(a).alias("id"), F.col(b).alias("other")).where("id <> other")
    edges = one_way.unionByName(one_way.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct().checkpoint()
    labels = edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")).checkpoint()
    while True:
        named = labels.select(F.col("id").alias("other"), "component")
        nearest = edges.join(named, "other").select("id", "component").unionByName(labels).groupBy("id").agg(F.min("component").alias("near"))
        ahead = labels.select(F.col("id").alias("near"), F.col("component").alias("ahead"))
        moved = (
            nearest.join(ahead, "near")
            .join(labels, "id")
            .select("id", F.least("near", "ahead").alias("next"), "component")
            .checkpoint()
        )
        labels = moved.select("id", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return labels
