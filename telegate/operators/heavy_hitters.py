"""Approximate heavy hitters with bounded memory: mergeable Misra-Gries summaries.

Each input partition is reduced to a summary of at most ``k`` counters (plus the
number of rows it saw) in a pandas batch loop, so a task holds ``k`` counters
whatever its size. Summaries are then merged in a tree: every level groups up to
``fanout`` summaries into one task, so no task ever receives more than
``fanout * k`` counters and nothing is gathered on the driver.

A Misra-Gries summary with ``k`` counters underestimates each count by at most
``N / (k + 1)``; merging keeps that bound (Agarwal et al., "Mergeable
Summaries", PODS 2012). With ``k`` counters, reporting the keys whose estimate is
at least ``(support - 1/(k+1)) * N`` returns every key with ``support * N`` rows or
more and, for ``k`` large enough, no key below half of that.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = "__total__"


def _prune(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summary_frame(counts: dict, total: int, group: int) -> pd.DataFrame:
    keys = list(counts.keys())
    return pd.DataFrame(
        {
            "key": keys + [None],
            "est": [int(counts[x]) for x in keys] + [int(total)],
            "is_total": [False] * len(keys) + [True],
            "grp": [group] * (len(keys) + 1),
        }
    )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("est", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
        T.StructField("grp", T.LongType()),
    ]
)


def _partition_summaries(keys: DataFrame, k: int) -> DataFrame:
    def summarize(batches):
        counts: dict = {}
        total = 0
        group = 0
        for pdf in batches:
            if pdf.empty:
                continue
            group = int(pdf["pid"].iloc[0])
            total += len(pdf)
            for key, c in pdf["key"].value_counts(dropna=True).items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _prune(counts, k)
        yield _summary_frame(counts, total, group)

    return keys.select(F.col("key"), F.spark_partition_id().cast("long").alias("pid")).mapInPandas(
        summarize, SUMMARY_SCHEMA
    )


def _merge_level(summaries: DataFrame, k: int, fanout: int) -> DataFrame:
    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        group = int(pdf["grp"].iloc[0]) // fanout
        total = int(pdf.loc[pdf["is_total"], "est"].sum())
        counters = pdf.loc[~pdf["is_total"]].groupby("key")["est"].sum()
        return _summary_frame(_prune(counters.to_dict(), k), total, group)

    return summaries.groupBy(F.floor(F.col("grp") / fanout).alias("g")).applyInPandas(
        lambda key, pdf: merge(pdf), SUMMARY_SCHEMA
    )


def heavy_hitters(
    df: DataFrame,
    key: str,
    support: float = 0.01,
    k: int = 1999,
    fanout: int = 64,
) -> DataFrame:
    """Keys of ``df[key]`` (nulls skipped) holding about ``support`` of the rows or
    more, with estimated counts that are low by at most ``N / (k + 1)``."""
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key"))
    n_partitions = max(1, keys.rdd.getNumPartitions())
    summaries = _partition_summaries(keys, k)
    levels = max(1, math.ceil(math.log(n_partitions, fanout))) if n_partitions > 1 else 1
    for _ in range(levels):
        summaries = _merge_level(summaries, k, fanout)
    total = F.max(F.when(F.col("is_total"), F.col("est"))).over(Window.partitionBy("grp"))
    threshold = (support - 1.0 / (k + 1)) * F.col("n")
    return (
        summaries.withColumn("n", total)
        .where(~F.col("is_total") & (F.col("est") >= threshold))
        .select(F.col("key").alias(key), F.col("est").alias("est_count"))
    )
