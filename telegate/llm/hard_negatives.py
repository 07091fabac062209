"""Hard negatives: rows of another label that score just below an anchor's best positives.

Vectors are scaled to whole numbers, so scores are exact. Each row stores its angle to the
nearest of some reference directions. An anchor at angle ``a`` to a reference is between
``|a - b|`` and ``a + b`` away from a row at angle ``b``, which bounds the cosine, and with the
norms the score. In the order of their angles, the rows whose bounds overlap the scores wanted
are one window per reference, and only these are scored.

Anchors meet rows tile by tile: a bounded number of anchors and a bounded shard of the rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telegate.llm.pivot_index import spread
from telegate.session import checkpoint_root

SCALE = 256
REFERENCES = 16
SHARD_ROWS = 16384
ANCHOR_ROWS = 8192
STRIP = 64  # anchors scored at once
LOWEST = np.iinfo(np.int64).min
LEAST_PERCENT = 80
SLACK = 1e-9


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE)


def norms_of(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=1))


class Shard:
    """Rows sorted by nearest reference, then by their angle to it."""

    def __init__(self, references: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        norms = norms_of(vectors)
        cosines = vectors @ references.T / np.maximum(norms, 1)[:, None]
        nearest = cosines.argmax(axis=1)
        angles = np.arccos(np.clip(cosines[np.arange(len(ids)), nearest], -1, 1))
        order = np.lexsort((ids, angles, nearest))
        self.references = references
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.norms, self.angles = norms[order], angles[order]
        self.bounds = np.searchsorted(nearest[order], np.arange(len(references) + 1))

    def windows(self, part: int, vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows of one reference begin and end that may score from ``least`` to ``most``.

        Bounds allow for rounding, so no row that does is left out.
        """
        start, end = self.bounds[part], self.bounds[part + 1]
        angles, norms = self.angles[start:end], self.norms[start:end]
        own = np.maximum(norms_of(vectors), 1)
        angle = np.arccos(np.clip(vectors @ self.references[part] / own, -1, 1))
        # A lower score needs a smaller norm to be out of reach, and the other way round.
        reach = own * np.where(least > 0, norms.max(), norms.min())
        widest = np.arccos(np.clip((least - 1) / np.maximum(reach, 1) - SLACK, -1, 1)) + SLACK
        reach = own * np.where(most > 0, norms.min(), norms.max())
        narrowest = np.arccos(np.clip((most + 1) / np.maximum(reach, 1) + SLACK, -1, 1)) - SLACK
        first = np.maximum(angle - widest, narrowest - angle) - SLACK
        return start + np.searchsorted(angles, first), start + np.searchsorted(angles, angle + widest + SLACK, "right")

    def score(self, vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Scores of all rows for each vector; those surely outside the range may be ``LOWEST``."""
        scores = np.full((len(vectors), len(self.ids)), LOWEST, vectors.dtype)
        for part in range(len(self.references)):
            if self.bounds[part] < self.bounds[part + 1]:
                first, last = self.windows(part, vectors.astype(np.float64), least, most)
                asks = np.flatnonzero(first < last)
                if len(asks):
                    rows = slice(first[asks].min(), last[asks].max())
                    scores[asks, rows] = vectors[asks] @ self.vectors[rows].T
        return scores

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The reference nearest to each vector, of those that have rows."""
        filled = np.flatnonzero(np.diff(self.bounds))
        return filled[(vectors @ self.references[filled].T).argmax(axis=1)]


def best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` best of ``rows``: highest score first, ties to the smaller id."""
    if len(rows) > count:
        rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - count)[len(rows) - count]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:count]]


def best_positives(shard: Shard, anchors: pd.DataFrame, vectors: np.ndarray, count: int) -> list[tuple]:
    """Rows ``(anchor, row, score)``: the best other rows of the anchor's label in a shard."""
    found = []
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    home = shard.home(vectors.astype(np.float64))
    for at in np.split(np.arange(len(ids)), range(STRIP, len(ids), STRIP)):
        wanted = [(shard.labels == labels[i]) & (shard.ids != ids[i]) for i in at]
        least = np.full(len(at), -np.inf)
        for k, i in enumerate(at):  # the anchor's own neighbourhood shows what score is needed
            near = slice(shard.bounds[home[i]], shard.bounds[home[i] + 1])
            scores = (shard.vectors[near] @ vectors[i])[wanted[k][near]]
            if len(scores) >= count:
                least[k] = np.partition(scores, len(scores) - count)[len(scores) - count]
        scores = shard.score(vectors[at], least, np.full(len(at), np.inf))
        for k, i in enumerate(at):
            rows = best(scores[k], shard.ids, np.flatnonzero(wanted[k] & (scores[k] > LOWEST)), count)
            found += [(ids[i], shard.ids[r], int(scores[k][r])) for r in rows]
    return found


def best_negatives(shard: Shard, anchors: pd.DataFrame, vectors: np.ndarray, count: int) -> list[tuple]:
    """Rows ``(anchor, positive, its score, row, score)``: the best of other labels below each positive."""
    found = []
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    limits = [np.asarray(scores, np.int64) for scores in anchors["scores"]]
    least = np.array([LEAST_PERCENT * s.min() / 100 for s in limits])
    most = np.array([s.max() for s in limits], np.float64)
    for at in np.split(np.arange(len(ids)), range(STRIP, len(ids), STRIP)):
        scores = shard.score(vectors[at], least[at], most[at])
        for k, i in enumerate(at):
            exact = scores[k].astype(np.int64)
            other = np.flatnonzero((shard.labels != labels[i]) & (scores[k] > LOWEST))
            for positive, limit in zip(anchors["positives"].iloc[i], limits[i].tolist(), strict=True):
                fits = other[(exact[other] <= limit) & (100 * exact[other] >= LEAST_PERCENT * limit)]
                found += [(ids[i], positive, limit, shard.ids[r], int(exact[r])) for r in best(exact, shard.ids, fits, count)]
    return found


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score at most as high.

    Positives are the best other rows of the anchor's label. Negatives have another label and at
    least ``LEAST_PERCENT`` of the positive's score. Scores are inner products of the vectors
    times ``SCALE``, rounded down; ties go to the smaller key. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without key or label, and vectors that are null, empty, hold null or non-finite
    components or are not as long as most, take no part. Of rows that repeat a key, one counts.
    Scores must fit 64 bits.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    clean = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    clean = clean.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", odd))
    figures = clean.agg(F.mode(F.size("vector"), deterministic=True), F.count("*"), F.count_if("asks"), F.max(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") ** 2))).first()
    length, n_rows, n_anchors, largest = figures
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n_anchors:
        return spark.createDataFrame([], out)
    clean = clean.where(F.size("vector") == length)
    sample = clean.orderBy(F.xxhash64("id"), "id", "vector").limit(64 * REFERENCES).select("vector").toPandas()
    directions = whole_numbers(sample["vector"])
    directions = directions[norms_of(directions) > 0]
    references = spread(directions / norms_of(directions)[:, None], REFERENCES) if len(directions) else np.eye(1, length)
    # Doubles hold scores exactly up to 2**53 and multiply faster than whole numbers do.
    exact = np.float64 if largest * SCALE**2 + 2 * SCALE * length * (largest**0.5 + 1) < 2**53 else np.int64

    shards, blocks = -(-n_rows // SHARD_ROWS), -(-n_anchors // ANCHOR_ROWS)
    part = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = clean.select("id", "label", "vector", part("shard", shards).alias("shard"), each(blocks).alias("block"))
    anchors = clean.where("asks").select("id", "label", "vector", part("block", blocks).alias("block"))

    def meet(asking: DataFrame, search: Callable, count: int, schema: str) -> DataFrame:
        def tile(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            names = [field.split()[0] for field in schema.split(", ")]
            if members.empty or asking.empty:
                return pd.DataFrame(columns=names)
            members, asking = (t.sort_values(["id", "label"]).drop_duplicates("id") for t in (members, asking))
            shard = Shard(references, members["id"].to_numpy(), members["label"].to_numpy(), whole_numbers(members["vector"]))
            shard.vectors = shard.vectors.astype(exact)
            return pd.DataFrame(search(shard, asking, whole_numbers(asking["vector"]).astype(exact), count), columns=names)

        tiles = asking.withColumn("shard", each(shards))
        return dealt.groupBy("shard", "block").cogroup(tiles.groupBy("shard", "block")).applyInPandas(tile, schema)

    def first(found: DataFrame, count: int, keys: list[str], score: str, row: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    close = first(meet(anchors, best_positives, positives, "id long, positive long, score long"), positives, ["id"], "score", "positive")
    lists = close.groupBy("id").agg(F.collect_list(F.struct("positive", "score")).alias("found"))
    lists = lists.select("id", F.col("found.positive").alias("positives"), F.col("found.score").alias("scores"))
    paired = anchors.join(lists, "id").checkpoint()
    found = meet(paired, best_negatives, negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
