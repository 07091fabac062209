"""Nearest neighbours by inner product, from the order in which vectors see common pivots.

Close vectors list a set of pivots in nearly the same order of nearness. The rows are dealt
into shards; each shard posts its vectors in one inverted file per pivot, with the pivot's
place in their order. A query reads these files, adds up how far the places differ from its
own (the footrule distance) and scores the best share of the shard exactly.
Queries meet shards block by block, so no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIVOTS = 96
SHARD_ROWS = 8192
QUERY_ROWS = 2048
RERANKED_SHARE = 0.2
RERANKED_LEAST = 512


def spread(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors, each the farthest from those before it; copies are left out."""
    chosen, distance = [0], np.full(len(vectors), np.inf)
    while len(chosen) < count:
        distance = np.minimum(distance, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        if not distance.max() > 0:
            break
        chosen.append(int(distance.argmax()))
    return vectors[chosen]


class Pivots:
    """Pivot vectors and the largest norm, which turn inner products into nearness.

    Every vector gets one more component that brings it to the largest norm; then the largest
    inner product is also the smallest distance.
    """

    def __init__(self, vectors: np.ndarray, largest_norm: float):
        self.vectors, self.norm = vectors, largest_norm
        self.lift = self._missing(vectors)

    def _missing(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))

    def nearest(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """All pivots in each vector's order of nearness."""
        near = vectors @ self.vectors.T
        if not query:
            near += np.outer(self._missing(vectors), self.lift)
        return np.argsort(-near, axis=1, kind="stable")


class Shard:
    """The inverted files of some vectors, given in the order of their ids.

    ``files[p]`` lists, for every distinct vector, the place of pivot ``p`` in its order.
    Copies of a vector are one entry, so a frequent vector cannot crowd out others.
    """

    def __init__(self, pivots: Pivots, ids: np.ndarray, vectors: np.ndarray):
        _, first, entry = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        self.ids = ids[np.argsort(entry, kind="stable")]  # by entry, then id
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(entry))])
        order = pivots.nearest(self.vectors)
        self.files = np.argsort(order, axis=1).T.astype(np.int16, order="C")
        self.work = np.empty_like(self.files)

    def footrule(self, places: np.ndarray) -> np.ndarray:
        """How far each entry's pivot order is from that of a query, as a sum over pivots."""
        np.abs(np.subtract(self.files, places[:, None], out=self.work), out=self.work)
        return np.add.reduce(self.work, axis=0, dtype=np.int16)

    def search(self, own: int, vector: np.ndarray, places: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``top`` best found, best first, ties to the smaller id."""
        n = len(self.vectors)
        keep = max(RERANKED_LEAST, int(RERANKED_SHARE * n))
        found = np.argpartition(self.footrule(places), keep)[:keep] if keep < n else np.arange(n)
        scores = np.einsum("ij,j->i", self.vectors[found], vector)
        best = np.lexsort((self.ids[self.starts[found]], -scores))[: top + 1]
        copies = np.minimum(self.starts[found[best] + 1] - self.starts[found[best]], top + 1)
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        ids, scores = self.ids[np.repeat(self.starts[found[best]], copies) + within], np.repeat(scores[best], copies)
        ids, scores = ids[ids != own], scores[ids != own]
        best = np.lexsort((ids, -scores))[:top]
        return ids[best], scores[best]


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(rows: DataFrame, is_query: Column, top: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``top`` nearest rows found for each row that ``is_query`` marks.

    Columns: ``query_id``, ``rank`` from 1, the key and ``score``, the inner product in double
    precision. Unusable vectors (see :func:`usable`) and those of another length than the
    first pivot take no part; a row is never its own neighbour; fewer rows give fewer ranks.
    """
    clean = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    clean = clean.where(F.col("id").isNotNull() & usable("vector"))
    spark = rows.sparkSession
    out = "query_id long, vec_id long, score double"
    sample = [r["vector"] for r in clean.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(8 * PIVOTS).collect()]
    if not sample:
        return spark.range(0).selectExpr("id query_id", "int(id) rank", f"id `{key}`", "double(id) score")
    length = len(sample[0])
    clean = clean.where(F.size("vector") == length)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    figures = clean.agg(F.max(norm).alias("norm"), F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    shards, blocks = -(-figures["rows"] // SHARD_ROWS), -(-figures["queries"] // QUERY_ROWS) or 1
    pivots = Pivots(spread(np.array([v for v in sample if len(v) == length]), PIVOTS), figures["norm"])

    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    indexed = clean.select("id", "vector", part("shard", shards).alias("shard"), numbers(blocks).alias("block"))
    queries = clean.where("asks").select("id", "vector", part("block", blocks).alias("block"), numbers(shards).alias("shard"))

    def search(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if members.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        members = members.sort_values("id")
        shard = Shard(pivots, members["id"].to_numpy(), np.stack(members["vector"].to_numpy()))
        vectors = np.stack(asking["vector"].to_numpy())
        found = [shard.search(*q, top) for q in zip(asking["id"], vectors, np.argsort(pivots.nearest(vectors, query=True), axis=1).astype(np.int16), strict=True)]
        counts = [len(ids) for ids, _ in found]
        return pd.DataFrame({
            "query_id": np.repeat(asking["id"].to_numpy(), counts),
            "vec_id": np.concatenate([ids for ids, _ in found]),
            "score": np.concatenate([scores for _, scores in found]),
        })

    found = indexed.groupBy("block", "shard").cogroup(queries.groupBy("block", "shard")).applyInPandas(search, out)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(key), "score")
