"""Bounded training samples of labelled documents, and the rows kept back for testing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telegate.session import checkpoint_root


def held_out(key: str = "doc_id") -> Column:
    """True for the third of all ids whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out third: key, text, label (0 or 1).

    The sample is the first ``rows`` labels in the order of a hash of their id, so it is the
    same on every run. It is small enough to broadcast, so no text is shuffled; it is
    checkpointed because training reads it more than once.
    """
    chosen = (
        labels.where(~held_out(key) & F.col(label).isin(0, 1))
        .select(key, F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(key), key)
        .limit(rows)
    )
    checkpoint_root(docs.sparkSession)
    return docs.select(key, text).join(F.broadcast(chosen), key).checkpoint()


def logistic(features: np.ndarray, truth: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = sigmoid(features @ weights)
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curvature, features.T @ (truth - p) - ridge * weights)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
