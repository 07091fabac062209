"""Text quality by a support vector machine over naive Bayes scaled n-gram indicators.

A text is described by which n-grams it holds: of its bytes, of its outline (letters,
digits and capitals each replaced by one sign, so that tables, shouting and symbol noise
look alike in every language), and of how much of it repeats. Each indicator is scaled by
the log ratio of its share among good and bad texts, then a linear hinge-loss model is
fitted by dual coordinate descent and its margins are mapped to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.llm.labelled import held_out, logistic, sigmoid, training_rows
from telegate.llm.rule_cascade import TextMeasures

BUCKETS = 1 << 18
TRAINING_ROWS = 8000
REPEAT_LEVELS = 10
OUTLINE = bytes.maketrans(
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def _grams(data: np.ndarray, size: int, salt: int) -> np.ndarray:
    """Buckets of all runs of ``size`` bytes."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    value = np.full(n, salt, np.uint32)
    for k in range(size):
        value *= np.uint32(16777619)
        value ^= data[k : k + n]
    value *= np.uint32(2654435761)
    return (value >> np.uint32(14)).astype(np.int64)


class Indicators:
    """Finds the distinct n-gram buckets of texts; one marker array is reused."""

    def __init__(self) -> None:
        self.seen = np.zeros(BUCKETS + REPEAT_LEVELS + 1, bool)

    def of(self, text: str | None) -> np.ndarray:
        """Sorted bucket numbers; a null or empty text has only the one for "nothing repeats"."""
        measures = TextMeasures(text)
        data = np.frombuffer(measures.data, np.uint8)
        outline = np.frombuffer(measures.data.translate(OUTLINE), np.uint8)
        repeated = REPEAT_LEVELS * measures.n_repeat_words // max(1, measures.n_words)
        for found in (_grams(data, 4, 1), _grams(outline, 3, 2), _grams(outline, 6, 3), np.array([BUCKETS + repeated])):
            self.seen[found] = True
        buckets = np.flatnonzero(self.seen)
        self.seen[buckets] = False
        return buckets


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, truth: np.ndarray, cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights of the hinge-loss machine over scaled indicators; the last one is the bias.

    ``truth`` is 1 or -1 and ``cost`` bounds each row's dual variable.
    """
    weights = np.zeros(len(scale) + 1)
    alpha = np.zeros(len(rows))
    norms = np.array([float(scale[r] @ scale[r]) + 1 for r in rows])
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row, sign = rows[i], truth[i]
            values = scale[row]
            gradient = sign * (values @ weights[row] + weights[-1]) - 1
            step = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[row] += step * sign * values
                weights[-1] += step * sign
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A weight for each bucket, and the line from margins to log odds."""

    weights: np.ndarray
    bias: float
    slope: tuple[float, float]

    def scores(self, indicators: Indicators, texts: list[str | None]) -> np.ndarray:
        """The probability of each text to be good."""
        margins = np.fromiter((self.weights[r].sum() / np.sqrt(len(r)) for r in map(indicators.of, texts)), float, len(texts))
        return sigmoid(self.slope[0] + self.slope[1] * (margins + self.bias))


def fit(texts: list[str | None], labels: np.ndarray) -> QualityModel:
    """Fit on texts labelled 1 (good) and 0; two thirds set the weights, the rest the slope.

    With one class only, every text scores that class's share.
    """
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        odds = float(np.log((share + 0.01) / (1.01 - share)))
        return QualityModel(np.zeros(BUCKETS + REPEAT_LEVELS + 1), 0.0, (odds, 0.0))
    indicators = Indicators()
    rows = [indicators.of(t) for t in texts]
    learn = np.arange(len(rows)) % 3 > 0
    size = len(indicators.seen)
    counts = np.ones((2, size))
    for row, label, used in zip(rows, labels, learn, strict=True):
        if used:
            counts[label, row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratio = np.log(shares[1] / shares[0])
    chosen = [r for r, used in zip(rows, learn, strict=True) if used]
    truth = np.where(labels[learn] == 1, 1, -1)
    weight = np.where(truth == 1, len(truth) / max(1, 2 * (truth == 1).sum()), len(truth) / max(1, 2 * (truth == -1).sum()))
    fitted = dual_coordinate_descent(chosen, ratio, truth, 0.1 * weight)
    weights, bias = fitted[:-1] * ratio, float(fitted[-1])
    model = QualityModel(weights, bias, (0.0, 1.0))
    rest = [r for r, used in zip(rows, learn, strict=True) if not used]
    margins = np.array([weights[r].sum() / np.sqrt(len(r)) + bias for r in rest])
    slope = logistic(np.column_stack([np.ones(len(margins)), margins]), labels[~learn].astype(float), ridge=0.01)
    return QualityModel(model.weights, bias, (float(slope[0]), float(slope[1])))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, none of them held out."""
    sample = training_rows(docs, labels, "quality", rows).orderBy("doc_id").toArrow()
    return fit(sample["text"].to_pylist(), np.array(sample["label"].to_pylist(), int))


def score_documents(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    Null and empty texts are scored like any other; only the text enters the score.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators()
        for batch in batches:
            scores = model.scores(indicators, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[key, "score"])

    scored = docs.select(key, text).mapInArrow(run, f"`{key}` {key_type}, score double")
    return scored.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
