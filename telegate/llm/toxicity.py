"""Toxic text found by how much better a dictionary of toxic text compresses it.

One zstandard dictionary is trained on ordinary text, another on the wording of toxic text that
ordinary text hardly has. The toxic compressor knows both, the ordinary one has bytes that occur
in no text in the place of the second, so that both see ordinary wording at the same distance
and differ only where toxic wording matches. Each
window of a text is compressed with both; what the toxic dictionary saves, over all windows,
is mapped to a probability by a calibration on texts that trained neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.llm.labelled import held_out, logistic, sigmoid, training_rows

TRAINING_ROWS = 15000
WINDOW_WORDS = 48
WINDOW_BYTES = 2048
ORDINARY_BYTES = 12000
TOXIC_BYTES = 8000
PIECE = 6
TOXIC_SHARE = 0.02
TOXIC_ODDS = 20
THRESHOLD = 0.7
UNUSED = b"\x01"
BLANKS_AND_STOPS = np.frombuffer(b" \n.,", np.uint8)
PARAMETERS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,  # keeps literals uncompressed: sizes then differ by matches alone
    "min_match": 6,
    "window_log": 15,
    "hash_log": 14,
    "chain_log": 14,
    "write_content_size": 0,
    "write_dict_id": 0,
}


def _bytes(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def windows(data: bytes) -> np.ndarray:
    """Start and length of each window, as the compressor takes them.

    A window has ``WINDOW_WORDS`` words, or ``WINDOW_BYTES`` where there are no blanks.
    """
    signs = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero((signs == 32) | (signs == 10))
    cuts = np.unique(np.concatenate([[0], spaces[WINDOW_WORDS - 1 :: WINDOW_WORDS], [len(data)]]))
    more = np.maximum(np.diff(cuts) - 1, 0) // WINDOW_BYTES  # cuts within each long window
    within = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    cuts = np.sort(np.concatenate([cuts, np.repeat(cuts[:-1], more) + within * WINDOW_BYTES])).astype(np.uint64)
    return np.column_stack([cuts[:-1], np.diff(cuts)])


class Compressors:
    """The pair of compressors of a model; built in each process that uses it."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
        self.pair = []
        for content in (toxic, ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            self.pair.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))

    def features(self, text: str | None) -> tuple[float, ...]:
        """What the toxic dictionary saves: its log, per window, at most, and how often."""
        data = _bytes(text)
        cuts = windows(data)
        if not len(cuts):
            return (1.0, 0.0, 0.0, 0.0, 0.0, 0.0)
        toxic, ordinary = (
            np.fromiter(map(len, c.multi_compress_to_buffer(zstandard.BufferWithSegments(data, cuts.tobytes()), threads=0)), np.int64, len(cuts))
            for c in self.pair
        )
        saved = np.maximum(ordinary - toxic, 0)
        return (1.0, np.log1p(saved.sum()), saved.mean(), saved.max(), (saved >= 3).mean(), np.log(len(saved)))


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def scores(self, compressors: Compressors, texts: list[str | None]) -> np.ndarray:
        """The probability of each text to be toxic."""
        features = np.array([compressors.features(t) for t in texts]).reshape(-1, len(self.weights))
        return sigmoid(features @ np.array(self.weights))


def pieces(data: bytes) -> np.ndarray:
    """The ``PIECE`` bytes from each position on, as one number."""
    signs = np.frombuffer(data, np.uint8).astype(np.uint64)
    found = np.zeros(max(0, len(signs) - PIECE + 1), np.uint64)
    for k in range(PIECE):
        found = found << np.uint64(8) | signs[k : k + len(found)]
    return found


def toxic_wording(texts: list[str | None], labels: np.ndarray) -> list[bytes]:
    """What is left of each toxic text without the wording of ordinary ones.

    Pieces of words stay if at least ``TOXIC_SHARE`` of the toxic texts have them, and
    ``TOXIC_ODDS`` times as many as of the ordinary ones. Copies of a text count once.
    """
    kinds: tuple[list[bytes], list[bytes]] = ([], [])
    for text, label in dict(zip(texts, labels.tolist(), strict=True)).items():
        kinds[label].append(_bytes(text))
    ordinary, toxic = kinds
    found, held = np.unique(np.concatenate([np.unique(pieces(t)) for t in toxic]), return_counts=True)
    kept = held >= max(3, TOXIC_SHARE * len(toxic))
    for k in range(1, PIECE - 1):  # pieces lie within one word and the signs next to it
        kept &= ~np.isin(found >> np.uint64(8 * k) & np.uint64(255), BLANKS_AND_STOPS)
    found, held = found[kept], held[kept]
    also = np.zeros(len(found), np.int64)
    for text in ordinary:
        also += np.isin(found, pieces(text))
    found = found[held / len(toxic) >= TOXIC_ODDS * (also + 0.5) / max(1, len(ordinary))]
    left = []
    for text in toxic:
        edges = np.flatnonzero(np.diff(np.isin(pieces(text), found).astype(np.int8), prepend=0, append=0))
        left.append(b"\n".join(text[a : b + PIECE - 1] for a, b in edges.reshape(-1, 2).tolist()))
    return [text for text in left if text]


def dictionary(size: int, samples: list[bytes], segment: int, match: int) -> bytes:
    """A dictionary trained on samples; all of them if there is too little to choose from."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=match).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[:size]


def fit(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Fit on texts labelled 1 (toxic) and 0: two thirds train dictionaries, the rest calibrates.

    Without a text of either kind, every text scores the share of toxic ones.
    """
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(b" ", UNUSED, (float(np.log((share + 0.01) / (1.01 - share))), 0.0, 0.0, 0.0, 0.0, 0.0))
    learn = np.arange(len(texts)) % 3 > 0
    chosen = [t for t, used in zip(texts, learn, strict=True) if used]
    toxic = dictionary(TOXIC_BYTES, toxic_wording(chosen, labels[learn]), 32, PIECE) or b" "
    samples = []
    for text, label in zip(chosen, labels[learn], strict=True):
        if label == 0 and len(samples) < 20 * ORDINARY_BYTES:
            data = _bytes(text)
            samples += [data[a : a + n] for a, n in windows(data).tolist()]
    shared = dictionary(ORDINARY_BYTES, samples, 64, 8)
    pair = (shared + toxic, shared + UNUSED * len(toxic))
    compressors = Compressors(*pair)
    features = np.array([compressors.features(t) for t, used in zip(texts, learn, strict=True) if not used])
    weights = logistic(features, labels[~learn].astype(float))
    return ToxicityModel(*pair, tuple(weights.tolist()))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, none of them held out."""
    sample = training_rows(docs, labels, "toxic", rows).orderBy("doc_id").toArrow()
    return fit(sample["text"].to_pylist(), np.array(sample["label"].to_pylist(), int))


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` (0 to 1); its other columns stay as they are.

    Null and empty texts hold nothing toxic and score the calibration's floor.
    """
    docs = docs.drop("toxicity")
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(model.toxic, model.ordinary)
        for batch in batches:
            scores = model.scores(compressors, batch.column(position).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, toxicity double")


def verdicts(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``held_out``, ``score`` and ``predicted`` (1 from 0.7)."""
    scored = score_documents(docs.select(key, "text"), model, key)
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int")
    return scored.select(key, held_out(key).alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))
