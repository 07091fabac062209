"""Lines that several documents hold, kept only in the first of them.

The distinct lines, as 128-bit hashes, are dealt into shards. Each shard numbers its lines by a
minimal perfect hash, which takes about four bits a line and stores no line; compact arrays hold
under these numbers a fingerprint, how many documents have the line and which is the first.
Documents are dealt into buckets; each asks the arrays about its distinct lines once, so a line
that nearly every document has is asked about once a bucket, and no line is joined with texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

LEAST_CHARACTERS = 10
BUCKET_BYTES = 16 << 20
SHARD_BYTES = 64 << 20
BITS_PER_KEY = 2
BLANKS = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that start no character in UTF-8
LAST = (1 << 63) - 1
KEY = np.dtype("<u8")
INDEX_SCHEMA = "shard long, levels array<binary>, fingerprints binary, counts binary, firsts binary"


def line_keys(text: bytes) -> Iterator[bytes | None]:
    """The hash of each line without blanks around it and in lower case; None for short lines."""
    for line in text.split(b"\n"):
        line = line.strip(BLANKS).lower()
        enough = len(line) >= 4 * LEAST_CHARACTERS or len(line.translate(None, CONTINUATION)) >= LEAST_CHARACTERS
        yield xxh3_128_digest(line) if enough else None


class PerfectHash:
    """Numbers distinct keys, pairs of 64-bit words, from 0 on without storing them.

    Each level is an array of bits. A key that meets no other at its place sets the bit there;
    the others go on to the next level. A key's number is the count of bits before its own.
    """

    def __init__(self, levels: list[bytes]):
        self.levels = levels
        self.bits = [np.unpackbits(np.frombuffer(level, np.uint8)) for level in levels]
        self.before = []
        total = 0
        for bits in self.bits:
            self.before.append(np.cumsum(bits, dtype=np.int64) - bits + total)
            total += int(bits.sum())

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] + keys[:, 1] * KEY.type(2 * level + 1)
        mixed = (mixed ^ mixed >> KEY.type(31)) * KEY.type(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> KEY.type(29)) % KEY.type(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 8 * -(-BITS_PER_KEY * len(keys) // 8)
            places = cls.places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[places]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; other keys get any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.bits, self.before, strict=True)):
            places = self.places(keys[rest], level, len(bits))
            here = bits[places].astype(bool)
            found[rest[here]] = before[places[here]]
            rest = rest[~here]
        return found


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def build_shard(lists: pd.DataFrame) -> pd.DataFrame:
    """The index of one shard, from lists of its lines that buckets sent."""
    keys, counts, firsts = _joined(lists["keys"], KEY).reshape(-1, 2), _joined(lists["counts"], np.uint32), _joined(lists["firsts"], np.int64)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys = keys[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
    edges, keys = np.flatnonzero(new), keys[new]
    numbers = PerfectHash.build(keys)
    slots = numbers.find(keys)
    held, first, marks = np.empty(len(keys), np.uint32), np.empty(len(keys), np.int64), np.empty(len(keys), np.uint32)
    held[slots] = np.add.reduceat(counts[order], edges)
    first[slots] = np.minimum.reduceat(firsts[order], edges)
    marks[slots] = keys[:, 1].astype(np.uint32)
    return pd.DataFrame({"shard": [lists["shard"].iloc[0]], "levels": [numbers.levels], "fingerprints": [marks.tobytes()], "counts": [held.tobytes()], "firsts": [first.tobytes()]})


def probe(index: pd.Series, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents hold each line of a shard, and the first that does; 0 for unknown lines."""
    slots = PerfectHash(list(index["levels"])).find(keys)
    marks = np.frombuffer(index["fingerprints"], np.uint32)
    known = (slots >= 0) & (marks[slots] == keys[:, 1].astype(np.uint32))
    return np.where(known, np.frombuffer(index["counts"], np.uint32)[slots], 0), np.frombuffer(index["firsts"], np.int64)[slots]


def list_lines(docs: DataFrame, shards: int) -> DataFrame:
    """The distinct lines of every bucket of documents ``(id, bucket, data)``, by shard.

    With each line go the number of the bucket's documents that hold it and the first of them.
    """

    def collect(texts: pd.DataFrame) -> pd.DataFrame:
        counts, firsts = Counter(), {}
        texts = texts.sort_values("id", ascending=False)
        for own, data in zip(texts["id"].tolist(), texts["data"], strict=True):
            held = dict.fromkeys(line_keys(data), own)
            held.pop(None, None)
            counts.update(held.keys())
            firsts.update(held)
        keys = np.frombuffer(b"".join(firsts), KEY).reshape(-1, 2)
        held = np.fromiter(map(counts.__getitem__, firsts), np.uint32, len(firsts))
        first = np.fromiter(firsts.values(), np.int64, len(firsts))
        shard = (keys[:, 0] % KEY.type(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order])) + 1
        return pd.DataFrame(
            [(shard[k[0]], texts["bucket"].iloc[0], keys[k].tobytes(), held[k].tobytes(), first[k].tobytes()) for k in np.split(order, cuts) if len(k)],
            columns=["shard", "bucket", "keys", "counts", "firsts"],
        )

    return docs.groupBy("bucket").applyInPandas(collect, "shard long, bucket long, keys binary, counts binary, firsts binary")


def drop_repeated_lines(docs: DataFrame, least_documents: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document without the lines that an earlier document holds.

    Lines are compared without blanks around them and in lower case (A to Z). Lines of under
    ``LEAST_CHARACTERS`` characters, and those in fewer than ``least_documents`` documents, stay
    everywhere; the first document, by key, keeps all its copies of a line. Columns: the key,
    ``n_lines`` (before), ``n_dropped`` and ``kept``, the other lines. A null text is one empty
    line. A null key comes last; rows with the same key are one document in several parts.
    """
    own = F.coalesce(F.col(key).cast("long"), F.lit(LAST))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets, shards = (size // BUCKET_BYTES + 1) | 1, size // SHARD_BYTES + 1
    dealt = docs.select(own.alias("id"), F.pmod(F.xxhash64(own), F.lit(buckets)).alias("bucket"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    lines = list_lines(dealt, shards)
    index = lines.groupBy("shard").applyInPandas(build_shard, INDEX_SCHEMA)

    def ask(lists: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        keys = _joined(lists["keys"], KEY).reshape(-1, 2)
        counts, firsts = probe(stored.iloc[0], keys)
        repeated, answers, at = counts >= least_documents, [], 0
        for bucket, asked in zip(lists["bucket"].tolist(), lists["keys"], strict=True):
            rows = at + np.flatnonzero(repeated[at : at + len(asked) // 16])
            at += len(asked) // 16
            answers.append((bucket, keys[rows].tobytes(), firsts[rows].tobytes()))
        return pd.DataFrame(answers, columns=["bucket", "keys", "firsts"])

    def drop(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        first = dict(zip(_joined(answers["keys"], "V16").tolist(), _joined(answers["firsts"], np.int64).tolist(), strict=True))
        rows = []
        for own, data in zip(texts["id"].tolist(), texts["data"], strict=True):
            lines = data.split(b"\n")
            kept = [line for line, held in zip(lines, line_keys(data), strict=True) if first.get(held, own) == own]
            rows.append((own, len(lines), len(lines) - len(kept), b"\n".join(kept)))
        return pd.DataFrame(rows, columns=["id", "n_lines", "n_dropped", "kept"])

    answers = lines.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(ask, "bucket long, keys binary, firsts binary")
    cleaned = dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInPandas(drop, "id long, n_lines long, n_dropped long, kept binary")
    return cleaned.select(F.nullif("id", F.lit(LAST)).alias(key), "n_lines", "n_dropped", F.col("kept").cast("string").alias("kept"))
