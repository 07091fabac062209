"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised and cut into pieces of at most one sequence length where they are
read. Pieces are dealt into random groups of a fixed expected size or, where documents have a
position in a training order, into short stretches of it. Each group is packed on its own by
first-fit decreasing: the next longest piece goes to the first sequence with room for it,
found in a tournament tree that keeps the largest free capacity of each subtree in its root.
A group never grows with the corpus; only the number of groups does.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_DOCUMENTS = 2048
STRETCH_BYTES = 1 << 22
ROWS_AT_ONCE = 512
SPECIAL = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str):
    """The byte-level BPE whose ranks ``ranks_file`` lists, one base64 token and id a line."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def tokenise(
    docs: DataFrame,
    ranks_file: str,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_OF_DOCUMENT,
    keep_ids: bool = True,
    position: str | None = None,
) -> DataFrame:
    """One row per piece of at most ``sequence_tokens`` ids of a document.

    Each document's ids end with ``end_token``; a null or empty text has that id alone.
    Columns: the key, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``doc_tokens`` and, with ``keep_ids``, ``input_ids``; last the
    column that ``position`` names, if any.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
            row, start, length, crc, total, ids = [], [], [], [], [], []
            for k, body in enumerate(batch.column(1).to_pylist()):
                tokens = np.append(encoding.encode_to_numpy(body or "", allowed_special="all"), end_token).astype("<u4")
                for at in range(0, len(tokens), sequence_tokens):
                    piece = tokens[at : at + sequence_tokens]
                    row.append(k)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(len(tokens))
                    if keep_ids:
                        ids.append(piece.astype(np.int32))
            columns = [batch.column(0).take(pa.array(row, pa.int32())), *(pa.array(c, pa.int64()) for c in (start, length, crc, total))]
            names = [key, "start", "length", "ids_crc32", "doc_tokens"]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("input_ids")
            if position:
                columns.append(batch.column(2).take(pa.array(row, pa.int32())))
                names.append(position)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{key}` {key_type}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", input_ids array<int>" * keep_ids
    if position is None:
        return docs.select(key, text).mapInArrow(run, schema)
    return docs.select(key, text, F.col(position).cast("long")).mapInArrow(run, f"{schema}, `{position}` long")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length; ties keep their given order."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[1] is the root, free[leaves + b] is bin b
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
    return bins, offsets


def pack(pieces: DataFrame, groups: int, key: str = "doc_id", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each one goes to.

    Pieces are dealt into ``groups`` by a hash of what they are, so a retried task deals
    them alike. Sequences are gapless from offset 0; only their ends are free.
    """
    keep = [c for c in pieces.columns]
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(key, "start", "ids_crc32"), F.lit(groups)))

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, "start", "ids_crc32"], kind="stable")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), sequence_tokens)
        return rows[keep].assign(sequence_id=(int(group[0]) << 32) + bins, offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(run, f"{fields}, sequence_id long, offset long")


def pack_in_order(pieces: DataFrame, position: str, key: str = "doc_id", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` packed as by :func:`pack`, with ``sequence_id`` rising along ``position``.

    ``position`` counts the bytes before a document in the order to keep; the column is left
    out of the result. A piece moves at most within its stretch of ``STRETCH_BYTES``, where
    sequences are in the order of their longest pieces. A document longer than a stretch goes
    on in the next ones.
    """
    keep = [c for c in pieces.columns if c != position]
    at = F.col(position) + F.col("start")
    dealt = pieces.withColumn("pack_group", F.floor(at / F.lit(STRETCH_BYTES)))

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([position, key, "start", "ids_crc32"], kind="stable")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), sequence_tokens)
        longest = bins[offsets == 0]
        place = np.empty(len(longest), np.int64)
        place[longest] = np.arange(len(longest))
        return rows[keep].assign(sequence_id=(int(group[0]) << 32) + place[bins], offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != position)
    return dealt.groupBy("pack_group").applyInPandas(run, f"{fields}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    keep_ids: bool = True,
    group_documents: int = GROUP_DOCUMENTS,
    position: str | None = None,
) -> DataFrame:
    """Tokenise and pack whole documents; see :func:`tokenise` and :func:`pack` for the columns.

    With ``position``, sequences keep the order of that column; see :func:`pack_in_order`.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names;
    it must exist on every executor.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if position:
        return pack_in_order(tokenise(docs, ranks_file, keep_ids=keep_ids, position=position), position)
    groups = -(-docs.count() // group_documents) or 1
    return pack(tokenise(docs, ranks_file, keep_ids=keep_ids), groups)
