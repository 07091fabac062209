"""Passages that a document shares with an earlier one, found by merging suffix orders.

A repeated string of ``SPAN`` bytes has the same smallest hash of its pieces wherever it
stands, its anchor. Only surroundings of anchors that several documents hold can repeat; they
are dealt by anchor into cells of bounded size, so equal strings always meet. In a cell the
surroundings form two blocks whose Burrows-Wheeler transforms are merged: starting from one
block behind the other, each round reads the next symbol (four bytes) of every row and sorts
the interleave stably by it, which orders it by one more symbol of context. The boundaries kept
on the way tell which rows have how much in common; after ``SPAN`` bytes they enclose the
intervals of equal strings, without sorting the suffixes of both blocks together again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 50
PIECE = 24
CELL_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
LAST = (1 << 63) - 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def piece_hashes(signs: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from each position on."""
    hashed, width, halves = signs.astype(np.uint64), 1, []
    while width < 16:
        hashed = (hashed[:-width] * np.uint64(0x100000001B3) + hashed[width:]) * _FACTOR
        hashed ^= hashed >> np.uint64(29)
        width *= 2
        halves.append(hashed)
    eight, sixteen = halves[2], halves[3]
    pieces = len(signs) - PIECE + 1
    least = (sixteen[:pieces] + eight[16 : 16 + pieces] * np.uint64(0x100000001B3)) * _FACTOR
    return least ^ least >> np.uint64(31)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Runs of span starts that have the same anchor: the anchor and the first start of each."""
    signs = np.frombuffer(data, np.uint8)
    if len(signs) < SPAN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = piece_hashes(signs)
    window, covered = SPAN - PIECE + 1, 1
    while covered * 2 <= window:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < window:
        least = np.minimum(least[: len(least) - (window - covered)], least[window - covered :])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return least[first], first


def _words(text: np.ndarray) -> np.ndarray:
    """The four bytes from each position of a circular text on, as one number that sorts like them."""
    pairs = text.astype(np.uint32) << 8 | np.roll(text, -1)
    return pairs << 16 | np.roll(pairs, -2)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of a circular text in the order of the ``SPAN`` bytes that follow them.

    The rank of a position among strings of one length, and that of a later position, give
    its rank among longer strings.
    """
    rank, width = _words(text), 4
    while True:
        further = min(width, SPAN - width)
        keys = rank.astype(np.uint64) << np.uint64(32) | np.roll(rank, -further)
        order, width = np.argsort(keys), width + further
        if width == SPAN:
            return order
        keys = keys[order]
        rank = np.zeros(len(text), np.uint32)
        rank[order[1:]] = np.cumsum(keys[1:] != keys[:-1])


def merge_orders(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of two blocks' sorted suffixes are equal over ``SPAN`` bytes.

    ``a`` and ``b`` hold the four bytes before each row of a block as one number. Returns the
    interval number of every row of ``a`` and of ``b``.
    """
    rows = np.repeat(np.array([0, 1], np.uint64), [len(a), len(b)])  # twice the interval, plus 1 for rows of b
    read = np.empty(len(rows), np.uint64)
    for width in (SPAN % 4, *[4] * (SPAN // 4)):
        from_b = (rows & np.uint64(1)).astype(bool)
        read[~from_b], read[from_b] = a, b  # each block's symbols in its own order
        rows |= (read & np.uint64((1 << 8 * width) - 1)) << np.uint64(32)
        rows.sort()  # by symbol, then by the interval so far
        interval = rows >> np.uint64(1)
        interval[1:] = np.cumsum(interval[1:] != interval[:-1])
        interval[:1] = 0
        rows = interval << np.uint64(1) | rows & np.uint64(1)
    from_b = (rows & np.uint64(1)).astype(bool)
    interval = (rows >> np.uint64(1)).astype(np.int64)
    return interval[~from_b], interval[from_b]


def first_holders(strings: list[bytes], holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte position of the joined ``strings``, the least holder of the span there.

    ``holders`` is one number per string. Also returns where each string starts. Spans can only
    be equal within strings of one anchor, so a string whose anchor no other has stands alone.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)  # no text holds this byte
    starts = np.cumsum(lengths) - lengths
    found = np.repeat(holders, lengths)
    edges = np.column_stack([starts, starts + lengths - PIECE]).ravel()
    _, which, sharing = np.unique(np.minimum.reduceat(piece_hashes(text), edges)[::2], return_inverse=True, return_counts=True)
    shared = sharing[which] > 1
    if shared.any():
        rows = np.repeat(shared, lengths)
        found[rows] = merged_holders(text[rows], found[rows], int(lengths[shared][: shared.sum() // 2].sum()))
    return found, starts


def merged_holders(text: np.ndarray, owner: np.ndarray, middle: int) -> np.ndarray:
    """The least owner of the span at each position of ``text``, cut into two blocks at ``middle``."""
    blocks = [text[:middle], text[middle:]] if middle else [text, text[:0]]
    orders = [suffix_order(block) for block in blocks]
    before = []
    for block, order in zip(blocks, orders, strict=True):
        before.append(np.roll(_words(block), 4)[order])
    rows = np.concatenate([orders[0], orders[1] + len(blocks[0])])
    interval = np.concatenate(merge_orders(*before))
    least = np.full(int(interval.max()) + 1, LAST, np.int64)
    np.minimum.at(least, interval, owner[rows])
    found = np.empty(len(text), np.int64)
    found[rows] = least[interval]
    return found


def _by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group, kind="stable")
    ranked = group[order]
    cuts = np.flatnonzero(ranked[1:] != ranked[:-1]) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield int(group[rows[0]]), rows


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _cell_and_rest(found: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    return ((found >> np.uint64(32)) % np.uint64(cells)).astype(np.int64), found.astype(np.uint32)


def find_repeats(docs: DataFrame, cells: int, buckets: int) -> DataFrame:
    """Removed ranges of the documents ``(id, bucket, data)``, packed by bucket.

    Columns: ``bucket`` and, as arrays of 64-bit numbers in bytes, ``ids``, ``starts``, ``ends``.
    """

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = [anchors(data)[0] for data in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(found) for found in listed])
            cell, rest = _cell_and_rest(np.concatenate([np.zeros(0, np.uint64), *listed]), cells)
            rows = [(c, ids[k].tobytes(), rest[k].tobytes()) for c, k in _by_group(cell)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
                names=["cell", "ids", "anchors"],
            )

    def keep_shared(rows: pd.DataFrame) -> pd.DataFrame:
        ids, found = _joined(rows["ids"], np.int64), _joined(rows["anchors"], np.uint32)
        order = np.lexsort((ids, found))
        ids, found = ids[order], found[order]
        new = np.concatenate([[True], found[1:] != found[:-1]])[: len(found)]
        edges = np.flatnonzero(new)
        several = np.minimum.reduceat(ids, edges) != np.maximum.reduceat(ids, edges)
        kept = several[np.cumsum(new) - 1] & np.concatenate([[True], (ids[1:] != ids[:-1]) | new[1:]])
        ids, found = ids[kept], found[kept]
        return pd.DataFrame([(b, ids[k].tobytes(), found[k].tobytes()) for b, k in _by_group(ids % buckets)], columns=["bucket", "ids", "anchors"])

    def cut_surroundings(texts: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        columns = ["cell", "ids", "starts", "counts", "data"]
        if texts.empty or shared.empty:
            return pd.DataFrame(columns=columns)
        ids, wanted = _joined(shared["ids"], np.int64), _joined(shared["anchors"], np.uint32)
        order = np.argsort(ids, kind="stable")
        ids, wanted = ids[order], wanted[order]
        out: dict[str, list] = {c: [] for c in columns}
        for own, data in zip(texts["id"].tolist(), texts["data"], strict=True):
            low, high = np.searchsorted(ids, [own, own + 1 if own < LAST else own])
            if low == high:
                continue
            found, starts = anchors(data)
            cell, rest = _cell_and_rest(found, cells)
            ends = np.append(starts[1:], len(data) - SPAN + 1)
            kept = np.isin(rest, wanted[low:high])
            out["cell"].append(cell[kept])
            out["starts"].append(starts[kept].astype(np.int32))  # a text is shorter than 2 GB
            out["counts"].append((ends - starts)[kept].astype(np.int32))
            out["ids"].append(np.full(int(kept.sum()), own, np.int64))
            out["data"] += [data[a : b + SPAN - 1] for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)]
        if not out["cell"]:
            return pd.DataFrame(columns=columns)
        cell, own, starts, counts = (np.concatenate(out[c]) for c in ("cell", "ids", "starts", "counts"))
        data = out["data"]
        return pd.DataFrame(
            [(c, own[k].tobytes(), starts[k].tobytes(), counts[k].tobytes(), b"".join([data[i] for i in k.tolist()])) for c, k in _by_group(cell)],
            columns=columns,
        )

    def mark_repeats(rows: pd.DataFrame) -> pd.DataFrame:
        ids = _joined(rows["ids"], np.int64)
        starts, counts = (_joined(rows[c], np.int32).astype(np.int64) for c in ("starts", "counts"))
        lengths = counts + SPAN - 1
        data = b"".join(rows["data"])
        ends = np.cumsum(lengths)
        numbers: dict[bytes, int] = {}
        which = np.fromiter((numbers.setdefault(data[a:b], len(numbers)) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)), np.int64, len(ids))
        holders = np.full(len(numbers), LAST, np.int64)
        np.minimum.at(holders, which, ids)
        first, offsets = first_holders(list(numbers), holders)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        removed = first[np.repeat(offsets[which], counts) + within] < np.repeat(ids, counts)
        opens = removed & ((within == 0) | ~np.concatenate([[False], removed[:-1]]))
        closes = removed & np.concatenate([(within[1:] == 0) | ~removed[1:], [True]])
        at, own = np.repeat(starts, counts) + within, np.repeat(ids, counts)
        ids, starts, ends = own[opens], at[opens], at[closes] + SPAN
        return pd.DataFrame(
            [(b, ids[k].tobytes(), starts[k].tobytes(), ends[k].tobytes()) for b, k in _by_group(ids % buckets)], columns=["bucket", "ids", "starts", "ends"]
        )

    shared = (
        docs.select("id", "data")
        .mapInArrow(list_anchors, "cell long, ids binary, anchors binary")
        .groupBy("cell")
        .applyInPandas(keep_shared, "bucket long, ids binary, anchors binary")
    )
    surroundings = (
        docs.groupBy("bucket")
        .cogroup(shared.groupBy("bucket"))
        .applyInPandas(cut_surroundings, "cell long, ids binary, starts binary, counts binary, data binary")
    )
    return surroundings.groupBy("cell").applyInPandas(mark_repeats, "bucket long, ids binary, starts binary, ends binary")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", carried: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """One row per document without the bytes of passages that an earlier document holds.

    A byte goes if a string of ``SPAN`` bytes around it also starts in a document with a
    smaller key; all strings are judged on the texts as given, in UTF-8. Columns: the key,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the other
    bytes. A null text is empty, shorter texts stay whole, and a null key comes last. Keys are
    whole numbers of one document each; rows that repeat it whole are treated alike. The columns
    to be ``carried`` come back as fields of a column of that name. With ``whole_characters``,
    ``kept`` also lacks the rest of characters that were cut in two.
    """
    ordered = F.coalesce(F.col(key).cast("long"), F.lit(LAST))
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cells, buckets = -(-size // CELL_BYTES) or 1, (-(-size // BUCKET_BYTES) or 1) | 1
    others = F.struct(*[F.col(f"`{name}`") for name in carried]).alias("carried")
    dealt = docs.select(ordered.alias("id"), F.pmod(ordered, F.lit(buckets)).cast("long").alias("bucket"), data.alias("data"), *[others] * bool(carried))
    schema = f"id long, n_bytes long, n_removed long, n_spans long, kept binary{', carried ' + dealt.schema['carried'].dataType.simpleString() if carried else ''}"

    def cut(texts: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        ids, starts, ends = (_joined(ranges[c], np.int64) for c in ("ids", "starts", "ends"))
        order = np.lexsort((starts, ids))
        ids, starts, ends = ids[order], starts[order], ends[order]
        rows = []
        for own, data in zip(texts["id"].tolist(), texts["data"], strict=True):
            low, high = np.searchsorted(ids, own, "left"), np.searchsorted(ids, own, "right")
            kept, at, spans = [], 0, 0
            for start, end in zip(starts[low:high].tolist(), ends[low:high].tolist(), strict=True):
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, end)
            kept.append(data[at:])
            left = b"".join(kept)
            removed = len(data) - len(left)
            if spans and whole_characters:
                left = left.decode(errors="ignore").encode()
            rows.append((own, len(data), removed, spans, left))
        cleaned = pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])
        return cleaned.assign(carried=texts["carried"].to_numpy()) if carried else cleaned

    ranges = find_repeats(dealt, cells, buckets)
    cleaned = dealt.groupBy("bucket").cogroup(ranges.groupBy("bucket")).applyInPandas(cut, schema)
    return cleaned.select(F.nullif("id", F.lit(LAST)).alias(key), "n_bytes", "n_removed", "n_spans", "kept", *["carried"] * bool(carried))
