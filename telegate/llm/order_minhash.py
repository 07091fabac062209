"""Near-duplicate documents by order MinHash sketches, verified by banded alignment.

A text is the sequence of its runs of five words. Each sketch takes the few runs with the
smallest hashes under its own seed, a repeated run counting anew each time, and keeps them in
text order; texts that share such a tuple agree in wording and in order. Candidates are
verified on the whole texts: the runs that an alignment within a band matches in order must
be at least 0.8 of all runs of either text.

Texts that share a sketch meet in blocks. Inside a block, a matrix product counts the common
runs of all pairs, and only pairs that can reach the similarity and are not yet linked are
aligned, so a group of copies costs about one alignment a member. A sketch shared by more
than one block of texts puts the same pilot texts into each of its blocks; they join what the
blocks find. What is not joined then is compared with all texts that share the sketch, so no
link is missed because of the blocks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telegate.llm.components import connected_components
from telegate.session import checkpoint_root

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
TUPLE = 3
BLOCK_ROWS = 2048
PILOTS = 64
CELL_ROWS = 4096
_SEEDS = np.random.default_rng(11).integers(1 << 62, size=SKETCHES, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash of each word, in lower case.

    Fewer than five words, which are one run and only equal or not, give the two halves of one
    64-bit hash: among very many short texts, 32 bits would make some equal.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    if 0 < len(words) < RUN_WORDS:
        return np.frombuffer(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), np.uint32)
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def runs(words: np.ndarray) -> np.ndarray:
    """A hash of each run of five words; a shorter text is one run, one without words none."""
    n = max(len(words) - RUN_WORDS + 1, min(len(words), 1))
    value = np.zeros(n, np.uint64)
    for k in range(min(RUN_WORDS, len(words))):
        value = _mix(value + words[k : k + n].astype(np.uint64) + np.uint64(1))
    return value


def numbered(found: np.ndarray) -> np.ndarray:
    """``found`` with each repetition of a run made a run of its own."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(found)]
    if new.all():
        return found
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    occurrence = np.empty(len(found), np.uint64)
    occurrence[order] = np.arange(len(new)) - first
    return _mix(found + occurrence)


def sketches(found: np.ndarray) -> list[int]:
    """One hash per sketch; texts without a run have no sketch."""
    if not len(found):
        return []
    found = numbered(found)
    out = []
    for seed in _SEEDS:
        hashed = _mix(found * seed)
        least = np.argpartition(hashed, TUPLE)[:TUPLE] if len(hashed) > TUPLE else np.arange(len(hashed))
        kept = found[np.sort(least)].tobytes()
        out.append(int.from_bytes(hashlib.blake2b(kept, digest_size=8).digest(), "little", signed=True))
    return out


def aligned_runs(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """How many runs two sequences have in common in order, at most ``band`` places apart.

    A longest common subsequence, with one row of the alignment held in the bits of a number.
    """
    n = min(len(a), len(b))
    unlike = a[:n] != b[:n]
    if not unlike.any():
        return n
    start = int(unlike.argmax())
    unlike = a[::-1][: n - start] != b[::-1][: n - start]
    end = int(unlike.argmax()) if unlike.any() else n - start
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[int, int] = {}
    for i, run in enumerate(a.tolist()):
        places[run] = places.get(run, 0) | 1 << i
    full = (1 << len(a)) - 1
    window = (1 << (2 * band + 1)) - 1
    row = full
    for j, run in enumerate(b.tolist()):
        match = places.get(run)
        if match:
            match &= window << (j - band) if j >= band else window >> (band - j)
            common = row & match
            row = (row + common | row - common) & full
    return start + end + len(a) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned runs as a share of all runs of either text, or 0 if it is below ``least``."""
    total = len(a) + len(b)
    needed = int(np.ceil(total * least / (1 + least) - 1e-9))
    if not total or min(len(a), len(b)) < needed:
        return 0.0
    matched = aligned_runs(a, b, total - 2 * needed)
    return matched / (total - matched) if matched >= needed else 0.0


def block_links(found: list[np.ndarray], classes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of texts, given as their runs, that connect all similar texts of a block.

    Texts that are equal in ``classes`` are connected already.
    """
    n = len(found)
    classes = np.arange(n) if classes is None else classes
    if len(np.unique(classes)) < 2:
        return []
    if n == 2:
        return [(0, 1)] if similarity(*found) >= SIMILARITY else []
    sizes = np.array([len(f) for f in found])
    owner = np.repeat(np.arange(n), sizes)
    _, run, copies = np.unique(np.concatenate([numbered(f) for f in found]), return_inverse=True, return_counts=True)
    shared = copies[run] > 1
    columns = np.cumsum(copies > 1) - 1
    width, common = 4096, np.zeros((n, n), np.float32)
    column, owner = columns[run[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int((copies > 1).sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        holds = np.zeros((n, width), np.float32)
        holds[owner[part], column[part] - low] = 1
        common += holds @ holds.T
    near = common >= (SIMILARITY - 1e-6) * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(n, bool)
    for seed in range(n):
        if not waiting[seed]:
            continue
        reached = np.flatnonzero(classes == classes[seed]).tolist()
        waiting[reached] = False
        while reached:
            one = reached.pop()
            for other in np.flatnonzero(near[one] & waiting).tolist():
                if waiting[other] and similarity(found[one], found[other]) >= SIMILARITY:
                    links.append((one, other))
                    joined = np.flatnonzero(classes == classes[other])
                    waiting[joined] = False
                    reached.extend(joined.tolist())
    return links


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, tuples, bodies = [], [], []
        for text in batch.column(1).to_pylist():
            words = word_hashes(text)
            digests.append(hashlib.md5((text or "").encode("utf-8", "surrogatepass")).digest())
            tuples.append(sketches(runs(words)))
            bodies.append(words.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(tuples, pa.list_(pa.int64())), pa.array(bodies, pa.binary())],
            names=["id", "digest", "sketches", "words"],
        )


def _cell_links(rows: pd.DataFrame) -> pd.DataFrame:
    a, b = [], []
    for _, block in rows.groupby(["sketch", "value", "block"], sort=False):
        block = block.sort_values("id").drop_duplicates("id")
        if len(block) > 1:
            ids = block["id"].to_numpy()
            classes = block["class"].to_numpy() if "class" in block else None
            for one, other in block_links([runs(np.frombuffer(w, np.uint32)) for w in block["words"]], classes):
                a.append(ids[one])
                b.append(ids[other])
    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})


def _links_in_cells(members: DataFrame, sketched: DataFrame, cells: int) -> DataFrame:
    met = members.join(sketched.select("id", "words"), "id").withColumn("cell", F.pmod(F.xxhash64("sketch", "value", "block"), F.lit(cells)))
    return met.groupBy("cell").applyInPandas(_cell_links, "a long, b long")


def _joined_across_blocks(classes: DataFrame, tuples: DataFrame, large: DataFrame, sketched: DataFrame) -> DataFrame:
    """``classes`` joined by the links between texts that share a ``large`` sketch but met in no block.

    Such a link has an end outside the sketch's largest class, so only the texts outside it
    are compared with all others, block by block.
    """
    known = classes.withColumnRenamed("component", "class")
    sharing = tuples.join(F.broadcast(large), ["sketch", "value"]).join(known, "id", "left").withColumn("class", F.coalesce("class", "id")).checkpoint()
    by_class = sharing.groupBy("sketch", "value", "class").agg(F.count("*").alias("n"))
    most = by_class.groupBy("sketch", "value").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("texts")).where("texts > main.n")
    half = F.lit(BLOCK_ROWS // 2)
    grids = most.select(
        "sketch", "value", F.col("main.class").alias("main"), "texts", (F.col("texts") - F.col("main.n")).alias("outside"),
        F.ceil((F.col("texts") - F.col("main.n")) / half).alias("lines"), F.ceil(F.col("texts") / half).alias("columns"),
    ).checkpoint()
    rows = grids.agg(F.sum(F.expr("texts * lines + outside * columns"))).first()[0]
    if not rows:
        return classes
    placed = sharing.drop("texts").join(F.broadcast(grids), ["sketch", "value"])
    line, column = (F.pmod(F.xxhash64("id", "sketch"), F.col(n)) for n in ("lines", "columns"))
    every = placed.withColumn("line", F.explode(F.expr("sequence(0, lines - 1)"))).withColumn("column", column)
    outside = placed.where("class <> main").withColumn("line", line).withColumn("column", F.explode(F.expr("sequence(0, columns - 1)")))
    members = every.unionByName(outside).select("id", "class", "sketch", "value", F.expr("line * columns + column").alias("block"))
    links = _links_in_cells(members, sketched, rows // CELL_ROWS + 1)
    return connected_components(links.unionByName(classes.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``class_id``, the smallest key among its copies.

    Texts that are equal byte for byte are copies, empty and null ones included; near copies
    are linked as the module says, and links chain. Texts without a word have no near copies.
    Keys must be whole numbers; rows with a null key are classes without an id.
    """
    checkpoint_root(docs.sparkSession)
    sketched = docs.select(F.col(key).cast("long"), text).mapInArrow(_sketched, "id long, digest binary, sketches array<long>, words binary").checkpoint()
    first = sketched.where("id is not null").groupBy("digest").agg(F.min(F.struct("id", "sketches")).alias("first")).select("digest", "first.*")
    tuples = first.select("id", F.posexplode("sketches").alias("sketch", "value"))
    sizes = tuples.groupBy("sketch", "value").agg(F.count("*").alias("texts")).where("texts > 1").checkpoint()
    blocks = F.ceil(F.col("texts") / BLOCK_ROWS).cast("int")
    own = F.array(F.pmod(F.xxhash64("id", "sketch"), blocks).cast("int"))
    pilot = (blocks > 1) & (F.pmod(F.xxhash64(F.lit("pilot"), "id"), F.ceil(F.col("texts") / PILOTS)) == 0)
    members = tuples.join(sizes, ["sketch", "value"]).select(
        "id", "sketch", "value", F.explode(F.when(pilot, F.sequence(F.lit(0), blocks - 1)).otherwise(own)).alias("block")
    )
    cells = -(-sketched.count() // CELL_ROWS) or 1
    classes = connected_components(_links_in_cells(members, sketched, cells))
    large = sizes.where(F.col("texts") > BLOCK_ROWS)
    if not large.isEmpty():
        classes = _joined_across_blocks(classes, tuples, large, sketched)
    copies = sketched.select("id", "digest").join(first.select("digest", F.col("id").alias("first")), "digest", "left")
    return copies.join(classes.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.coalesce("component", "first")).alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first document of each class; all columns stay."""
    kept = duplicate_classes(docs, key, text).where(F.col(key) == F.col("class_id")).select(key).distinct()
    return docs.join(kept, key, "left_semi")
