"""A Merkle tree over a table, which proves that single rows are as they were.

Every group of rows has a tree of its own, and the roots of the groups are the leaves of one
more tree. A node is the digest of up to three nodes below it. Trees are stored as aligned
subtrees, the blocks. In a block the upper half of the levels comes first, then the subtrees
below it from left to right, each laid out in the same way (the van Emde Boas layout), so nodes
that are visited together lie together whatever the size of a cache line or a page. The roots
of blocks are the leaves of larger blocks above them, until one block is left.

A block is built, and searched for siblings, in one task; no task sees a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telegate.session import checkpoint_root

RUN = 3
LEVELS = 8  # of a full block, leaves included
SIZE = 32
NO_KEY = -(1 << 63)
BLOCK_SCHEMA = "tree string, block long, total long, levels int, nodes binary"


def tree_size(levels: int) -> int:
    """How many nodes a complete tree of so many levels has."""
    return (RUN**levels - 1) // (RUN - 1)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of each level lie in a stored tree, the root's level first."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper = levels // 2
    starts = tree_size(upper) + tree_size(levels - upper) * np.arange(RUN**upper)
    return addresses(upper) + tuple((starts[:, None] + level).ravel() for level in addresses(levels - upper))


def parent(run: list[bytes]) -> bytes:
    """The node above a run of nodes."""
    return sha256(b"".join(run).hex().encode()).digest()


def runs(nodes: list[bytes]) -> list[list[bytes]]:
    return [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]


def fill(stored: bytearray, at: int, levels: int, leaves: list[bytes]) -> bytes:
    """Lay out a tree over ``leaves`` from node ``at`` on; returns its root."""
    if levels == 1:
        stored[at * SIZE : (at + 1) * SIZE] = leaves[0]
        return leaves[0]
    upper = levels // 2
    lower = levels - upper
    width, step, first = RUN ** (lower - 1), tree_size(lower), at + tree_size(upper)
    roots = [fill(stored, first + k * step, lower, leaves[k * width : (k + 1) * width]) for k in range(-(-len(leaves) // width))]
    return fill(stored, at, upper, [parent(run) for run in runs(roots)])


def levels_for(total: int, most: int) -> int:
    """Levels of the blocks of a tree with ``total`` leaves: ``most`` unless one lower block holds all."""
    levels = 1
    while levels < most and RUN ** (levels - 1) < total:
        levels += 1
    return levels


# A path is the way up from a node: (place in its run, siblings, path of the parent), None at a root.


def paths(stored: bytes, levels: int, leaves: int, above: tuple | None) -> list[tuple | None]:
    """The path of every leaf of a block, given the path of the block's root."""
    found = [above]
    for depth in range(1, levels):
        count = -(-leaves // RUN ** (levels - 1 - depth))
        nodes = [stored[a * SIZE : (a + 1) * SIZE] for a in addresses(levels)[depth][:count].tolist()]
        found = [
            (place, run[:place] + run[place + 1 :], found[number])
            for number, run in enumerate(runs(nodes))
            for place in range(len(run))
        ]
    return found


def pack(path: tuple | None) -> bytes:
    """A path as bytes: for each step its place, the number of siblings and the siblings."""
    out = bytearray()
    while path:
        place, siblings, path = path
        out += bytes((place, len(siblings))) + b"".join(siblings)
    return bytes(out)


def unpack(data: bytes) -> tuple | None:
    steps, at = [], 0
    while at < len(data):
        place, count = data[at], data[at + 1]
        steps.append((place, [data[at + 2 + k * SIZE : at + 2 + (k + 1) * SIZE] for k in range(count)]))
        at += 2 + count * SIZE
    path = None
    for place, siblings in reversed(steps):
        path = (place, siblings, path)
    return path


def fold(node: bytes, path: tuple | None) -> bytes:
    """The root that ``node`` leads to along ``path``."""
    while path:
        place, siblings, path = path
        node = parent(siblings[:place] + [node] + siblings[place:])
    return node


def digest(*columns: str | Column) -> Column:
    """The digest of a row: SHA-256 over its values in UTF-8, each behind its length; null is ``-``."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    items = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*items), 256))


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, by ``order``, and the tree's ``total``.

    Rows are dealt by ranges of the whole order, so a large tree is spread over many tasks.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    tree = Window.partitionBy("tree")
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("total"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return dealt.withColumn("within", within).join(sizes, ["tree", "part"]).withColumn("position", F.col("before") + F.col("within") - 1).drop("part", "before", "within")


def store_trees(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The blocks over ``leaves`` (tree, position, total, leaf), then those over their roots, and so on."""
    full = RUN ** (levels - 1)

    def build(leaves: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("position")
        tree, block, total = (leaves[c].iloc[0] for c in ("tree", "block", "total"))
        height = levels_for(int(total), levels)
        stored = bytearray(tree_size(height) * SIZE)
        fill(stored, 0, height, leaves["leaf"].tolist())
        return pd.DataFrame({"tree": [tree], "block": [block], "total": [total], "levels": [height], "nodes": [bytes(stored)]})

    tiers = []
    while True:
        tier = leaves.select("tree", "position", "total", "leaf", F.expr(f"position div {full}").alias("block"))
        tiers.append(tier.groupBy("tree", "block").applyInPandas(build, BLOCK_SCHEMA).checkpoint())
        parts = tiers[-1].where(F.col("total") > full)
        if parts.isEmpty():
            return tiers
        leaves = parts.select("tree", F.col("block").alias("position"), F.expr(f"(total + {full - 1}) div {full}").alias("total"), F.substring("nodes", 1, SIZE).alias("leaf"))


def is_top(levels: int) -> Column:
    """True for a block that holds the root of its tree."""
    return F.col("total") <= RUN ** (levels - 1)


def roots_of(tiers: list[DataFrame], levels: int) -> DataFrame:
    """``tree`` and ``root`` of every stored tree."""
    found = [tier.where(is_top(levels)).select("tree", F.substring("nodes", 1, SIZE).alias("root")) for tier in tiers]
    return reduce(DataFrame.unionByName, found)


def block_paths(block: Any) -> list[tuple | None]:
    """The path of every leaf of a row of a table of blocks with ``above``."""
    full = RUN ** (block.levels - 1)
    return paths(block.nodes, block.levels, min(full, block.total - block.block * full), unpack(block.above))


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """``above``, the path up, of every leaf of the blocks; ``block`` is its position in the tree."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                found = block_paths(b)
                yield pd.DataFrame({"tree": b.tree, "block": np.arange(len(found)) + b.block * RUN ** (b.levels - 1), "above": [pack(path) for path in found]})

    return blocks.mapInPandas(expand, "tree string, block long, above binary")


def with_paths(tiers: list[DataFrame], levels: int, tops: DataFrame) -> DataFrame:
    """The lowest blocks with ``above``, the path from their root up; ``tops`` has that of each tree's root."""
    found = tiers[-1].join(tops, "tree")
    for tier in reversed(tiers[:-1]):
        inner = tier.where(~is_top(levels)).join(leaf_paths(found), ["tree", "block"])
        found = tier.where(is_top(levels)).join(tops, "tree").unionByName(inner)
    return found


@dataclass(frozen=True)
class Manifest:
    """The stored trees of a table: ``groups`` one per group, ``whole`` the one over their roots.

    Each is a list of tables of blocks, the lowest first. ``leaves`` has the key and digest of
    every row, its place and ``shown``, the digest that is checked against the tree; ``subroots``
    has the root of every group and its place. ``root`` is that of the table, null if it is empty.
    """

    leaves: DataFrame
    subroots: DataFrame
    groups: list[DataFrame]
    whole: list[DataFrame]
    root: bytes | None
    levels: int


def build_manifest(rows: DataFrame, leaf: Column, shown: Column | None = None, key: str = "doc_id", group: str = "source", levels: int = LEVELS) -> Manifest:
    """Build the trees over ``rows``, whose digests are ``leaf``, by group in the order of ``key``.

    ``shown`` is the digest of each row in the state that is to be checked; by default the same.
    Groups are ordered by their UTF-8 bytes, null first, and null is a group like others. Rows
rows with equal keys are ordered by digest.
    A block has ``levels`` levels at most.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    number = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    dealt = rows.select(number.alias("key"), tree.alias("tree"), leaf.alias("leaf"), (leaf if shown is None else shown).alias("shown"))
    leaves = number_leaves(dealt, ["key", "leaf"])
    groups = store_trees(leaves, levels)
    subroots = roots_of(groups, levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"))
    numbered = number_leaves(subroots, ["key"]).checkpoint()
    whole = store_trees(numbered, levels)
    root = roots_of(whole, levels).first()
    return Manifest(leaves, numbered, groups, whole, root and bytes(root["root"]), levels)


def check_rows(manifest: Manifest, key: str = "doc_id") -> DataFrame:
    """What the manifest proves about every row.

    Columns, digests as lowercase hexadecimal text: the key, ``leaf``, ``subroot`` (of the
    group), ``root``, ``proof_sha256`` (over the siblings on the way up), ``folded_root`` (where
    the row as shown leads along these siblings) and ``verified``, whether that is the root.
    """
    levels = manifest.levels
    at_root = roots_of(manifest.whole, levels).select("tree", F.lit(b"").alias("above"))
    lowest = leaf_paths(with_paths(manifest.whole, levels, at_root))
    tops = (
        manifest.subroots.select(F.col("key").alias("tree"), F.col("leaf").alias("subroot"), F.col("position").alias("place"))
        .join(lowest.select(F.col("block").alias("place"), "above"), "place")
        .drop("place")
        .checkpoint()
    )
    blocks = with_paths(manifest.groups, levels, tops.select("tree", "above")).join(tops.select("tree", "subroot"), "tree")
    leaves = manifest.leaves.withColumn("block", F.expr(f"position div {RUN ** (levels - 1)}"))

    def prove(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        b = next(stored.itertuples())
        found = block_paths(b)
        proofs, folded = [], []
        for place, shown in zip((rows["position"] - b.block * RUN ** (levels - 1)).tolist(), rows["shown"], strict=True):
            path, siblings = found[place], []
            folded.append(fold(shown, path))
            while path:
                siblings += path[1]
                path = path[2]
            proofs.append(sha256(b"".join(siblings).hex().encode()).digest())
        return pd.DataFrame({"key": rows["key"], "leaf": rows["leaf"], "subroot": b.subroot, "proof": proofs, "folded": folded})

    proven = (
        leaves.groupBy("tree", "block")
        .cogroup(blocks.groupBy("tree", "block"))
        .applyInPandas(prove, "key long, leaf binary, subroot binary, proof binary, folded binary")
    )
    root = F.lit(manifest.root).cast("binary")
    text = lambda column: F.lower(F.hex(column))
    return proven.select(
        F.nullif("key", F.lit(NO_KEY)).alias(key),
        text("leaf").alias("leaf"),
        text("subroot").alias("subroot"),
        text(root).alias("root"),
        text("proof").alias("proof_sha256"),
        text("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
