"""Manifest, line deduplication and hard negatives against plain statements of their results.

All rows are made up here; blocks, buckets and shards are made small so that several take part.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telegate import session
from telegate.llm import hard_negatives, line_dedup, merkle_manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, shard string, position string, tree string"


@pytest.fixture(scope="module", autouse=True)
def prepared(spark):
    session.prepare(spark)


def documents(spark, texts: dict[int | None, str | None]):
    """The texts as documents, a third of them from one source, with names that operators use inside."""
    rows = [(i, t, None if n % 5 == 0 else "en", [None, "a", "é", "", "hot"][min(n % 7, 4)], n, "k", "s", "p", "t") for n, (i, t) in enumerate(texts.items())]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree over ``nodes``, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("levels", [2, 3, 8])
def test_manifest_equals_plain_trees(spark, levels):
    texts = {i * 3 - 50: f"text {i}\nof é {i % 4}" for i in range(83)} | {900: None, 901: "", 902: "x" * 100_000, None: "no id"}
    docs = documents(spark, texts)
    shown = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    manifest = merkle_manifest.build_manifest(docs, merkle_manifest.digest("doc_id", "text"), merkle_manifest.digest("doc_id", shown), levels=levels)
    item = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for r in docs.collect():
        damaged = r.doc_id is not None and r.doc_id % 2 == 0 and "\n" in (r.text or "")
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, digest(item(r.doc_id), item(r.text)), damaged))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([row[2] for row in sorted(groups[s])]) for s in groups}
    whole = grow([trees[s][-1][0] for s in order])
    expected = {}
    for s in order:
        for place, (known, own, leaf, damaged) in enumerate(sorted(groups[s])):
            siblings = []
            for tree, at in ((trees[s], place), (whole, order.index(s))):
                for level in tree[:-1]:
                    run = range(at - at % 3, min(at - at % 3 + 3, len(level)))
                    siblings += [level[k] for k in run if k != at]
                    at //= 3
            expected[own if known else None] = (leaf, trees[s][-1][0], whole[-1][0], digest(*siblings), not damaged)
    got = merkle_manifest.check_rows(manifest).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == expected
    assert len(got) == len(texts)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_addresses_fill_the_store_and_keep_subtrees_together():
    for levels in range(1, 8):
        laid = merkle_manifest.addresses(levels)
        assert [len(level) for level in laid] == [3**d for d in range(levels)]
        assert sorted(np.concatenate(laid).tolist()) == list(range(merkle_manifest.tree_size(levels)))
    top = merkle_manifest.addresses(4)
    assert [top[0][0], *top[1]] == [0, 1, 2, 3]  # the upper half of the levels comes first
    assert [top[2][0], *top[3][:3]] == [4, 5, 6, 7]  # then the subtrees below it, one by one


def test_manifest_of_one_row_and_of_none(spark):
    one = documents(spark, {7: "alone"})
    row = merkle_manifest.check_rows(merkle_manifest.build_manifest(one, merkle_manifest.digest("doc_id"))).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:7")
    assert row.proof_sha256 == digest("")
    assert merkle_manifest.check_rows(merkle_manifest.build_manifest(one.limit(0), merkle_manifest.digest("doc_id"))).count() == 0


def test_manifest_counts_repeated_rows(spark):
    docs = documents(spark, {1: "a", 2: "b"})
    twice = merkle_manifest.build_manifest(docs.unionByName(docs), merkle_manifest.digest("doc_id", "text"))
    assert Counter((r.doc_id, r.verified) for r in merkle_manifest.check_rows(twice).collect()) == {(1, True): 2, (2, True): 2}


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(line_dedup, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(line_dedup, "SHARD_BYTES", 8000)


def plain_line(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def test_line_dedup_equals_plain_statement(spark, small_parts):
    picked = random.Random(5)
    lines = [f"  Line number {i} of the set\t" for i in range(60)] + ["short", "ÉÉÉÉÉÉÉÉÉ", "ÉÉÉÉÉÉÉÉÉÉ", "éééééééééé", "", " \t ", "LINE NUMBER 3 OF THE SET", "\x1f ten char x"]
    texts: dict[int | None, str | None] = {i: "\n".join(["a line that all documents have", *picked.choices(lines, k=picked.randrange(12))]) for i in range(200)}
    texts |= {500: None, 501: "", 502: "\n\n", 503: "a line that all documents have\n" * 3000, None: "Line number 1 of the set\nmy own line is here"}
    docs = documents(spark, texts)
    held = defaultdict(set)
    rank = lambda i: math.inf if i is None else i
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held[plain_line(line)].add(rank(i))
    expected = {}
    for i, text in texts.items():
        split = (text or "").split("\n")
        kept = [x for x in split if len(plain_line(x)) < 10 or min(held[plain_line(x)]) == rank(i)]
        expected[i] = (len(split), len(split) - len(kept), "\n".join(kept))
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in got} == expected
    assert len(got) == len(texts)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(3).integers(0, 1 << 63, (50_000, 2)).astype("<u8")
    keys[1::2, 0] = keys[::2, 0]  # pairs of keys with one word in common
    numbers = line_dedup.PerfectHash.build(keys)
    assert sorted(numbers.find(keys).tolist()) == list(range(len(keys)))
    assert sum(map(len, numbers.levels)) * 8 < 6 * len(keys)


def plain_negatives(rows: list[tuple], is_anchor) -> set[tuple]:
    found = set()
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2], strict=True))
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        near = sorted((-score(anchor, r), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for p, positive, _ in [n for n in near if n[2] == anchor[1]][:5]:
            fits = [n for n in near if n[2] != anchor[1] and -80 * p <= -100 * n[0] <= -100 * p][:5]
            found |= {(anchor[0], positive, k + 1, n[1], -p, -n[0]) for k, n in enumerate(fits)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_hard_negatives_equal_plain_statement(spark, monkeypatch, scale):
    """Vectors in clusters, of very different lengths, with copies, zeros and unusable ones."""
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    made = np.random.default_rng(11)
    centres = made.normal(size=(6, 8))
    vectors = (centres[made.integers(0, 6, 600)] + made.normal(size=(600, 8)) * 0.2) * made.uniform(0.01, 3, (600, 1)) * scale
    vectors[100:160] = vectors[100]
    vectors[200:204] = 0
    rows: list[tuple] = [(i, int(made.integers(0, 3)), v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, rows[0][2], "x"), (1010, 1, None, "x"), (1020, 1, [None] + [1.0] * 7, "x"), (1030, 1, [math.nan] * 8, "x"), (1040, 1, [math.inf] * 8, "x"), (1050, 1, [], "x"), (None, 1, rows[0][2], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, id string").repartition(3)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows]
    assert len(got) > 500
    assert {tuple(r) for r in got} == plain_negatives(whole, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_windows_leave_most_rows_of_other_clusters_unscored():
    made = np.random.default_rng(2)
    centres = np.eye(8)
    cluster = made.integers(0, 8, 4000)
    vectors = np.floor(256 * (centres[cluster] + made.normal(size=(4000, 8)) * 0.02))
    shard = hard_negatives.Shard(centres, np.arange(4000), cluster, vectors)
    anchors = vectors[:20]
    scores = shard.score(anchors, np.full(20, 60_000.0), np.full(20, np.inf))
    assert (scores > hard_negatives.LOWEST).mean() < 0.25
    exact = anchors @ shard.vectors.T
    assert (scores[exact >= 60_000] == exact[exact >= 60_000]).all()
