"""Each operator against a brute-force statement of its result, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telegate import session
from telegate.llm import (
    license_scan,
    mixture,
    order_minhash,
    packing,
    pivot_index,
    quality_classifier,
    quote_threads,
    repeated_spans,
    rule_cascade,
    toxicity,
)
from telegate.llm.components import connected_components

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "tu") for b in ("ran", "sel", "dor") for c in ("", "ta", "ne", "po")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, start string, bucket string, lines string"


def prose(seed: int, words: int = 120) -> str:
    picked = random.Random(seed)
    return " ".join(picked.choice(WORDS) + ("\n" if picked.random() < 0.05 else "") for _ in range(words))


@pytest.fixture(scope="module", autouse=True)
def prepared(spark):
    session.prepare(spark)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, a shared passage, odd and empty ones."""
    rows: dict[int, str | None] = {i: prose(i) for i in range(30)}
    base = prose(100, 300).split(" ")
    for i in range(30, 36):
        changed = list(base)
        changed[20 * (i - 29)] = "changed"
        rows[i] = " ".join(changed)
    passage = prose(200, 60)
    rows |= {40: prose(41) + passage + prose(42), 43: passage + prose(44), 45: rows[0], 46: rows[0], 47: "é" * 60, 48: "x" + "é" * 40}
    return rows | {50: None, 51: "", 52: "  \n ", 53: "one", 54: "one", 55: "a b c d", 56: "z" * 5000, 57: "z" * 300, 58: prose(7, 9000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use inside."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "a", "b", "c", "d") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_spans_equal_brute_force(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CELL_BYTES", 20000)
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 20000)
    got = {r["doc_id"]: r for r in repeated_spans.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        spans = [data[k : k + 50] for k in range(len(data) - 49)]
        removed = bytearray(len(data))
        for k, span in enumerate(spans):
            if span in seen:
                removed[k : k + 50] = b"\1" * 50
        seen.update(spans)
        kept = bytes(c for c, gone in zip(data, removed, strict=True) if not gone)
        runs = (b"\0" + bytes(removed)).count(b"\0\1")
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(data), sum(removed), runs, kept), i
    assert repeated_spans.remove_repeats(nothing).count() == 0


def test_near_duplicate_classes_equal_brute_force(docs, texts, nothing):
    runs = {i: order_minhash.runs(order_minhash.word_hashes(t)) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in texts:
            same = (texts[i] or "") == (texts[j] or "")
            if j < i and (same or order_minhash.similarity(runs[i], runs[j]) >= 0.8):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.duplicate_classes(docs).collect()}
    assert got == {i: top(i) for i in texts}
    assert {got[i] for i in range(30, 36)} == {30}
    assert order_minhash.drop_near_duplicates(docs).columns == docs.columns
    assert order_minhash.duplicate_classes(nothing).count() == 0


def test_different_short_texts_are_no_copies(spark):
    rows = [(i, f"item{i}") for i in range(20000)] + [(i, f"Order number {i} has been sent") for i in range(20000, 40000)]
    classes = order_minhash.duplicate_classes(spark.createDataFrame([*rows, (40000, "ITEM7 ")], "doc_id long, text string"))
    assert [tuple(r) for r in classes.where("doc_id <> class_id").collect()] == [(40000, 7)]


def test_aligned_runs_are_the_longest_common_subsequence():
    picked = np.random.default_rng(3)
    for _ in range(60):
        a, b = (picked.integers(0, 6, picked.integers(1, 25)).astype(np.uint64) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert order_minhash.aligned_runs(a, b, 60) == table[-1, -1]


def test_block_links_connect_a_large_group():
    base = order_minhash.word_hashes(prose(5, 400))
    group = []
    for i in range(40):
        changed = base.copy()
        changed[i * 9 : i * 9 + 3] = 7
        group.append(order_minhash.runs(changed))
    assert len(order_minhash.block_links(group)) == 39


def test_no_near_copy_is_lost_among_many_texts_of_one_wording(spark, monkeypatch):
    # Made-up texts: pairs of near copies that are unlike the other pairs, though all have the same sketches.
    monkeypatch.setattr(order_minhash, "BLOCK_ROWS", 2)
    monkeypatch.setattr(order_minhash, "PILOTS", 1)
    rng, base, rows = random.Random(3), [f"w{i}" for i in range(400)], []

    def sketched(words):
        return order_minhash.sketches(order_minhash.runs(order_minhash.word_hashes(" ".join(words))))

    common = sketched(base)
    free = [i for i in range(400) if sketched([*base[:i], "x", *base[i + 1 :]]) == common]
    while len(rows) < 20:
        words = list(base)
        for i in rng.sample(free, 7):
            words[i] = f"x{rng.random()}"
        if sketched(words) == sketched([*words, "end"]) == common:
            rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join([*words, "end"]))]
    classes = order_minhash.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in classes} == {i: i - i % 2 for i, _ in rows}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (2, 1)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_packing_keeps_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r["doc_id"]].append((r["start"], r["input_ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["input_ids"], "<u4").tobytes())
    for i, text in texts.items():
        assert [t for _, ids in sorted(pieces[i]) for t in ids] == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048
    assert packing.pack_documents(nothing).count() == 0


def test_packed_sequences_hold_sources_in_mixed_proportions(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(packing, "STRETCH_BYTES", 80000)
    rows = [(i, prose(i, 150), "small" if i % 10 == 0 else "large") for i in range(1500)] + [(1500, prose(1500, 30000), "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").join(docs.select("doc_id", "source"), "doc_id").orderBy("sequence_id", "offset").collect()
    taken = Counter()
    for r in packed:
        taken[r["doc_id"]] += r["length"]
    assert taken == {r["doc_id"]: r["doc_tokens"] for r in packed} and len(taken) == len(rows)
    # The small source has a tenth of the text, but a quarter of the mixture until it runs out.
    opening = [r for r in packed if r["doc_id"] != 1500][:450]
    assert 0.2 < sum(r["source"] == "small" for r in opening) / len(opening) < 0.3


@pytest.mark.parametrize("text", ["a<|endoftext|>b <|endoftext|>", "'s 'S don't  x   y  ", "½ 12345 ٣٤ é́", " \r\n \x0b end \n ", "😀 \x85 a   "])
def test_token_ids_are_those_of_the_tokenizer_file(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoding = packing.load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert list(encoding.encode_to_numpy(text, allowed_special="all")) == expected


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 200)
    free: list[int] = []
    expected = np.zeros(200, int)
    for item in np.argsort(-lengths, kind="stable"):
        bin_ = next((b for b, room in enumerate(free) if room >= lengths[item]), len(free))
        free += [100] * (bin_ == len(free))
        free[bin_] -= lengths[item]
        expected[item] = bin_
    assert (packing.first_fit_decreasing(lengths, 100)[0] == expected).all()


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 3.0, "c": 1.0, "d": 0.4}, {f"s{i}": 1.0 for i in range(20)}, {f"s{i}": 1.0 + i % 7 for i in range(150)}])
def test_mixture_keeps_every_source_within_a_block_of_its_share(weights):
    blocks = {lane: 3 + int(100 * w) for lane, w in weights.items()} | {"none": 0}
    given = mixture.schedule(blocks, weights | {"none": 1.0})
    assert {lane: len(taken) for lane, taken in given.items()} == {lane: n for lane, n in blocks.items() if n}
    order = sorted((slot, phase, lane) for lane, taken in given.items() for phase, slot in taken)
    assert [slot for slot, _, _ in order] == list(range(len(order)))
    done, phase, left = Counter(), 0, dict(blocks)
    for slot, new_phase, lane in order:
        if new_phase != phase:
            done, phase = Counter(), new_phase
        if not done:
            sharing = {name: weights[name] for name, n in left.items() if n and name in weights}
        done[lane] += 1
        left[lane] -= 1
        t, total = done.total(), sum(sharing.values())
        assert all(abs(done[name] - t * w / total) < 1 + 1e-6 for name, w in sharing.items())


def test_mixture_places_every_row_once(docs, nothing, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_BYTES", 2000)
    docs = docs.withColumns({name: F.lit("taken") for name in ("lane", "phase", "slots", "blocks", "first_slot", "mix_phase")})
    mixed = mixture.mix(docs, F.octet_length("text")).collect()
    assert Counter(r["doc_id"] for r in mixed) == Counter(r["doc_id"] for r in docs.collect())
    lanes = defaultdict(set)
    for r in mixed:
        lanes[r["mix_slot"]].add(r["source"])
    assert all(len(sources) == 1 for sources in lanes.values())
    assert mixture.mix(docs, F.octet_length("text"), weights={"s0": 1.0, "s1": 2.0}).count() == len(mixed)
    assert mixture.mix(nothing, F.octet_length("text")).count() == 0


def test_neighbours_have_high_recall_and_exact_scores(spark):
    picked = np.random.default_rng(2)
    vectors = picked.normal(size=(3000, 16))
    vectors[1000:1800] = vectors[0]  # a frequent vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15), (5060, [None] + [1.0] * 15), (5080, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in pivot_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, neighbours in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += sum(s >= np.sort(scores)[-20] - 1e-9 for _, s in neighbours)
        assert len(neighbours) == 20 and q not in dict(neighbours)
        assert np.allclose([scores[i] for i, _ in neighbours], [s for _, s in neighbours])
        assert neighbours == sorted(neighbours, key=lambda n: (-n[1], n[0]))
    assert hits / (20 * len(found)) >= 0.9
    assert [i for i, _ in found[0]] == list(range(1000, 1020)) or found[0][0][1] > vectors[0] @ vectors[0]
    assert pivot_index.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_rule_cascade_measures_and_verdicts(docs, texts, nothing):
    rules = rule_cascade.plan_cascade(docs)
    assert {r.name for r in rules} == {r.name for r in rule_cascade.DEFAULT_RULES}
    for r in rule_cascade.apply_cascade(docs, rules, measures=rule_cascade.MEASURES).collect():
        text = texts[r["doc_id"]] or ""
        words = [w for w in text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert r["kept"] == (not any(rule.rejects(rule_cascade.TextMeasures(text)) for rule in rule_cascade.DEFAULT_RULES))
    assert rule_cascade.apply_cascade(nothing, rule_cascade.plan_cascade(nothing)).count() == 0


def test_repeated_words_are_counted_in_overlapping_windows():
    assert rule_cascade.TextMeasures(" ".join("abcdefgh" * 2)).n_repeat_words == 16
    assert rule_cascade.TextMeasures("a " * 9).n_repeat_words == 9
    assert rule_cascade.TextMeasures("a " * 8).n_repeat_words == 0


def labelled(spark, bad: dict[int, str]):
    rows = [(i, bad.get(i, prose(i, 60))) for i in range(900)]
    labels = [(i, int(i not in bad), int(i in bad)) for i in range(900)] + [(5000, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_classifier_tells_held_out_texts_apart(spark, nothing):
    docs, labels = labelled(spark, {i: prose(i, 60).replace(" ", " | $$$ ") for i in range(0, 900, 5)})
    scored = quality_classifier.score_documents(docs, quality_classifier.train(docs, labels)).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.97 * scored.count()
    assert quality_classifier.score_documents(nothing, quality_classifier.train(nothing, labels)).count() == 0


def test_toxicity_finds_what_can_be_learnt_from_the_labels(spark, sf01):
    """About half of the held-out toxic documents hold insults; the others only carry the label."""
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.verdicts(docs, toxicity.train(docs, labels)).where("held_out AND predicted = 1").join(labels, "doc_id")
    counts = dict(scored.where("toxic IS NOT NULL").groupBy("toxic").count().collect())
    assert counts[1] >= 60
    assert counts.get(0, 0) <= 10


def test_toxicity_reads_the_end_of_long_texts_and_any_column_order(spark):
    insult = lambda i: " ".join(w + (" grobblewitz " if k % 12 == 5 else "") for k, w in enumerate(prose(i, 60).split(" ")))
    docs, labels = labelled(spark, {i: insult(i) for i in range(0, 900, 5)})
    model = toxicity.train(docs, labels)
    long = "".join(prose(3, 9000).split())
    rows = [("old", 1, " ".join([long, insult(5)]), "x"), ("old", 2, long + " " + prose(6), insult(7)), ("old", 3, None, insult(7))]
    scored = toxicity.score_documents(spark.createDataFrame(rows, "toxicity string, doc_id long, text string, more string"), model)
    scores = {r.doc_id: r.toxicity for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "more", "toxicity"]
    assert scores[1] > scores[2] and scores[3] < 0.5


def test_toxicity_tells_held_out_texts_apart(spark, nothing):
    insult = lambda i: " ".join(w + (" grobblewitz " if k % 12 == 5 else "") for k, w in enumerate(prose(i, 60).split(" ")))
    docs, labels = labelled(spark, {i: insult(i) for i in range(0, 900, 5)})
    scored = toxicity.verdicts(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = toxic").count() >= 0.97 * scored.count()
    assert toxicity.verdicts(nothing, toxicity.train(nothing, labels)).count() == 0


def test_conversations_are_rebuilt_from_quotes(spark, nothing):
    # Made-up mail: 2 and 3 reply to 1, 4 to 2 with nested quotes, 5 quotes one line of 3, 6 nobody.
    mail = [
        (1, "Shall we meet?\nTuesday suits me."),
        (2, "> Shall we meet?\n> Tuesday suits me.\nYes, at noon."),
        (3, ">Shall we meet?\n>  tuesday suits me\nNo, sorry.\nAsk Kim."),
        (4, ">> Shall we meet?\n>> Tuesday suits me.\n> Yes, at noon.\nSee you there."),
        (5, "> Ask Kim.\nI will."),
        (6, "> never written\nWhat?"),
        (7, None),
        (7, None),
    ]
    got = quote_threads.build_conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert [(r["conversation_id"], r["depth"], r["message_id"], r["parent_id"]) for r in got] == [
        (1, 0, 1, None), (1, 1, 2, 1), (1, 1, 3, 1), (1, 2, 4, 2), (1, 2, 5, 3), (6, 0, 6, None), (7, 0, 7, None),
    ]
    assert got[3]["text"] == "See you there."
    assert quote_threads.build_conversations(nothing, key="doc_id").count() == 0


@pytest.mark.parametrize("stretch", [1, 16384])
def test_replies_go_to_the_nearest_earlier_writer(spark, monkeypatch, stretch):
    """Made-up mail: conversations that open alike stay apart, and deep quotes are looked up."""
    monkeypatch.setattr(quote_threads, "STRETCH_MESSAGES", stretch)
    mail = [(10 * i + k, "Hi" if k == 0 else f"> Hi\nanswer {i}") for i in range(1, 40) for k in (0, 1)]
    mail += [(900, ">>> answer 7\n>> lost\n> lost too\nfound it"), (901, "> hi\n> answer 901\nHi"), (902, ">" * 300 + " found it")]
    parents = dict(map(tuple, quote_threads.find_parents(quote_threads.parse_messages(spark.createDataFrame(mail, "message_id long, text string"))).collect()))
    assert parents == {10 * i + 1: 10 * i for i in range(1, 40)} | {900: 71, 901: 390, 902: 900}


def test_licence_notices_are_recognised(spark, nothing):
    rows = [
        (1, prose(1) + "\nReleased under the MIT License.\n" + prose(2)),
        (2, license_scan.WORDINGS["Apache-2.0 (header)"].replace(" you may", "\nyou may")),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "This work is licensed under the GNU General Public License, version 1."),
        (5, prose(3)),
        (6, None),
        (7, "This work is licensed under the GNU General Public License, version 2."),
    ]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["license"] for i, r in got.items()} == {1: "MIT", 2: "Apache-2.0 (header)", 3: "CC-BY-NC-4.0", 4: "GPL-2.0", 7: "GPL-2.0"}
    assert {i for i, r in got.items() if r["confirmed"]} == {1, 2, 3, 7}
    assert (got[4]["missing_words"], got[4]["extra_words"]) == (["2"], [])
    assert license_scan.scan_licenses(nothing).count() == 0


def test_every_notice_of_a_block_is_found():
    """Made-up notices next to each other; each known wording is found under its own name."""
    scanner = license_scan.Scanner(license_scan.WORDINGS)
    for name, wording in license_scan.WORDINGS.items():
        text = "Notes\n" + textwrap.fill(wording, 78)
        assert [(r[2], r[6]) for r in scanner.scan(text)] == [(name, True)], name
    lines = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Some other licence holds here.", "Licensed under CC BY-SA 4.0."]
    text = "\n".join(["Parts:", *lines, "End"])
    found = sorted(scanner.scan(text))
    assert [(r[2], r[6]) for r in found if r[6]] == [("MIT", True), ("Apache-2.0", True), ("CC-BY-SA-4.0", True)]
    assert [text[r[0] : r[0] + r[1]].strip(" .\n") for r in found] == [line.strip(".") for line in lines]


def test_kept_digest_of_an_untouched_text(docs, texts):
    got = repeated_spans.remove_repeats(docs.where("doc_id = 3")).select(F.sha2("kept", 256)).first()[0]
    assert got == hashlib.sha256(texts[3].encode()).hexdigest()


def plain_stage(stage, spark, rows: list[tuple], folder: str = "") -> list:
    schema = "doc_id long, text string, lang string, source string, n_chars int, toxicity double, lane string"
    docs = spark.createDataFrame([(*r, "en", "s", None, 0.5, "x") for r in rows], schema)
    found = stage(spark, docs, folder)
    assert found.columns[:7] == docs.columns
    return found.collect()


def test_passage_stage_keeps_rows_and_real_characters(spark):
    """Repeated rows, missing ids and texts, and a real replacement character next to a cut."""
    passage = "é" * 40
    rows = [(1, "one " + passage), (1, "one " + passage), (2, "\ufffd" + "x" + passage + " two"), (None, "no id"), (3, None), (4, "")]
    got = plain_stage(corpus_pipeline.cut_repeated_passages, spark, rows)
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(1, rows[0][1]), (1, rows[0][1]), (2, "\ufffdx two"), (None, "no id"), (3, ""), (4, "")])
    assert all(r.n_chars == len(r.text) and r.lang == "en" for r in got)


def test_mixture_and_duplicate_stages_keep_columns(spark):
    rows = [(i, prose(i)) for i in range(6)] + [(7, prose(0)), (8, None), (None, prose(9)), (10, "")]
    mixed = plain_stage(corpus_pipeline.mix_sources, spark, rows)
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter(rows)
    assert len({r.mix_position for r in mixed}) == len(rows)
    left = plain_stage(corpus_pipeline.drop_near_duplicates, spark, rows)
    assert 7 not in {r.doc_id for r in left} and {0, 1, 2, 3, 4, 5} <= {r.doc_id for r in left}


def test_toxic_stage_drops_toxic_documents_only(spark, tmp_path):
    insult = lambda i: " ".join(w + (" grobblewitz " if k % 12 == 5 else "") for k, w in enumerate(prose(i, 60).split(" ")))
    bad = {i: insult(i) for i in range(0, 900, 5)}
    docs, labels = labelled(spark, bad)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [tuple(r) for r in docs.collect()] + [(2000, None), (2001, "")]
    kept = {r.doc_id for r in plain_stage(corpus_pipeline.drop_toxic, spark, rows, str(tmp_path))}
    clean = {i for i, _ in rows} - set(bad)
    assert len(kept & clean) >= 0.99 * len(clean)
    assert len(kept & set(bad)) <= 0.05 * len(bad)
