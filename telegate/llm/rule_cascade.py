"""Quality rules as a short-circuit cascade, ordered by what each rule rejects per second.

A text passes when no rule rejects it, so the order of the rules never changes a verdict,
only its price. :func:`plan_cascade` times every rule on a bounded sample and orders them by
rejections per second; :func:`apply_cascade` then evaluates them in that order and stops at
the first rejection of each text.
"""

from __future__ import annotations

import operator
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 2000


class TextMeasures:
    """Figures of one text, each computed on first use; null counts as the empty text.

    Words are runs of anything but ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that the text holds at least twice."""
        n = self.n_words - WINDOW_WORDS + 1
        if n < 2:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.uint64, self.n_words)
        if len(numbers) == self.n_words:
            return 0
        # Name windows of 2, 4 and 8 words by the pair of names of their halves: exact, no hashing.
        width = 1
        while width < WINDOW_WORDS:
            pairs = ids[: len(ids) - width] << np.uint64(32) | ids[width:]
            distinct, ids = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                return 0
            ids = ids.astype(np.uint64)
            width *= 2
        starts = np.flatnonzero(np.bincount(ids.astype(np.int64))[ids.astype(np.int64)] > 1)
        edges = np.zeros(self.n_words + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW_WORDS, -1)
        return int(np.count_nonzero(np.cumsum(edges)[:-1]))


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[TextMeasures], bool]


def _shouts(m: TextMeasures) -> bool:
    """Over half of the words are in capitals."""
    return 2 * sum(map(bytes.isupper, m.words)) > m.n_words


def _stutters(m: TextMeasures) -> bool:
    """Over a third of the words repeat the word before them."""
    return 3 * sum(map(operator.eq, m.words[1:], m.words)) > m.n_words


DEFAULT_RULES = (
    Rule("too_few_words", lambda m: m.n_words < MIN_WORDS),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words),
    Rule("symbols_per_word", lambda m: 5 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("upper_case", _shouts),
    Rule("stutter", _stutters),
    Rule("word_length", lambda m: m.n_words > 0 and not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
)


def _timed(rules: Sequence[Rule], text_column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(text_column).to_pylist():
                for k, rule in enumerate(rules):
                    fresh = TextMeasures(text)
                    began = time.perf_counter()
                    rejected[k] += bool(rule.rejects(fresh))
                    seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "seconds": seconds, "rejected": rejected})

    return run


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """``rules`` in the order of rejections per second on about ``sample_rows`` random rows.

    Rules that reject nothing in the sample come last, cheapest first. An empty table keeps
    the given order.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(text).sample(fraction=min(1.0, sample_rows / total), seed=7)
    timings = (
        sample.mapInArrow(_timed(rules, text), "rule long, seconds double, rejected long")
        .groupBy("rule")
        .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()  # one row per rule
    )
    price = {r["rule"]: (-r["rejected"] / max(r["seconds"], 1e-9), r["seconds"]) for r in timings}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (price.get(k, (0.0, 0.0)), k))]


def first_rejection(measures: TextMeasures, rules: Sequence[Rule]) -> str | None:
    """The first rule that rejects, or null; later rules are not evaluated."""
    for rule in rules:
        if rule.rejects(measures):
            return rule.name
    return None


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    key: str = "doc_id",
    text: str = "text",
    measures: Sequence[str] = (),
) -> DataFrame:
    """One row per document: its key, the ``measures`` asked for, ``rejected_by`` and ``kept``.

    A null or empty text has no words. Other columns of ``docs`` are ignored; repeated rows
    are judged each on their own. Measures that are asked for are computed for every text,
    all others only when a rule that is reached needs them.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [TextMeasures(t) for t in batch.column(1).to_pylist()]
            figures: list[list[int]] = [[] for _ in measures]
            verdicts = []
            for k, view in enumerate(views):
                verdicts.append(first_rejection(view, rules))
                for out, name in zip(figures, measures, strict=True):
                    out.append(getattr(view, name))
                views[k] = None
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(f, pa.int64()) for f in figures), pa.array(verdicts, pa.string())],
                names=[key, *measures, "rejected_by"],
            )

    schema = ", ".join([f"`{key}` {key_type}", *(f"{m} long" for m in measures), "rejected_by string"])
    return docs.select(key, text).mapInArrow(run, schema).withColumn("kept", F.isnull("rejected_by"))
