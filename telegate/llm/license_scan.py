"""Licence notices in texts, recognised by how well a known wording compresses them.

Lines that speak of licensing form candidate blocks. Each block is compressed alone and with
every known wording as a raw zstandard dictionary; wordings are ranked by the bytes they
save, and winners are confirmed by the exact words in which block and wording differ. What
stands before and after a confirmed notice is judged anew, so a block can hold several.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import accumulate, takewhile

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

LEVEL = 19
JOINED_LINES = 3
WRAPPED_CHARS = 120
DIFFERENT_SHARE = 0.1
HINT = re.compile(r"licen[cs]|copyright|creative commons|\bcc[ -](?:by|0)|\bgpl\b|permission is hereby|redistribut|warrant|public domain", re.IGNORECASE)
# Words that name another licence of the same family.
VARIANTS = {"lesser", "library", "affero", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd", "mit", "apache", "mozilla", "eclipse"}
WORD = re.compile(r"[\w.+-]*\w")

# Notices as projects print them, by SPDX identifier. Long ones end with their last line that
# speaks of licensing.
WORDINGS = {
    "MIT": "Released under the MIT License.",
    "MIT (grant)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 (header)": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0 (header)": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-2.1 (header)": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0 (header)": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "ISC (grant)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause (terms)": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "BSD-3-Clause (terms)": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has dedicated all copyright to this work to the public domain.",
}


def blocks(text: str) -> Iterator[tuple[int, str]]:
    """Offset and text of each run of lines from one that speaks of licensing to the last near it.

    Up to two short lines before and after belong to it, as notices are often wrapped.
    """
    if not HINT.search(text):
        return
    lines = text.split("\n")
    starts = list(accumulate((len(line) + 1 for line in lines), initial=0))
    hits = [i for i, line in enumerate(lines) if HINT.search(line)]
    breaks = [k for k in range(1, len(hits)) if hits[k] - hits[k - 1] > JOINED_LINES + 1]
    for low, high in zip([0, *breaks], [*breaks, len(hits)], strict=True):
        first, last = hits[low], hits[high - 1]
        first -= sum(1 for _ in takewhile(lambda i: len(lines[i]) <= WRAPPED_CHARS, range(first - 1, max(first - 3, -1), -1)))
        last += sum(1 for _ in takewhile(lambda i: len(lines[i]) <= WRAPPED_CHARS, range(last + 1, min(last + 3, len(lines)))))
        yield starts[first], text[starts[first] : starts[last + 1] - 1]


@dataclass(frozen=True)
class Comparison:
    """How a block words a known notice: the words it lacks and adds, and where it stands."""

    missing: list[str]
    extra: list[str]
    shared: int
    start: int = 0
    end: int = 0

    @property
    def different(self) -> int:
        return len(self.missing) + len(self.extra)

    @property
    def confirmed(self) -> bool:
        """Hardly a word differs, and no number and no name of a variant."""
        telling = any(re.search(r"\d", w) for w in self.missing) or VARIANTS.intersection(self.missing + self.extra)
        return self.different <= DIFFERENT_SHARE * (self.shared + len(self.missing)) and not telling


def compare_wording(wording: str, block: str) -> Comparison:
    """Words of ``wording`` that the block lacks, and words the block has between those it shares."""
    places = [m.span() for m in WORD.finditer(block)]
    known, found = [w.lower() for w in WORD.findall(wording)], [block[a:b].lower() for a, b in places]
    same = [m for m in SequenceMatcher(None, known, found, autojunk=False).get_matching_blocks() if m.size]
    # Words far from the rest are shared by chance.
    while len(same) > 1 and same[1].b - same[0].b > 2 * same[0].size:
        del same[0]
    while len(same) > 1 and same[-1].b - same[-2].b - same[-2].size > same[-1].size:
        del same[-1]
    if not same:
        return Comparison(known, [], 0)
    kept = {i for m in same for i in range(m.a, m.a + m.size)}
    shared = {i for m in same for i in range(m.b, m.b + m.size)}
    first, last = same[0].b, same[-1].b + same[-1].size - 1
    missing = [w for i, w in enumerate(known) if i not in kept]
    extra = [found[i] for i in range(first, last + 1) if i not in shared]
    return Comparison(missing, extra, len(kept), places[first][0], places[last][1])


class Scanner:
    """One compressor per known wording, and one without a dictionary."""

    def __init__(self, wordings: Mapping[str, str]):
        self.wordings = wordings
        self.words = {name: Counter(w.lower() for w in WORD.findall(text)) for name, text in wordings.items()}
        raw = lambda text: zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.alone = zstandard.ZstdCompressor(level=LEVEL)
        self.given = {name: zstandard.ZstdCompressor(level=LEVEL, dict_data=raw(text)) for name, text in wordings.items()}

    def closest(self, block: str) -> tuple[str, int, Comparison]:
        """The wording that fits best, the bytes it saves, and how the block differs from it."""
        data = block.lower().encode("utf-8", "surrogatepass")
        alone = len(self.alone.compress(data))
        saved = {name: alone - len(c.compress(data)) for name, c in self.given.items()}
        ranked = sorted(saved, key=lambda name: (-saved[name], name))
        words = Counter(w.lower() for w in WORD.findall(block))
        # Below the first three, only wordings whose words the block has can be confirmed.
        held = lambda name: (self.words[name] - words).total() <= DIFFERENT_SHARE * self.words[name].total()
        judged = [(name, saved[name], compare_wording(self.wordings[name], block)) for i, name in enumerate(ranked) if i < 3 or held(name)]
        confirmed = [j for j in judged if j[2].confirmed]
        if confirmed:
            return max(confirmed, key=lambda j: j[2].shared - j[2].different)
        return min(judged[:3], key=lambda j: j[2].different / self.words[j[0]].total())

    def scan(self, text: str | None) -> Iterator[tuple]:
        """Offset, length, licence, bytes saved, missing and extra words, and the confirmation."""
        waiting = list(blocks(text or ""))[::-1]
        while waiting:
            start, block = waiting.pop()
            name, saved, found = self.closest(block)
            if not found.confirmed:
                yield start, len(block), name, saved, found.missing, found.extra, False
                continue
            yield start + found.start, found.end - found.start, name, saved, found.missing, found.extra, True
            for at, rest in ((found.end, block[found.end :]), (0, block[: found.start])):
                if HINT.search(rest):
                    waiting.append((start + at, rest))


def scan_licenses(docs: DataFrame, wordings: Mapping[str, str] = WORDINGS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice, with the known wording closest to it.

    ``confirmed`` is true if hardly a word differs, and no number and no name of a variant
    does; such a row spans the notice alone. Text that speaks of licensing in other words has
    one row per block, not confirmed. Texts without such a
    block, empty and null ones among them, have no row; repeated rows are scanned each.
    """
    key_type = docs.schema[key].dataType.simpleString()
    names = ["block_start", "block_length", "license", "bytes_saved", "missing_words", "extra_words", "confirmed"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wordings)
        for batch in batches:
            rows = [(k, *found) for k, body in enumerate(batch.column(1).to_pylist()) for found in scanner.scan(body)]
            columns = [pa.array([r[i + 1] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([r[0] for r in rows], pa.int32())), *columns], names=[key, *names])

    fields = "block_start long, block_length long, license string, bytes_saved long, missing_words array<string>, extra_words array<string>, confirmed boolean"
    return docs.select(key, text).mapInArrow(run, f"`{key}` {key_type}, {fields}")
