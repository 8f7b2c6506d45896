"""License scans: patience alignment of texts with license texts, file headers and notices.

Words that occur once in both the text and the notice are anchors.  The longest increasing
subsequence of anchors is kept, and the gaps between them are aligned in the same way.  The share of
the notice's words that find a partner is its coverage.

Coverage alone can't tell licenses with nearly equal wording apart.  A notice therefore has telling
words (names, versions, terms such as NonCommercial): all of them must find a partner, and no other
telling word may stand between them.

Only places dense enough to reach the wanted coverage are aligned: a match of ``coverage`` within
twice the notice's length holds at least that many of its words there.

Defined results: a NULL or empty text has no licenses; each region names the notice with the most
words found, ties going to the better covered notice, then to the first name.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.common import read_table

#: Usual one-sentence notices of common licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: How licenses are called after "licensed under"; "BSD" is a BSD license of unnamed clauses.
CALLED = {
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"),
}
GNU = {"AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
       "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
VERBS = ("Licensed", "Released", "Distributed", "Available", "Published")
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GNU_HEADER = """you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"""

#: Words that tell one named license from another, wherever a notice or a title has them.
NAMES = frozenset(
    b"""apache mit bsd gnu gpl lgpl agpl affero lesser mozilla mpl cc cc0 creative isc boost eclipse epl artistic nc sa nd
    noncommercial commercial sharealike alike noderivatives noderivs derivatives gplv2 gplv3 lgplv2 lgplv3 agplv3 v1 v2 v3
    1 2 3 4 5 6 7 8 9""".split())
#: Words that tell texts without a title apart by their clauses.
CLAUSES = frozenset(b"charge tort appear endorse redistributions acknowledgement acknowledgment evil conditions".split())

#: Letters become lower case, and what is neither letter nor digit separates words.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                             ("first_word", pa.int32()), ("last_word", pa.int32())]))


def plain_words(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


def align(text: list[bytes], notice: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of positions in both lists, increasing, by patience alignment."""
    pairs, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        at = {w: i for i, w in enumerate(notice[c:d], c) if there[w] == 1}
        anchors = _longest_rise([(i, at[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in at])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that increases in both places, by patience sorting."""
    tops, piles, before = [], [], []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        tops[pile:pile + 1] = [j]
        piles[pile:pile + 1] = [k]
        before.append(piles[pile - 1] if pile else -1)
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


class Notice(NamedTuple):
    """``telling`` are places in ``words``; no other word of ``tells`` may stand between them in a text."""

    license: str
    words: list[bytes]
    counts: Counter[bytes]
    telling: frozenset[int]
    tells: frozenset[bytes]


def notice(name: str, text: str, title: str | None = None) -> Notice:
    """A notice in which every word counts; one with a title has its telling words there, or in its clauses."""
    words = plain_words(f"{title or ''} {text}")
    tells = CLAUSES if title == "" else NAMES
    telling = frozenset(i for i, w in enumerate(words[:len(plain_words(title))] if title else words) if w in tells)
    return Notice(name, words, Counter(words), telling, tells)


@cache
def known_notices() -> tuple[Notice, ...]:
    """One-sentence notices, file headers and full texts of common licenses."""
    short = [*NOTICES.items(), ("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MOZILLA_HEADER)]
    called = [(name, c) for name, all_ in CALLED.items() for c in all_]
    for name, (kind, version) in GNU.items():
        letters = name.split("-")[0]
        short.append((name, GNU_HEADER.format(kind, version)))
        called += [(name, c) for c in (
            f"GNU {kind} Public License, version {version}", f"GNU {kind} Public License v{version}",
            f"version {version} of the GNU {kind} Public License", f"{letters} {version}", f"{letters} version {version}",
            f"{letters} v{version}", f"{letters}v{version}", f"GNU {letters} v{version}")]
    for letters, long in CREATIVE_COMMONS.items():
        called += [(f"CC-{letters}-4.0", c) for c in (f"CC {letters} 4.0", f"Creative Commons {long} 4.0 International License")]
    short += [(name, f"{verb} under {c}") for name, c in called for verb in VERBS]
    short += [(name, f"SPDX-License-Identifier: {name}") for name in dict(called) if name != "BSD"]

    texts = {}
    for file in files("tablecraft.llm").joinpath("license_texts").iterdir():
        title, text = file.read_text("utf-8").split("\n", 1)
        texts[file.name.removesuffix(".txt")] = title, text
    # These differ from the text at hand in their title and in few clauses.
    texts["AGPL-3.0"] = "GNU Affero General Public License Version 3", texts["GPL-3.0"][1]
    for letters, long in CREATIVE_COMMONS.items():
        texts[f"CC-{letters}-4.0"] = f"Creative Commons {long} 4.0 International Public License", texts["CC-BY-SA-4.0"][1]
    return (*(notice(name, text) for name, text in dict.fromkeys(short)),
            *(notice(name, text, title) for name, (title, text) in sorted(texts.items())))


def _is_told(words: list[bytes], pairs: list[tuple[int, int]], wanted: Notice) -> bool:
    """Whether the telling words of the notice, and no others between them, are aligned."""
    places = [i for i, j in pairs if j in wanted.telling]
    if len(places) < len(wanted.telling):
        return False
    aligned = {i for i, _ in pairs}
    return not places or all(i in aligned or words[i] not in wanted.tells for i in range(places[0], places[-1]))


def find_licenses(text: str, notices: Sequence[Notice], coverage: float) -> list[dict]:
    words = plain_words(text)
    present = set(words)
    found = []
    for wanted in notices:
        length = len(wanted.words)
        need = -int(-coverage * length // 1)
        if len(words) < need or any(wanted.words[i] not in present for i in wanted.telling):
            continue
        if sum(wanted.counts[w] for w in wanted.counts.keys() - present) > length - need:
            continue
        hits = [i for i, w in enumerate(words) if w in wanted.counts]
        dense = sorted((last - first, first, last) for first, last in zip(hits, hits[need - 1:])
                       if last - first < 2 * length)
        # The tightest places first; the words of the notice that may lie around them are aligned too.
        taken, spare = set(), 2 * (length - need)
        for _, first, last in dense:
            if first not in taken and last not in taken:
                taken.update(range(first, last + 1))
                start = max(0, first - spare)
                near = words[start:last + spare + 1]
                pairs = align(near, wanted.words)
                if len(pairs) >= need and _is_told(near, pairs, wanted):
                    found.append((-len(pairs), -len(pairs) / length, wanted.license, start + pairs[0][0], start + pairs[-1][0]))
    kept: list[dict] = []
    for _, share, name, first, last in sorted(found):
        if all(last < k["first_word"] or first > k["last_word"] for k in kept):
            kept.append({"license": name, "coverage": -share, "first_word": first, "last_word": last})
    return sorted(kept, key=lambda k: k["first_word"])


def scan_licenses(docs: DataFrame, row_id: str, text: str, notices: Sequence[Notice] | None = None,
                  coverage: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its id and the licenses that its text names."""
    notices = known_notices() if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_licenses(t, notices, coverage) if t else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _FOUND)], names=[row_id, "licenses"])

    kind = docs.schema[row_id].dataType.simpleString()
    return docs.select(row_id, text).mapInArrow(
        run, f"{row_id} {kind}, licenses array<struct<license:string,coverage:double,first_word:int,last_word:int>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named in each document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), "doc_id", "text")
