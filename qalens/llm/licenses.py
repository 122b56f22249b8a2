"""Licence notices in documents, found by patience alignment with templates."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from qalens.llm.common import map_texts, text_slices
from qalens.llm.decontamination import normal_words

COVERAGE = 0.8

#: Usual short notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: Further notices and the headers that the licences recommend for source files.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
     distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
     either express or implied. See the License for the specific language governing permissions and limitations under
     the License."""),
    ("CC-BY-NC-4.0", """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International
     License."""),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
     WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
     General Public License for more details."""),
]

#: Name and version of each licence: a notice holds one phrase of every group.
NAMES = {
    "Apache-2.0": [["apache license", "apache software license"], ["2.0", "v2.0", "2", "v2"]],
    "BSD-3-Clause": [["bsd-style", "bsd", "3-clause"]],
    "CC-BY-4.0": [["attribution 4.0"]],
    "CC-BY-NC-4.0": [["by-nc 4.0", "attribution-noncommercial 4.0"]],
    "GPL-3.0": [["gnu general public license"],
                ["version 3", "version 3.0", "v3", "v3.0", "license 3", "license 3.0"]],
    "MIT": [["mit"]],
    "MPL-2.0": [["mozilla public license"], ["2.0", "v2.0", "2", "v2"]],
}

#: The same for the full texts, which need not name themselves.
CLAUSES = {
    "Apache-2.0": NAMES["Apache-2.0"],
    "BSD-3-Clause": [["endorse or promote products"]],
    "GPL-3.0": [["gnu general public license version 3", "use with the gnu affero general public license"]],
    "MIT": [["this permission notice shall be included"]],
    "MPL-2.0": NAMES["MPL-2.0"],
}

#: What only a relative of the full text says.
FOREIGN = {"BSD-3-Clause": ["all advertising materials mentioning"]}


class Template(NamedTuple):
    """A text to find, the phrases that tell it from its relatives, and those that only they have."""

    license: str
    text: str
    marks: list[list[str]] = []
    foreign: list[str] = []


def standard_templates() -> list[Template]:
    """Short notices, standard headers and full texts of the usual licences."""
    folder = files("qalens.llm") / "license_texts"
    return [*(Template(name, text, NAMES[name]) for name, text in [*NOTICES.items(), *HEADERS]),
            *(Template(name, (folder / f"{name}.txt").read_text("utf-8"), marks, FOREIGN.get(name, []))
              for name, marks in CLAUSES.items())]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of places, rising in both, at which text and template agree.

    Words that are unique in both are anchors; the longest run of them in
    rising order is kept, and the gaps between them are aligned in the same
    way. A gap without anchors keeps the words that its two ends share.
    """
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1 == there[w]}
        anchors = _rising([(place[w], j) for j, w in enumerate(template[c:d], c) if w in place])
        if anchors:
            pairs.extend(anchors)
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps.extend((x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:]))
    return sorted(pairs)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members rise."""
    ends, last, before = [], [], {}
    for pair in pairs:
        i = bisect_left(ends, pair[0])
        before[pair] = last[i - 1] if i else None
        ends[i:i + 1], last[i:i + 1] = [pair[0]], [pair]
    found, pair = [], last[-1] if last else None
    while pair:
        found.append(pair)
        pair = before[pair]
    return found[::-1]


def _holds(words: list[int], phrase: list[int]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i, w in enumerate(words) if w == phrase[0])


def _longest(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Spans in order, without those that overlap a longer one."""
    kept = []
    for span in sorted(spans, key=lambda x: (x[0] - x[1], x)):
        if all(span[1] < x[0] or x[1] < span[0] for x in kept):
            kept.append(span)
    return sorted(kept)


def _spans(words: np.ndarray, template: list[int], coverage: float, marks: list[list[list[int]]],
           foreign: list[list[int]]) -> Iterator[tuple[int, int, float]]:
    """First and last place and coverage of each stretch of a text that holds a template."""
    size, step = len(template), max(1, len(template) // 2)
    wanted, end = Counter(template), -1
    hits = np.concatenate([[0], np.cumsum(np.isin(words, template))])
    starts = np.arange(0, len(words), step)
    # A stretch of one and a half templates lies whole in one of these windows, wherever it begins.
    stops = np.minimum(starts + size + 2 * step, len(words))
    likely = (hits[stops] - hits[starts]) / size >= coverage
    best = None
    for start, stop in zip(starts[likely].tolist(), stops[likely].tolist()):
        part = words[start:stop].tolist()
        if (wanted & Counter(part)).total() / size < coverage:
            continue
        # The shorter window goes first, as it rarely reaches into the next notice.
        pairs = max(align(part[:size + step], template), align(part, template), key=len)
        share = len(pairs) / size
        if share < coverage:
            continue
        # Names and versions can stand where the template's unmatched ends belong.
        (a, c), (b, d) = pairs[0], pairs[-1]
        around = words[max(0, start + a - c):start + b + size - d].tolist()
        if not all(any(_holds(around, x) for x in group) for group in marks) \
                or any(_holds(around, x) for x in foreign):
            continue
        span = start + pairs[0][0], start + pairs[-1][0], share
        if best and span[0] > end:
            yield best
            best = None
        if not best or share > best[2]:
            best, end = span, span[1]
    if best:
        yield best


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None,
                  coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``license``, ``first_word``, ``last_word`` and ``coverage`` of each notice.

    Words are compared in lower case without the signs around them, and
    places count such words. A notice is found where the alignment covers
    the given share of its template's words, anywhere in the text and as
    often as it occurs, with up to half as many other words among them. By default these are the usual notices, headers and
    full texts, which also have to show the name and version of their licence;
    of overlapping finds of one licence the longest counts. Null and empty texts have none; repeated rows are
    each searched, and templates without words are never found.
    """
    chosen = standard_templates() if templates is None else [Template(*x) for x in sorted(templates.items())]
    texts = [t.text for t in chosen] + [x for t in chosen for x in [*sum(t.marks, []), *t.foreign]]
    owners, vocabulary, numbers = normal_words(pa.array(texts, pa.string()))
    coded_texts = [numbers[owners == i].tolist() for i in range(len(texts))]
    wanted, phrases = coded_texts[:len(chosen)], iter(coded_texts[len(chosen):])
    signs = [([[next(phrases) for _ in group] for group in t.marks], [next(phrases) for _ in t.foreign])
             for t in chosen]
    known = vocabulary.to_pylist()
    counts = np.zeros((len(known) + 1, len(chosen)), np.float32)
    for i, template in enumerate(wanted):
        np.add.at(counts[:, i], template, 1)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            owner, words, at = normal_words(part.column("text"))
            codes = pc.fill_null(pc.index_in(words, value_set=pa.array(known, words.type)), -1)
            coded = codes.to_numpy(zero_copy_only=False)[at]
            ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
            present = np.zeros((part.num_rows, len(known) + 1), bool)
            present[owner, coded] = True
            # Enough words of the template have to be there, whatever their order.
            there = (present.astype(np.float32) @ counts).astype(np.int64)
            spans = defaultdict(list)
            for k, (template, sign) in enumerate(zip(wanted, signs)):
                for i in np.flatnonzero(there[:, k] / len(template) >= coverage) if template else ():
                    spans[i, chosen[k].license].extend(_spans(coded[ends[i]:ends[i + 1]], template, coverage, *sign))
            found = [(*key, *span) for key, several in spans.items() for span in _longest(several)]
            if found:
                row, name, first, last, share = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(name), pa.array(first, pa.int64()),
                     pa.array(last, pa.int64()), pa.array(share)],
                    names=["doc_id", "license", "first_word", "last_word", "coverage"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", "text"), each, f"doc_id {kind}, license string, first_word bigint, last_word bigint, coverage double")
