"""Licence notices found by matching texts against an automaton of licence wording.

A generalised suffix automaton over the words of all templates tells, at every word of a
text, the longest run ending there that occurs in a template (the matching statistics).
Long runs of one template that follow each other closely are chained into a span, and a
span that covers enough of the template gives its label.  Short phrases that name a
licence are templates too and count wherever their words stand consecutively.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.wordarrays import LETTERS_AND_DIGITS, hash_text, texts_of, words_of

# Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening or characteristic wording of common licences and their usual notices.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("proprietary", "all rights reserved no part of this publication may be reproduced distributed or transmitted in any form or by any means"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

# Further paragraphs of the licences' own texts.
PARAGRAPHS = [
    (
        "apache",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as "
        "is basis without warranties or conditions of any kind either express or implied see the license for the specific "
        "language governing permissions and limitations under the license",
    ),
    (
        "apache",
        "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non "
        "exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of publicly display "
        "publicly perform sublicense and distribute the work and such derivative works in source or object form",
    ),
    (
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer",
    ),
    (
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution",
    ),
    (
        "bsd",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ),
    (
        "bsd",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
        "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental special "
        "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use "
        "data or profits or business interruption however caused and on any theory of liability whether in contract strict "
        "liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised "
        "of the possibility of such damage",
    ),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    (
        "gpl",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details",
    ),
    ("gpl", "you should have received a copy of the gnu general public license along with this program"),
    (
        "isc",
        "the software is provided as is and the author disclaims all warranties with regard to this software including all "
        "implied warranties of merchantability and fitness in no event shall the author be liable for any special direct indirect "
        "or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of "
        "contract negligence or other tortious action arising out of or in connection with the use or performance of this "
        "software",
    ),
    (
        "mit",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions",
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "software",
    ),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    (
        "unlicense",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a "
        "compiled binary for any purpose commercial or non commercial and by any means",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it "
        "and redistribute it freely subject to the following restrictions",
    ),
]


class LicenseAutomaton:
    """Suffix automaton of several word sequences, with where each state's runs end in them."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.templates = [(label, text.split()) for label, text in templates]
        self.phrases = [(label, text.split()) for text, label in phrases.items()]
        known = sorted({w for _, words in self.templates + self.phrases for w in words})
        number = {w: i for i, w in enumerate(known)}
        hashes = np.array([hash_text(w) for w in known], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for t, (_, words) in enumerate(self.templates + self.phrases):
            state = 0
            for i, w in enumerate(words):
                state = self._extended(state, number[w])
                self.ends[state].append((t, i + 1))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            self.ends[self.link[state]] = sorted({*self.ends[self.link[state]], *self.ends[state]})
        self.named: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for label, words in self.phrases:
            state = 0
            for w in words:
                state = self.next[state][number[w]]
            self.named[state].append((len(words), label))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            self.named[state] = self.named[state] + self.named[self.link[state]]

    def _extended(self, last: int, word: int) -> int:
        """The state for the run of ``last`` followed by ``word``, made or split off if need be."""
        if word in self.next[last]:
            there = self.next[last][word]
            return there if self.longest[there] == self.longest[last] + 1 else self._split(last, word, there)
        new = self._state({}, self.longest[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            there = self.next[at][word]
            self.link[new] = there if self.longest[there] == self.longest[at] + 1 else self._split(at, word, there)
        else:
            self.link[new] = 0
        return new

    def _split(self, at: int, word: int, there: int) -> int:
        copy = self._state(dict(self.next[there]), self.longest[at] + 1)
        self.link[copy], self.link[there] = self.link[there], copy
        while at >= 0 and self.next[at].get(word) == there:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], longest: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.longest.append(longest)
        self.ends.append([])
        return len(self.next) - 1

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words that no template has."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)

    def matches(self, words: list[int], start: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, str]]]:
        """Runs that cannot be extended to the right, as (start, length, state), and phrase starts."""
        state, size, runs, named = 0, 0, [], []
        for i, w in enumerate(words, start):
            if w not in self.next[state] and size:
                runs.append((i - size, size, state))
            while state and w not in self.next[state]:
                state = self.link[state]
                size = self.longest[state]
            state = self.next[state][w]
            size += 1
            if self.named[state]:
                named += [(i + 1 - k, label) for k, label in self.named[state] if k <= size]
        runs.append((start + len(words) - size, size, state))
        return runs, named


def chained_spans(
    automaton: LicenseAutomaton, runs: list[tuple[int, int, int]], min_run: int, max_gap: int
) -> list[tuple[str, int, int, float]]:
    """Spans (label, first word, end, share of the template's words that is matched in order)."""
    open_spans: dict[int, list] = {}
    done = []
    for start, size, state in runs:
        if size < min_run:
            continue
        for t, end in automaton.ends[state]:
            if t >= len(automaton.templates):
                continue
            span = open_spans.get(t)
            if span and start - span[1] <= max_gap and end - size >= span[2]:
                span[1], span[2], span[3] = start + size, end, span[3] + size
            else:
                if span:
                    done.append((t, span))
                open_spans[t] = [start, start + size, end, size]
    done += open_spans.items()
    return [
        (automaton.templates[t][0], int(a), int(b), min(1.0, matched / len(automaton.templates[t][1])))
        for t, (a, b, _, matched) in done
    ]


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES + PARAGRAPHS,
    phrases: dict[str, str] = PHRASES,
    min_run: int = 3,
    max_gap: int = 8,
    min_covered: float = 0.6,
) -> DataFrame:
    """Licence phrases and template spans of every text, by lower-cased letter words.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (smallest
    and largest start of a phrase, null without one), base_labels, labels (of phrases and of
    spans that cover ``min_covered`` of a template), score (1 with a phrase, else the best
    share covered) and ``spans``.  A null text has no words; labels without a find are ''.
    Every row is scanned for itself, repeated ones too; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenseAutomaton(templates, phrases))
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))
    kinds = {
        "doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": kind,
    }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for texts in texts_of(batch.column(1)):
                words = words_of(texts.lowered(), LETTERS_AND_DIGITS)
                numbers = automaton.numbered(words.hash)
                cut = np.zeros(len(numbers) + 1, bool)
                cut[words.of] = True
                known = numbers >= 0
                joined = np.zeros(len(numbers) + 1, bool)  # to the known word before, in the same text
                joined[1:-1] = known[1:] & known[:-1] & ~cut[1:-1]
                begins = np.flatnonzero(~joined[:-1] & joined[1:])
                ends = np.flatnonzero(joined[:-1] & ~joined[1:]) + 1
                found: dict[int, tuple[list, list]] = {}
                for a, b, row in zip(begins, ends, np.searchsorted(words.of, begins, "right") - 1):
                    runs, named = automaton.matches(numbers[a:b].tolist(), int(a - words.of[row]))
                    own = found.setdefault(int(row), ([], []))
                    own[0].extend(runs)
                    own[1].extend(named)
                for i in range(len(texts)):
                    runs, named = found.get(i, ([], []))
                    spans = chained_spans(automaton, runs, min_run, max_gap)
                    base = {label for _, label in named}
                    labels = base | {s[0] for s in spans if s[3] >= min_covered}
                    starts = [at for at, _ in named]
                    score = 1.0 if base else max((s[3] for s in spans), default=0.0)
                    kept = [dict(zip(("label", "start", "end", "covered"), s)) for s in spans if s[3] >= min_covered]
                    rows.append(
                        (ids[texts.first + i], int(words.of[i + 1] - words.of[i]), len(named), min(starts, default=None),
                         max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score, kept)
                    )
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)).mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label:string,start:long,end:long,covered:double>>",
    )
