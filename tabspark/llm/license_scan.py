"""License scans: templates with optional and replaceable regions, matched as token automata.

A template is the wording of a license or notice. Plain words are mandatory, in their order.
``[...]`` marks an optional region, ``{a|b}`` a choice of wordings, and ``{*n}`` up to ``n``
replaceable words, such as a holder's name. Each template is compiled once to an automaton over
words; a text is accepted where every mandatory word stands exactly as written. Only the places
where a template's opening words occur are tried, so most texts cost a few substring searches.

Defined results: a NULL text counts as empty; it has no words, places or labels and scores 0.
Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabspark.llm.rows import map_slices, texts, utf8

# Phrases that count wherever their words stand together, with the label each gives.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_GNU_VERSION = "[as published by the Free Software Foundation] [either] version"

# Label and wording, or several wordings. The first words, up to the first region, must be at least two.
TEMPLATES = {
    "mit-notice": ("released under [the terms of] the MIT license", "SPDX license identifier MIT"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice [(including the next paragraph)] shall be
        included in all copies or substantial portions of the Software.""",
    "isc": """Permission to use, copy, modify, and{/or|} distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: [1.] Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "apache-2.0": ("licensed under the Apache license[,] [version] 2.0", "SPDX license identifier Apache 2.0"),
    "gpl-2.0": ("licensed under the [{*3}] GNU general public license[,] [version|v] 2[.0]",
                f"under the terms of the GNU General Public License {_GNU_VERSION} 2",
                "SPDX license identifier GPL 2.0"),
    "gpl-3.0": ("licensed under the [{*3}] GNU general public license[,] [version|v] 3[.0]",
                f"under the terms of the GNU General Public License {_GNU_VERSION} 3",
                "SPDX license identifier GPL 3.0"),
    "lgpl-2.1": (f"under the terms of the GNU Lesser General Public License {_GNU_VERSION} 2.1",
                 "SPDX license identifier LGPL 2.1"),
    "lgpl-3.0": (f"under the terms of the GNU Lesser General Public License {_GNU_VERSION} 3",
                 "SPDX license identifier LGPL 3.0"),
    "agpl-3.0": (f"under the terms of the GNU Affero General Public License {_GNU_VERSION} 3",
                 "SPDX license identifier AGPL 3.0"),
    "mpl-2.0": ("subject to the terms of the Mozilla Public License, {v.|version} 2.0",
                "SPDX license identifier MPL 2.0"),
    "unlicense": ("This is free and unencumbered software released into the public domain.",
                  "SPDX license identifier Unlicense"),
    "cc0": ("To the extent possible under law, {*12} has waived all copyright and related or neighboring rights",
            "SPDX license identifier CC0 1.0"),
    "cc-by": ("licensed under [a|the] {CC|creative commons} {BY|attribution} {4.0|3.0|2.5|2.0}",
              "SPDX license identifier CC BY 4.0"),
    "cc-by-sa": ("licensed under [a|the] {CC|creative commons} {BY SA|attribution {sharealike|share alike}} "
                 "{4.0|3.0|2.5|2.0}", "SPDX license identifier CC BY SA 4.0"),
    "cc-by-nc": "licensed under [a] {CC|creative commons} {BY NC|attribution noncommercial} [{*2}]",
}

_WORD = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) \
    + bytes(range(0x80, 0x100))
_TO_WORDS = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if b in _WORD else 0x20
                  for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class Automaton:
    """A template as states over words. State k moves by (word, next) or by a free step."""

    def __init__(self, template: str):
        self.by_word: list[dict[bytes | None, set[int]]] = [{}]  # None: any word
        self.free: list[set[int]] = [set()]
        self.opening: list[bytes] = []
        self._pure = True
        self.end, rest = self._sequence(template, 0, "")
        if rest:
            raise ValueError(f"unmatched bracket before {rest!r}")
        if len(self.opening) < 2:
            raise ValueError("a template must open with two or more mandatory words")

    def _state(self) -> int:
        self.by_word.append({})
        self.free.append(set())
        return len(self.free) - 1

    def _sequence(self, rest: str, at: int, close: str) -> tuple[int, str]:
        """Compile up to one of ``close``; the state after it and the text from there."""
        while rest and rest[0] not in close:
            if rest[0] in "[{":
                self._pure = False
                if rest.startswith("{*"):
                    most, _, rest = rest[2:].partition("}")
                    after = self._state()
                    self.free[at].add(after)
                    for _ in range(int(most)):
                        then = self._state()
                        self.by_word[at].setdefault(None, set()).add(then)
                        self.free[then].add(after)
                        at = then
                    at = after
                    continue
                optional, shut = rest[0] == "[", "]" if rest[0] == "[" else "}"
                after, bar = self._state(), "|"
                if optional:
                    self.free[at].add(after)
                while bar == "|":
                    branch, rest = self._sequence(rest[1:], at, "|" + shut)
                    if not rest:
                        raise ValueError(f"no {shut} in the template")
                    self.free[branch].add(after)
                    bar = rest[0]
                at, rest = after, rest[1:]
            else:
                upto = min((i for i in map(rest.find, "[{|]}") if i >= 0), default=len(rest))
                upto = max(upto, 1)
                for word in words_of(rest[:upto].encode()):
                    then = self._state()
                    self.by_word[at].setdefault(word, set()).add(then)
                    at = then
                    if self._pure:
                        self.opening.append(word)
                rest = rest[upto:]
        return at, rest

    def _spread(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()] - states:
                states.add(s)
                todo.append(s)
        return states

    def match(self, words: list[bytes], at: int) -> int | None:
        """The end of the longest accepted run of words that begins at ``at``."""
        states, found = self._spread({0}), None
        while states:
            if self.end in states:
                found = at
            if at == len(words):
                break
            states = self._spread({s for state in states for key in (words[at], None)
                                   for s in self.by_word[state].get(key, ())})
            at += 1
        return found


def find_all(joined: bytes, phrase: bytes) -> list[int]:
    """The word numbers at which a phrase stands in words joined, and framed, by spaces."""
    out, at, word, seen = [], joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        out.append(word)
        at = joined.find(phrase, at + 1)
    return out


@lru_cache(maxsize=4)
def compiled(templates: tuple[tuple[str, str | tuple[str, ...]], ...]) -> list[tuple[str, bytes, Automaton]]:
    automata = [(label, Automaton(text)) for label, wordings in templates
                for text in ((wordings,) if isinstance(wordings, str) else wordings)]
    return [(label, b" " + b" ".join(a.opening) + b" ", a) for label, a in automata]


def scan(text: bytes, phrases: dict[str, str], templates: dict[str, str | tuple[str, ...]]) -> dict:
    """Places and labels of one text; ``matches`` lists (label, first word, word after)."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    base = [(label, at, at + len(phrase.split())) for phrase, label in phrases.items()
            for at in find_all(joined, b" " + phrase.encode() + b" ")]
    automata = compiled(tuple(templates.items()))
    places = {opening: find_all(joined, opening) for opening in {opening for _, opening, _ in automata}}
    more = [(label, at, end) for label, opening, automaton in automata for at in places[opening]
            if (end := automaton.match(words, at)) is not None]
    covered = {k for _, a, b in base + more for k in range(a, b)}
    return {"n_words": len(words), "n_base": len(base),
            "first_word": min((a for _, a, _ in base), default=None),
            "last_word": max((a for _, a, _ in base), default=None),
            "base_labels": ",".join(sorted({x for x, _, _ in base})),
            "labels": ",".join(sorted({x for x, _, _ in base + more})),
            "score": len(covered) / len(words) if words else 0.0, "matches": base + more}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """One row per document: words, places of the phrases (count, first and last word), labels of
    phrases and of phrases and templates, ``score``, the share of words inside any match, and the
    matches themselves as (label, first word, word after the last)."""
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(),
             "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(),
             "score": pa.float64(), "matches": pa.list_(match)}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [scan(t, phrases, templates) for t in utf8(batch.column("text"))]
        for f in found:
            f["matches"] = [dict(zip(("label", "start", "stop"), m)) for m in f["matches"]]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([f[c] for f in found], t)
                                       for c, t in kinds.items())], ["doc_id", *kinds])

    return map_slices(texts(docs), run, "doc_id bigint, n_words bigint, n_base bigint, "
                      "first_word bigint, last_word bigint, base_labels string, labels string, "
                      "score double, matches array<struct<label string, start bigint, stop bigint>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
