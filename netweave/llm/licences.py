"""Finds licence notices and identifier tags in documents.

One Aho-Corasick automaton finds all notice phrases in a text at once.  Identifier tags
(``SPDX-License-Identifier: MIT OR Apache-2.0 WITH LLVM-exception``) carry an expression,
which a shunting-yard parser turns into the licences it names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from netweave.llm.words import NON_ALPHANUMERIC

#: Phrases that by themselves name a licence, as lower-case words.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices.
NOTICES = {
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "licensed under cc0": "cc0",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "all rights reserved": "reserved",
}
#: How identifiers of a tag begin, and their label.
FAMILIES = {"mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "gpl", "agpl": "gpl", "bsd": "bsd", "mpl": "mpl", "cc-by": "cc-by", "cc0": "cc0"}

TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n*]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
_WORDS = bytes(0x20 if b in NON_ALPHANUMERIC else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

FOUND = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


def licences_in(expression: str) -> list[str] | None:
    """Identifiers of a licence expression in their order, or null if it isn't well formed.

    ``with`` binds tightest, then ``and``, then ``or``.  What stands after a complete expression
    is taken as prose and ignored.  An exception named by ``with`` is no licence.
    """
    values: list[list[str]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(left if operator == "with" else left + right)

    wants_value = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if wants_value:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _BINDS:
                return None
            else:
                values.append([word])
                wants_value = False
        elif word in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                apply()
            waiting.append(word)
            wants_value = True
        elif word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if wants_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def _label(identifier: str) -> str:
    family = [f for f in FAMILIES if identifier == f or identifier.startswith((f + "-", f + "+"))]
    return FAMILIES[max(family, key=len)] if family else identifier.rstrip("+")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence evidence in each row of ``doc_id, text``.

    ``n_base`` counts the places of :data:`BASE_PHRASES`; ``first_word`` and ``last_word`` are the
    first and last of them, in words from 0.  ``base_labels`` names their licences, ``labels``
    also those of other notices and of tags, sorted and joined by commas.  ``score`` grows
    with the pieces of evidence: 0 without any, 0.5 for one, then half of what is missing to
    1 for each more; a well-formed tag counts as three.  Null is an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase, label in (NOTICES | BASE_PHRASES).items():
            automaton.add_word(f" {phrase} ", (phrase, label))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = text.encode().translate(_WORDS).split(b" ")
                words = [w for w in words if w]
                joined = f" {b' '.join(words).decode()} "
                places, base, labels, evidence = [], set(), set(), 0
                for end, (phrase, label) in automaton.iter(joined):
                    labels.add(label)
                    evidence += 1
                    if phrase in BASE_PHRASES:
                        base.add(label)
                        places.append(end - len(phrase))
                if "dentifier:" in text or "DENTIFIER:" in text:
                    for tag in TAG.findall(text):
                        found = licences_in(tag)
                        if found:
                            labels.update(map(_label, found))
                            evidence += 3
                ends = [joined.count(" ", 0, f(places)) - 1 for f in (min, max)] if places else [None, None]
                rows.append((
                    len(words), len(places), *ends,
                    ",".join(sorted(base)), ",".join(sorted(labels)), 1 - 0.5**evidence,
                ))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)
