"""Licence scanning against a word-by-word search, and the expression parser by hand."""

import random
import re

import pytest

from netweave.llm.licences import BASE_PHRASES, licences_in, scan_licences

SCHEMA = "doc_id bigint, text string, labels int"


@pytest.mark.parametrize(
    ("expression", "licences"),
    [
        ("MIT", ["mit"]),
        ("MIT OR Apache-2.0", ["mit", "apache-2.0"]),
        ("(MIT and BSD-3-Clause) or GPL-2.0+ with Classpath-exception-2.0", ["mit", "bsd-3-clause", "gpl-2.0+"]),
        ("MIT */ more words", ["mit"]),
        ("((MIT))", ["mit"]),
        ("MIT or", None),
        ("(MIT", None),
        ("and MIT", None),
        ("", None),
    ],
)
def test_expressions(expression, licences):
    assert licences_in(expression) == licences


def test_places(spark):
    rng = random.Random(7)
    parts = ["MIT", "license", "License,", "apache", "general", "public", "é", "mit\nlicense", "x1", "--", "\x00", "K"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "mit license mit license", "SPDX-License-Identifier: MPL-2.0 OR (MIT AND Foo-1)\nabc"]
    found = scan_licences(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(found) == len(texts)
    for r in found:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
        places = [(i, b) for i in range(len(words)) for p, b in BASE_PHRASES.items() if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places})),
        )
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert found[-1].labels == "foo-1,mit,mpl"


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
