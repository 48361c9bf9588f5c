"""Near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from netweave.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, node string, value int"


def shingle_set(text, words):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def by_all_pairs(rows, words):
    sets = {i: shingle_set(t, words) for i, t, *_ in rows}
    component = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def made_up_rows():
    """Documents invented for this test: families of edited copies, exact copies and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))
    texts = []
    for size, copies in ((60, 40), (150, 25), (8, 12), (400, 5)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, size // 12))):
                edited[rng.randrange(size)] = word()
            texts.append(" ".join(edited))
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(60)]
    texts += [texts[0]] * 4 + [texts[0].upper(), "", None, " \n\t", "One", "one", "a b", "A  b", "word " * 5000]
    rng.shuffle(texts)
    return [(i * 3 - 40, t, "x", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "limits"), [(2, {}), (5, {}), (2, {"task_values": 1500, "family": 8})])
def test_same_groups_as_all_pairs(spark, words, limits):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=words, **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == by_all_pairs(rows, words)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c d e f", None, 1), (1, "a b c d e f", None, 1), (None, "a b c d e f", "n", 2), (None, "z", "n", 2), (4, "q r", None, None), (4, "s t", None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (4, 4, True), (4, 4, True),
    ]
