"""Mixing against targets worked out one source at a time."""

import random
from collections import defaultdict

import pytest

from netweave.llm.mixing import mix

SCHEMA = "doc_id bigint, text string, source string, size int, target int"


def shared_out(sizes, weights=(3, 1, 2)):
    """Raise all targets together by weight, and stop each at twice its source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        for s in above:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def made_up_documents():
    """Sources invented for this test: one with most rows, a tiny one, a null one, one without words."""
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["b", "b", "b", "Z", "é", None, "a"]), 1, 2) for i in range(900)]
    return rows + [(7, "x y", "tiny", 0, 0), (7, "x y", "tiny", 0, 0), (8, None, "void", 0, 0), (None, "p q r", "a", 0, 0)]


@pytest.mark.parametrize(("range_rows", "whole"), [(50_000, False), (20, False), (20, True)])
def test_budgets(spark, range_rows, whole):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix(docs, range_rows=range_rows, whole=whole).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    targets = shared_out(sizes)
    assert {(r.source_size, round(r.target, 6)) for r in found} == {(sizes[s], round(t, 6)) for s, t in targets.items()}
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        assert not whole or r.taken in (0, r.size, 2 * r.size)
        taken[r.source_size, round(r.target, 6)] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= (21 if whole else 0.5)
    again = mix(docs.repartition(5), range_rows=range_rows, whole=whole).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
