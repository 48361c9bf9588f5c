"""Hard negatives against a comparison of every anchor with every row."""

import random

import pytest
from pyspark.sql import functions as F

from netweave.llm.hard_negatives import mine_hard_negatives, whole_vectors

SCHEMA = "vec_id bigint, label int, embedding array<float>, part int"


def by_all_pairs(rows, positives, negatives):
    whole = [(i, y, [int(256 * x // 1) for x in v]) for i, y, v in rows]
    found = []
    for a, label, v in whole:
        if a % 5:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), i, y) for i, y, w in whole if i != a and len(w) == len(v))
        for p, pid in [(-s, i) for s, i, y in scored if y == label][:positives]:
            fits = [(i, -s) for s, i, y in scored if y != label and 30 * p <= -100 * s <= 90 * p]
            found += [(a, pid, rank, n, p, s) for rank, (n, s) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"part_rows": 150, "block_rows": 20}])
def test_same_rows_as_all_pairs(spark, limits):
    """Random vectors with ties, many copies of one vector, zeros, and vectors of other lengths."""
    rng = random.Random(6)
    made = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.1, 0.3, 0.7]) for _ in range(6)]) for i in range(600)]
    made += [(i, i % 3, [0.3, 0.1, 0.5, 0.0, 0.1, 0.2]) for i in range(600, 900)]
    made += [(900, 0, [0.0] * 6), (905, 1, [0.1, 0.2]), (906, 1, [0.2, 0.2]), (907, 0, [0.1, 0.1]), (910, 1, []), (911, 1, [])]
    table = spark.createDataFrame([(*r, 0) for r in made], SCHEMA)
    exact = [(r["vec_id"], r["label"], r["embedding"]) for r in table.collect()]
    got = mine_hard_negatives(whole_vectors(table), F.col("vec_id") % 5 == 0, 3, 4, **limits)
    assert sorted(tuple(r) for r in got.collect()) == by_all_pairs(exact, 3, 4)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5]), (3, None, [0.5]), (4, 2, None), (5, 2, [nan]), (6, 2, [inf]), (7, 2, [None]), (None, 2, [0.5])]
    table = whole_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA))
    assert [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_large_components_are_exact(spark):
    rows = [(0, 1, [2.0**21, 1.0]), (1, 1, [2.0**21, 3.0]), (2, 2, [2.0**20, 0.25]), (3, 2, [2.0**20, 0.5])]
    found = mine_hard_negatives(whole_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)), F.col("vec_id") == 0)
    assert [(r["negative_id"], r["negative_score"]) for r in found.orderBy("rank").collect()] == [(3, 2**57 + 2**15), (2, 2**57 + 2**14)]
