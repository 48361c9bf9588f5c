"""Nearest neighbours against all distances."""

import numpy as np
import pytest

from netweave.llm.nearest import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


def made_up_vectors():
    rng = np.random.default_rng(3)
    values = rng.normal(size=(900, 12)).astype(np.float32)
    values[200:420] = values[200]  # many equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    return rows + [(1000, None, 0), (1100, [0.0] * 12, 0), (1200, [float("nan")] * 12, 0), (1300, [None] * 12, 0), (1400, [float("inf")] * 12, 0), (None, [1.0] * 12, 0), (1500, [1.0, 2.0], 0), (1600, [], 0)]


@pytest.mark.parametrize(("slack", "recall"), [(1.0, 1.0), (1.3, 0.9)])
def test_recall(spark, slack, recall):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"), slack=slack, shard_rows=300, block_rows=4).collect()
    good = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and i < 1000]
    hits = 0
    for q in range(0, 900, 100):
        wanted = sorted((float(np.sqrt(np.square(v - good[q][1]).sum())), i) for i, v in good if i != q)[:10]
        got = sorted((r.rank, r.score, r.vec_id) for r in found if r.query_id == q)
        assert [g[0] for g in got] == list(range(1, 11))
        hits += len({g[2] for g in got} & {w[1] for w in wanted})
        if slack == 1:
            assert [g[2] for g in got] == [w[1] for w in wanted]
            assert np.allclose([g[1] for g in got], [w[0] for w in wanted], rtol=1e-12)
    assert hits >= recall * 90
    assert {r.query_id for r in found} == set(range(0, 900, 100))


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(table, table).count() == 0
