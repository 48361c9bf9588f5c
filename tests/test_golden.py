"""Small hand-computed graphs: every value here is derived from the formulas."""

import math

import pytest
from pyspark.sql import functions as F

from netweave.operators import graph, skew, temporal, triangles
from netweave.operators import pagerank as pr
from netweave.sources.edges import clean_edges

# A made-up log with a repeat, a reverse edge, a self-loop, a null end, an
# unreadable time and a node (d) without out-edges.
TINY = [
    ("a", "b", "2026-01-01 00:00:00"),
    ("a", "b", "2026-01-01 06:00:00"),
    ("a", "c", "2026-01-01 12:00:00"),
    ("b", "c", "2026-01-01 23:59:59"),
    ("c", "a", "2026-01-02 00:00:00"),
    ("c", "d", "2026-01-02 08:00:00"),
    ("b", "a", "not-a-time"),
    ("d", "d", "2026-01-02 09:00:00"),
    (None, "a", "2026-01-02 10:00:00"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    raw = spark.createDataFrame(TINY, "src string, dst string, timestamp string")
    return clean_edges(raw, timestamp="timestamp").cache()


def as_map(df, key="node", value="rank"):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-12)


def test_cleaning_keeps_repeats_and_drops_bad_rows(tiny):
    assert tiny.count() == 7
    assert graph.derive_nodes(tiny).count() == 4
    deg = {r["src"]: r["out_degree"] for r in graph.out_degrees(tiny).collect()}
    assert deg == {"a": 3, "b": 2, "c": 2}


def test_unreadable_time_becomes_null(tiny):
    nulls = tiny.where(F.col("timestamp").isNull()).collect()
    assert [(r["src"], r["dst"]) for r in nulls] == [("b", "a")]


def test_pagerank_two_iterations_derived_nodes(tiny):
    run = pr.run_pagerank(tiny.select("src", "dst"), iterations=2, trace=True)
    ranks = as_map(run.ranks)
    expected = {"a": 0.20484375, "b": 0.1791666667, "c": 0.1844791667, "d": 0.1286979167}
    for node, value in expected.items():
        assert close(ranks[node], value, 1e-9)
    assert close(sum(ranks.values()), 0.6971875)
    assert [round(d, 10) for _, d, _ in run.trace] == [0.2125, 0.0903125]
    assert all(ms >= 0 for _, _, ms in run.trace)


def test_pagerank_explicit_nodes(spark, tiny):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("e",)], "node string")
    run = pr.run_pagerank(tiny, nodes, iterations=1, trace=True)
    ranks = as_map(run.ranks)
    assert set(ranks) == {"a", "b", "c", "e"}
    assert close(ranks["a"], 0.25)
    assert close(ranks["b"], 0.1791666667, 1e-9)
    assert close(ranks["c"], 0.2145833333, 1e-9)
    assert close(ranks["e"], 0.0375)
    assert close(run.trace[0][1], 0.31875)

    nodes = spark.createDataFrame([("a",), ("b",), ("d",)], "node string")
    run = pr.run_pagerank(tiny, nodes, iterations=1, trace=True)
    ranks = as_map(run.ranks)
    assert close(ranks["a"], 0.1916666667, 1e-9)
    assert close(ranks["b"], 0.2388888889, 1e-9)
    assert close(ranks["d"], 0.05)
    assert close(run.trace[0][1], 0.5194444444, 1e-9)


def test_pagerank_step_matches_one_iteration(tiny):
    step = as_map(pr.pagerank_step(tiny))
    one = as_map(pr.pagerank(tiny, iterations=1))
    assert step.keys() == one.keys()
    assert all(close(step[k], one[k]) for k in step)


def test_pagerank_step_from_given_ranks(spark, tiny):
    first = pr.pagerank(tiny, iterations=1)
    second = as_map(pr.pagerank_step(tiny, first))
    assert close(second["a"], 0.20484375)
    assert close(second["d"], 0.1286979167, 1e-9)


def test_daily_pagerank_and_volatility(tiny):
    ranks = temporal.temporal_pagerank(tiny, iterations=2)
    by_day = {(r["node"], str(r["day"])): r["rank"] for r in ranks.collect()}
    assert close(by_day[("c", "2026-01-01")], 0.2672222222, 1e-9)
    assert close(by_day[("a", "2026-01-01")], 0.05)
    assert close(by_day[("b", "2026-01-01")], 0.0783333333, 1e-9)
    assert close(by_day[("c", "2026-01-02")], 0.05)
    assert close(by_day[("a", "2026-01-02")], 0.07125)
    assert close(by_day[("d", "2026-01-02")], 0.07125)
    assert ("b", "2026-01-02") not in by_day
    vol = {r["node"]: r for r in temporal.rank_volatility(ranks).collect()}
    assert close(vol["c"]["rank_volatility"], 0.1535993064, 1e-8)
    assert close(vol["c"]["rank_range"], 0.2172222222, 1e-9)
    assert close(vol["a"]["rank_volatility"], 0.0150260191, 1e-8)
    assert vol["b"]["rank_volatility"] == 0.0 and vol["b"]["window_count"] == 1
    assert vol["d"]["rank_range"] == 0.0


def test_triangles_and_clustering(tiny):
    und = graph.undirected_edges(tiny)
    assert sorted(map(tuple, und.collect())) == [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d")]
    assert [tuple(r) for r in triangles.triangles(und).collect()] == [("a", "b", "c")]
    coeff = {r["node"]: r["local_clustering_coeff"] for r in triangles.local_clustering(und, 4).collect()}
    assert coeff["a"] == 1.0 and coeff["b"] == 1.0 and coeff["d"] == 0.0
    assert close(coeff["c"], 1 / 3)


def test_skew_with_one_heavy_key(tiny):
    edges = tiny.select("src", "dst")
    heavy = skew.heavy_keys(edges, "src", 1)
    assert [tuple(r) for r in heavy.collect()] == [("a", 3)]
    assert close(skew.heavy_edge_ratio(edges, 1).first()[0], 3 / 7)
    ranks = skew.uniform_ranks(edges)
    assert skew.replicate_heavy(ranks, heavy, "src", 4).count() == 7
    plain = as_map(skew.plain_scores(edges, ranks), "dst", "score")
    salted = as_map(skew.salted_scores(edges, ranks, 1, 4), "dst", "score")
    assert plain == pytest.approx({"a": 0.5, "b": 0.5, "c": 0.5, "d": 0.25})
    assert salted == pytest.approx(plain)
