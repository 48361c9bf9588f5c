"""Spark results against an independent plain-Python model on random graphs."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from netweave.operators import graph, triangles
from netweave.operators import pagerank as pr
from netweave.sources.edges import clean_edges


def model_pagerank(edges, nodes=None, iterations=10, d=0.85):
    if nodes is None:
        nodes = sorted({x for e in edges for x in e})
    listed = set(nodes)
    n = len(nodes)
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    rank = {v: 1 / n for v in nodes}
    for _ in range(iterations):
        inc = {v: 0.0 for v in nodes}
        for s, t in edges:
            if s in listed and t in listed:
                inc[t] += rank[s] / out[s]
        rank = {v: (1 - d) / n + d * inc[v] for v in nodes}
    return rank


def model_triangles(edges):
    adj = {}
    for s, t in edges:
        adj.setdefault(s, set()).add(t)
        adj.setdefault(t, set()).add(s)
    found = set()
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            found.add((a, b, c))
    return found


def random_edges(seed, n_nodes=25, n_edges=90):
    rng = random.Random(seed)
    ids = [str(rng.randint(1, 10**rng.randint(1, 4))) for _ in range(n_nodes)]
    rows = []
    for _ in range(n_edges):
        s, t = rng.choice(ids), rng.choice(ids)
        if rng.random() < 0.3:
            s = ids[0]
        rows.append((s, t))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pagerank_matches_model(spark, seed):
    rows = random_edges(seed)
    edges = clean_edges(spark.createDataFrame(rows, "src string, dst string"))
    kept = [(s, t) for s, t in rows if s != t]
    expected = model_pagerank(kept)
    got = {r["node"]: r["rank"] for r in pr.pagerank(edges, iterations=10).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-15)


@pytest.mark.parametrize("seed", [4, 5])
def test_pagerank_with_listed_nodes_matches_model(spark, seed):
    rows = random_edges(seed)
    kept = [(s, t) for s, t in rows if s != t]
    all_nodes = sorted({x for e in kept for x in e})
    listed = all_nodes[::2] + ["isolated"]
    edges = clean_edges(spark.createDataFrame(rows, "src string, dst string"))
    nodes = spark.createDataFrame([(x,) for x in listed], "node string")
    expected = model_pagerank(kept, listed)
    got = {r["node"]: r["rank"] for r in pr.pagerank(edges, nodes, iterations=10).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-15)


@pytest.mark.parametrize("seed", [6, 7, 8])
def test_triangles_match_model(spark, seed):
    rows = random_edges(seed, n_nodes=20, n_edges=120)
    edges = clean_edges(spark.createDataFrame(rows, "src string, dst string"))
    und = graph.undirected_edges(edges)
    got = {tuple(r) for r in triangles.triangles(und).collect()}
    assert got == model_triangles([(s, t) for s, t in rows if s != t])


def test_salting_inside_pagerank_changes_nothing(spark):
    rows = random_edges(9, n_nodes=30, n_edges=200)
    edges = clean_edges(spark.createDataFrame(rows, "src string, dst string"))
    plain = {r["node"]: r["rank"] for r in pr.pagerank(edges).collect()}
    spread = pr.run_pagerank(edges, rows_per_bucket=2).ranks
    salted = {r["node"]: r["rank"] for r in spread.collect()}
    assert plain.keys() == salted.keys()
    assert all(math.isclose(plain[k], salted[k], rel_tol=1e-9) for k in plain)


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_chunked_neighbour_lists_find_each_triangle_once(spark, chunk):
    rows = random_edges(10, n_nodes=18, n_edges=150)
    edges = clean_edges(spark.createDataFrame(rows, "src string, dst string"))
    und = graph.undirected_edges(edges)
    got = [tuple(r) for r in triangles.triangles(und, chunk=chunk).collect()]
    assert len(got) == len(set(got))
    assert set(got) == model_triangles([(s, t) for s, t in rows if s != t])


def test_ranks_move_only_where_they_change(spark, monkeypatch):
    """Chains, loops, sources and dead ends over two days rank as in a traced run, which updates all nodes."""
    rows = [("s1", "a"), ("s1", "b"), ("s2", "a"), ("a", "b"), ("b", "a"), ("a", "end"), ("b", "c"), ("c", "end")]
    edges = spark.createDataFrame([(u, v, day) for day in (1, 2) for u, v in rows[day - 1 :]], "src string, dst string, day int")
    moved = []
    incoming = pr._incoming

    def counted(links, ranks):
        moved.append((links.count(), ranks.count()))
        return incoming(links, ranks)

    monkeypatch.setattr(pr, "_incoming", counted)
    for iterations in (1, 4):
        moved.clear()
        plain = pr.run_pagerank(edges, iterations=iterations, by=["day"]).ranks
        # Of 15 edges, a-b, b-a and b-c of each day join nodes whose ranks change and are passed on.
        assert moved == [(6, 6)] * (iterations - 1) + [(10, 6)]
        traced = pr.run_pagerank(edges, iterations=iterations, by=["day"], trace=True).ranks
        got, want = ({(r.day, r.node): r["rank"] for r in x.collect()} for x in (plain, traced))
        assert got == pytest.approx(want, rel=1e-12) and len(got) == 12


def test_nodes_that_share_a_number_get_new_ones(spark, monkeypatch):
    """Made-up graph whose first node numbers are forced to coincide."""
    rows = [(f"n{i % 13}", f"n{i * i % 11}") for i in range(60) if i % 13 != i * i % 11]
    edges = spark.createDataFrame(rows, "src string, dst string")
    want = {r.node: r.rank for r in pr.run_pagerank(edges, iterations=4).ranks.collect()}
    number, seeds = pr._number, set()

    def few(seed, *columns):
        seeds.add(seed)
        return F.pmod(number(seed, *columns), F.lit(5 if seed < 2 else 1 << 62))

    monkeypatch.setattr(pr, "_number", few)
    got = {r.node: r.rank for r in pr.run_pagerank(edges, iterations=4).ranks.collect()}
    assert seeds == {0, 1, 2}
    assert got == pytest.approx(want, rel=1e-12)
