"""Queries with wall-clock columns: every other column is checked against
SQL, and the timings for type and sign."""

import math

import pytest

from netweave.plans import ranking
from netweave.plans import sqlparts as q
from tests import oracle


def l1_trace_sql(nodes_sql=None, iterations=10):
    steps = " UNION ALL ".join(
        f"SELECT {i} AS iteration, sum(abs(a.rank - b.rank)) AS l1 FROM r{i} a "
        f"JOIN r{i - 1} b ON a.node = b.node"
        for i in range(1, iterations + 1)
    )
    return q.pagerank(q.CLEAN_EDGES, nodes_sql, iterations) + f"SELECT * FROM ({steps}) ORDER BY 1"


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


def scalar(con, sql):
    return con.execute(sql).fetchone()[0]


def test_convergence_trace(spark, sf001, con):
    rows = ranking.pagerank_convergence(spark, sf001).orderBy("iteration").collect()
    expected = con.execute(l1_trace_sql()).fetchall()
    assert [r["iteration"] for r in rows] == list(range(1, 11))
    for r, (_, l1) in zip(rows, expected):
        assert math.isclose(r["l1_delta"], l1, rel_tol=1e-7)
        assert r["iteration_runtime_ms"] >= 0


def test_convergence_report(spark, sf001, con):
    rows = ranking.convergence_report(spark, sf001).collect()
    expected = con.execute(l1_trace_sql(q.LISTED_NODES)).fetchall()
    n = scalar(con, f"SELECT count(*) FROM ({q.LISTED_NODES})")
    e = scalar(con, f"SELECT count(*) FROM ({q.CLEAN_EDGES})")
    assert [r["iteration"] for r in rows] == list(range(1, 11))
    for r, (_, l1) in zip(rows, expected):
        assert r["phase"] == "pagerank_baseline"
        assert (r["graphNodes"], r["graphEdges"]) == (n, e)
        assert math.isclose(r["l1Delta"], l1, rel_tol=1e-7)
        assert r["runtimeMs"] >= 0


def test_pagerank_summary(spark, sf001, con):
    row = ranking.pagerank_summary(spark, sf001).first()
    n = scalar(con, f"SELECT count(*) FROM (SELECT src FROM ({q.CLEAN_EDGES}) UNION SELECT dst FROM ({q.CLEAN_EDGES}))")
    e = scalar(con, f"SELECT count(*) FROM ({q.CLEAN_EDGES})")
    assert (row["node_count"], row["edge_count"], row["iterations"], row["damping"]) == (n, e, 10, 0.85)
    assert row["runtime_ms"] >= 0
