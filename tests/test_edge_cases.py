"""Edge cases: cycles, cliques, stars, text ids, gaps, missing times, empty input."""

import pytest
from pyspark.sql import functions as F

from netweave.operators import graph, skew, temporal, triangles
from netweave.operators import pagerank as pr
from netweave.sources.edges import clean_edges, read_edges


def edges_of(spark, rows, with_time=False):
    if with_time:
        df = spark.createDataFrame(rows, "src string, dst string, timestamp string")
        return clean_edges(df, timestamp="timestamp")
    return clean_edges(spark.createDataFrame(rows, "src string, dst string"))


def test_cycle_keeps_uniform_ranks(spark):
    e = edges_of(spark, [("a", "b"), ("b", "c"), ("c", "a")])
    run = pr.run_pagerank(e, iterations=5, trace=True)
    assert all(abs(r["rank"] - 1 / 3) < 1e-12 for r in run.ranks.collect())
    assert all(abs(d) < 1e-12 for _, d, _ in run.trace)
    assert [r["node"] for r in pr.top_ranks(run.ranks, 2).collect()] == ["a", "b"]


def test_star_has_no_triangles_and_full_heavy_ratio(spark):
    e = edges_of(spark, [("hub", f"leaf{i}") for i in range(50)])
    und = graph.undirected_edges(e)
    assert triangles.triangle_count(und).first()[0] == 0
    assert skew.heavy_edge_ratio(e, 1).first()[0] == 1.0


def test_text_ids_are_exact(spark):
    e = edges_of(spark, [("007", "7"), ("9", "10")])
    assert graph.derive_nodes(e).count() == 4
    und = sorted(map(tuple, graph.undirected_edges(e).collect()))
    assert ("10", "9") in und


def test_csv_ids_keep_leading_zeros(spark, workdir):
    path = f"{workdir}/edges.csv"
    with open(path, "w") as f:
        f.write("src,dst\n007,7\n1.50,1.5\n")
    e = read_edges(spark, path)
    assert sorted(map(tuple, e.collect())) == [("007", "7"), ("1.50", "1.5")]


def test_gap_days_use_the_latest_earlier_day(spark):
    rows = [
        ("x", "y", "2026-01-01 10:00:00"),
        ("y", "z", "2026-01-02 10:00:00"),
        ("x", "z", "2026-01-03 10:00:00"),
    ]
    ranks = temporal.temporal_pagerank(edges_of(spark, rows, True), iterations=3)
    changes = {(r["node"], str(r["day"])): r for r in temporal.rank_changes(ranks).collect()}
    day1 = changes[("x", "2026-01-01")]
    day3 = changes[("x", "2026-01-03")]
    assert day1["prev_rank"] is None and day1["abs_delta"] == 0.0
    assert day3["prev_rank"] == day1["rank"]
    vol = {r["node"]: r["window_count"] for r in temporal.rank_volatility(ranks).collect()}
    assert vol["x"] == 2


def test_missing_time_column_raises_clearly(spark):
    e = edges_of(spark, [("a", "b")])
    with pytest.raises(ValueError, match="timestamp"):
        temporal.daily_edges(e)


def test_missing_endpoint_column_raises(spark):
    df = spark.createDataFrame([("a",)], "src string")
    with pytest.raises(ValueError, match="dst"):
        clean_edges(df)


def test_empty_graph(spark):
    e = edges_of(spark, [])
    with pytest.raises(ValueError):
        pr.pagerank(e)
    und = graph.undirected_edges(e)
    assert triangles.triangle_count(und).first()[0] == 0
    assert skew.heavy_edge_ratio(e, 20).first()[0] == 0.0


def test_invalid_parameters(spark):
    e = edges_of(spark, [("a", "b")])
    with pytest.raises(ValueError):
        pr.pagerank(e, iterations=-1)
    with pytest.raises(ValueError):
        pr.pagerank(e, damping=1.5)
    with pytest.raises(ValueError):
        skew.salt_rows(e, e.select("src"), buckets=0)
    with pytest.raises(ValueError):
        skew.salted_join(e, e, how="full")


def test_zero_iterations_give_uniform_ranks(spark):
    e = edges_of(spark, [("a", "b"), ("b", "c")])
    run = pr.run_pagerank(e, iterations=0, trace=True)
    assert run.trace == []
    assert {r["rank"] for r in run.ranks.collect()} == {1 / 3}


def test_dangling_rank_is_lost(spark):
    e = edges_of(spark, [("a", "b"), ("b", "c")])
    total = pr.pagerank(e, iterations=5).agg(F.sum("rank")).first()[0]
    assert total < 1.0
    assert [r["node"] for r in graph.dangling_nodes(e).collect()] == ["c"]
