"""Results worked out by hand on a few made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from netweave.operators import arrivals, graph, skew, temporal, triangles
from netweave.operators import pagerank as pr
from netweave.plans import jobs
from netweave.session import checkpoint_dir, scratch_tables

DAY1, DAY2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def pairs(spark, text, names="src string, dst string"):
    return spark.createDataFrame([tuple(p) for p in text.split()], names)


@pytest.fixture(scope="module")
def dated(spark):
    """Day 1: a triangle a, b, c and a repeat; day 2: a path over the same nodes."""
    made = [("ab", 1), ("ab", 1), ("bc", 1), ("ca", 1), ("ab", 2), ("cb", 2)]
    return spark.createDataFrame(
        [(p[0], p[1], dt.datetime(2026, 1, d, 12)) for p, d in made], "src string, dst string, timestamp timestamp_ntz"
    )


def test_graph_sizes_and_node_lists(spark):
    edges, nodes = pairs(spark, "ab ab ac xb"), spark.createDataFrame([("a",), ("b",), ("z",)], "node string")
    assert rows(graph.graph_size(edges)) == [(4, 4)]
    assert rows(graph.graph_size(edges, nodes)) == [(3, 4)]
    assert rows(graph.isolated_nodes(nodes, edges)) == [("z",)]
    assert rows(graph.unlisted_endpoints(edges, nodes)) == [("c", 1), ("x", 1)]
    assert [tuple(r) for r in graph.top_degree_nodes(graph.undirected_edges(edges), 3).collect()] == [("a", 2), ("b", 2), ("c", 1)]


def test_daily_figures(dated):
    assert rows(temporal.snapshot_days(dated)) == [(DAY1,), (DAY2,)]
    assert rows(temporal.daily_graph_size(dated)) == [(DAY1, 3, 4), (DAY2, 3, 2)]
    assert rows(temporal.daily_triangle_counts(dated)) == [(DAY1, 3, 1), (DAY2, 2, 0)]
    assert rows(temporal.daily_heavy_keys(dated, 1)) == [(DAY1, "a", 2, 0.5), (DAY2, "a", 1, 0.5)]


def test_edges_into_hubs_are_spread(spark):
    """Forty pairs point at two linked hubs; a third hub leads nowhere and gets no lists."""
    made = [(f"n{i:02}", hub) for i in range(40) for hub in ("x", "y", "z")] + [("x", "y")]
    und = spark.createDataFrame(made, "u string, v string")
    chunks = triangles._neighbour_chunks(triangles.oriented_edges(und), [], 1000, 10)
    loads = triangles.edges_to_close(chunks, []).groupBy("y", "salt").count().collect()
    assert {r["y"] for r in loads} == {"x"}
    assert max(r["count"] for r in loads) < 25
    assert triangles.triangles(und, rows_per_bucket=10).count() == 40


def test_salted_join_sizes_its_buckets(spark):
    edges = spark.range(1000).select(F.lit("hub").alias("src"), F.col("id").cast("string").alias("dst"))
    heavy = skew.heavy_keys(edges).withColumn("number", F.ceil(F.col("edge_rows") / 100))
    loads = skew.salt_rows(edges, heavy, buckets="number").groupBy("salt").count().collect()
    assert len(loads) == 10 and max(r["count"] for r in loads) < 200
    right = spark.createDataFrame([("hub", 1.0)], "src string, rank double")
    assert rows(skew.salted_join(edges, right, rows_per_bucket=100)) == rows(edges.join(right, "src", "left"))
    ranks = spark.createDataFrame([("hub", 0.5), ("1", 0.5)], "node string, rank double")
    plain, salted = pr.pagerank_step(edges, ranks), pr.pagerank_step(edges, ranks, rows_per_bucket=10)
    assert rows(plain) == rows(salted)


def test_unequal_scores_are_reported(spark):
    a = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "dst string, score double")
    b = spark.createDataFrame([("x", 1.5), ("z", 2.0)], "dst string, score double")
    assert skew.scores_mismatch(a, a) == 0
    assert skew.scores_mismatch(a, b) == 3


def test_rows_that_join_to_the_same_text_are_sampled_apart(spark):
    made = [(f"{i}|b", "c") for i in range(200)] + [(f"{i}", "b|c") for i in range(200)]
    kept = rows(graph.sample_edges(spark.createDataFrame(made, "src string, dst string"), 0.5, 1))
    assert {s.split("|")[0] for s, d in kept if d == "c"} != {s for s, d in kept if d == "b|c"}


def test_arrival_times(spark):
    utc = dt.timezone.utc
    at = [dt.datetime(2026, 1, 1, 1, tzinfo=utc), dt.datetime(2026, 1, 2, 0, 0, 1, tzinfo=utc), dt.datetime(2026, 1, 5, tzinfo=utc)]
    log = spark.createDataFrame(
        [(None, "b", "2026-01-01 00:00:00", t) for t in at] + [("a", "b", "never", at[0]), ("a", "b", "never", at[1])],
        "src string, dst string, timestamp string, ingested_at timestamp",
    )
    assert rows(arrivals.late_arrival_profile(log)) == [(DAY1, 3, 2, 2, 1)]
    assert sorted(r["delay_ms"] for r in arrivals.redelivered_rows(log).collect()) == [82_801_000, 342_000_000]


def test_intermediate_tables_go_after_a_job_and_after_a_failure(spark, workdir):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    edges = pairs(spark, "ab bc ca cd")
    jobs.triangle_job(edges, f"{workdir}/out", 2)
    with scratch_tables(spark):
        assert triangles.triangles(graph.undirected_edges(edges)).count() == 1
        pr.pagerank(edges, iterations=1).collect()
    with pytest.raises(ValueError):
        pr.run_pagerank(edges.where("false"))
    assert set(os.listdir(folder)) == before
