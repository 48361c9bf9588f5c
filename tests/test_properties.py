"""Properties that must hold on real tables."""

import math

from pyspark.sql import functions as F

from netweave.operators import graph, skew, temporal, triangles
from netweave.operators import pagerank as pr
from netweave.plans.tables import interaction_edges, link_edges


def test_ranks_sum_to_one_without_dangling_nodes(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    assert math.isclose(pr.pagerank(e).agg(F.sum("rank")).first()[0], 1.0, rel_tol=1e-12)


def test_degrees_sum_to_twice_the_pairs(spark, sf001):
    und = graph.undirected_edges(link_edges(spark, sf001))
    assert graph.degrees(und).agg(F.sum("degree")).first()[0] == 2 * und.count()


def test_salted_join_equals_plain_join(spark, sf001):
    e = interaction_edges(spark, sf001)
    ranks = skew.uniform_ranks(e)
    plain = e.join(ranks, "src", "left").select("src", "dst", "rank")
    salted = skew.salted_join(e, ranks, k=20, buckets=8).select("src", "dst", "rank")
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert skew.scores_mismatch(skew.plain_scores(e, ranks), skew.salted_scores(e, ranks, 20, 8)) == 0


def test_salt_rows_invariants(spark, sf001):
    e = interaction_edges(spark, sf001)
    heavy = skew.heavy_keys(e, "src", 20)
    salted = skew.salt_rows(e, heavy, buckets=8).cache()
    assert salted.count() == e.count()
    hk = {r["src"] for r in heavy.collect()}
    light = salted.where(~F.col("src").isin(list(hk)))
    assert light.where(F.col("salt") != 0).count() == 0
    assert salted.agg(F.min("salt"), F.max("salt")).first() == (0, 7)
    spread = salted.where(F.col("src") == "100").groupBy("salt").count().collect()
    assert len(spread) == 8
    copies = salted.groupBy("src", "dst").agg(F.countDistinct("salt").alias("n"))
    assert copies.agg(F.max("n")).first()[0] == 1


def test_one_day_equals_plain_pagerank_on_that_day(spark, sf001):
    e = interaction_edges(spark, sf001, with_timestamp=True)
    daily = temporal.temporal_pagerank(e, iterations=5)
    day = daily.agg(F.min("day")).first()[0]
    one = temporal.daily_edges(e).where(F.col("day") == day).select("src", "dst")
    plain = {r["node"]: r["rank"] for r in pr.pagerank(one, iterations=5).collect()}
    got = {r["node"]: r["rank"] for r in daily.where(F.col("day") == day).collect()}
    assert plain.keys() == got.keys()
    assert all(math.isclose(plain[k], got[k], rel_tol=1e-9) for k in plain)


def test_repartitioning_changes_nothing(spark, sf001):
    e = interaction_edges(spark, sf001)
    a = {r["node"]: r["rank"] for r in pr.pagerank(e, iterations=3).collect()}
    b = {r["node"]: r["rank"] for r in pr.pagerank(e.repartition(3), iterations=3).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)
