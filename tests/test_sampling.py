"""Hash sampling: reproducible under any partitioning, exact extremes, per-copy decisions."""

import math

from pyspark.sql import functions as F

from netweave.operators import graph


def edges(spark, n=4000, copies=3):
    rows = [(str(i % 97), str(i)) for i in range(n)] * copies
    return spark.createDataFrame(rows, "src string, dst string")


def multiset(df):
    return sorted(map(tuple, df.collect()))


def test_same_rows_under_any_partitioning(spark):
    e = edges(spark)
    a = graph.sample_edges(e, 0.3, 11)
    b = graph.sample_edges(e.repartition(7), 0.3, 11)
    assert multiset(a) == multiset(b)


def test_extremes(spark):
    e = edges(spark, 500, 1)
    assert graph.sample_edges(e, 1.0, 11).count() == 500
    assert graph.sample_edges(e, 0.0, 11).count() == 0


def test_copies_share_a_decision_by_default(spark):
    counts = graph.sample_edges(edges(spark), 0.5, 3).groupBy("src", "dst").count()
    assert {r["count"] for r in counts.collect()} == {3}


def test_per_copy_decisions_are_independent_and_chunking_changes_nothing(spark):
    e = edges(spark, 2000, 5)
    whole = graph.sample_edges(e, 0.4, 11, per_copy=True)
    chunked = graph.sample_edges(e.repartition(3), 0.4, 11, per_copy=True, copies_per_task=2)
    assert multiset(whole) == multiset(chunked)
    n = 10000
    kept = whole.count()
    assert abs(kept - 0.4 * n) < 5 * math.sqrt(n * 0.4 * 0.6)
    per_pair = {r["count"] for r in whole.groupBy("src", "dst").count().collect()}
    assert len(per_pair) > 1


def test_per_copy_never_exceeds_input_copies(spark):
    e = edges(spark, 300, 4)
    got = graph.sample_edges(e, 0.9, 5, per_copy=True).groupBy("src", "dst").count()
    assert got.agg(F.max("count")).first()[0] <= 4
