"""Components, communities, node profiles and joins on hubs, against plain Python models."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from netweave.operators import skew, temporal, triangles


def united(pairs):
    """Smallest member of each node's component, by union-find."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_daily_components_equal_union_find(spark):
    """Random days beside one that is a path of 400 nodes in mixed order and one with a hub."""
    rng = random.Random(3)
    names = [f"{i:03}" for i in range(400)]
    rng.shuffle(names)
    made = [(a, b, 1) for a, b in zip(names, names[1:])] + [("hub", n, 2) for n in names[:200]]
    for day in range(3, 8):
        made += [(*rng.sample(names[:60], 2), day) for _ in range(10 * day)]
    made += made[-30:] + [(b, a, d) for a, b, d in made[-50:]]
    edges = spark.createDataFrame(
        [(a, b, dt.datetime(2026, 1, d, 9)) for a, b, d in made] + [("x", "y", None)],
        "src string, dst string, timestamp timestamp_ntz",
    )
    by_day = defaultdict(list)
    for a, b, d in made:
        by_day[dt.date(2026, 1, d)].append((a, b))
    expected = {d: Counter(united(p).values()) for d, p in by_day.items()}
    got = {r["day"]: (r["component_count"], r["largest_component"]) for r in temporal.daily_components(edges).collect()}
    assert got == {d: (len(c), max(c.values())) for d, c in expected.items()}


def planted_groups(rng, groups=6, size=12):
    """Edges of dense groups with one edge from each to the next."""
    made = []
    for g in range(groups):
        nodes = [f"g{g}n{i:02}" for i in range(size)]
        made += [(a, b) for i, a in enumerate(nodes) for b in nodes[i + 1 :] if rng.random() < 0.7]
        made.append((nodes[0], f"g{(g + 1) % groups}n01"))
    return made


def test_no_task_gets_all_rows_of_a_hub(spark):
    """Of a hub's 20,000 edges no partition of the join holds more than a few buckets."""
    hub = spark.range(20_000).select(F.lit("hub").alias("u"), F.col("id").cast("string").alias("v"))
    edges = hub.unionByName(spark.range(500).select(F.col("id").cast("string").alias("u"), F.lit("w").alias("v")))
    degrees = edges.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        joined = skew.spread_join(edges, degrees, ["u"], ["v"], rows_per_bucket=500)
        loads = joined.where("u = 'hub'").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in loads) == 20_000
        assert max(r["count"] for r in loads) < 3_500
    finally:
        for name, value in (("autoBroadcastJoinThreshold", None), ("adaptive.enabled", None), ("shuffle.partitions", "8")):
            spark.conf.unset(f"spark.sql.{name}") if value is None else spark.conf.set(f"spark.sql.{name}", value)
    assert sorted(joined.collect()) == sorted(edges.join(degrees, "u").collect())


def test_spread_join_keeps_unmatched_rows(spark):
    left = spark.createDataFrame([("a", 1)] * 9 + [("b", 2), (None, 3)], "k string, x int")
    right = spark.createDataFrame([("a", 7)], "k string, y int")
    got = skew.spread_join(left, right, ["k"], ["x"], "left", rows_per_bucket=2)
    assert sorted(got.collect(), key=repr) == sorted(left.join(right, "k", "left").collect(), key=repr)


def test_triangles_with_spread_hubs(spark, monkeypatch):
    """Tiny buckets everywhere give the same triangles as plain joins."""
    rng = random.Random(2)
    made = {tuple(sorted(rng.sample([f"{i:02}" for i in range(30)], 2))) for _ in range(150)}
    made |= {("00", f"{i:02}") for i in range(1, 30)}
    und = spark.createDataFrame(sorted(made), "u string, v string")
    plain = sorted(triangles.triangles(und).collect())
    exact = sorted(triangles.local_clustering(und, 5).collect())
    spread = lambda *a, rows=None, **b: skew.spread_join(*a, rows_per_bucket=3, **b)
    monkeypatch.setattr(triangles, "spread_join", spread)
    assert sorted(triangles.triangles(und).collect()) == plain
    assert sorted(triangles.local_clustering(und, 5).collect()) == exact


def test_frequent_keys_find_the_heavy_ones(spark):
    keys = ["a"] * 500 + ["b"] * 300 + [f"n{i}" for i in range(200)]
    found = skew.frequent_keys(spark.createDataFrame([(k,) for k in keys], "src string"), k=2)
    assert {tuple(r) for r in found.collect()} == {("a", 500), ("b", 300)}
