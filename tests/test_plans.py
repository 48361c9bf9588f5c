"""Physical plans: filters reach the scan, no Python in the hot path, no
Cartesian products, and the timed skew joins really join."""

from netweave.operators import graph, skew, triangles
from netweave.plans.tables import interaction_edges, link_edges


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    p = plan(graph.out_degrees(interaction_edges(spark, sf001)))
    assert "PushedFilters: [IsNotNull(src), Not(EqualTo(src,)), IsNotNull(dst)" in p
    assert "ReadSchema: struct<src:string,dst:string>" in p


def test_no_python_and_no_cartesian_products(spark, sf001):
    und = graph.undirected_edges(link_edges(spark, sf001))
    e = interaction_edges(spark, sf001)
    for df in [
        triangles.triangles(und),
        triangles.local_clustering(und, 50),
        triangles.triangle_summary(und),
        graph.graph_size(e),
        skew.heavy_edge_ratio(e),
        skew.salted_join(e, skew.uniform_ranks(e)),
    ]:
        p = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p, bad


def test_timed_joins_keep_their_join(spark, sf001):
    e = interaction_edges(spark, sf001)
    ranks = skew.uniform_ranks(e)
    for df in (
        skew.plain_scores(e, ranks, join_hint="merge"),
        skew.salted_scores(e, ranks, 20, 8, join_hint="merge"),
    ):
        df.write.format("noop").mode("overwrite").save()
        assert "SortMergeJoin" in plan(df)


def test_heavy_key_table_is_the_only_broadcast_in_salting(spark, sf001):
    e = interaction_edges(spark, sf001)
    heavy = skew.heavy_keys(e, "src", 20)
    p = plan(skew.salt_rows(e, heavy))
    assert "BroadcastHashJoin" in p
    assert "TakeOrderedAndProject" in p


def test_pagerank_iteration_never_reshuffles_the_edge_table(spark, sf001, monkeypatch):
    from netweave.operators import pagerank as pr

    plans = []
    write = pr._reliable

    def spy(df, path):
        plans.append(plan(df))
        return write(df, path)

    monkeypatch.setattr(pr, "_reliable", spy)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pr.run_pagerank(interaction_edges(spark, sf001), iterations=1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = plans[0].splitlines()
    join = next(i for i, l in enumerate(lines) if "SortMergeJoin" in l and "salt" in l)
    scan = next(i for i, l in enumerate(lines) if i > join and "InMemoryTableScan" in l)
    assert "salt" in lines[scan] and "w#" in lines[scan]
    assert not any("Exchange" in l for l in lines[join:scan])
