"""Ready-made queries: PageRank on the interaction log, the link list and the
co-purchase network, with convergence traces, summaries and reports.

All use 10 iterations and damping 0.85.  "Derived" runs rank the distinct
endpoints; "listed" runs rank the node list's nodes with ``N`` taken from the
list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.functions.columns import is_present
from netweave.operators import graph
from netweave.operators import pagerank as pr
from netweave.plans import jobs, reports
from netweave.plans import sqlparts as q
from netweave.plans.tables import (
    copurchase_edges,
    interaction_edges,
    link_edges,
    listed_nodes,
    listed_types,
    raw_table,
)
from netweave.session import scratch_path

ITERATIONS = 10


def _final(sql_with: str, select: str = "SELECT node, rank FROM r10") -> str:
    return sql_with + select


def pagerank_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the PageRank job on the interaction log; returns the stored top-20."""
    output = scratch_path(spark, "pagerank-job")
    return jobs.pagerank_job(interaction_edges(spark, tables), output)


PAGERANK_JOB_SQL = _final(
    q.pagerank(q.CLEAN_EDGES), "SELECT node, rank FROM r10 ORDER BY rank DESC, node LIMIT 20"
)


def node_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store and return one row of measures for each node of the interaction log."""
    edges = interaction_edges(spark, tables, with_timestamp=True)
    return jobs.node_profile_job(edges, listed_types(spark, tables), scratch_path(spark, "node-profile-job"))


UNDIRECTED = q.undirected(q.CLEAN_EDGES)
NODE_PROFILE_SQL = _final(
    q.pagerank(q.CLEAN_EDGES),
    f"""
    SELECT r.node, t.type, o.n AS out_edges, i.n AS in_edges, d.degree, coalesce(c.n, 0) AS triangle_count,
           CASE WHEN d.degree < 2 THEN 0.0 ELSE coalesce(c.n, 0)::DOUBLE / (d.degree * (d.degree - 1) / 2)
           END AS local_clustering_coeff, r.rank, coalesce(a.n, 0) AS active_days
    FROM r10 r
    JOIN (SELECT node, count_if(sent) AS n FROM (SELECT src AS node, true AS sent FROM edges UNION ALL
          SELECT dst, false FROM edges) GROUP BY node) o USING (node)
    JOIN (SELECT node, count_if(NOT sent) AS n FROM (SELECT src AS node, true AS sent FROM edges UNION ALL
          SELECT dst, false FROM edges) GROUP BY node) i USING (node)
    JOIN ({q.degrees(UNDIRECTED)}) d USING (node)
    LEFT JOIN (SELECT node, count(*) AS n FROM (SELECT unnest([a, b, c]) AS node
               FROM ({q.triangles(UNDIRECTED)})) GROUP BY node) c USING (node)
    LEFT JOIN (SELECT node_id AS node, min(type) AS type FROM node_list GROUP BY node_id) t USING (node)
    LEFT JOIN (SELECT node, count(DISTINCT day) AS n FROM (SELECT src AS node, day FROM ({q.DATED_EDGES})
               UNION ALL SELECT dst, day FROM ({q.DATED_EDGES})) GROUP BY node) a USING (node)
    """,
)


def pagerank_step(spark: SparkSession, tables: str) -> DataFrame:
    """One PageRank update from the uniform vector over the derived nodes."""
    return pr.pagerank_step(interaction_edges(spark, tables))


PAGERANK_STEP_SQL = _final(q.pagerank(q.CLEAN_EDGES, iterations=1), "SELECT node, rank FROM r1")


def pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Ten PageRank updates over the interaction log's derived nodes."""
    return pr.pagerank(interaction_edges(spark, tables), iterations=ITERATIONS)


PAGERANK_SQL = _final(q.pagerank(q.CLEAN_EDGES))


def pagerank_explicit_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Ten PageRank updates over the node list's nodes."""
    return pr.pagerank(
        interaction_edges(spark, tables), listed_nodes(spark, tables), iterations=ITERATIONS
    )


PAGERANK_EXPLICIT_NODES_SQL = _final(q.pagerank(q.CLEAN_EDGES, q.LISTED_NODES))


def rank_distance(spark: SparkSession, tables: str) -> DataFrame:
    """L1 distance on common nodes between derived-node and listed-node ranks."""
    edges = interaction_edges(spark, tables)
    derived = pr.pagerank(edges, iterations=ITERATIONS)
    listed = pr.pagerank(edges, listed_nodes(spark, tables), iterations=ITERATIONS)
    return pr.rank_distance(derived, listed)


RANK_DISTANCE_SQL = (
    "SELECT count(*)::BIGINT AS common_nodes, coalesce(sum(abs(a.rank - b.rank)), 0) "
    f"AS l1_distance FROM ({_final(q.pagerank(q.CLEAN_EDGES))}) a "
    f"JOIN ({_final(q.pagerank(q.CLEAN_EDGES, q.LISTED_NODES))}) b ON a.node = b.node"
)


def pagerank_convergence(spark: SparkSession, tables: str) -> DataFrame:
    """L1 change and wall-clock time of each of ten iterations."""
    return pr.pagerank_convergence(interaction_edges(spark, tables), iterations=ITERATIONS)


def link_pagerank_convergence(spark: SparkSession, tables: str) -> DataFrame:
    """L1 change and time of each of ten iterations on the link list."""
    return pr.pagerank_convergence(link_edges(spark, tables), iterations=ITERATIONS)


def node_pagerank_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank held by each node type of the node list, with its 20 highest-ranked nodes."""
    records = raw_table(spark, tables, "node_list").where(is_present("node_id"))
    types = records.groupBy(F.col("node_id").cast("string").alias("node")).agg(F.min("type").alias("type"))
    ranks = pr.pagerank(interaction_edges(spark, tables), listed_nodes(spark, tables), ITERATIONS)
    return pr.ranks_by_type(ranks, types)


def top_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest-ranked nodes of the directed link graph, ties by id."""
    return pr.top_ranks(pr.pagerank(link_edges(spark, tables), iterations=ITERATIONS), 20)


TOP_RANKS_SQL = _final(
    q.pagerank(q.LINKS), "SELECT node, rank FROM r10 ORDER BY rank DESC, node LIMIT 20"
)


def pagerank_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Graph size, parameters and run time of PageRank on the interaction log."""
    return pr.pagerank_summary(interaction_edges(spark, tables), iterations=ITERATIONS)


def convergence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Convergence trace of the baseline run over the node list, labelled."""
    run = pr.run_pagerank(
        interaction_edges(spark, tables), listed_nodes(spark, tables), ITERATIONS, trace=True
    )
    run.release()
    return reports.convergence_report(run.trace_frame(), run.node_count, run.edge_count)


def top_nodes_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest-ranked listed nodes of the baseline run."""
    ranks = pr.pagerank(
        interaction_edges(spark, tables), listed_nodes(spark, tables), iterations=ITERATIONS
    )
    return reports.top_nodes_report(ranks, 20)


TOP_NODES_REPORT_SQL = _final(
    q.pagerank(q.CLEAN_EDGES, q.LISTED_NODES),
    "SELECT node AS id, rank FROM r10 ORDER BY rank DESC, id LIMIT 20",
)


def rank_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Total rank after ten iterations, dangling node count and the lost share."""
    edges = interaction_edges(spark, tables)
    ranks = pr.pagerank(edges, iterations=ITERATIONS)
    total = ranks.agg(F.sum("rank").alias("rank_sum"))
    dangling = graph.dangling_nodes(edges).agg(F.count(F.lit(1)).alias("dangling_nodes"))
    return graph.side_by_side(total, dangling).select(
        "rank_sum", "dangling_nodes", (F.lit(1.0) - F.col("rank_sum")).alias("lost_share")
    )


RANK_MASS_SQL = (
    f"SELECT s.rank_sum, d.dangling_nodes, 1 - s.rank_sum AS lost_share FROM "
    f"(SELECT sum(rank) AS rank_sum FROM ({_final(q.pagerank(q.CLEAN_EDGES))})) s, "
    f"(SELECT count(*)::BIGINT AS dangling_nodes FROM (SELECT DISTINCT dst FROM ({q.CLEAN_EDGES}) "
    f"EXCEPT SELECT src FROM ({q.CLEAN_EDGES}))) d"
)


def copurchase_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most central parts of the co-purchase network."""
    edges = copurchase_edges(spark, tables).select("src", "dst")
    return pr.top_ranks(pr.pagerank(edges, iterations=ITERATIONS), 20)


COPURCHASE_TOP_PRODUCTS_SQL = _final(
    q.pagerank(f"SELECT src, dst FROM ({q.BASKET_EDGES})"),
    "SELECT node, rank FROM r10 ORDER BY rank DESC, node LIMIT 20",
)
