"""Ready-made queries: loading, cleaning and sizing the networks.

Each query takes ``(spark, tables)`` where ``tables`` is a folder of
parquet tables (see :mod:`netweave.plans.tables`) and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the
tables registered as views; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netweave.operators import graph
from netweave.plans import sqlparts as q
from netweave.plans.tables import (
    copurchase_edges,
    interaction_edges,
    link_edges,
    listed_nodes,
    raw_table,
    table_path,
    user_item_edges,
)
from netweave.session import scratch_path
from netweave.sources.edges import read_edges, split_edges
from netweave.sources.results import read_result, write_result

# --- node sets and sizes -------------------------------------------------------


def derive_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct endpoints of the interaction log's clean edges."""
    return graph.derive_nodes(interaction_edges(spark, tables))


DERIVED_NODES_SQL = (
    f"SELECT src AS node FROM ({q.CLEAN_EDGES}) UNION SELECT dst FROM ({q.CLEAN_EDGES})"
)


def graph_size(spark: SparkSession, tables: str) -> DataFrame:
    """Listed node count and clean edge-row count of the interaction network."""
    return graph.graph_size(interaction_edges(spark, tables), listed_nodes(spark, tables))


GRAPH_SIZE_SQL = (
    f"SELECT (SELECT count(*) FROM ({q.LISTED_NODES}))::BIGINT AS node_count, "
    f"(SELECT count(*) FROM ({q.CLEAN_EDGES}))::BIGINT AS edge_count"
)


def out_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Clean outgoing edge rows per source of the interaction log."""
    return graph.out_degrees(interaction_edges(spark, tables))


OUT_DEGREES_SQL = (
    f"SELECT src, count(*)::BIGINT AS out_degree FROM ({q.CLEAN_EDGES}) GROUP BY src"
)


def dangling_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes of the interaction log that receive edges but send none."""
    return graph.dangling_nodes(interaction_edges(spark, tables))


DANGLING_NODES_SQL = (
    f"SELECT DISTINCT dst AS node FROM ({q.CLEAN_EDGES}) "
    f"EXCEPT SELECT src FROM ({q.CLEAN_EDGES})"
)


def isolated_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Listed nodes without any clean edge in the interaction log."""
    return graph.isolated_nodes(listed_nodes(spark, tables), interaction_edges(spark, tables))


ISOLATED_NODES_SQL = f"{q.LISTED_NODES} EXCEPT ({DERIVED_NODES_SQL})"


def unlisted_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Endpoints missing from the node list and the clean rows touching each."""
    return graph.unlisted_endpoints(interaction_edges(spark, tables), listed_nodes(spark, tables))


UNLISTED_ENDPOINTS_SQL = (
    f"SELECT node, count(*)::BIGINT AS edge_rows FROM (SELECT src AS node FROM ({q.CLEAN_EDGES}) "
    f"UNION ALL SELECT dst FROM ({q.CLEAN_EDGES})) "
    f"WHERE node NOT IN (SELECT node FROM ({q.LISTED_NODES})) GROUP BY node"
)

# --- undirected link graph -----------------------------------------------------


def undirected_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The link list as a simple undirected graph ``u < v``."""
    return graph.undirected_edges(link_edges(spark, tables))


UNDIRECTED_LINKS = q.undirected(q.LINKS)
UNDIRECTED_EDGES_SQL = UNDIRECTED_LINKS


def degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct neighbours per node of the undirected link graph."""
    return graph.degrees(graph.undirected_edges(link_edges(spark, tables)))


DEGREES_SQL = q.degrees(UNDIRECTED_LINKS)


def top_degree_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 link-graph nodes with the most distinct neighbours, ties by id."""
    return graph.top_degree_nodes(graph.undirected_edges(link_edges(spark, tables)), 50)


TOP_DEGREE_NODES_SQL = f"SELECT * FROM ({DEGREES_SQL}) ORDER BY degree DESC, node ASC LIMIT 50"

# --- sampling ------------------------------------------------------------------


def sample_edges(spark: SparkSession, tables: str) -> DataFrame:
    """A reproducible 30% of the interaction log's clean edge rows (seed 11)."""
    return graph.sample_edges(interaction_edges(spark, tables), 0.3, 11)


SAMPLE_EDGES_SQL = (
    f"SELECT src, dst FROM ({q.CLEAN_EDGES}) WHERE {q.hash_keep(0.3, 11, 'src', 'dst')}"
)

# --- loaders -------------------------------------------------------------------


def read_edges_query(spark: SparkSession, tables: str) -> DataFrame:
    """The interaction log as clean timestamped edges (unreadable times become null)."""
    return read_edges(spark, table_path(tables, "edge_log"), with_timestamp=True)


READ_EDGES_SQL = q.TIMED_EDGES.replace(" AS ts ", " AS timestamp ")


def read_nodes_query(spark: SparkSession, tables: str) -> DataFrame:
    """The node list as distinct present ids."""
    return listed_nodes(spark, tables)


READ_NODES_SQL = q.LISTED_NODES


def read_links_query(spark: SparkSession, tables: str) -> DataFrame:
    """The link list as clean edges with decimal-text ids."""
    return link_edges(spark, tables)


READ_LINKS_SQL = q.LINKS


def result_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Store the clean timestamped interaction log as CSV twice and read it back.

    The second write replaces the first; the rows read back with the
    declared schema equal the rows written.
    """
    edges = read_edges(spark, table_path(tables, "edge_log"), with_timestamp=True)
    path = scratch_path(spark, "round-trip") + "/edges"
    write_result(edges, path)
    write_result(edges, path)
    return read_result(spark, path, "src string, dst string, timestamp timestamp")


RESULT_ROUND_TRIP_SQL = READ_EDGES_SQL


def quarantine_bad_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Interaction-log rows that fail a check, with the reason.

    The quarantined rows are stored in their own table and the remaining
    rows are passed on unchanged; the query returns the stored quarantine.
    """
    raw = raw_table(spark, tables, "edge_log")
    path = scratch_path(spark, "quarantine")
    passed = split_edges(raw, path + "/quarantine")
    passed.write.mode("overwrite").parquet(path + "/accepted")
    return spark.read.parquet(path + "/quarantine").select(
        "src", "dst", "timestamp", "ingested_at", "reason"
    )


QUARANTINE_BAD_EDGES_SQL = (
    "SELECT src, dst, timestamp, ingested_at, reason FROM (SELECT *, CASE "
    "WHEN src IS NULL OR dst IS NULL OR src = '' OR dst = '' THEN 'missing_endpoint' "
    "WHEN src = dst THEN 'self_loop' "
    f"WHEN timestamp IS NOT NULL AND ({q.PARSED_TIME}) IS NULL THEN 'bad_timestamp' "
    "END AS reason FROM edge_log) WHERE reason IS NOT NULL"
)

# --- derived graph views -------------------------------------------------------


def basket_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Co-purchase edges: every two parts on the same order."""
    return copurchase_edges(spark, tables)


BASKET_EDGES_SQL = q.BASKET_EDGES


def activity_edges(spark: SparkSession, tables: str) -> DataFrame:
    """User-to-item edges from the event log."""
    return user_item_edges(spark, tables)


ACTIVITY_EDGES_SQL = q.ACTIVITY_EDGES

