"""Standard inputs of the ready-made queries, read from one folder of tables.

The folder holds one parquet file per table: ``edge_log`` (timestamped
interaction log with text ids), ``node_list`` (node records), ``link_pairs``
(undated links with integer ids), and, for the derived graph views,
``lineitem``, ``part`` and ``events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netweave.sources.edges import read_edges, read_links, read_nodes, read_table
from netweave.sources.views import activity_edges, basket_edges


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def raw_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables, name))


def interaction_edges(spark: SparkSession, tables: str, with_timestamp: bool = False) -> DataFrame:
    """Clean edges of the interaction log (``edge_log``)."""
    return read_edges(spark, table_path(tables, "edge_log"), with_timestamp=with_timestamp)


def listed_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct present ids of the node list (``node_list``)."""
    return read_nodes(spark, table_path(tables, "node_list"))


def listed_types(spark: SparkSession, tables: str) -> DataFrame:
    """``node, type`` of every record of the node list; ids may repeat."""
    return raw_table(spark, tables, "node_list").selectExpr("string(node_id) as node", "type")


def link_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Clean directed links of ``link_pairs`` with decimal-text ids."""
    return read_links(spark, table_path(tables, "link_pairs"))


def copurchase_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Co-purchase edges between parts on the same order (``lineitem``)."""
    return basket_edges(raw_table(spark, tables, "lineitem"))


def user_item_edges(spark: SparkSession, tables: str) -> DataFrame:
    """User-to-item edges of the event log (``events``)."""
    return activity_edges(raw_table(spark, tables, "events"))
