"""Sources and sinks: edge, node and link loaders, graph views, result tables."""

from netweave.sources.edges import (
    clean_edges,
    clean_nodes,
    quarantine_edges,
    read_edges,
    read_links,
    read_nodes,
    read_table,
    split_edges,
)

__all__ = [
    "clean_edges",
    "clean_nodes",
    "quarantine_edges",
    "read_edges",
    "read_links",
    "read_nodes",
    "read_table",
    "split_edges",
]
