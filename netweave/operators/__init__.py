"""Graph operators: preparation, PageRank, triangles, per-day analysis, skew."""

from netweave.operators import graph, pagerank, skew, temporal, triangles

__all__ = ["graph", "pagerank", "skew", "temporal"]
