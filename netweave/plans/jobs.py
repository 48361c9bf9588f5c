"""End-to-end jobs: run an analysis, store its tables, return the main one.

Every job writes its tables as headered-CSV folders named after the table
under ``output`` (replacing earlier runs) and returns the main table read
back from disk, so the returned DataFrame does not depend on intermediate
files.  ``run_all`` chains the four analyses over one persisted edge table
and returns the seven reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweave.operators.communities import communities, community_sizes, division_summary
from netweave.operators.graph import undirected_edges
from netweave.operators.pagerank import run_pagerank, summary_frame, top_ranks
from netweave.operators.profile import node_profile
from netweave.operators.skew import skew_scaling_study
from netweave.operators.temporal import daily_edges, rank_volatility
from netweave.operators.triangles import (
    approx_local_clustering,
    local_clustering,
    triangle_summary,
)
from netweave.plans import reports
from netweave.session import scratch_tables
from netweave.sources.results import NODE_SCHEMAS, RESULT_SCHEMAS, read_result, write_table


def _read_back(edges: DataFrame, output: str, name: str) -> DataFrame:
    schema = (RESULT_SCHEMAS | NODE_SCHEMAS)[name]
    return read_result(edges.sparkSession, f"{output.rstrip('/')}/{name}", schema)


def pagerank_job(
    edges: DataFrame,
    output: str,
    nodes: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
    top_n: int = 20,
) -> DataFrame:
    """PageRank with tracing; stores ``pagerank_top``, ``pagerank_convergence``
    and ``pagerank_summary`` and returns ``pagerank_top``.

    Raises ``ValueError`` when no node remains.
    """
    run = run_pagerank(edges, nodes, iterations, damping, trace=True)
    try:
        write_table(top_ranks(run.ranks, top_n), output, "pagerank_top", single_file=True)
        write_table(run.trace_frame(), output, "pagerank_convergence", single_file=True)
        write_table(summary_frame(run), output, "pagerank_summary", single_file=True)
    finally:
        run.release()
    return _read_back(edges, output, "pagerank_top")


def triangle_job(
    edges: DataFrame,
    output: str,
    top_k: int = 50,
    fraction: float = 0.3,
    seed: int = 17,
) -> DataFrame:
    """Exact and sampled triangles; stores the two clustering tables and
    ``triangle_summary`` and returns the summary."""
    und = undirected_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with scratch_tables(edges.sparkSession):
            exact = local_clustering(und, top_k).orderBy(F.desc("triangle_count"), F.asc("node"))
            write_table(exact, output, "triangle_high_degree_clustering", single_file=True)
        with scratch_tables(edges.sparkSession):
            approx = approx_local_clustering(und, top_k, fraction, seed).orderBy(
                F.desc("closed_pairs_estimate"), F.asc("node")
            )
            write_table(approx, output, "triangle_high_degree_clustering_approx", single_file=True)
        with scratch_tables(edges.sparkSession):
            summary = triangle_summary(und, fraction, seed)
            write_table(summary, output, "triangle_summary", single_file=True)
    finally:
        und.unpersist()
    return _read_back(edges, output, "triangle_summary")


def community_job(edges: DataFrame, output: str) -> DataFrame:
    """Divide the nodes into communities; stores ``node_communities``, ``communities``
    and ``community_summary`` and returns ``node_communities``."""
    und = undirected_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with scratch_tables(edges.sparkSession):
            write_table(communities(und), output, "node_communities")
        found = _read_back(edges, output, "node_communities")
        sizes = community_sizes(und, found)
        write_table(sizes.select("community", "node_count", "inner_edges"), output, "communities")
        write_table(division_summary(sizes), output, "community_summary", single_file=True)
    finally:
        und.unpersist()
    return found


def node_profile_job(edges: DataFrame, types: DataFrame, output: str) -> DataFrame:
    """Profile every node of edges with times; stores and returns ``node_profile``.

    Raises ``ValueError`` when no node remains, before anything stored earlier is replaced.
    """
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with scratch_tables(edges.sparkSession):
            write_table(node_profile(edges, types), output, "node_profile")
    finally:
        edges.unpersist()
    return _read_back(edges, output, "node_profile")


def temporal_job(
    edges: DataFrame,
    output: str,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Per-day PageRank and volatility; stores ``temporal_pagerank_by_day`` and
    ``temporal_volatility`` (both empty, with their columns, when no edge has
    a time) and returns ``temporal_volatility``."""
    daily = daily_edges(edges).select("src", "dst", "day")
    run = run_pagerank(daily, iterations=iterations, damping=damping, by=["day"])
    try:
        by_day = run.ranks.select("node", "rank", "day").orderBy(
            F.asc("day"), F.desc("rank"), F.asc("node")
        )
        write_table(by_day, output, "temporal_pagerank_by_day")
        vol = rank_volatility(run.ranks).orderBy(
            F.desc("rank_volatility"), F.desc("rank_range"), F.asc("node")
        )
        write_table(vol, output, "temporal_volatility")
    finally:
        run.release()
    return _read_back(edges, output, "temporal_volatility")


def skew_job(
    edges: DataFrame,
    output: str,
    fractions: Sequence[float] = (0.1, 0.3, 0.6, 1.0),
    k: int = 20,
    buckets: int = 8,
    seed: int = 11,
) -> DataFrame:
    """Heavy-key and salted-join study; stores and returns ``skew_scaling_summary``."""
    study = skew_scaling_study(edges, fractions, k, buckets, seed)
    write_table(study.orderBy("scale_fraction"), output, "skew_scaling_summary", single_file=True)
    return _read_back(edges, output, "skew_scaling_summary")


def run_all(
    edges: DataFrame,
    output: str,
    nodes: DataFrame | None = None,
    community: bool = True,
    temporal: bool = True,
    scale: bool = True,
    skew: bool = True,
    iterations: int = 10,
    damping: float = 0.85,
    top_n: int = 20,
    top_k: int = 20,
    fraction: float = 0.25,
    heavy_k: int = 10,
    buckets: int = 12,
    fractions: Sequence[float] = (0.3, 0.6, 1.0),
    seed: int = 17,
    scale_seed: int = 11,
) -> dict[str, DataFrame]:
    """The whole pipeline over one edge table (with times) and optional node list.

    Runs the PageRank job always, the triangle and per-day jobs when enabled,
    and the skew study when ``scale`` or ``skew`` is set; stores every table
    under ``output`` and returns the reports keyed ``convergence``,
    ``top_nodes``, ``community``, ``approx_community``, ``volatility``,
    ``scale`` and ``skew`` (disabled stages are absent).  The per-day stage
    uses ``max(5, iterations // 2)`` iterations.
    """
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    out: dict[str, DataFrame] = {}
    try:
        plain = edges.select("src", "dst")
        run = run_pagerank(plain, nodes, iterations, damping, trace=True)
        try:
            write_table(top_ranks(run.ranks, top_n), output, "pagerank_top", single_file=True)
            write_table(run.trace_frame(), output, "pagerank_convergence", single_file=True)
            write_table(summary_frame(run), output, "pagerank_summary", single_file=True)
        finally:
            run.release()
        top = _read_back(edges, output, "pagerank_top")
        out["convergence"] = reports.convergence_report(
            run.trace_frame(), run.node_count, run.edge_count
        )
        out["top_nodes"] = reports.top_nodes_report(top, top_n)
        final_delta = run.trace[-1][1] if run.trace else 0.0

        if community:
            triangle_job(plain, output, top_k, fraction, seed)
            out["community"] = reports.community_report(
                _read_back(edges, output, "triangle_high_degree_clustering")
            )
            out["approx_community"] = reports.approx_community_report(
                _read_back(edges, output, "triangle_high_degree_clustering_approx")
            )
        if temporal:
            vol = temporal_job(edges, output, max(5, iterations // 2), damping)
            out["volatility"] = reports.volatility_report(vol, 20)
        if scale or skew:
            study = skew_job(plain, output, fractions, heavy_k, buckets, scale_seed)
            if scale:
                out["scale"] = reports.scale_report(study, run.node_count, final_delta, iterations)
            if skew:
                out["skew"] = reports.skew_report(study, run.node_count, iterations)
    finally:
        edges.unpersist()
    return out
