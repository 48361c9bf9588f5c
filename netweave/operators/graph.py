"""Graph preparation: node sets, sizes, degrees, undirected views and sampling.

Inputs are clean edges (``src``, ``dst`` text ids, repeats kept) as produced
by :mod:`netweave.sources.edges`.  ``by`` names extra key columns (such as
``day``) that split the edge table into independent graphs; every operator
that takes it keys all of its work by those columns, so many graphs run in
one Spark job instead of one job each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweave.functions.columns import hash_keep
from netweave.session import shuffle_partitions


def _by(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every endpoint occurrence as ``node`` (two rows per edge), one scan."""
    keys = _by(by)
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("node"))


def derive_nodes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct endpoints of the edges, as ``node`` (per ``by`` group)."""
    keys = _by(by)
    return endpoints(edges, keys).distinct()


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Put one-row aggregates with distinct columns into a single row.

    The rows are stacked with ``unionByName`` and collapsed with ``max`` per
    column, which stays lazy and needs no join.
    """
    columns: list[str] = []
    stacked = None
    for r in rows:
        columns.extend(r.columns)
        stacked = r if stacked is None else stacked.unionByName(r, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def graph_size(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """One row: ``node_count`` (listed nodes, else distinct endpoints) and ``edge_count``."""
    node_set = nodes.select("node").distinct() if nodes is not None else derive_nodes(edges)
    n = node_set.agg(F.count(F.lit(1)).alias("node_count"))
    e = edges.agg(F.count(F.lit(1)).alias("edge_count"))
    return side_by_side(n, e)


def out_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edge rows per source, repeats counted, as ``src, out_degree``."""
    keys = _by(by)
    return edges.groupBy(*keys, "src").agg(F.count(F.lit(1)).alias("out_degree"))


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that receive edges but send none, as ``node``."""
    targets = edges.select(F.col("dst").alias("node")).distinct()
    sources = edges.select(F.col("src").alias("node")).distinct()
    return targets.join(sources, "node", "left_anti")


def isolated_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Listed nodes that are no edge's endpoint, as ``node`` (exact text match)."""
    return nodes.select("node").distinct().join(derive_nodes(edges), "node", "left_anti")


def unlisted_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Endpoints missing from the node list, with ``edge_rows`` touching each.

    ``edge_rows`` counts rows with the node as source plus rows with it as
    target, repeats included.  The count is aggregated before the anti-join,
    so only one row per endpoint reaches it.
    """
    touches = endpoints(edges).groupBy("node").agg(F.count(F.lit(1)).alias("edge_rows"))
    return touches.join(nodes.select("node").distinct(), "node", "left_anti")


def undirected_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct unordered pairs ``(u, v)`` with ``u < v`` in text order (per ``by`` group).

    Repeats and reversed edges merge; self-loops must already be removed.
    """
    return edges.select(
        *_by(by), F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).distinct()


def degrees(undirected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct neighbours per node of a simple undirected graph, as ``node, degree``."""
    keys = _by(by)
    return (
        undirected.select(*keys, F.explode(F.array("u", "v")).alias("node"))
        .groupBy(*keys, "node")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def top_degree_nodes(undirected: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` nodes of highest degree, ties broken by node id ascending."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return degrees(undirected).orderBy(F.desc("degree"), F.asc("node")).limit(k)


def sample_edges(
    edges: DataFrame,
    fraction: float,
    seed: int,
    columns: Sequence[str] = ("src", "dst"),
    per_copy: bool = False,
    copies_per_task: int = 1_000_000,
) -> DataFrame:
    """Keep each row with probability ``fraction``, reproducibly for ``seed``.

    The decision hashes the row's ``columns`` and the seed, so it does not
    depend on partitioning.  By default identical rows share one decision.

    With ``per_copy`` every copy of a repeated row is decided on its own:
    copies are counted per distinct row (a map-side combined aggregate) and
    copy number ``i`` joins the hash, which gives the same distribution as
    sampling each physical row independently.  Copies are regenerated in
    chunks of ``copies_per_task``; rows with more copies than that have
    their chunks spread over the cluster first, so a row repeated billions
    of times is not expanded by a single task.
    """
    cols = list(columns)
    if not per_copy:
        return edges.select(*cols).where(hash_keep(fraction, seed, *cols))
    if copies_per_task < 1:
        raise ValueError("copies_per_task must be positive")
    size = F.lit(copies_per_task).cast("bigint")
    counted = edges.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.where(F.col("_copies") <= size).select(
        *cols, F.lit(0).cast("bigint").alias("_chunk"), "_copies"
    )
    big = counted.where(F.col("_copies") > size)
    big_chunks = big.select(
        *cols,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / size)))
        .alias("_chunk"),
        "_copies",
    ).repartition(shuffle_partitions(edges.sparkSession), *cols, "_chunk")
    chunks = small.unionByName(big_chunks)
    first = F.col("_chunk") * size + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * size)
    copies = chunks.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))
    return copies.where(hash_keep(fraction, seed, *cols, "_copy")).select(*cols)
