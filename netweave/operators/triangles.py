"""Triangles and local clustering, exact and from an edge sample.

Input is a simple undirected graph ``(u, v)`` with ``u < v`` in text order
(see :func:`netweave.operators.graph.undirected_edges`).

Enumeration orients every edge from the endpoint of lower ``(degree, id)``
to the higher one; ordering by degree first bounds every node's oriented
out-degree by ``sqrt(2m)`` and the work by ``O(m^1.5)`` (Suri and
Vassilvitskii, WWW 2011): a hub is ordered last, so it never pairs up its
own huge neighbourhood.  Each oriented edge then intersects the
out-neighbour lists of its two ends (carried in bounded chunks); each
triangle is found exactly once and is reported with its ids sorted.

The sampled estimator keeps each undirected edge with probability ``p``
(hash sampling, reproducible under any partitioning) and divides the
sampled triangle count by ``p^3``, which is unbiased (DOULION; Tsourakakis,
Kang, Miller and Faloutsos, KDD 2009).  Per-node estimates are not clamped
and may exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.columns import hash_keep
from netweave.operators.graph import _by, degrees, side_by_side, top_degree_nodes
from netweave.operators.skew import spread_join
from netweave.session import delete_path, scratch_path, write_parquet


def _lower_first(d_a, id_a, d_b, id_b):
    """True when ``(d_a, id_a)`` orders before ``(d_b, id_b)``."""
    return (d_a < d_b) | ((d_a == d_b) & (id_a < id_b))


def stored_edges(undirected: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the edges, which several steps read, at ``path``; also returns their number."""
    stored = write_parquet(undirected, path)
    return stored, stored.count()


def oriented_edges(undirected: DataFrame, by: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Edges ``x -> y`` oriented from lower to higher ``(degree, id)``, per ``by`` group.

    ``rows`` may tell the number of edges (see :func:`netweave.operators.skew.spread_join`).
    """
    keys = _by(by)
    deg = degrees(undirected, keys)
    du = deg.select(*keys, F.col("node").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(*keys, F.col("node").alias("v"), F.col("degree").alias("dv"))
    e = spread_join(undirected, du, [*keys, "u"], ["v"], rows=rows)
    e = spread_join(e, dv, [*keys, "v"], ["u"], rows=rows)
    u_first = _lower_first(F.col("du"), F.col("u"), F.col("dv"), F.col("v"))
    return e.select(
        *keys,
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("x"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("y"),
    )


def _shares(count: Column, size: int) -> Column:
    """How many shares of at most about ``size`` rows ``count`` rows make, at least one."""
    return F.greatest(F.lit(1), F.ceil(count / F.lit(size))).cast("int")


def _neighbour_chunks(
    oriented: DataFrame, keys: list[str], chunk: int, rows_per_bucket: int, rows: int | None = None
) -> DataFrame:
    """Each node's oriented out-neighbours as arrays of at most about ``chunk`` ids.

    A node with ``d`` out-neighbours gets ``parts = ceil(d / chunk)`` chunks
    and each neighbour goes to the chunk picked by its hash.  ``buckets``
    tells over how many join keys the edges into the node are spread.
    Columns ``[by...,] x, parts, buckets, part, nbrs``; an entry of ``nbrs`` is a
    neighbour ``y`` and its own number of buckets ``into``, null when it has no
    out-neighbours, since no triangle closes over such an edge.
    """
    outs = oriented.groupBy(*keys, F.col("x").alias("node")).agg(F.count(F.lit(1)).alias("outs"))
    ins = oriented.groupBy(*keys, F.col("y").alias("node")).agg(F.count(F.lit(1)).alias("ins"))
    sizes = outs.join(ins, [*keys, "node"], "left").select(
        *keys,
        "node",
        _shares(F.col("outs"), chunk).alias("parts"),
        _shares(F.coalesce("ins", F.lit(0)), rows_per_bucket).alias("buckets"),
    )
    into = sizes.select(*keys, F.col("node").alias("y"), F.col("buckets").alias("into"))
    sized = oriented.join(sizes.withColumnRenamed("node", "x"), [*keys, "x"])
    return (
        spread_join(sized, into, [*keys, "y"], ["x"], "left", rows=rows)
        .withColumn("part", F.pmod(F.xxhash64("y"), F.col("parts")).cast("int"))
        .groupBy(*keys, "x", "parts", "buckets", "part")
        .agg(F.collect_list(F.struct("y", "into")).alias("nbrs"))
    )


def edges_to_close(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Edges ``x -> y`` that a triangle may close over, with the out-neighbours ``nx`` of ``x``.

    An edge comes once for each chunk of its source.  ``salt`` spreads the edges into a
    node over its buckets.
    """
    salt = F.pmod(F.xxhash64("x"), F.col("e.into")).cast("int").alias("salt")
    usable = F.explode(F.filter("nbrs", lambda n: n["into"].isNotNull())).alias("e")
    ids = F.col("nbrs.y").alias("nx")
    single = chunks.where("parts = 1").select(*keys, "x", usable, ids)
    several = chunks.where("parts > 1")
    meeting = several.select(*keys, "x", "parts", usable).select(
        *keys, "x", "e", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    met = meeting.join(several.select(*keys, "x", "part", ids), [*keys, "x", "part"])
    return single.unionByName(met.drop("part")).select(*keys, "x", F.col("e.y").alias("y"), salt, "nx")


def triangles(
    undirected: DataFrame,
    chunk: int = 1_000,
    by: Sequence[str] = (),
    rows_per_bucket: int = 10_000,
) -> DataFrame:
    """Every triangle once, as ``a < b < c`` in text order, per ``by`` group.

    For every oriented edge ``x -> y`` the common out-neighbours of ``x``
    and ``y`` close triangles ``(x, y, z)``; with the degree orientation each
    triangle is found on exactly one edge.  The out-neighbour lists travel
    as bounded chunks (see ``chunk``): a common neighbour lies in exactly one
    chunk of each list, so every chunk pair is intersected once and no
    triangle is counted twice.

    Edges into a node without out-neighbours close nothing and are dropped
    before any list is attached; edges into other hubs are spread over join
    keys of about ``rows_per_bucket`` rows, each with its own copy of the
    hub's (short) list.

    The edges, their orientation and the chunks are written under the session's
    checkpoint folder, each until the next is there.  :func:`netweave.session.scratch_tables`
    deletes the chunks.
    """
    keys = _by(by)
    spark = undirected.sparkSession
    path = scratch_path(spark, "triangles")
    stored, rows = stored_edges(undirected.select(*keys, "u", "v"), f"{path}/pairs")
    oriented = write_parquet(oriented_edges(stored, keys, rows), f"{path}/edges")
    delete_path(spark, f"{path}/pairs")
    chunks = write_parquet(_neighbour_chunks(oriented, keys, chunk, rows_per_bucket, rows), f"{path}/chunks")
    delete_path(spark, f"{path}/edges")
    lists = chunks.select(
        *keys,
        F.col("x").alias("y"),
        F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt"),
        F.col("nbrs.y").alias("ny"),
    )
    closed = edges_to_close(chunks, keys).join(lists, [*keys, "y", "salt"])
    tri = closed.select(
        *keys, "x", "y", F.explode(F.array_intersect("nx", "ny")).alias("z")
    ).select(*keys, F.array_sort(F.array("x", "y", "z")).alias("t"))
    return tri.select(
        *keys, F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c")
    )


def triangle_count(undirected: DataFrame) -> DataFrame:
    """One row: the exact ``triangle_count``."""
    return triangles(undirected).agg(F.count(F.lit(1)).alias("triangle_count"))


def node_triangle_counts(tris: DataFrame) -> DataFrame:
    """Triangles per node, as ``node, triangle_count``; nodes in none get no row."""
    return (
        tris.select(F.explode(F.array("a", "b", "c")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("triangle_count"))
    )


def _counts_for(undirected: DataFrame, chosen: DataFrame, rows: int) -> DataFrame:
    """Triangles at each of a few ``chosen`` nodes: the edges between two of its neighbours.

    Every node near a chosen one gets the list of those it is near to, at most as
    long as ``chosen``; an edge counts for what the lists of its two ends share.
    """
    ends = undirected.unionByName(undirected.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = (
        ends.join(chosen.select(F.col("node").alias("u")), "u")
        .groupBy("v")
        .agg(F.collect_list("u").alias("near"))
    )
    from_u = near.select(F.col("v").alias("u"), F.col("near").alias("near_u"))
    between = spread_join(undirected, from_u, ["u"], ["v"], rows=rows)
    return (
        spread_join(between, near.withColumnRenamed("near", "near_v"), ["v"], ["u"], rows=rows)
        .select(F.explode(F.array_intersect("near_u", "near_v")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("triangle_count"))
    )


def _scale_up(count, fraction: float):
    """``count / p^3``, or 0 when nothing was sampled on purpose (``p = 0``)."""
    if fraction == 0:
        return F.lit(0.0)
    return count.cast("double") / F.lit(fraction**3)


def _pairs(col):
    return col.cast("double") * (col.cast("double") - 1.0) / 2.0


def local_clustering(undirected: DataFrame, top_k: int = 50) -> DataFrame:
    """Exact clustering of the ``top_k`` highest-degree nodes.

    Columns ``node, degree, triangle_count, local_clustering_coeff``; a
    missing count is 0 and the coefficient is 0 below degree 2.  Only
    edges between neighbours of these nodes are counted; the graph's other
    triangles are never listed.  The edges are written under the session's
    checkpoint folder first.
    """
    stored, rows = stored_edges(undirected, scratch_path(undirected.sparkSession, "clustering"))
    top = top_degree_nodes(stored, top_k)
    counts = _counts_for(stored, top, rows)
    joined = top.join(counts, "node", "left").select(
        "node", "degree", F.coalesce(F.col("triangle_count"), F.lit(0)).alias("triangle_count")
    )
    return joined.select(
        "node",
        "degree",
        "triangle_count",
        F.when(F.col("degree") < 2, F.lit(0.0))
        .otherwise(F.col("triangle_count") / _pairs(F.col("degree")))
        .alias("local_clustering_coeff"),
    )


def sample_undirected(undirected: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each undirected edge with probability ``fraction`` (hash of seed, u, v)."""
    return undirected.where(hash_keep(fraction, seed, "u", "v"))


def sampled_triangle_count(undirected: DataFrame, fraction: float = 0.3, seed: int = 17) -> DataFrame:
    """One row ``sampled_triangle_count``: triangles with all three edges sampled."""
    return triangle_count(sample_undirected(undirected, fraction, seed)).withColumnRenamed(
        "triangle_count", "sampled_triangle_count"
    )


def approx_triangle_count(undirected: DataFrame, fraction: float = 0.3, seed: int = 17) -> DataFrame:
    """One row: ``sampled_triangle_count`` and ``approx_triangle_estimate = count / p^3``."""
    return sampled_triangle_count(undirected, fraction, seed).select(
        "sampled_triangle_count",
        _scale_up(F.col("sampled_triangle_count"), fraction).alias("approx_triangle_estimate"),
    )


def approx_local_clustering(
    undirected: DataFrame,
    top_k: int = 50,
    fraction: float = 0.3,
    seed: int = 17,
) -> DataFrame:
    """Estimated clustering of the ``top_k`` nodes of highest **exact** degree.

    Columns ``node, degree, sampled_triangle_count, closed_pairs_estimate,
    local_clustering_coeff_approx`` with ``closed_pairs_estimate =
    sampled_triangle_count / p^3``; 0 below degree 2; not clamped.
    """
    stored, rows = stored_edges(undirected, scratch_path(undirected.sparkSession, "clustering"))
    top = top_degree_nodes(stored, top_k)
    counts = _counts_for(sample_undirected(stored, fraction, seed), top, rows)
    joined = top.join(counts, "node", "left").select(
        "node",
        "degree",
        F.coalesce(F.col("triangle_count"), F.lit(0)).alias("sampled_triangle_count"),
    )
    est = _scale_up(F.col("sampled_triangle_count"), fraction)
    return joined.select(
        "node",
        "degree",
        "sampled_triangle_count",
        est.alias("closed_pairs_estimate"),
        F.when(F.col("degree") < 2, F.lit(0.0))
        .otherwise(est / _pairs(F.col("degree")))
        .alias("local_clustering_coeff_approx"),
    )


def triangle_summary(undirected: DataFrame, fraction: float = 0.3, seed: int = 17) -> DataFrame:
    """One row: ``undirected_edge_count, exact_triangle_count, sampled_triangle_count,
    edge_sample_fraction, approx_triangle_estimate``."""
    edges = undirected.agg(F.count(F.lit(1)).alias("undirected_edge_count"))
    exact = triangle_count(undirected).withColumnRenamed("triangle_count", "exact_triangle_count")
    approx = approx_triangle_count(undirected, fraction, seed)
    return side_by_side(edges, exact, approx).select(
        "undirected_edge_count",
        "exact_triangle_count",
        "sampled_triangle_count",
        F.lit(float(fraction)).alias("edge_sample_fraction"),
        "approx_triangle_estimate",
    )
