"""Per-day analysis: daily snapshots, per-day PageRank and rank volatility.

Each calendar day's edges form their own graph (snapshots are not
cumulative).  All days are processed together: ``day`` is part of every
key, so one Spark job covers every day and the number of jobs does not grow
with the number of days.  A day is the UTC date of an instant timestamp (or
the wall-clock date of a ``timestamp_ntz``); late-arriving rows count on
their event day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netweave.functions.columns import calendar_day
from netweave.operators.components import connected_components
from netweave.operators.graph import undirected_edges
from netweave.operators.pagerank import run_pagerank, top_ranks
from netweave.operators.triangles import triangles


def daily_edges(edges: DataFrame) -> DataFrame:
    """Edges with a time, tagged with their calendar ``day``.

    Raises ``ValueError`` when the edges have no ``timestamp`` column (for
    example when they were loaded without times).
    """
    if "timestamp" not in edges.columns:
        raise ValueError(
            "per-day analysis needs a 'timestamp' column; load the edges with timestamps"
        )
    dtype = edges.schema["timestamp"].dataType
    return (
        edges.where(F.col("timestamp").isNotNull())
        .select("src", "dst", "timestamp", calendar_day("timestamp", dtype).alias("day"))
    )


def snapshot_days(edges: DataFrame) -> DataFrame:
    """Distinct days that have edges, ascending."""
    return daily_edges(edges).select("day").distinct().orderBy("day")


def daily_graph_size(edges: DataFrame) -> DataFrame:
    """Per day: ``node_count`` (distinct endpoints) and ``edge_count`` (rows).

    One pass: endpoint occurrences are counted per ``(day, node)`` and then
    per day; clean edges have two different ends, so every row adds exactly
    two occurrences and the row count is half their sum.
    """
    occurrences = (
        daily_edges(edges)
        .select("day", F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("day", "node")
        .agg(F.count(F.lit(1)).alias("_seen"))
    )
    return occurrences.groupBy("day").agg(
        F.count(F.lit(1)).alias("node_count"),
        (F.sum("_seen") / 2).cast("bigint").alias("edge_count"),
    )


def daily_triangle_counts(edges: DataFrame) -> DataFrame:
    """Per day: ``undirected_edge_count`` and ``triangle_count`` of that day's simple graph."""
    und = undirected_edges(daily_edges(edges), ["day"])
    sizes = und.groupBy("day").agg(F.count(F.lit(1)).alias("undirected_edge_count"))
    found = triangles(und, by=["day"]).groupBy("day").agg(F.count(F.lit(1)).alias("_found"))
    return sizes.join(found, "day", "left").select(
        "day", "undirected_edge_count", F.coalesce("_found", F.lit(0)).alias("triangle_count")
    )


def daily_components(edges: DataFrame) -> DataFrame:
    """Per day: ``component_count`` and the number of nodes of the ``largest_component``.

    A day's components are the parts into which its own edges join its nodes, direction
    ignored.  One loop finds those of all days.
    """
    found = connected_components(undirected_edges(daily_edges(edges), ["day"]), ["day"])
    sizes = found.groupBy("day", "component").agg(F.count(F.lit(1)).alias("nodes"))
    return sizes.groupBy("day").agg(
        F.count(F.lit(1)).alias("component_count"), F.max("nodes").alias("largest_component")
    )


def temporal_pagerank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Independent PageRank per day over that day's own nodes: ``node, rank, day``.

    A node absent on a day has no row for it.  No dated edge gives an empty
    table with the same columns.
    """
    daily = daily_edges(edges).select("src", "dst", "day")
    run = run_pagerank(daily, iterations=iterations, damping=damping, by=["day"])
    return run.ranks.select("node", "rank", "day")


def rank_changes(daily_ranks: DataFrame) -> DataFrame:
    """Each node's rank against its previous active day.

    Columns ``node, day, rank, prev_rank, abs_delta``; ``prev_rank`` is null
    and ``abs_delta`` 0 on a node's first day.  Days without the node are
    skipped, not read as zero.
    """
    w = Window.partitionBy("node").orderBy("day")
    prev = F.lag("rank").over(w)
    return daily_ranks.select(
        "node",
        "day",
        "rank",
        prev.alias("prev_rank"),
    ).withColumn(
        "abs_delta",
        F.coalesce(F.abs(F.col("rank") - F.col("prev_rank")), F.lit(0.0)),
    )


def rank_volatility(daily_ranks: DataFrame) -> DataFrame:
    """Per node: sample stddev of daily ranks (0 for one day), max, min, range, days."""
    return daily_ranks.groupBy("node").agg(
        F.coalesce(F.stddev_samp("rank"), F.lit(0.0)).alias("rank_volatility"),
        F.max("rank").alias("max_rank"),
        F.min("rank").alias("min_rank"),
        (F.max("rank") - F.min("rank")).alias("rank_range"),
        F.count(F.lit(1)).alias("window_count"),
    )


def daily_top_ranks(daily_ranks: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-ranked nodes of each day: ``day, position, node, rank``."""
    return top_ranks(daily_ranks, n, by=["day"])


def top_rank_movers(daily_ranks: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest changes from a node's previous active day.

    Columns ``node, day, prev_rank, rank, abs_delta``; ties by day then node.
    """
    changes = rank_changes(daily_ranks).where(F.col("prev_rank").isNotNull())
    return (
        changes.orderBy(F.desc("abs_delta"), F.asc("day"), F.asc("node"))
        .limit(n)
        .select("node", "day", "prev_rank", "rank", "abs_delta")
    )


def daily_heavy_keys(edges: DataFrame, k: int = 20) -> DataFrame:
    """Each day's ``k`` busiest sources and their share of that day's rows.

    Columns ``day, src, edge_rows, day_share``; ties by ``src`` ascending.
    Per-source counts are combined map-side, and the ``row_number <= k``
    filter lets Spark keep only ``k`` rows per day before the final sort.
    """
    per_src = daily_edges(edges).groupBy("day", "src").agg(F.count(F.lit(1)).alias("edge_rows"))
    w = Window.partitionBy("day").orderBy(F.desc("edge_rows"), F.asc("src"))
    top = per_src.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    totals = per_src.groupBy("day").agg(F.sum("edge_rows").alias("_day_rows"))
    return top.join(totals, "day").select(
        "day",
        "src",
        "edge_rows",
        (F.col("edge_rows") / F.col("_day_rows")).alias("day_share"),
    )
