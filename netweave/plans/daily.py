"""Ready-made queries: per-day snapshots, per-day PageRank and rank movement.

Dated edges are the interaction log's clean rows whose time text is a real
``yyyy-MM-dd HH:mm:ss[.f]`` instant, read as UTC; ``day`` is its date.  Every
day is an independent graph with its own node count, and all days run in
one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netweave.operators import arrivals
from netweave.operators import temporal as tm
from netweave.plans import jobs, reports
from netweave.plans import sqlparts as q
from netweave.plans.tables import interaction_edges, raw_table, user_item_edges
from netweave.session import scratch_path

ITERATIONS = 10


def _timed(spark: SparkSession, tables: str) -> DataFrame:
    return interaction_edges(spark, tables, with_timestamp=True)


DAY_EDGES = f"SELECT day, src, dst FROM ({q.DATED_EDGES})"


def _daily_ranks_sql(iterations: int = ITERATIONS, edges_sql: str = DAY_EDGES) -> str:
    return q.pagerank(edges_sql, iterations=iterations, by=("day",)) + (
        f"SELECT node, rank, day FROM r{iterations}"
    )


def daily_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Dated interaction edges tagged with their UTC calendar day."""
    return tm.daily_edges(_timed(spark, tables))


DAILY_EDGES_SQL = f"SELECT src, dst, ts AS timestamp, day FROM ({q.DATED_EDGES})"


def snapshot_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days with at least one dated edge, ascending."""
    return tm.snapshot_days(_timed(spark, tables))


SNAPSHOT_DAYS_SQL = f"SELECT DISTINCT day FROM ({q.DATED_EDGES}) ORDER BY day"


def daily_graph_size(spark: SparkSession, tables: str) -> DataFrame:
    """Node and edge-row counts of each day's snapshot."""
    return tm.daily_graph_size(_timed(spark, tables))


DAILY_GRAPH_SIZE_SQL = (
    "SELECT n.day, n.node_count, e.edge_count FROM "
    "(SELECT day, count(DISTINCT node)::BIGINT AS node_count FROM "
    f"(SELECT day, src AS node FROM ({q.DATED_EDGES}) UNION ALL "
    f"SELECT day, dst FROM ({q.DATED_EDGES})) GROUP BY day) n JOIN "
    f"(SELECT day, count(*)::BIGINT AS edge_count FROM ({q.DATED_EDGES}) GROUP BY day) e "
    "ON n.day = e.day"
)


def daily_components(spark: SparkSession, tables: str) -> DataFrame:
    """Number of separate parts of each day's network and the size of the largest."""
    return tm.daily_components(_timed(spark, tables))


def temporal_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Independent ten-iteration PageRank of each day's snapshot."""
    return tm.temporal_pagerank(_timed(spark, tables), ITERATIONS)


TEMPORAL_PAGERANK_SQL = _daily_ranks_sql()


def rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each node's daily rank against its previous active day."""
    return tm.rank_changes(tm.temporal_pagerank(_timed(spark, tables), ITERATIONS))


RANK_CHANGES_SQL = (
    "SELECT node, day, rank, prev_rank, coalesce(abs(rank - prev_rank), 0) AS abs_delta FROM "
    "(SELECT node, day, rank, lag(rank) OVER (PARTITION BY node ORDER BY day) AS prev_rank "
    f"FROM ({_daily_ranks_sql()}))"
)


def daily_top_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest-ranked nodes of each day."""
    return tm.daily_top_ranks(tm.temporal_pagerank(_timed(spark, tables), ITERATIONS), 20)


DAILY_TOP_RANKS_SQL = (
    "SELECT day, position, node, rank FROM (SELECT day, node, rank, "
    "row_number() OVER (PARTITION BY day ORDER BY rank DESC, node ASC)::INTEGER AS position "
    f"FROM ({_daily_ranks_sql()})) WHERE position <= 20"
)


def top_rank_movers(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 largest day-to-day rank changes."""
    return tm.top_rank_movers(tm.temporal_pagerank(_timed(spark, tables), ITERATIONS), 20)


TOP_RANK_MOVERS_SQL = (
    "SELECT node, day, prev_rank, rank, abs_delta FROM "
    f"({RANK_CHANGES_SQL}) WHERE prev_rank IS NOT NULL "
    "ORDER BY abs_delta DESC, day ASC, node ASC LIMIT 20"
)


def daily_heavy_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's 20 busiest sources and their share of the day's rows."""
    return tm.daily_heavy_keys(_timed(spark, tables), 20)


DAILY_HEAVY_KEYS_SQL = (
    "SELECT day, src, edge_rows, edge_rows::DOUBLE / day_rows AS day_share FROM "
    "(SELECT day, src, edge_rows, sum(edge_rows) OVER (PARTITION BY day) AS day_rows, "
    "row_number() OVER (PARTITION BY day ORDER BY edge_rows DESC, src ASC) AS pos FROM "
    f"(SELECT day, src, count(*)::BIGINT AS edge_rows FROM ({q.DATED_EDGES}) GROUP BY day, src)) "
    "WHERE pos <= 20"
)


def _volatility_sql(ranks_sql: str) -> str:
    return (
        "SELECT node, coalesce(stddev_samp(rank), 0) AS rank_volatility, max(rank) AS max_rank, "
        "min(rank) AS min_rank, max(rank) - min(rank) AS rank_range, "
        f"count(*)::BIGINT AS window_count FROM ({ranks_sql}) GROUP BY node"
    )


def volatility_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most rank-volatile nodes, five iterations per day."""
    ranks = tm.temporal_pagerank(_timed(spark, tables), 5)
    return reports.volatility_report(tm.rank_volatility(ranks), 20)


VOLATILITY_REPORT_SQL = (
    "SELECT node AS id, rank_volatility, max_rank, min_rank, rank_range FROM "
    f"({_volatility_sql(_daily_ranks_sql(5))}) ORDER BY rank_volatility DESC, id ASC LIMIT 20"
)


def daily_triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Undirected edges and triangles of each day's snapshot of the interaction log."""
    return tm.daily_triangle_counts(_timed(spark, tables))


DAILY_TRIANGLE_COUNTS_SQL = (
    "WITH und AS MATERIALIZED (SELECT DISTINCT day, least(src, dst) AS u, greatest(src, dst) AS v "
    f"FROM ({q.DATED_EDGES})), found AS (SELECT e1.day, count(*) AS n FROM und e1 "
    "JOIN und e2 ON e2.day = e1.day AND e2.u = e1.u AND e1.v < e2.v "
    "JOIN und e3 ON e3.day = e1.day AND e3.u = e1.v AND e3.v = e2.v GROUP BY e1.day) "
    "SELECT s.day, s.n AS undirected_edge_count, coalesce(found.n, 0)::BIGINT AS triangle_count FROM "
    "(SELECT day, count(*)::BIGINT AS n FROM und GROUP BY day) s LEFT JOIN found ON found.day = s.day"
)


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per event day, the log rows that arrived more than 1, 24 and 72 hours late."""
    return arrivals.late_arrival_profile(raw_table(spark, tables, "edge_log"))


_LOG_TIMES = f"SELECT *, {q.PARSED_TIME} AS ts FROM edge_log"
LATE_ARRIVAL_PROFILE_SQL = (
    "SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS row_count, "
    + ", ".join(
        f"count(*) FILTER (epoch_us(ingested_at) - epoch_us(ts) > {h} * 3600000000)::BIGINT AS over_{h}h"
        for h in (1, 24, 72)
    )
    + f" FROM ({_LOG_TIMES}) WHERE ts IS NOT NULL GROUP BY 1"
)


def redelivered_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows delivered again later, and how long after the first delivery."""
    return arrivals.redelivered_rows(raw_table(spark, tables, "edge_log"))


REDELIVERED_ROWS_SQL = (
    "SELECT src, dst, timestamp, first_ingested_at, ingested_at, "
    "(epoch_us(ingested_at) - epoch_us(first_ingested_at)) // 1000 AS delay_ms FROM "
    "(SELECT *, min(ingested_at) OVER (PARTITION BY src, dst, timestamp) AS first_ingested_at "
    f"FROM ({_LOG_TIMES}) WHERE ts IS NOT NULL) WHERE ingested_at > first_ingested_at"
)


def temporal_job(spark: SparkSession, tables: str) -> DataFrame:
    """The per-day job on the interaction log; returns the stored volatility table."""
    output = scratch_path(spark, "temporal-job")
    return jobs.temporal_job(_timed(spark, tables), output, ITERATIONS)


TEMPORAL_JOB_SQL = _volatility_sql(_daily_ranks_sql())


def activity_temporal_job(spark: SparkSession, tables: str) -> DataFrame:
    """The per-day job on the user-to-item network built from events."""
    output = scratch_path(spark, "activity-temporal-job")
    return jobs.temporal_job(user_item_edges(spark, tables), output, ITERATIONS)


ACTIVITY_TEMPORAL_JOB_SQL = _volatility_sql(
    _daily_ranks_sql(
        ITERATIONS,
        f"SELECT CAST(timestamp AS DATE) AS day, src, dst FROM ({q.ACTIVITY_EDGES}) "
        "WHERE timestamp IS NOT NULL",
    )
)
