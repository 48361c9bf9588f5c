"""DuckDB SQL fragments for stating what the ready-made queries return.

The queries' SQL statements (the ``*_SQL`` constants beside each query) are
assembled from these pieces.  They run in DuckDB over the same tables,
registered as views named after the tables, and give an independent,
single-machine statement of every result that can be stated exactly.
PageRank is unrolled into one materialised step per iteration.
"""

from __future__ import annotations

DAMPING = 0.85

# Event-time text accepted by the loaders (same shape as the Spark parser).
TIME_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"

PRESENT_ENDS = "src IS NOT NULL AND dst IS NOT NULL AND src <> '' AND dst <> '' AND src <> dst"

CLEAN_EDGES = f"SELECT src, dst FROM edge_log WHERE {PRESENT_ENDS}"

PARSED_TIME = (
    f"CASE WHEN regexp_full_match(timestamp, '{TIME_PATTERN}') "
    "THEN TRY_CAST(timestamp AS TIMESTAMP) END"
)

TIMED_EDGES = f"SELECT src, dst, {PARSED_TIME} AS ts FROM edge_log WHERE {PRESENT_ENDS}"

DATED_EDGES = (
    f"SELECT src, dst, ts, CAST(ts AS DATE) AS day FROM ({TIMED_EDGES}) WHERE ts IS NOT NULL"
)

LISTED_NODES = (
    "SELECT DISTINCT node_id AS node FROM node_list WHERE node_id IS NOT NULL AND node_id <> ''"
)

LINKS = (
    "SELECT CAST(src AS VARCHAR) AS src, CAST(dst AS VARCHAR) AS dst FROM link_pairs "
    "WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"
)

BASKET_EDGES = (
    "SELECT CAST(a.l_partkey AS VARCHAR) AS src, CAST(b.l_partkey AS VARCHAR) AS dst, "
    "a.l_shipdate AS timestamp FROM lineitem a JOIN lineitem b "
    "ON a.l_orderkey = b.l_orderkey AND a.l_linenumber < b.l_linenumber "
    "WHERE a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL AND a.l_partkey <> b.l_partkey"
)

ACTIVITY_EDGES = (
    "SELECT src, dst, timestamp FROM (SELECT CAST(user_id AS VARCHAR) AS src, "
    "CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS dst, "
    "ts AS timestamp FROM events) WHERE src IS NOT NULL AND dst IS NOT NULL "
    "AND src <> '' AND dst <> '' AND src <> dst"
)


def undirected(edges_sql: str) -> str:
    return f"SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM ({edges_sql})"


def triangles(undirected_sql: str) -> str:
    return (
        f"WITH und AS MATERIALIZED ({undirected_sql}) "
        "SELECT e1.u AS a, e1.v AS b, e2.v AS c FROM und e1 "
        "JOIN und e2 ON e1.u = e2.u AND e1.v < e2.v "
        "JOIN und e3 ON e3.u = e1.v AND e3.v = e2.v"
    )


def hash_keep(fraction: float, seed: int, *cols: str) -> str:
    """Same sampling rule as the Spark side: MD5 of the seed and each length and value below fraction * 2^32."""
    texts = [f"CAST({c} AS VARCHAR)" for c in cols]
    joined = ", ".join([f"'{seed}'"] + [f"coalesce(length({t}), -1)::VARCHAR, {t}" for t in texts])
    return (
        f"(('0x' || substr(md5(concat_ws('|', {joined})), 1, 8))::BIGINT "
        f"< {fraction!r}::DOUBLE * 4294967296)"
    )


def degrees(undirected_sql: str) -> str:
    return (
        f"SELECT node, count(*)::BIGINT AS degree FROM (SELECT u AS node FROM ({undirected_sql}) "
        f"UNION ALL SELECT v FROM ({undirected_sql})) GROUP BY node"
    )


def _match(a: str, b: str, by: tuple[str, ...]) -> str:
    return "".join(f" AND {a}.{k} = {b}.{k}" for k in by)


def _keys(alias: str, by: tuple[str, ...]) -> str:
    return "".join(f"{alias}.{k}, " for k in by)


def pagerank(
    edges_sql: str,
    nodes_sql: str | None = None,
    iterations: int = 10,
    by: tuple[str, ...] = (),
    damping: float = DAMPING,
) -> str:
    """A WITH-clause whose CTEs ``r0`` .. ``r<iterations>`` hold the rank vectors.

    ``edges_sql`` yields ``[by...,] src, dst``; ``nodes_sql`` (default: the
    distinct endpoints) yields ``[by...,] node``.  The caller appends the
    final SELECT over ``r<iterations>`` (columns ``[by...,] node, rank``).
    """
    g = "".join(f"{k}, " for k in by)
    if nodes_sql is None:
        nodes_sql = (
            f"SELECT DISTINCT {g}node FROM (SELECT {g}src AS node FROM edges "
            f"UNION ALL SELECT {g}dst FROM edges)"
        )
    group_sizes = f"GROUP BY {', '.join(by)}" if by else ""
    parts = [
        f"edges AS MATERIALIZED ({edges_sql})",
        f"pairs AS MATERIALIZED (SELECT {g}src, dst, count(*)::DOUBLE AS w FROM edges "
        f"GROUP BY {g}src, dst)",
        f"deg AS MATERIALIZED (SELECT {g}src, sum(w) AS deg FROM pairs GROUP BY {g}src)",
        f"nodes AS MATERIALIZED ({nodes_sql})",
        f"sizes AS MATERIALIZED (SELECT {g}count(*)::DOUBLE AS n FROM nodes {group_sizes})",
        f"r0 AS MATERIALIZED (SELECT {_keys('x', by)}x.node, 1.0 / s.n AS rank "
        f"FROM nodes x JOIN sizes s ON TRUE{_match('x', 's', by)})",
    ]
    base = f"(1 - {damping!r}::DOUBLE)"
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT {_keys('x', by)}x.node, "
            f"{base} * (1.0 / s.n) + {damping!r}::DOUBLE * coalesce(c.incoming, 0) AS rank "
            f"FROM nodes x JOIN sizes s ON TRUE{_match('x', 's', by)} "
            f"LEFT JOIN (SELECT {_keys('p', by)}p.dst, sum(p.w * (r.rank / d.deg)) AS incoming "
            f"FROM pairs p JOIN r{i - 1} r ON r.node = p.src{_match('r', 'p', by)} "
            f"JOIN deg d ON d.src = p.src{_match('d', 'p', by)} "
            f"GROUP BY {_keys('p', by)}p.dst) c ON c.dst = x.node{_match('c', 'x', by)})"
        )
    return "WITH " + ",\n".join(parts) + "\n"
