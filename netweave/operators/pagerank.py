"""PageRank over edge DataFrames, with per-iteration convergence tracing.

With ``N`` nodes and damping ``d``::

    r_0(v) = 1 / N
    r_i(v) = (1 - d) / N + d * SUM over edge rows (u, v) of r_{i-1}(u) / out_degree(u)

Semantics kept on purpose:

* rank held by nodes without out-edges is **not** redistributed, so ranks
  sum to less than 1 when such nodes exist;
* repeated edge rows act as weights, and ``out_degree`` counts rows;
* with an explicit node set, ``N`` is its size, unlisted sources contribute
  nothing, edges to unlisted targets still count in the source's
  out-degree (that rank is lost) and unlisted targets get no rank;
* exactly ``iterations`` updates, no early stop.

``by`` runs one independent PageRank per group (for example per ``day``)
in a single loop: every key, count and join includes the group columns, so
the number of Spark jobs does not grow with the number of groups.

Execution plan, chosen for very large edge tables:

1. Repeated rows merge into weighted pairs ``(src, dst, w)`` once (a
   map-side combined aggregate).
2. Every node of every group gets a 64-bit hash as its number, so the loop joins
   and sums by one integer instead of text ids and group columns.  The numbers of
   both ends follow from a pair itself, without a join; should two nodes share one,
   another seed replaces all of them.  Nodes are partitioned on their number and links
   on the number of their source once, and persisted.  A source with many distinct
   targets gets several salt buckets, sized from the data (``ceil(fanout /
   rows_per_bucket)`` with ``rows_per_bucket`` = pairs / partitions), so no hub's links
   sit in one task.
3. A node without in-edges has the rank ``(1 - d) / N`` after every update, so
   what such nodes pass on is summed once.  A node without out-edges passes
   nothing on, so its rank is only needed at the end.  The loop therefore moves
   ranks between the remaining nodes alone, and the last update ranks all nodes.
   In sparse graphs, such as those of single days, few nodes remain.  A traced
   run needs every rank each time and updates all nodes.
4. Three updates make one Spark job, whose ranks are written as parquet into a folder
   of its own under the session's checkpoint folder and read back.  That cuts the
   lineage, so losing an executor costs at most three recomputed updates.  A traced
   run caches the ranks of each update to compare them with those before.  A written
   table is deleted as soon as a newer one replaces it; ``PageRankRun.release``
   deletes the folder with the final ranks.
"""

from __future__ import annotations

import itertools
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from netweave.functions.columns import salt_bucket
from netweave.operators.graph import _by
from netweave.session import delete_path, scratch_path, shuffle_partitions

# Every third iteration (and the last) is written as a table under the
# checkpoint folder.
CHECKPOINT_EVERY = 3
# The cached pair table holds at most about this many rows per partition,
# whatever the session's shuffle width, so its partitions stay small on
# huge inputs.
ROWS_PER_PARTITION = 4_000_000
TRACE_SCHEMA = "iteration int, l1_delta double, iteration_runtime_ms bigint"


def _validate(iterations: int, damping: float) -> None:
    if iterations < 0:
        raise ValueError(f"iterations must be non-negative, got {iterations}")
    if not 0.0 <= damping <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping}")


@dataclass
class PageRankRun:
    """Outcome of :func:`run_pagerank`.

    ``ranks`` has the group columns, ``node`` and ``rank``.  ``trace`` holds
    ``(iteration, l1_delta, iteration_runtime_ms)`` tuples when tracing was
    requested.  ``node_count`` and ``edge_count`` are totals over all groups.
    """

    ranks: DataFrame
    iterations: int
    damping: float
    node_count: int
    edge_count: int
    runtime_ms: int
    trace: list[tuple[int, float, int]] = field(default_factory=list)
    _scratch: str | None = None

    def trace_frame(self) -> DataFrame:
        """The convergence trace as a DataFrame ``iteration, l1_delta, iteration_runtime_ms``."""
        spark = self.ranks.sparkSession
        return spark.createDataFrame(self.trace, TRACE_SCHEMA)

    def release(self) -> None:
        """Delete the run's intermediate folder; ``ranks`` is unreadable afterwards."""
        if self._scratch is not None:
            delete_path(self.ranks.sparkSession, self._scratch)
            self._scratch = None


def _reliable(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_group_sizes(nodes: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """``nodes`` with its group's row of ``sizes``; each group is spread over many join keys."""
    width = shuffle_partitions(nodes.sparkSession)
    dealt = nodes.withColumn("_share", salt_bucket(width, "node"))
    copies = sizes.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    return dealt.join(copies, [*keys, "_share"]).drop("_share")


def _salted_pairs(pairs: DataFrame, heavy: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted pairs with a ``salt`` that spreads each heavy source over its ``nb`` buckets."""
    salt = F.when(F.col("nb").isNull(), F.lit(0)).otherwise(salt_bucket(F.col("nb"), "dst"))
    return pairs.join(heavy, [*keys, "src"], "left").select(*keys, "src", salt.alias("salt"), "dst", "w")


def _number(seed: int, *columns: str) -> Column:
    """A hash that tells apart which of the ``columns`` are null."""
    return F.xxhash64(F.lit(seed), *(x for c in columns for x in (F.col(c).isNull(), F.col(c))))


def _known_nodes(pairs: DataFrame, nodes: DataFrame | None, keys: list[str], rows_per_bucket: int) -> DataFrame:
    """Every node with its out-degree ``deg``.

    ``nb`` and ``nb_in`` tell over how many buckets the pairs from and to the node are dealt,
    ``fed`` whether any edge leads to it.
    """

    def shares(fan: str) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.col(fan) / F.lit(rows_per_bucket))).cast("int")

    none = F.lit(0).cast("bigint")
    ends = F.array(
        F.struct(F.col("src").alias("node"), F.col("w").alias("sent")),
        F.struct(F.col("dst").alias("node"), none.alias("sent")),
    )
    seen = (
        pairs.select(*keys, F.explode(ends).alias("end"))
        .select(*keys, "end.node", "end.sent")
        .groupBy(*keys, "node")
        .agg(
            F.sum("sent").alias("deg"),
            F.count_if(F.col("sent") > 0).alias("fanout"),
            F.count_if(F.col("sent") == 0).alias("fanin"),
        )
    )
    if nodes is not None:
        missing = [k for k in keys + ["node"] if k not in nodes.columns]
        if missing:
            raise ValueError(f"node table lacks column(s) {missing}")
        seen = nodes.select(*keys, "node").distinct().join(seen, keys + ["node"], "left")
    return seen.select(
        *keys,
        "node",
        F.coalesce("deg", none).alias("deg"),
        shares("fanout").alias("nb"),
        shares("fanin").alias("nb_in"),
        (F.coalesce("fanin", none) > 0).alias("fed"),
    )


def _numbered(
    known: DataFrame, keys: list[str], partitions: int, cache: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int, Row]:
    """The nodes with a number ``id`` each, partitioned on it; also the seed of the numbers and node counts.

    The counts are of all ``nodes``, of those ``fed`` and of those that pass rank ``onward``.
    """
    for seed in itertools.count():
        state = cache(known.withColumn("id", _number(seed, *keys, "node")).repartition(partitions, "id"))
        one, fed = F.count(F.lit(1)), F.count_if("fed")
        each = state.groupBy("id").agg(one.alias("n"), fed.alias("fed"), F.count_if(F.expr("fed and deg > 0")).alias("on"))
        counts = each.agg(
            F.max("n").alias("most"),
            *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("n", "nodes"), ("fed", "fed"), ("on", "onward"))),
        ).first()
        if (counts["most"] or 0) <= 1:
            return state, seed, counts
        state.unpersist()
    raise AssertionError("unreachable")


def _dealt(links: DataFrame, known: DataFrame, end: str, buckets: str, spread: str, most: int) -> DataFrame:
    """``links`` with a ``salt`` that deals those of a hub at ``end`` over its ``buckets``.

    At most ``most`` nodes have several buckets.  The limit drops none of them; it tells Spark's
    own size check how small their table is.
    """
    number = F.col(buckets)
    hubs = known.where(number > 1).select(F.col("id").alias(end), number.alias("_dealt")).limit(most)
    salt = salt_bucket(F.coalesce("_dealt", F.lit(1)), spread)
    return links.join(hubs, end, "left").withColumn("salt", salt.cast("int")).drop("_dealt")


def _copies(known: DataFrame, end: str, buckets: str, *columns: str | Column) -> DataFrame:
    """``known`` nodes as the ``end`` of links, once for each ``salt``."""
    salts = F.explode(F.sequence(F.lit(0), F.col(buckets) - 1)).alias("salt")
    return known.select(F.col("id").alias(end), *columns, salts)


def _links(pairs: DataFrame, state: DataFrame, keys: list[str], seed: int, hubs: int, partitions: int) -> DataFrame:
    """The pairs from known nodes as numbers ``from`` and ``to``, partitioned on ``from`` and ``salt``.

    ``w`` is the share of the source's rank that goes this way, ``salt`` the bucket of the
    source and ``moving`` tells whether the source's rank changes.  At most ``hubs`` nodes need
    several buckets.
    """
    ends = pairs.dropna(subset=[*keys, "src", "dst"]).select(
        _number(seed, *keys, "src").alias("from"), _number(seed, *keys, "dst").alias("to"), "w"
    )
    dealt = _dealt(ends, state, "from", "nb", "to", hubs).repartition(partitions, "from", "salt")
    senders = _copies(state.where("deg > 0"), "from", "nb", "deg", F.col("fed").alias("moving"))
    return dealt.join(senders, ["from", "salt"]).select(
        "from", "to", (F.col("w") / F.col("deg")).alias("w"), "salt", "moving"
    )


def _between(links: DataFrame, state: DataFrame, hubs: int, partitions: int) -> DataFrame:
    """The ``links`` whose targets pass rank on, partitioned as before."""
    sent = links.withColumnRenamed("salt", "own")
    onward = _copies(state.where("fed and deg > 0"), "to", "nb_in")
    kept = _dealt(sent, state, "to", "nb_in", "from", hubs).join(onward, ["to", "salt"], "left_semi")
    return kept.select("from", "to", "w", F.col("own").alias("salt")).repartition(partitions, "from", "salt")


def _incoming(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``id, incoming``: the rank that ``links`` carry to each target."""
    copies = F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("salt")
    return (
        links.join(ranks.select(F.col("id").alias("from"), "rank", copies), ["from", "salt"])
        .groupBy(F.col("to").alias("id"))
        .agg(F.sum(F.col("w") * F.col("rank")).alias("incoming"))
    )


def run_pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
    by: Sequence[str] = (),
    trace: bool = False,
    rows_per_bucket: int | None = None,
) -> PageRankRun:
    """Run PageRank and return ranks, sizes, timing and (optionally) the L1 trace.

    ``edges`` has ``src``, ``dst`` and the ``by`` columns; ``nodes``, when
    given, has ``node`` (and the ``by`` columns).  Without ``by`` an empty
    node set raises ``ValueError``; with ``by`` it gives an empty result.
    """
    _validate(iterations, damping)
    spark = edges.sparkSession
    scratch = scratch_path(spark, "pagerank")
    cached: list[DataFrame] = []

    def cache(df: DataFrame) -> DataFrame:
        cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return cached[-1]

    try:
        return _iterate(edges, nodes, iterations, damping, _by(by), trace, rows_per_bucket, scratch, cache)
    except BaseException:
        delete_path(spark, scratch)
        raise
    finally:
        for df in cached:
            df.unpersist()


def _iterate(
    edges: DataFrame,
    nodes: DataFrame | None,
    iterations: int,
    damping: float,
    keys: list[str],
    trace: bool,
    rows_per_bucket: int | None,
    scratch: str,
    cache: Callable[[DataFrame], DataFrame],
) -> PageRankRun:
    """The run itself; the caller releases what ``cache`` holds."""
    spark = edges.sparkSession
    pairs = cache(edges.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("w")))
    totals = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.sum("w").alias("rows")).first()
    pair_count = int(totals["pairs"] or 0)
    edge_count = int(totals["rows"] or 0)
    partitions = max(shuffle_partitions(spark), math.ceil(pair_count / ROWS_PER_PARTITION))
    per_bucket = rows_per_bucket or max(1, math.ceil(pair_count / partitions))

    hubs = pair_count // per_bucket
    state, seed, counts = _numbered(_known_nodes(pairs, nodes, keys, per_bucket), keys, partitions, cache)
    node_count = counts["nodes"]
    links = cache(_links(pairs, state, keys, seed, hubs, partitions))
    links.count()
    pairs.unpersist()
    if keys:
        # Once counted, Spark knows how large this table is and need not move the nodes for a small one.
        sizes = cache(state.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        sizes.count()
        state = _with_group_sizes(state, sizes, keys).withColumn("inv_n", F.lit(1.0) / F.col("n")).drop("n")
    elif node_count == 0:
        raise ValueError("PageRank needs at least one node")
    else:
        state = state.withColumn("inv_n", F.lit(1.0 / node_count))

    if trace:
        inner = moved = links
        state = state.withColumn("steady", F.lit(0.0))
        changing = state
    else:
        inner = moved = links.where("moving")
        if counts["onward"] < counts["fed"]:
            inner = cache(_between(moved, state, hubs, partitions))
        steady = cache(links.where("not moving").groupBy(F.col("to").alias("id")).agg(F.sum("w").alias("steady")))
        state = state.join(steady, "id", "left").withColumn("steady", F.coalesce("steady", F.lit(0.0)))
        changing = state.where("fed and deg > 0")
    changing = cache(changing.select("id", F.col("inv_n").alias("rank"), "inv_n", "nb", "steady"))

    current = changing
    held: DataFrame | None = None
    written: str | None = None
    history: list[tuple[int, float, int]] = []
    started = time.perf_counter()
    for i in range(1, iterations + 1):
        t0 = time.perf_counter()
        # Nodes without in-edges start at 1/N and hold (1 - d)/N from then on.
        still = F.col("steady") * F.col("inv_n") * F.lit(1.0 if i == 1 else 1.0 - damping)
        incoming = F.coalesce(F.col("incoming"), F.lit(0.0)) + still
        rank = (F.lit(1.0 - damping) * F.col("inv_n") + F.lit(damping) * incoming).alias("rank")
        if i == iterations:
            updated = _incoming(moved, current).join(state, "id", "right")
            if trace:
                before = current.select("id", F.col("rank").alias("prev"))
                updated = updated.join(before, "id").select(*keys, "node", rank, "prev")
            else:
                updated = updated.select(*keys, "node", rank)
        elif trace:
            # Joining the current table keeps the previous rank beside the new one, so the
            # L1 change needs no join.
            updated = current.join(_incoming(inner, current), "id", "left").select(
                "id", rank, F.col("rank").alias("prev"), "inv_n", "nb", "steady"
            )
        else:
            updated = changing.join(_incoming(inner, current), "id", "left").select("id", rank, "nb")
        stale = None
        if i == iterations or i % CHECKPOINT_EVERY == 0:
            path = f"{scratch}/iter={i}"
            nxt, own = _reliable(updated, path), None
            stale, written = written, path
        elif trace:
            nxt = own = cache(updated)
            nxt.count()
        else:
            nxt, own = updated, None
        elapsed_ms = int(round((time.perf_counter() - t0) * 1000))
        if trace:
            delta = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("l1")).first()["l1"]
            history.append((i, float(delta or 0.0), elapsed_ms))
        if held is not None:
            held.unpersist()
        held, current = own, nxt
        if stale is not None:
            delete_path(spark, stale)
    runtime_ms = int(round((time.perf_counter() - started) * 1000))

    if iterations == 0:
        current = _reliable(state.select(*keys, "node", F.col("inv_n").alias("rank")), f"{scratch}/iter=0")

    return PageRankRun(
        ranks=current.select(*keys, "node", "rank"),
        iterations=iterations,
        damping=damping,
        node_count=int(node_count),
        edge_count=edge_count,
        runtime_ms=runtime_ms,
        trace=history,
        _scratch=scratch,
    )


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
    by: Sequence[str] = (),
) -> DataFrame:
    """Final ranks ``[by...,] node, rank`` after exactly ``iterations`` updates."""
    return run_pagerank(edges, nodes, iterations, damping, by).ranks


def pagerank_step(
    edges: DataFrame,
    ranks: DataFrame | None = None,
    damping: float = 0.85,
    nodes: DataFrame | None = None,
    by: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """One PageRank update.

    Without ``ranks`` the update starts from the uniform vector ``1/N``
    (which is one iteration of :func:`pagerank`).  With ``ranks`` (columns
    ``[by...,] node, rank``) it spreads those ranks along the edges; the
    nodes are the rows of ``ranks`` and ``N`` is their count per group.
    Sources with more than ``rows_per_bucket`` targets are spread over several
    join keys.
    """
    keys = _by(by)
    if ranks is None:
        return pagerank(edges, nodes, iterations=1, damping=damping, by=keys)
    _validate(1, damping)
    pairs = edges.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("w"))
    buckets = F.ceil(F.count(F.lit(1)) / F.lit(rows_per_bucket)).cast("int")
    deg = pairs.groupBy(*keys, "src").agg(F.sum("w").alias("deg"), buckets.alias("nb"))
    sizes = ranks.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    shares = ranks.join(deg.withColumnRenamed("src", "node"), keys + ["node"]).select(
        *keys,
        F.col("node").alias("src"),
        (F.col("rank") / F.col("deg")).alias("share"),
        F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("salt"),
    )
    contrib = (
        _salted_pairs(pairs, deg.where("nb > 1").drop("deg"), keys)
        .join(shares, [*keys, "src", "salt"])
        .groupBy(*keys, "dst")
        .agg(F.sum(F.col("w") * F.col("share")).alias("incoming"))
        .withColumnRenamed("dst", "node")
    )
    joined = ranks.select(*keys, "node").join(contrib, keys + ["node"], "left")
    if keys:
        joined = _with_group_sizes(joined, sizes, keys)
        n = F.col("n")
    else:
        n = F.lit(float(ranks.count()))
    return joined.select(
        *keys,
        "node",
        (
            F.lit(1.0 - damping) / n
            + F.lit(damping) * F.coalesce(F.col("incoming"), F.lit(0.0))
        ).alias("rank"),
    )


def rank_distance(before: DataFrame, after: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row: ``common_nodes`` ranked in both and their ``l1_distance``."""
    keys = _by(by)
    a = before.select(*keys, "node", F.col("rank").alias("_a"))
    b = after.select(*keys, "node", F.col("rank").alias("_b"))
    return a.join(b, keys + ["node"]).agg(
        F.count(F.lit(1)).alias("common_nodes"),
        F.coalesce(F.sum(F.abs(F.col("_a") - F.col("_b"))), F.lit(0.0)).alias("l1_distance"),
    )


def pagerank_convergence(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """L1 change of the rank vector and wall-clock time of each iteration."""
    run = run_pagerank(edges, nodes, iterations, damping, trace=True)
    trace = run.trace_frame()
    run.release()
    return trace


def top_ranks(ranks: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` highest ranks, ties broken by node id ascending.

    Without ``by`` this plans as a distributed top-k (``TakeOrderedAndProject``).
    With ``by`` it keeps ``n`` per group and adds ``position`` 1..n; the
    ``row_number <= n`` filter lets Spark cut each group to ``n`` rows on
    the map side before the shuffle.
    """
    keys = _by(by)
    if n < 0:
        raise ValueError("n must be non-negative")
    if not keys:
        return ranks.select("node", "rank").orderBy(F.desc("rank"), F.asc("node")).limit(n)
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.desc("rank"), F.asc("node"))
    return (
        ranks.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select(*keys, "position", "node", "rank")
    )


def ranks_by_type(ranks: DataFrame, types: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-ranked nodes of each type, beside the type's size and total rank.

    ``types`` has one ``node, type`` row per node; nodes without a row have the type null.
    Columns ``type, node_count, rank_mass, node, rank``; ties by node id ascending.
    """
    typed = ranks.join(types, "node", "left").select("type", "node", "rank")
    totals = typed.groupBy(F.col("type").alias("_type")).agg(
        F.count(F.lit(1)).alias("node_count"), F.sum("rank").alias("rank_mass")
    )
    top = top_ranks(typed, n, by=["type"])
    return top.join(totals, F.col("type").eqNullSafe(F.col("_type"))).select(
        "type", "node_count", "rank_mass", "node", "rank"
    )


def summary_frame(run: PageRankRun) -> DataFrame:
    """One row ``node_count, edge_count, iterations, damping, runtime_ms`` for a run."""
    spark = run.ranks.sparkSession
    return spark.createDataFrame(
        [(run.node_count, run.edge_count, run.iterations, float(run.damping), run.runtime_ms)],
        "node_count bigint, edge_count bigint, iterations int, damping double, runtime_ms bigint",
    )


def pagerank_summary(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """One row: graph size, parameters and the wall-clock time of the iterations."""
    run = run_pagerank(edges, nodes, iterations, damping)
    summary = summary_frame(run)
    run.release()
    return summary
