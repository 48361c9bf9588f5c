"""Heavy keys and salted joins.

A join on a skewed key sends every row of a hot key to one task.  Salting
spreads the big side's rows of the ``k`` heaviest keys over ``buckets``
sub-keys (a hash of ``spread`` columns, so copies of one edge share a
bucket) and replicates the small side's row of each heavy key once per
bucket; light keys keep salt 0 and one copy.  The join on ``(key, salt)``
returns exactly the rows of the plain join.  Only inner and left joins are
allowed: a right or full join would repeat unmatched replicated rows.

The heavy-key table of :func:`heavy_keys` has at most ``k`` rows; Spark's
size estimate knows that bound and broadcasts it.

:func:`skew_scaling_study` measures plain against salted joins over growing
samples of an edge table and checks that both give the same scores.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweave.functions.columns import salt_bucket
from netweave.operators.graph import derive_nodes, sample_edges, side_by_side
from netweave.session import scratch_path, scratch_tables

STUDY_SCHEMA = (
    "scale_fraction double, edge_count bigint, heavy_edge_ratio double, "
    "baseline_runtime_ms bigint, salted_runtime_ms bigint, speedup double"
)


def heavy_keys(df: DataFrame, key: str = "src", k: int = 20) -> DataFrame:
    """The ``k`` most frequent keys and their row counts (``<key>, edge_rows``).

    Ties are broken by key ascending; there is no frequency threshold.  The
    counts are combined map-side and the top-k is planned without a full
    sort (``TakeOrderedAndProject``).
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("edge_rows"))
        .orderBy(F.desc("edge_rows"), F.asc(key))
        .limit(k)
    )


def frequent_keys(df: DataFrame, key: str = "src", k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The most frequent values of ``key`` with about how many rows they have, in one pass.

    A frequent-items sketch of ``tracked`` counters replaces the count of every key, so only
    sketches are shuffled.  Counts may be off by a few rows in ``tracked``; that is enough to
    choose salt buckets, while :func:`heavy_keys` counts exactly.  Columns as there.
    """
    sketch = F.expr(f"approx_top_k(`{key}`, {int(k)}, {max(int(k), int(tracked))})")
    return df.agg(sketch.alias("_top")).select(F.inline("_top").alias(key, "edge_rows"))


def heavy_edge_ratio(edges: DataFrame, k: int = 20, key: str = "src") -> DataFrame:
    """One row ``heavy_edge_ratio``: share of rows whose key is among the ``k`` heaviest.

    0 when there are no rows.
    """
    heavy = heavy_keys(edges, key, k).agg(F.sum("edge_rows").alias("_heavy"))
    total = edges.agg(F.count(F.lit(1)).alias("_total"))
    return side_by_side(heavy, total).select(
        F.coalesce(
            F.try_divide(F.col("_heavy").cast("double"), F.col("_total").cast("double")),
            F.lit(0.0),
        ).alias("heavy_edge_ratio")
    )


def _check_buckets(buckets: int | str) -> None:
    if not isinstance(buckets, str) and buckets < 1:
        raise ValueError(f"buckets must be at least 1, got {buckets}")


def _flag_heavy(df: DataFrame, heavy: DataFrame, key: str, buckets: int | str) -> DataFrame:
    """Give rows whose key is heavy its number of ``_buckets``; the others get null.

    No broadcast hint: a :func:`heavy_keys` table ends in ``LIMIT k``, so
    Spark's size estimate is tiny and its own threshold check broadcasts it,
    while a large table passed by a caller is joined by shuffling.
    """
    number = F.col(buckets) if isinstance(buckets, str) else F.lit(buckets)
    marks = heavy.select(key, number.cast("int").alias("_buckets")).distinct()
    return df.join(marks, key, "left")


def salt_rows(
    df: DataFrame,
    heavy: DataFrame,
    key: str = "src",
    spread: Sequence[str] = ("src", "dst"),
    buckets: int | str = 8,
) -> DataFrame:
    """Big side: add ``salt``, a hash of ``spread`` mod ``buckets`` for heavy keys, else 0.

    ``buckets`` is a number or the column of ``heavy`` that holds each key's number.
    """
    _check_buckets(buckets)
    flagged = _flag_heavy(df, heavy, key, buckets)
    own = F.col("_buckets")
    salt = F.when(own.isNotNull(), salt_bucket(own, *spread)).otherwise(F.lit(0))
    return flagged.withColumn("salt", salt.cast("int")).select(*df.columns, "salt")


def replicate_heavy(
    df: DataFrame, heavy: DataFrame, key: str = "src", buckets: int | str = 8
) -> DataFrame:
    """Small side: one row per salt ``0..buckets-1`` for heavy keys, salt 0 otherwise."""
    _check_buckets(buckets)
    flagged = _flag_heavy(df, heavy, key, buckets)
    top = F.coalesce(F.col("_buckets") - 1, F.lit(0))
    return flagged.select(
        *df.columns, F.explode(F.sequence(F.lit(0), top)).alias("salt")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "src",
    spread: Sequence[str] = ("src", "dst"),
    how: str = "left",
    k: int = 20,
    buckets: int | None = None,
    heavy: DataFrame | None = None,
    join_hint: str | None = None,
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Join ``left`` (big, skewed) to ``right`` (one row per key) on ``key`` with salting.

    Returns the same rows as ``left.join(right, key, how)``.  The heavy keys
    are the ``k`` most frequent keys of ``left`` by :func:`frequent_keys`, unless
    ``heavy`` is given.
    Each gets one bucket per ``rows_per_bucket`` of its rows, unless ``buckets``
    fixes their number.  ``join_hint`` (for example ``"merge"``) is put on both sides of the
    salted join itself.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("salted joins support only inner and left joins")
    if heavy is None:
        heavy = frequent_keys(left, key, k)
    if buckets is None:
        if "edge_rows" not in heavy.columns:
            keys = heavy.select(key).distinct()
            heavy = left.join(keys, key).groupBy(key).agg(F.count(F.lit(1)).alias("edge_rows"))
        heavy = heavy.withColumn("_number", F.ceil(F.col("edge_rows") / F.lit(rows_per_bucket)))
        buckets = "_number"
    big = salt_rows(left, heavy, key, spread, buckets)
    small = replicate_heavy(right, heavy, key, buckets)
    if join_hint:
        big, small = big.hint(join_hint), small.hint(join_hint)
    return big.join(small, [key, "salt"], how).drop("salt")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
    rows_per_bucket: int = 1_000_000,
    rows: int | None = None,
    tracked: int = 10_000,
) -> DataFrame:
    """Attach what ``right`` knows of each key to the rows of ``left``, however many rows a key has.

    Returns the rows of ``left.join(right, on, how)``, where ``right`` has one row per key.
    Keys with more than ``rows_per_bucket`` rows in ``left`` are found by a sketch and dealt
    over several join keys by a hash of ``spread``, so no task gets all rows of a hub.
    ``rows`` may tell an upper bound of ``left``'s size; if one bucket holds as many, no key
    needs dealing and the sketch is left out.
    """
    if how not in ("inner", "left"):
        raise ValueError("spread joins support only inner and left joins")
    if rows is not None and rows <= rows_per_bucket:
        return left.join(right, list(on), how)
    key = F.xxhash64(*on)
    heavy = (
        frequent_keys(left.select(key.alias("_key")), "_key", tracked, tracked)
        .where(F.col("edge_rows") > rows_per_bucket)
        .select("_key", F.ceil(F.col("edge_rows") / F.lit(rows_per_bucket)).cast("int").alias("_buckets"))
    )
    number = F.coalesce("_buckets", F.lit(1))
    big = left.withColumn("_key", key).join(heavy, "_key", "left")
    big = big.withColumn("_salt", salt_bucket(number, *spread)).drop("_key", "_buckets")
    small = right.withColumn("_key", key).join(heavy, "_key", "left")
    small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), number - 1))).drop("_key", "_buckets")
    return big.join(small, [*on, "_salt"], how).drop("_salt")


def uniform_ranks(edges: DataFrame) -> DataFrame:
    """Every endpoint with rank ``1/N``, as ``src, rank`` (ready to join on sources)."""
    nodes = derive_nodes(edges)
    n = nodes.count()
    rank = F.lit(1.0 / n) if n else F.lit(0.0)
    return nodes.select(F.col("node").alias("src"), rank.alias("rank"))


def plain_scores(edges: DataFrame, ranks: DataFrame, join_hint: str | None = None) -> DataFrame:
    """Per target: the sum of the source's rank over incoming rows (``dst, score``).

    Scores are not divided by out-degree; a source without a rank adds
    nothing.
    """
    left, right = edges.select("src", "dst"), ranks.select("src", "rank")
    if join_hint:
        left, right = left.hint(join_hint), right.hint(join_hint)
    return (
        left.join(right, "src", "left")
        .groupBy("dst")
        .agg(F.sum("rank").alias("score"))
    )


def salted_scores(
    edges: DataFrame,
    ranks: DataFrame,
    k: int = 20,
    buckets: int | None = None,
    heavy: DataFrame | None = None,
    join_hint: str | None = None,
) -> DataFrame:
    """:func:`plain_scores` computed through :func:`salted_join`."""
    joined = salted_join(
        edges.select("src", "dst"), ranks.select("src", "rank"), "src", ("src", "dst"),
        "left", k, buckets, heavy, join_hint,
    )
    return joined.groupBy("dst").agg(F.sum("rank").alias("score"))


def incoming_scores(
    edges: DataFrame,
    ranks: DataFrame | None = None,
    k: int = 20,
    buckets: int | None = None,
) -> DataFrame:
    """Per target, the summed rank of the source of every incoming row.

    ``ranks`` defaults to the uniform ``1/N`` over all endpoints.  The join
    is salted on the ``k`` heaviest sources (``k = 0`` joins plainly); the
    result does not depend on ``k`` or ``buckets``.
    """
    r = ranks if ranks is not None else uniform_ranks(edges)
    if k == 0:
        return plain_scores(edges, r)
    return salted_scores(edges, r, k, buckets)


def scores_mismatch(a: DataFrame, b: DataFrame, tolerance: float = 1e-9) -> int:
    """Number of targets whose scores differ (or exist on one side only)."""
    x = a.select("dst", F.col("score").alias("_a"))
    y = b.select("dst", F.col("score").alias("_b"))
    both = x.join(y, "dst", "full_outer")
    diff = F.abs(F.col("_a") - F.col("_b")) > F.lit(tolerance) * F.greatest(
        F.lit(1.0), F.abs(F.col("_a"))
    )
    bad = F.col("_a").isNull() | F.col("_b").isNull() | diff
    return both.where(bad).count()


def _timed_write(df: DataFrame, path: str) -> int:
    t0 = time.perf_counter()
    df.write.parquet(path)
    return int(round((time.perf_counter() - t0) * 1000))


def skew_scaling_study(
    edges: DataFrame,
    fractions: Sequence[float] = (0.1, 0.3, 0.6, 1.0),
    k: int = 20,
    buckets: int = 8,
    seed: int = 11,
    verify: bool = True,
) -> DataFrame:
    """Plain against salted score joins over growing samples of ``edges``.

    For each fraction ``f`` the edge rows are sampled (each row on its own,
    reproducibly for ``seed``; all rows when ``f >= 0.999``) and persisted.
    Then: ``edge_count``, ``heavy_edge_ratio`` of the sample's ``k`` busiest
    sources, and the wall-clock time of computing per-target scores
    (uniform ``1/N_sample`` ranks) plainly and salted.  Both joins are forced
    to shuffle (sort-merge) so they measure the skew a large input has, and
    each writes its score table, so the join really runs.  With
    ``verify`` the two tables written must agree, else ``RuntimeError``.
    ``speedup = baseline / salted`` (0 when salted took 0 ms).
    """
    _check_buckets(buckets)
    with scratch_tables(edges.sparkSession):
        return _study(edges.select("src", "dst"), fractions, k, buckets, seed, verify)


def _study(
    base: DataFrame, fractions: Sequence[float], k: int, buckets: int, seed: int, verify: bool
) -> DataFrame:
    spark = base.sparkSession
    rows = []
    warmed = False
    for f in fractions:
        if f >= 0.999:
            sample = base
        else:
            sample = sample_edges(base, f, seed, per_copy=True)
        sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
        edge_count = sample.count()
        heavy = heavy_keys(sample, "src", k).persist()
        heavy_rows = heavy.agg(F.sum("edge_rows")).first()[0] or 0
        ratio = float(heavy_rows) / edge_count if edge_count else 0.0
        ranks = uniform_ranks(sample).persist()
        plain = plain_scores(sample, ranks, join_hint="merge")
        salted = salted_scores(sample, ranks, k, buckets, heavy, join_hint="merge")
        if not warmed:
            _timed_write(plain, scratch_path(spark, "warm-up"))
            warmed = True
        written = [scratch_path(spark, "plain-scores"), scratch_path(spark, "salted-scores")]
        baseline_ms, salted_ms = _timed_write(plain, written[0]), _timed_write(salted, written[1])
        if verify:
            bad = scores_mismatch(*[spark.read.parquet(path) for path in written])
            if bad:
                raise RuntimeError(f"salted scores differ from plain scores on {bad} targets")
        speedup = baseline_ms / salted_ms if salted_ms else 0.0
        rows.append((float(f), int(edge_count), ratio, baseline_ms, salted_ms, float(speedup)))
        sample.unpersist()
        heavy.unpersist()
        ranks.unpersist()
    return spark.createDataFrame(rows, STUDY_SCHEMA).orderBy("scale_fraction")
