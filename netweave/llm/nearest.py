"""Nearest neighbours with a vantage-point tree for each shard of the vectors.

A tree node splits its vectors by their distance to one of them, the vantage point.  The
triangle inequality then bounds from below how near a query can come to either half, and a
half is skipped when ``slack`` times that bound exceeds the distance of the query's k-th
nearest so far.  A ``slack`` of 1 gives exact results; larger ones skip more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netweave.llm.groups import in_groups
from netweave.llm.storage import saved

LEAF = 64


class VantagePointTree:
    """Searches one shard for several queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage = self.vectors[rows[0]]
        distance = np.sqrt(np.square(self.vectors[rows] - vantage).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        halves = []
        for half in np.array_split(order, 2):
            halves.append((distance[half[0]], distance[half[-1]], self._build(rows[half])))
        return vantage, halves

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest to each query, which is never its own neighbour."""
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                for part in np.array_split(active, len(active) // 256 + 1):
                    distance = np.sqrt(np.square(self.vectors[node] - queries[part, None]).sum(axis=2))
                    distance[self.ids[node] == query_ids[part, None]] = np.inf
                    distance = np.concatenate((best[part], distance), axis=1)
                    name = np.concatenate((names[part], np.broadcast_to(self.ids[node], (len(part), len(node)))), axis=1)
                    order = np.lexsort((name, distance), axis=1)[:, :k]
                    best[part] = np.take_along_axis(distance, order, axis=1)
                    names[part] = np.take_along_axis(name, order, axis=1)
                return
            vantage, halves = node
            distance = np.sqrt(np.square(queries[active] - vantage).sum(axis=1))
            bounds = [np.maximum(0, np.maximum(low - distance, distance - high)) for low, high, _ in halves]
            nearer = bounds[1] < bounds[0]
            for turn in (0, 1):
                for side, (_, _, child) in enumerate(halves):
                    at = (nearer == bool(side)) ^ bool(turn)
                    rows = active[at]
                    # A rounding error must not skip a neighbour at just this distance.
                    rows = rows[slack * bounds[side][at] * (1 - 1e-9) <= best[rows, -1]]
                    if len(rows):
                        visit(child, rows)

        visit(self.root, np.arange(len(queries)))
        return best, names


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, slack: float = 1.0, shard_rows: int = 8192, block_rows: int = 2048
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries``, both ``vec_id, embedding``.

    Columns ``query_id, rank, vec_id, score``: the Euclidean distance in double precision, nearest
    first, ties by smaller ``vec_id``.  Vectors that are null, zero or hold null, infinite or NaN
    components take no part, nor do rows without a ``vec_id``.  Vectors of different lengths have
    no distance.  A ``vec_id`` that repeats stands for each of its vectors, and none of them is
    a neighbour of its own id.

    Every block of queries meets every shard in a task of its own; each sends on ``k`` rows a query.
    """
    usable = F.expr(
        "vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )

    def usable_rows(df: DataFrame) -> DataFrame:
        kept = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
        return kept.withColumn("length", F.size("embedding"))

    stored, asked = saved(usable_rows(vectors), "vectors"), saved(usable_rows(queries), "queries")
    shards = max(1, -(-stored.count() // shard_rows))
    blocks = max(1, -(-asked.count() // block_rows))
    mine = F.xxhash64("vec_id", "embedding")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    cells = stored.select(
        "length", F.pmod(mine, F.lit(shards)).cast("int").alias("shard"), every_block.alias("block"), "vec_id", "embedding", F.lit(False).alias("asks")
    ).unionByName(
        asked.select("length", every_shard.alias("shard"), F.pmod(mine, F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding", F.lit(True).alias("asks"))
    )

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = table.column("vec_id").to_numpy()
        asks = table.column("asks").to_numpy()
        values = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return
        order = np.flatnonzero(~asks)
        tree = VantagePointTree(ids[order], values[order])
        best, names = tree.search(ids[asks], values[asks], k, slack)
        found = np.isfinite(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids[asks], found.sum(axis=1))), pa.array(names[found]), pa.array(best[found])],
            ["query_id", "vec_id", "score"],
        )

    found = in_groups(cells, ["length", "shard", "block"], run, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
