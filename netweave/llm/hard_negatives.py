"""Hard negatives for contrastive training, found with packed R-trees.

For an anchor and one of its positives, a hard negative is a row of another label whose
inner product with the anchor lies in a window below the positive's.  Rows are packed into
R-trees by the sort-tile-recursive method (Leutenegger et al., "STR: A Simple and Efficient
Algorithm for R-Tree Packing", 1997).  A node's minimum bounding box gives an interval for
each product of coordinates, and so for the whole inner product.  The search takes nodes
from a queue, highest bound first, and skips those outside the window or strictly below the
k-th best row so far, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweave.llm.groups import in_groups
from netweave.llm.storage import saved

LEAF = 256
FANOUT = 8
#: Anchors whose bounds are worked out together.
TOGETHER = 256
FOUND = ["anchor_id", "goal_id", "goal_score", "vec_id", "score"]
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def tiles(vectors: np.ndarray, rows: np.ndarray, dims: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` cut into leaves: halves by one coordinate after another, in the order of ``dims``."""
    if len(rows) <= LEAF:
        yield rows
        return
    order = rows[np.argsort(vectors[rows, dims[0]], kind="stable")] if len(dims) else rows
    for half in np.array_split(order, 2):
        yield from tiles(vectors, half, np.roll(dims, -1))


class PackedTree:
    """An R-tree over rows of whole numbers; node ``i`` has the children ``first[i]`` to ``last[i]``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        leaves = list(tiles(vectors, np.arange(len(ids)), np.argsort(-vectors.std(axis=0), kind="stable")))
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        ends = np.cumsum([len(x) for x in leaves])
        self.leaves = len(leaves)
        first, last = ends - [len(x) for x in leaves], ends
        low, high = np.minimum.reduceat(self.vectors, first), np.maximum.reduceat(self.vectors, first)
        levels, offset = [(first, last, low, high)], 0
        while len(levels[-1][0]) > 1:
            _, _, low, high = levels[-1]
            begin = np.arange(0, len(low), FANOUT)
            end = np.minimum(begin + FANOUT, len(low))
            levels.append((begin + offset, end + offset, np.minimum.reduceat(low, begin), np.maximum.reduceat(high, begin)))
            offset += len(low)
        self.first, self.last, self.low, self.high = (np.concatenate(x) for x in zip(*levels, strict=True))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of each anchor with the rows of each node."""
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return above @ self.low.T + below @ self.high.T, above @ self.high.T + below @ self.low.T

    def search(
        self, anchor: np.ndarray, own_id: int, label: int, same: bool, window: tuple[int, int], k: int, least: np.ndarray, most: np.ndarray, scored: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows in the window, best first, ties by smaller id.

        ``least`` and ``most`` are the anchor's :meth:`bounds`; ``scored`` keeps the scores of
        leaves for further searches from the same anchor.
        """
        low, high = window
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        root = len(self.first) - 1
        queue = [(-min(most[root], high), root)] if most[root] >= low and least[root] <= high else []
        while queue:
            bound, node = heapq.heappop(queue)
            if len(scores) == k and -bound < scores[-1]:
                break
            a, b = self.first[node], self.last[node]
            if node >= self.leaves:
                for child in range(a, b):
                    if most[child] >= low and least[child] <= high:
                        heapq.heappush(queue, (-min(most[child], high), child))
                continue
            if node not in scored:
                scored[node] = (self.vectors[a:b] @ anchor).astype(np.int64)
            found = scored[node]
            fits = (found >= low) & (found <= high) & ((self.labels[a:b] == label) == same) & (self.ids[a:b] != own_id)
            if len(scores) == k:
                fits &= found >= scores[-1]
            if fits.any():
                scores, ids = np.concatenate((scores, found[fits])), np.concatenate((ids, self.ids[a:b][fits]))
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
        return scores, ids


def _exact(vectors: np.ndarray, others: np.ndarray) -> type:
    """A number type in which inner products of these whole numbers are exact; floats are faster."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(others).max(initial=0)) * vectors.shape[1]
    return np.float64 if largest < 1 << 53 else np.int64


def whole_vectors(df: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` of usable rows, each component times ``scale`` rounded down.

    Rows without a label, an id or a vector, or with a null, infinite or NaN component, are left out.
    """
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = df.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return usable.select("vec_id", F.col("label").cast("bigint").alias("label"), whole.alias("vector"))


def _searched(dealt: DataFrame, parts: int, asked: DataFrame, k: int, window: tuple[int, int] | None, block_rows: int) -> DataFrame:
    """``anchor_id, goal_id, goal_score, vec_id, score``: the best ``k`` rows of each part for each goal.

    Without a ``window`` these are rows of the anchor's own label.  Otherwise they are rows of other
    labels whose score lies between these hundredths of the goal's.
    """
    blocks = max(1, -(-asked.count() // block_rows))
    cells = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).unionByName(
        asked.withColumns(
            {
                "length": F.size("vector"),
                "block": F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"),
                "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))),
            }
        ),
        allowMissingColumns=True,
    )

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        length = table.column("length")[0].as_py()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), length)
        asks = ~table.column("goals").combine_chunks().is_null().to_numpy(zero_copy_only=False)
        if asks.all() or not asks.any():
            return
        kind = _exact(vectors[asks], vectors[~asks])
        tree = PackedTree(ids[~asks], labels[~asks], vectors[~asks].astype(kind))
        rows, found = np.flatnonzero(asks), []
        goals = table.column("goals").combine_chunks()
        for begin in range(0, len(rows), TOGETHER):
            some = rows[begin : begin + TOGETHER]
            anchors = vectors[some].astype(kind)
            for row, anchor, least, most in zip(some, anchors, *tree.bounds(anchors), strict=True):
                scored: dict[int, np.ndarray] = {}
                for goal in goals[row].as_py():
                    span = (LOWEST, HIGHEST)
                    if window is not None:
                        span = -(-goal["score"] * window[0] // 100), goal["score"] * window[1] // 100
                    scores, names = tree.search(anchor, ids[row], labels[row], window is None, span, k, least, most, scored)
                    found += [(ids[row], goal["id"], goal["score"], n, s) for n, s in zip(names, scores, strict=True)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], FOUND)

    return in_groups(cells, ["length", "part", "block"], run, ", ".join(f"{c} bigint" for c in FOUND))


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    part_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    ``rows`` holds ``vec_id, label, vector`` as :func:`whole_vectors` gives them, and ``anchors`` tells
    which of them are anchors.  A row's score is its inner product with the anchor; higher ones come
    first, ties by smaller ``vec_id``.  Positives are other rows of the anchor's label.  Negatives have another label
    and a score within ``window``, in hundredths of the positive's; no row has one below a score
    under zero.  Columns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Vectors of different lengths have no score.  A ``vec_id`` that repeats stands for each of its
    rows, and none of them is a positive or negative of its own id.  An empty table gives an
    empty result.  Scores must fit 64 bits.

    Rows are dealt by their first coordinates into parts of about ``part_rows``, with an R-tree each; every part
    meets every block of ``block_rows`` anchors in a task of its own and sends on the few best rows.
    """
    rows = saved(rows.select("vec_id", "label", "vector").withColumn("anchor", F.coalesce(anchors, F.lit(False))), "vectors")
    parts = max(1, -(-rows.count() // part_rows))
    first = F.coalesce(F.get("vector", F.lit(0)), F.lit(0))
    dealt = rows.drop("anchor").withColumns({"length": F.size("vector"), "first": first})
    dealt = dealt.repartitionByRange(parts, "length", "first", "vec_id").drop("first")
    dealt = saved(dealt.withColumn("part", F.spark_partition_id()), "parts")
    parts = (dealt.agg(F.max("part")).first()[0] or 0) + 1
    asked = rows.where("anchor").drop("anchor")
    nothing = F.lit(None).cast("bigint")
    own = asked.withColumn("goals", F.array(F.struct(nothing.alias("id"), nothing.alias("score"))))
    near = _first(_searched(dealt, parts, own, positives, None, block_rows), ["anchor_id"], positives)
    goals = saved(
        near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("goals")), "goals"
    )
    found = _searched(dealt, parts, asked.join(goals, "vec_id"), negatives, window, block_rows)
    return _first(found, ["anchor_id", "goal_id"], negatives).select(
        "anchor_id",
        F.col("goal_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("goal_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
