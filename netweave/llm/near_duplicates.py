"""Near-duplicate documents from bottom-k sketches.

One hash function orders all shingles; a document's sketch is its ``retained``
smallest shingle hashes.  Inverted lists of retained values bring together
documents whose sketches overlap, the overlap within the union of two sketches
estimates their similarity, and the exact Jaccard similarity of the full sets
confirms each link.

No inverted list is cut short.  A pair that the estimate lets pass shares at least
:func:`needed_overlap` retained values, so it also shares one of the *rarest* few of
each sketch, and only those are listed: values that stand in many documents drop
out unless a document has little else.  Documents with equal sets count as one
until the end, and inside a list only links that join separate groups are kept
(see :mod:`netweave.llm.matching`), so no group is expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.llm.columns import passing_on
from netweave.llm.components import component_labels
from netweave.llm.groups import in_groups
from netweave.llm.matching import find_links
from netweave.llm.storage import discard, saved
from netweave.llm.words import find_words, mix, shingles, slices, text_parts
from netweave.operators.skew import frequent_keys, spread_join
from netweave.session import shuffle_partitions

SKETCHES = "doc_id bigint, text_hash bigint, n_shingles bigint, low bigint, high bigint, sketch array<bigint>"


def needed_overlap(size: int, retained: int, percent: int) -> int:
    """Retained values that a document shares with any document as similar as ``percent``.

    Exact for sets that fit into a sketch together with any such partner; otherwise
    five standard deviations below the expected overlap.
    """
    p = percent / 100
    if size <= p * retained:
        return max(1, math.ceil(p * size - 1e-9))
    return max(1, math.floor(retained * p - 5 * math.sqrt(retained * p * (1 - p))))


def _needed(size: Column, retained: int, percent: int) -> Column:
    exact = F.greatest(F.lit(1), F.ceil(size * percent / 100 - 1e-9))
    return F.when(size <= percent * retained / 100, exact).otherwise(
        needed_overlap(retained, retained, percent)
    )


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its sorted distinct shingle hashes; ``text`` is the last column."""
    data, offsets = text_parts(batch.column("text"))
    for lo, hi in slices(offsets):
        runs, begin = shingles(find_words(data, offsets[lo : hi + 1]), words)
        for i in range(hi - lo):
            yield lo + i, np.unique(runs[begin[i] : begin[i + 1]])


def sketches(docs: DataFrame, words: int, retained: int) -> DataFrame:
    """Per row of ``doc_id, text``: size and 128-bit digest of its shingle set, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, kept = [], [], [], []
            for _, values in _shingle_sets(batch, words):
                sizes.append(len(values))
                low.append(mix(values ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                high.append(mix(values + np.uint64(0x14057B7EF767814F)).sum(dtype=np.uint64))
                kept.append(values[:retained])
            flat = np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64)
            ends = np.concatenate(([0], np.cumsum([len(k) for k in kept]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)),
                    pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "text_hash", "n_shingles", "low", "high", "sketch"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, SKETCHES)


def _shared_values(distinct: DataFrame, hot_rows: int) -> DataFrame:
    """``value, node, n_shingles, documents``: retained values that stand in several sets.

    Values move once, to where they are both counted and joined with their counts.  Those in more
    than ``hot_rows`` sets would not fit one task; a sketch counts them, which is as good for
    telling common values from rare ones, and they stay where they are.
    """
    held = distinct.select("node", "n_shingles", F.explode("sketch").alias("value"))
    hot = frequent_keys(held, "value", 10_000).withColumnRenamed("edge_rows", "documents").where(F.col("documents") > hot_rows)
    hot = saved(hot, "hot-values")
    some = not hot.isEmpty()
    moved = (held.join(hot, "value", "left_anti") if some else held).repartition(shuffle_partitions(held.sparkSession), "value")
    counts = moved.groupBy("value").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    found = moved.join(counts, "value")
    return found.unionByName(held.join(hot, "value")) if some else found


def _rare_values(distinct: DataFrame, retained: int, percent: int, hot_rows: int) -> DataFrame:
    """``value, node, weight``: for each set the rarest retained values that others hold too.

    ``weight`` tells how common the set's values are; within a group of near copies
    the text that the others were made from weighs most.
    """
    need = _needed(F.col("n_shingles"), retained, percent)
    per_node = (
        _shared_values(distinct, hot_rows)
        .groupBy("node", "n_shingles")
        .agg(
            F.array_sort(F.collect_list(F.struct("documents", "value"))).alias("common"),
            F.sum("documents").alias("weight"),
        )
        .where(F.size("common") >= need)
    )
    rarest = F.slice("common", F.lit(1), (F.size("common") - need + 1).cast("int"))
    return per_node.select(
        "node", "n_shingles", "weight", F.explode(rarest.getField("value")).alias("value")
    )


def _estimated(percent: int, retained: int):
    """Similarity of sketches: the shared part of the union's ``retained`` smallest values."""
    least = needed_overlap(retained, retained, percent) / retained

    def passes(a: np.ndarray, b: np.ndarray) -> bool:
        union = np.union1d(a, b)[:retained]
        shared = np.intersect1d(a, b, assume_unique=True)
        return np.searchsorted(shared, union[-1], "right") >= least * len(union)

    return passes


def _overlaps(sets: list[np.ndarray]):
    """A function giving the number of values that set ``i`` shares with each set."""
    sizes = np.array([len(s) for s in sets])
    begin = np.concatenate(([0], np.cumsum(sizes)))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(values), np.int32)

    def shared(i: int) -> np.ndarray:
        own = codes[begin[i] : begin[i + 1]]
        mark[own] = 1
        out = np.add.reduceat(mark[codes], begin[:-1])
        mark[own] = 0
        return out

    return sizes, shared


def _values(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v, np.uint64) for v in column.to_pylist()]


def jaccard(percent: int):
    """Exact comparison of full shingle sets for :func:`find_links`."""

    def compare(payloads: pa.ChunkedArray):
        sizes, shared = _overlaps(_values(payloads))

        def similar(i: int) -> np.ndarray:
            both = shared(i)
            return np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both))

        return similar, None

    return compare


def _promising(families: DataFrame, distinct: DataFrame, percent: int, retained: int) -> DataFrame:
    """``group, node`` of those whose sketch, by its estimate, resembles another in the group."""
    passes = _estimated(percent, retained)

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lists = table.column("sketch").combine_chunks()
        flat = lists.flatten().to_numpy().view(np.uint64)
        ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        sets = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        sizes, shared = _overlaps(sets)
        kept = np.zeros(len(sets), bool)
        for i in range(len(sets)):
            if not kept[i]:
                both = shared(i)
                both[i] = 0
                enough = both >= needed_overlap(retained, retained, percent) / retained * np.maximum(sizes, sizes[i])
                for j in np.flatnonzero(enough):
                    if passes(sets[i], sets[j]):
                        kept[[i, j]] = True
                        break
        if kept.any():
            kept |= table.column("node").to_numpy() == table.column("group").to_numpy()
            yield from table.select(["group", "node"]).filter(pa.array(kept)).to_batches()

    sketched = families.join(distinct.select("node", "sketch"), "node")
    return in_groups(sketched, ["group"], run, "group bigint, node bigint")


def _families(values: DataFrame) -> DataFrame:
    """``group, node``: each inverted list's members under its most typical document."""
    best = F.max(F.struct("weight", (-F.col("node")).alias("node")))
    pivots = (
        values.groupBy("value")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("value", (-F.col("best.node")).alias("group"))
    )
    return spread_join(values, pivots, ["value"], ["node"], rows=values.count()).select("group", "node").distinct()


def _payloads(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, payload``: the full shingle set of each of ``nodes``, read from its text again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held, size = batch.column("doc_id").to_numpy(), [], 0
            done = 0
            for row, values in _shingle_sets(batch, words):
                held.append(values.tobytes())
                size += values.nbytes
                if size > 1 << 24 or row == len(ids) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[done : row + 1]), pa.array(held, pa.binary())], ["node", "payload"]
                    )
                    held, size, done = [], 0, row + 1

    texts = docs.select("doc_id", "text").join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    return texts.mapInArrow(run, "node bigint, payload binary")


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    retained: int = 64,
    task_values: int = 2_000_000,
    family: int = 4096,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash`` for each row of ``doc_id, text``.

    Documents are linked when at least ``percent`` of all their distinct ``words``-word
    shingles are common to both.  ``component_id`` is the smallest ``doc_id`` that links
    lead to, the document itself included, and ``kept`` marks the documents that have it.
    A null or wordless text has no shingles and no links.  A null ``doc_id`` is kept
    unless its text is in a group with others.  If a ``doc_id`` repeats with different
    texts, each row gets its own text's group.  An empty table gives an empty result, and other
    columns are ignored.

    ``task_values`` bounds the shingles that one task compares together, and ``family``
    the documents whose sketches it does; larger groups are dealt into parts.
    """
    sketched = saved(sketches(docs, words, retained), "sketches")
    distinct = saved(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("low", "high", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")),
        "distinct",
    )
    rows = saved(sketched.drop("sketch"), "rows")
    discard(sketched)
    values = saved(_rare_values(distinct, retained, percent, task_values), "values")
    families = saved(_families(values), "families")
    discard(values)
    sized = families.join(families.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group")
    small, large = (sized.where(c).select("group", "node") for c in (F.col("n") <= family, F.col("n") > family))
    promising = saved(_promising(small, distinct, percent, retained).unionByName(large), "promising")
    sizes = saved(distinct.drop("sketch"), "sizes")
    discard(families, distinct)
    payloads = saved(_payloads(docs, promising.select("node").distinct(), words), "sets")
    members = promising.join(sizes.select("node", F.col("n_shingles").alias("size")), "node")
    links = find_links(members, payloads, jaccard(percent), task_values)
    labels = component_labels(links)
    discard(promising, payloads)
    classes = sizes.select("low", "high", "n_shingles", "node").join(labels, "node", "left").select(
        "low", "high", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return rows.join(classes, ["low", "high", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(component, "doc_id").alias("component_id"),
        F.coalesce(component.eqNullSafe(F.col("doc_id")) | component.isNull(), F.lit(True)).alias("kept"),
        "text_hash",
    )


@passing_on("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Takes the options of :func:`near_duplicates`.  Of rows with equal ``doc_id`` and text one stays.
    """
    gone = near_duplicates(docs, **options).where("not kept").select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")
    )
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash"))
    return hashed.join(gone, same, "left_anti").dropDuplicates(["doc_id", "text_hash"]).select(*docs.columns)
