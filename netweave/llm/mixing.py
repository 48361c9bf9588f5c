"""Mixes sources of documents to target weights.

Every document gets a hash-random key.  Within its source, documents are put in the
order of their keys, and a prefix sum of their word counts tells which of them the
source's budget still covers.  The order is worked out range by range: keys are
uniform, so equal ranges of them hold equal shares of a source, and each range only
needs to know the total of those before it.  A large source has more ranges, never
larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweave.llm.columns import passing_on
from netweave.llm.storage import saved
from netweave.llm.words import count_words


def _key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def with_word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, key``: each document's number of words and its random key.

    The key comes from the row itself, so it is the same in every run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(count_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), sizes, batch.column("key")],
                ["doc_id", "source", "size", "key"],
            )

    keyed = docs.select("doc_id", "source", "text", _key().alias("key"))
    return keyed.mapInArrow(run, "doc_id bigint, source string, size bigint, key bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, epochs: float = 2
) -> DataFrame:
    """``source, source_size, documents, target`` from the ``source, size`` of documents.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``epochs`` times its source's size; the
    excess is shared again by weight among the others until no target is above.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(epochs))
    # Sources reach their limit in the order of limit by weight; the first that stays
    # below it when all before it are at theirs sets the share of those that follow.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = sources.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        "documents",
        F.least(F.coalesce(common * F.col("weight"), F.col("most")), F.col("most")).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    epochs: float = 2,
    range_rows: int = 50_000,
    whole: bool = False,
) -> DataFrame:
    """``doc_id, key, size, source_size, target, taken`` for each row of ``doc_id, text, source``.

    ``taken`` counts the words that the mix takes from the document, repeats included:
    all of them once for each full epoch of its source, and once more while the last
    epoch's budget lasts.  The document at the cut gives just the words that are missing,
    or with ``whole`` all or none of them, whichever is nearer.  Null texts have no words,
    null sources form one source, and equal rows are documents of their own.
    """
    counted = saved(with_word_counts(docs), "sizes")
    targets = saved(source_targets(counted, weights, share, epochs), "targets")
    same = counted["source"].eqNullSafe(targets["source"])
    ranges = F.ceil(F.col("documents") / range_rows)
    # The key's upper 31 bits as a fraction of their span, times the number of ranges.
    part = F.floor(F.shiftrightunsigned("key", 33) * ranges / F.lit(float(1 << 31))).cast("bigint")
    ranged = counted.join(targets, same).select(
        "doc_id", "key", "size", "source_size", "target", targets["source"], part.alias("part")
    )
    starts = (
        ranged.groupBy("source", "part")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("of"),
            F.col("part").alias("in_part"),
            (
                F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
            ).alias("words_before"),
        )
    )
    order = Window.partitionBy("source", "part").orderBy(F.shiftrightunsigned("key", 33), "key", "doc_id")
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = ranged.withColumn("running", running - F.col("size"))
    placed = inside.join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))
    ).withColumn("before", F.col("words_before") + F.col("running"))
    budget = F.round("target").cast("bigint")
    full = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - full * F.col("source_size") - F.col("before")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    if whole:
        last = F.when(2 * rest >= F.col("size"), F.col("size")).otherwise(0)
    return placed.select(
        "doc_id", "key", "size", "source_size", "target", (full * F.col("size") + last).cast("bigint").alias("taken")
    )


@passing_on("doc_id", "text", "source")
def mixed_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it: whole documents, some of them repeated.

    Takes the options of :func:`mix`.  Of rows with equal ``doc_id``, ``source`` and text one
    stands for all.
    """
    copies = (
        mix(docs, whole=True, **options)
        .where("taken > 0")
        .groupBy("key")
        .agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    )
    chosen = docs.withColumn("key", _key()).join(copies, "key").dropDuplicates(["key"])
    return chosen.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
