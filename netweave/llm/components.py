"""Connected components of a link table, as joins and minima.

Each round lets every node point its neighbours at the smallest node it knows
(the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014).  Links stay a distributed table throughout; the
driver sees only their number and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweave.llm.storage import discard, saved


def _large_star(links: DataFrame) -> DataFrame:
    """Links of each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Links of each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    around = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return around.unionByName(least.withColumnRenamed("least", "b")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` links; the component is its smallest node.

    Links may repeat and run either way; nulls and links of a node to itself are ignored.
    """
    current = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        following = saved(_small_star(_large_star(current)), "links")
        discard(current)
        current = following
