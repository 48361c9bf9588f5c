"""Finds the links inside groups of candidates without listing a group's pairs.

Every group names one member its pivot.  All members are compared with the pivot
first; whoever is similar to it is settled.  The others, the strays, are compared
with every member.  Of all the links found only those are returned that join
groups which were separate so far, at most one per member and comparison round, so
connected components come out as if each pair had been compared and listed.

A group larger than ``limit`` is dealt into parts that fit one task.  The pivot goes
to every part, then the strays visit all parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweave.llm.groups import in_groups
from netweave.llm.storage import saved
from netweave.operators.skew import spread_join

#: Given the payloads of some rows, returns two functions: which rows row ``i`` may be similar
#: to, and which of given rows it is similar to (null where the first already decides).
Compare = Callable[
    [pa.ChunkedArray],
    tuple[Callable[[int], np.ndarray], Callable[[int, np.ndarray], np.ndarray] | None],
]

#: Given the payloads of some rows, returns which of the pairs of rows ``i`` and ``j`` are similar.
Pairs = Callable[[pa.ChunkedArray], Callable[[np.ndarray, np.ndarray], np.ndarray]]

FOUND = "group bigint, a bigint, b bigint"
#: Rows that are compared at first; often one of them already settles the matter.
FIRST_STEP = 16
#: Groups of up to so many rows are compared together, in tables of about ``TOGETHER`` rows.
SMALL = 256
TOGETHER = 2000
PIVOT, SETTLED, MEMBER, VISITOR = range(4)


def _join_up(table: pa.Table, compare: Compare) -> Iterator[pa.RecordBatch]:
    """Links that join separate members, and a row without ``b`` for each stray of a group in several parts.

    In the second round, whose tables have no ``parts``, only visitors are compared.
    """
    nodes = table.column("node").to_numpy()
    roles = table.column("role").to_numpy()
    order = np.argsort(roles, kind="stable")
    likely, similar = compare(table.column("payload"))
    labels = np.arange(len(nodes))
    visited = "parts" not in table.column_names
    settled = order[0] if not visited or roles[order[0]] == SETTLED else -1
    if roles[settled] == SETTLED:
        labels[roles == SETTLED] = settled
    found: list[tuple[int, int | None]] = []
    for i in order:
        if (visited and roles[i] != VISITOR) or (settled >= 0 and roles[i] != PIVOT and labels[i] == labels[settled]):
            continue
        rest, step = likely(i), FIRST_STEP if similar else len(nodes)
        while len(rest := rest[labels[rest] != labels[i]]):
            near = rest[:step]
            if similar:
                near = near[similar(i, near)]
            others, at = np.unique(labels[near], return_index=True)
            for label, j in zip(others, near[at], strict=True):
                found.append((nodes[i], nodes[j]))
                labels[labels == labels[i]] = label
            rest, step = rest[step:], 4 * step
    if not visited and table.column("parts")[0].as_py() > 1:
        found += [(nodes[i], None) for i in np.flatnonzero(labels != labels[settled])]
    if found:
        a, b = zip(*found, strict=True)
        group = np.full(len(a), table.column("group")[0].as_py(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(group), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["group", "a", "b"]
        )


def _join_up_small(table: pa.Table, pairs: Pairs) -> Iterator[pa.RecordBatch]:
    """Links within many small groups at once: all members meet the pivot, then the strays meet every member."""
    table = table.take(pa.array(np.lexsort((table.column("role"), table.column("group")))))
    groups, nodes = table.column("group").to_numpy(), table.column("node").to_numpy()
    similar = pairs(table.column("payload"))
    row = np.arange(len(groups))
    pivot, end = np.searchsorted(groups, groups), np.searchsorted(groups, groups, "right")
    members = row[row > pivot]
    settled = row == pivot
    settled[members] = similar(pivot[members], members)
    found = [(pivot[settled & (row > pivot)], row[settled & (row > pivot)])]
    # The others meet those after them, and the settled ones before them.
    after = np.where(row > pivot, end - row - 1, 0)
    i = np.repeat(row, after)
    j = np.arange(len(i)) - np.repeat(np.cumsum(after) - after, after) + i + 1
    open_ = ~(settled[i] & settled[j])
    i, j = i[open_], j[open_]
    alike = similar(i, j)
    found.append((i[alike], j[alike]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    # Links between members that others already connect say nothing new.
    leader, new = row.tolist(), []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        while leader[y] != y:
            leader[y] = y = leader[leader[y]]
        if x != y:
            leader[y] = x
            new.append(k)
    a, b = a[new], b[new]
    yield pa.RecordBatch.from_arrays([pa.array(groups[a]), pa.array(nodes[a]), pa.array(nodes[b])], ["group", "a", "b"])


def _join_up_groups(table: pa.Table, compare: Compare, pairs: Pairs) -> Iterator[pa.RecordBatch]:
    """Links within the groups of a table, of which small ones are compared together."""
    groups, part = table.column("group").to_numpy(), table.column("part").to_numpy()
    begin = np.flatnonzero(np.concatenate(([True], (groups[1:] != groups[:-1]) | (part[1:] != part[:-1]))))
    sizes = np.diff(np.append(begin, len(groups)))
    small = (sizes <= SMALL) & (table.column("parts").to_numpy()[begin] <= 1)
    for at, n in zip(begin[~small], sizes[~small], strict=True):
        yield from _join_up(table.slice(at, n), compare)
    if small.any():
        yield from _join_up_small(table.filter(pa.array(np.repeat(small, sizes))), pairs)


def find_links(
    members: DataFrame, payloads: DataFrame, compare: Compare, limit: int, pairs: Pairs | None = None
) -> DataFrame:
    """Links ``a, b`` that connect all similar members of each group.

    ``members`` holds ``group, node, size``, where the group's number is its pivot's
    node; ``payloads`` holds ``node, payload``, one row per node.  ``limit`` bounds the
    sizes that a task takes together.  ``pairs`` decides like ``compare``, but for any pairs of
    rows at once, which is faster for many small groups.
    """
    total = members.groupBy("group").agg(
        F.ceil(F.sum("size") / limit).cast("int").alias("parts"), F.count(F.lit(1)).alias("members")
    )
    dealt = saved(spread_join(members, total.where("members > 1"), ["group"], ["node"], rows=members.count()), "members")
    own = F.pmod(F.xxhash64("node"), F.greatest("parts", F.lit(1))).cast("int")
    everywhere = F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1)
    is_pivot = F.col("node") == F.col("group")
    first = dealt.select(
        "group",
        "node",
        F.when(is_pivot, PIVOT).otherwise(MEMBER).alias("role"),
        F.explode(F.when(is_pivot, everywhere).otherwise(F.array(own))).alias("part"),
        "parts",
    )

    def join_up(table: pa.Table) -> Iterator[pa.RecordBatch]:
        return _join_up(table, compare)

    def join_up_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
        return _join_up_groups(table, compare, pairs)

    several = (join_up_groups, FOUND, TOGETHER) if pairs else (join_up, FOUND)
    found = saved(in_groups(first.join(payloads, "node"), ["group", "part"], *several), "found")
    links = found.where("b is not null").select("a", "b")
    large = dealt.where("parts > 1")
    if large.isEmpty():
        return links
    strays = found.where("b is null").select("group", F.col("a").alias("node")).distinct()
    visitors = large.join(strays, ["group", "node"]).where(~is_pivot)
    rounds = visitors.groupBy("group").agg(F.ceil(F.sum("size") / limit).cast("int").alias("rounds"))
    turn = F.pmod(F.xxhash64("node", F.lit(1)), F.greatest("rounds", F.lit(1))).cast("int")
    visits = (
        visitors.join(rounds, "group")
        .select("group", "node", own.alias("own"), turn.alias("turn"), F.explode(everywhere).alias("part"))
        .where("part <> own")
        .select("group", "node", F.lit(VISITOR).alias("role"), "part", "turn")
    )
    stray = strays.withColumn("stray", F.lit(True))
    hosts = (
        large.join(rounds, "group")
        .join(stray, ["group", "node"], "left")
        .select(
            "group",
            "node",
            F.when(F.col("stray"), MEMBER).otherwise(SETTLED).alias("role"),
            own.alias("part"),
            F.explode(F.sequence(F.lit(0), F.greatest("rounds", F.lit(1)) - 1)).alias("turn"),
        )
    )
    second = visits.unionByName(hosts).join(payloads, "node")
    return links.unionByName(in_groups(second, ["group", "part", "turn"], join_up, FOUND).select("a", "b"))
