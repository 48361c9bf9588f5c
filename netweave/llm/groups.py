"""Runs a function over each group of a table, one group in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from netweave.session import shuffle_partitions


def _changes(batch: pa.RecordBatch, keys: list[str], last: tuple | None) -> np.ndarray:
    """Rows at which a new group begins."""
    new = np.zeros(batch.num_rows, bool)
    for k in keys:
        values = batch.column(k).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    new[0] = last is None or last != tuple(batch.column(k)[0].as_py() for k in keys)
    return np.flatnonzero(new)


def in_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    together: int = 1,
) -> DataFrame:
    """``function`` applied to the rows of each distinct ``keys`` (not null) as an Arrow table.

    The caller keeps groups small by dealing large ones into numbered parts.  Whole groups
    are handed over in one table until it has ``together`` rows.  The number of tasks is
    fixed, since small groups may still take long and must not be merged into few tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last, rows = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            cuts = _changes(batch, keys, last)
            previous = 0
            for cut in [*cuts, batch.num_rows]:
                if cut > previous:
                    held.append(batch.slice(previous, cut - previous))
                    rows += cut - previous
                if cut < batch.num_rows and rows >= together:
                    yield from function(pa.Table.from_batches(held))
                    held, rows = [], 0
                previous = cut
            last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        if held:
            yield from function(pa.Table.from_batches(held))

    return df.repartition(shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
