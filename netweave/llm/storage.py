"""Intermediate tables of multi-step jobs, in the session's shared checkpoint folder."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from netweave.session import delete_path, scratch_path, write_parquet

_made: list[tuple[SparkSession, str]] = []


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a parquet table and read it back.

    Cuts the lineage: what follows reads the table, also after executors are
    lost.  The table lasts until :func:`discard` or the end of the process,
    since results computed later may still read it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    _made.append((spark, path))
    table = write_parquet(df, path)
    table._saved_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by :func:`saved` that nothing reads any more."""
    for table in tables:
        path = getattr(table, "_saved_path", None)
        for made in [m for m in _made if m[1] == path]:
            delete_path(*made)
            _made.remove(made)


@atexit.register
def _discard_all() -> None:
    for spark, path in _made:
        try:
            if spark.sparkContext._jsc is not None:
                delete_path(spark, path)
        except Exception:  # the session may have ended before this process
            return
