"""Session-level helpers: where intermediate tables live, and how to drop them.

Iterative operators (PageRank and everything built on it) cut their lineage
by writing each intermediate rank table under the session's checkpoint
folder (``spark.checkpoint.dir``).  On a cluster that folder must be shared
storage so that a lost executor never loses a finished iteration.  When the
setting is missing and Spark runs in local mode a private temporary folder
is used instead; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
_SCOPES: list[list[str]] = []
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to write intermediate tables to"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="netweave-")
    return _LOCAL_FALLBACK[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/netweave-{label}-{uuid.uuid4().hex}"
    if _SCOPES:
        _SCOPES[-1].append(path)
    return path


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that operators write inside the ``with`` block.

    Results must be written or collected before the block ends.  The tables go
    after a failure, too.
    """
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.pop()
        for path in made:
            delete_path(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete a write's shuffle files as soon as it ends.

    Spark keeps them until the plan is garbage-collected, which long jobs may not live to
    see, so that their steps would add up on the workers' disks.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table at ``path`` and return it as read back."""
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; only called on folders this library created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


class TableVersions:
    """An intermediate table that a loop writes anew; each version replaces the one before.

    Reading a written version back cuts the lineage, so a lost executor never costs more
    than the current step.  The last version stays until :func:`scratch_tables` ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = scratch_path(spark, label)
        self._number = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the version before, and return the written table."""
        self._number += 1
        path = f"{self._folder}/{self._number}"
        table = write_parquet(df, path)
        if self._number > 1:
            delete_path(self._spark, f"{self._folder}/{self._number - 1}")
        return table


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
