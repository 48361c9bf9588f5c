"""Intermediate tables leave nothing behind on the workers' disks."""

import time
from pathlib import Path

from netweave.operators.triangles import triangles
from netweave.session import checkpoint_dir, scratch_path, write_parquet


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_shuffle_files_go_when_a_table_is_written(spark):
    before = _shuffle_files(spark)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configured = spark.conf.get(setting)
    counted = spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count()
    table = write_parquet(counted, scratch_path(spark, "counted"))
    deadline = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)  # Spark deletes them in the background
    assert not _shuffle_files(spark) - before
    assert {tuple(r) for r in table.collect()} == {(k, 100) for k in range(10)}
    assert spark.conf.get(setting) == configured


def test_triangles_keep_only_the_lists_they_read(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("netweave-triangles-*/*"))
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "d")], "u string, v string")
    found = triangles(edges)
    assert [p.name for p in set(folder.glob("netweave-triangles-*/*")) - before] == ["chunks"]
    assert [tuple(r) for r in found.collect()] == [("a", "b", "c")]
