"""Loading and cleaning edge, node and link tables.

Ids are always text and are compared exactly: case, padding and white space
count, so ``' 123'``, ``'00123'`` and ``'123'`` are three different nodes.
An edge row is kept when both ends are present (non-null, non-empty) and
differ; repeated rows are kept, because PageRank and the skew study treat
repeats as weights.  Event times are parsed strictly and an unreadable time
becomes null instead of failing the job.

Both parquet and headered CSV are accepted.  CSV is read with every column
as text, so ids such as ``007`` keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netweave.functions.columns import (
    is_clean_edge,
    is_present,
    parse_event_time,
)

def _infer_format(path: str, format: str | None) -> str:
    if format:
        return format
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def read_table(spark: SparkSession, path: str, format: str | None = None) -> DataFrame:
    """Open a parquet or headered-CSV table; CSV columns are read as text."""
    fmt = _infer_format(path, format)
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    return reader.format(fmt).load(path)


def _require(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(
            f"edge input lacks required column(s) {missing}; found {df.columns}"
        )


def _time_column(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_event_time(name)
    if isinstance(dtype, T.DateType):
        return F.col(name).cast(T.TimestampNTZType())
    return F.col(name)


def clean_edges(
    df: DataFrame,
    src: str = "src",
    dst: str = "dst",
    timestamp: str | None = None,
) -> DataFrame:
    """Standardise any table to edges ``src, dst[, timestamp]``.

    Drops rows with a missing end or a self-loop and keeps repeats.  Ids are
    cast to text.  A text ``timestamp`` is parsed strictly as UTC (unreadable
    text gives null); timestamp columns are kept as they are.
    """
    _require(df, src, dst)
    cols = [F.col(src).cast("string").alias("src"), F.col(dst).cast("string").alias("dst")]
    if timestamp is not None:
        _require(df, timestamp)
        cols.append(_time_column(df, timestamp).alias("timestamp"))
    return df.select(*cols).where(is_clean_edge("src", "dst"))


def read_edges(
    spark: SparkSession,
    path: str,
    with_timestamp: bool = False,
    format: str | None = None,
) -> DataFrame:
    """Load an edge table as clean edges.

    With ``with_timestamp`` the ``timestamp`` column is parsed when the
    input has one; an input without it loads as plain ``src, dst`` edges,
    and the per-day operators then raise a clear error.
    """
    raw = read_table(spark, path, format)
    ts = "timestamp" if with_timestamp and "timestamp" in raw.columns else None
    return clean_edges(raw, timestamp=ts)


def clean_nodes(df: DataFrame, node_id: str = "node_id") -> DataFrame:
    """Distinct present node ids as ``node``; other attributes are ignored."""
    if node_id not in df.columns:
        raise ValueError(f"node input lacks column {node_id!r}; found {df.columns}")
    return (
        df.select(F.col(node_id).cast("string").alias("node"))
        .where(is_present("node"))
        .distinct()
    )


def read_nodes(spark: SparkSession, path: str, format: str | None = None) -> DataFrame:
    """Load a node list as the set of distinct present ids, column ``node``."""
    return clean_nodes(read_table(spark, path, format))


def read_links(spark: SparkSession, path: str, format: str | None = None) -> DataFrame:
    """Load an undated link list with integer ids as clean text-id edges.

    Integer ids become their decimal text; rows with a missing end or a
    self-link are dropped and repeats and reversed links are kept.
    """
    return clean_edges(read_table(spark, path, format))


def quarantine_reason(
    raw: DataFrame,
    src: str = "src",
    dst: str = "dst",
    timestamp: str | None = "timestamp",
):
    """The first failed check of a raw edge row as text, or null when it passes.

    ``missing_endpoint``: a null or empty end; ``self_loop``: equal ends;
    ``bad_timestamp``: non-null time text that is not a readable time.  A
    null time alone is not a failure.
    """
    _require(raw, src, dst)
    s, d = F.col(src), F.col(dst)
    reason = F.when(~(is_present(s) & is_present(d)), F.lit("missing_endpoint")).when(
        s == d, F.lit("self_loop")
    )
    if timestamp is not None and timestamp in raw.columns:
        if isinstance(raw.schema[timestamp].dataType, T.StringType):
            ts = F.col(timestamp)
            reason = reason.when(
                ts.isNotNull() & parse_event_time(ts).isNull(), F.lit("bad_timestamp")
            )
    return reason


def quarantine_edges(
    raw: DataFrame,
    src: str = "src",
    dst: str = "dst",
    timestamp: str | None = "timestamp",
) -> DataFrame:
    """Raw rows that cleaning would drop or whose time is unreadable, with ``reason``.

    Input columns are passed through unchanged, repeats included.
    """
    return raw.withColumn("reason", quarantine_reason(raw, src, dst, timestamp)).where(
        F.col("reason").isNotNull()
    )


def split_edges(
    raw: DataFrame,
    quarantine_path: str,
    src: str = "src",
    dst: str = "dst",
    timestamp: str | None = "timestamp",
) -> DataFrame:
    """Write quarantined rows to ``quarantine_path`` and return the rest unchanged.

    The check is a row-local expression, so splitting costs one extra scan
    and no shuffle.
    """
    quarantine_edges(raw, src, dst, timestamp).write.mode("overwrite").parquet(
        quarantine_path
    )
    return raw.where(quarantine_reason(raw, src, dst, timestamp).isNull())
