"""When records of an interaction log arrived, against when they happened.

Input is the raw log: ``timestamp`` is event-time text and ``ingested_at`` the instant a
record came in.  Rows without a readable event time are left out; the endpoints play no
part in whether a row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.columns import calendar_day, parse_event_time

HOUR_MICROS = 3_600_000_000


def _micros_between(earlier: Column, later: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """Per event ``day``: ``row_count`` and the rows over 1, 24 and 72 hours late.

    A delay of exactly the limit is not over it, and the counts nest.
    """
    event = parse_event_time("timestamp")
    dated = log.select(
        calendar_day(event).alias("day"), _micros_between(event, F.col("ingested_at")).alias("delay")
    ).where("day is not null")
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col("delay") > h * HOUR_MICROS).alias(f"over_{h}h") for h in (1, 24, 72)],
    )


def redelivered_rows(log: DataFrame) -> DataFrame:
    """Rows that arrived after the first delivery of the same ``src, dst, timestamp``.

    Adds ``first_ingested_at`` and the whole milliseconds since then, ``delay_ms``.  Null
    equals null.  Only records that came at more than one time reach the join.
    """
    record = ["src", "dst", "timestamp"]
    rows = log.where(parse_event_time("timestamp").isNotNull()).select(*record, "ingested_at")
    firsts = (
        rows.groupBy(*record)
        .agg(F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("_last"))
        .where("_last > first_ingested_at")
        .select(*[F.col(c).alias(f"_{c}") for c in record], "first_ingested_at")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in record]
    delay = _micros_between(F.col("first_ingested_at"), F.col("ingested_at"))
    return (
        rows.join(firsts, same)
        .where("ingested_at > first_ingested_at")
        .select(*record, "first_ingested_at", "ingested_at", F.floor(delay / 1000).alias("delay_ms"))
    )
