"""Result tables on disk, loaders and the quarantine of bad rows."""

import datetime as dt

from pyspark.sql import functions as F

from netweave.sources.edges import quarantine_edges, read_nodes, split_edges

SCHEMA = "src string, dst string, timestamp timestamp"


def test_read_nodes_collapses_repeats(spark, workdir):
    path = f"{workdir}/nodes.csv"
    with open(path, "w") as f:
        f.write("node_id,type,region\n1,user,r1\n1,user,r2\n1 ,bot,\n,org,r3\n")
    assert sorted(r["node"] for r in read_nodes(spark, path).collect()) == ["1", "1 "]


def test_quarantine_reasons_and_pass_through(spark, workdir):
    # Made-up rows, each broken in one way on purpose.
    rows = [
        ("a", "b", "2026-01-01 00:00:00"),
        ("a", None, "2026-01-01 00:00:00"),
        ("", "b", None),
        ("c", "c", "2026-01-01 00:00:00"),
        ("d", "e", "2026-02-30 10:00:00"),
        ("d", "e", ""),
        ("f", "g", None),
    ]
    raw = spark.createDataFrame(rows, "src string, dst string, timestamp string")
    bad = {(r["src"], r["dst"], r["timestamp"]): r["reason"] for r in quarantine_edges(raw).collect()}
    assert bad == {
        ("a", None, "2026-01-01 00:00:00"): "missing_endpoint",
        ("", "b", None): "missing_endpoint",
        ("c", "c", "2026-01-01 00:00:00"): "self_loop",
        ("d", "e", "2026-02-30 10:00:00"): "bad_timestamp",
        ("d", "e", ""): "bad_timestamp",
    }
    passed = split_edges(raw, f"{workdir}/q")
    assert sorted(map(tuple, passed.collect()), key=str) == sorted(
        [("a", "b", "2026-01-01 00:00:00"), ("f", "g", None)], key=str
    )
    assert spark.read.parquet(f"{workdir}/q").count() == 5
    assert passed.columns == raw.columns


def test_times_are_read_as_utc_whatever_the_session_zone(spark):
    from netweave.functions.columns import calendar_day, parse_event_time

    df = spark.createDataFrame([("2026-01-01 23:30:00.5",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(
            F.unix_micros(parse_event_time("t")).alias("us"),
            calendar_day(parse_event_time("t")).alias("day"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["us"] == int(dt.datetime(2026, 1, 1, 23, 30, 0, 500000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert row["day"] == dt.date(2026, 1, 1)
