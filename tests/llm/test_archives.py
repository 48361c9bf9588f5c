"""Archives: pages come back as they went in."""

import gzip
import hashlib
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from netweave.llm.archives import archive_pages, chunked, read_pages, unchunked

SCHEMA = "page_id bigint, url string, html string, record string, size int"


def test_chunked_framing():
    for size in (0, 1, 8191, 8192, 8193, 50_000):
        payload = ("é\r\n0" * size)[:size].encode()
        assert unchunked(chunked(payload)) == payload
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_round_trip(spark, workdir):
    rng = random.Random(2)
    parts = ["é", "\r\n\r\n", "WARC/1.1\r\n", "0\r\n", "x", "😀", "\x00"]
    pages = ["".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 60, 3000]))) for _ in range(60)]
    pages += [pages[-1]] * 5 + ["long " * 60_000] * 2 + ["short"] * 3 + [None, ""]
    rows = [(i * 7 % 89, f"http://a/ {i}\n", p, "", 0) for i, p in enumerate(pages)]
    rows += [rows[5], (None, None, "no id " * 50, "", 0)]
    folder = archive_pages(spark.createDataFrame(rows, SCHEMA), f"{workdir}/pages", segment_bytes=1000, file_records=50)
    found = read_pages(spark, folder).collect()
    first = {}
    for i, _, html, *_ in rows:
        if len((html or "").encode()) >= 100 and i is not None:
            first[html] = min(i, first.get(html, i))
    wanted = []
    for i, _, html, *_ in rows:
        data = (html or "").encode()
        target = first.get(html)
        again = target is not None and target != i
        wanted.append((i, target if again else None, len(data), hashlib.sha256(data).hexdigest(), None if again else data))
    got = [(r.page_id, r.refers_to, r.full_bytes, r.full_digest, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, wanted))


def test_empty_table(spark, workdir):
    assert read_pages(spark, archive_pages(spark.createDataFrame([], SCHEMA), f"{workdir}/none")).count() == 0


def test_files_are_gzip(spark, workdir):
    folder = archive_pages(spark.createDataFrame([(1, "u", "x", "", 0)], SCHEMA), f"{workdir}/one")
    assert gzip.decompress(next(Path(folder).glob("*.gz")).read_bytes()).startswith(b"WARC/1.1\r\n")


def test_records_are_dated(spark, workdir):
    moment = datetime(2024, 2, 29, 23, 30, tzinfo=timezone(timedelta(hours=-2)))
    rows = [(1, "u", "long " * 1000, "", 0), (2, "u", "long " * 1000, "", 0)]
    folder = archive_pages(spark.createDataFrame(rows, SCHEMA), f"{workdir}/dated", segment_bytes=1000, date=moment)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(folder).glob("*.gz"))
    assert data.count(b"\r\nWARC-Date: 2024-03-01T01:30:00Z\r\n") == data.count(b"WARC/1.1\r\n") > 2
